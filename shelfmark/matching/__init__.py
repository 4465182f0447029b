"""Record linkage between register entries and catalogue records, and clustering of related entities."""
