"""Read-only audits and statistics over catalogues, registers and their matches."""
