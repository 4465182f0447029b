"""MLlib models that impute missing record values and score candidate matches."""
