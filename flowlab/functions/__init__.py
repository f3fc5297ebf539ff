"""Column functions: record parsing and formatting, label grouping, completeness checks."""
