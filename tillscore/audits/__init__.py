"""Data quality checks for missing, duplicate or misattributed export rows affecting scorecards."""
