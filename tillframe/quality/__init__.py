"""Data quality rules for the retail tables, applied in bulk to report violations or validate incoming rows."""
