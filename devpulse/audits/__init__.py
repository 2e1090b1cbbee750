"""Data quality audits for missing data, late arrivals, duplicates and drift."""
