"""Data quality audits for the delivered feeds."""
