"""Data quality audits for the tables and feeds. Clean data produces no findings."""
