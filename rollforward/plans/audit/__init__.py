"""Data quality audits that check the raw tables against database-style integrity constraints."""
