"""Data quality: validation rules for each table and audits of stored data."""
