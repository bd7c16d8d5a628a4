"""The star schema: dimension tables, the fact table and their key constraints."""
