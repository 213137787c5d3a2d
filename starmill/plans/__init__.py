"""Warehouse load pipelines: CSV files to bronze, bronze to silver, and silver to the star schema."""
