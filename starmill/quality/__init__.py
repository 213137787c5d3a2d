"""Data quality checks and profiles for the source files and each layer. None modifies the tables it checks."""
