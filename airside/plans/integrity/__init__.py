"""Database-style constraints, implemented as data-quality checks and deletes that preserve referential integrity."""
