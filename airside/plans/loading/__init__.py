"""Load and export jobs for the operations database. Every job in this package is idempotent."""
