"""Data quality checks that surface silent data loss or corruption in each layer."""
