"""ETL jobs that load and refresh the bronze, silver and gold layers."""
