"""Data quality checks that count violations of the constraints a database would enforce."""
