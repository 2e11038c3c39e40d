"""Data quality checks for what loading and cleaning would otherwise silently change or drop."""
