"""Data quality checks for issues that a permissive load accepts, and repairs inferred from the data itself."""
