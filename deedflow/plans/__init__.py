"""DataFrame transformations for property market models, reports and data quality checks."""
