"""Read-only data quality checks: keys, validation rules, lineage, freshness, schema drift and profiling."""
