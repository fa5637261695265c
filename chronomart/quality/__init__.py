"""Data quality checks, audit trails and reconciliations. Findings are returned as rows rather than raised."""
