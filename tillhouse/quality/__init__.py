"""Data quality checks: row validation and audits of data masked or dropped by the load rules."""
