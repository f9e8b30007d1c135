"""Data quality checks for incoming bars and ticks, and reconciliation between feeds."""
