"""Composite dataflows: the load jobs, correction merges and incremental refreshes."""
