"""Warehouse maintenance: snapshots, incremental totals, duplicate checks and analyst searches."""
