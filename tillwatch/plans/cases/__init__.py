"""Batch generation of case files for suspicious activity reports: identity, locations, ledger."""
