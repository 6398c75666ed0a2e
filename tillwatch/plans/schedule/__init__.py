"""Scheduled batch job that builds and exports the recurring reports."""
