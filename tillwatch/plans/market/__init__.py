"""Comparison of our Bitcoin volume with competitors', based on their public blockchain transfers."""
