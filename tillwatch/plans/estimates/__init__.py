"""Approximate counts and quantiles, using small mergeable sketches to avoid large shuffles."""
