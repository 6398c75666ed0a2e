"""Structured Streaming versions of the compliance screens, for results before month end.

Rows can reach the database weeks late and compliance reports must not drop them, so no query here
uses a watermark. Each query converges to the same stored table regardless of input order or
batching, and resumes after a restart without losing or duplicating rows.
"""
