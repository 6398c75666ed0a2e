"""Compliance review log processing and board reporting on rejected cases."""
