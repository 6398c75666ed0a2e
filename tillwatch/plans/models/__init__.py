"""Models for scoring, peer segmentation and forecasting."""
