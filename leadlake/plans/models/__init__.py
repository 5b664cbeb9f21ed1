"""Models for lead scoring, estimation, segmentation and forecasting."""
