"""Forecasting, risk scoring, segmentation and recommendation models trained on historical shop data."""
