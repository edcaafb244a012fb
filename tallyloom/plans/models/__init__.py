"""Modelling jobs: estimation, forecasting, segmentation and recommendations."""
