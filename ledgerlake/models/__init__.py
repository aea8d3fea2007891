"""Spark ML models for scoring, segmentation and forecasting, with features built from Spark aggregations."""
