"""Spark ML models for price estimation, sale prediction, market segmentation and photo tagging."""
