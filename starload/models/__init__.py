"""Spark MLlib prediction and segmentation models for competition planning."""
