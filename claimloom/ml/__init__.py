"""Risk scoring and member segmentation with Spark ML."""
