"""Spark lakehouse with bronze, silver and gold layers for an online-learning business."""
