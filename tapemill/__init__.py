"""Spark pipelines that turn market bars into features, quality reports, drift alerts and retraining requests."""
