"""Warehouse models, reports and streaming jobs built on PySpark."""
