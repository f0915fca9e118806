"""Distributed scoring models, with features built from Spark aggregations and training in MLlib."""
