"""Retail sales and pricing analytics on Apache Spark."""
