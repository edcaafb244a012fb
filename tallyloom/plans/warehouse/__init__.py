"""Warehouse loading, incremental updates and star schema publishing."""
