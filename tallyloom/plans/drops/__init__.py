"""Ingestion of CSV file drops from branches: one row per file, each with its own header."""
