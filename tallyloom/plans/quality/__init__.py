"""Data quality checks for missing values, dropped rows and anomalies."""
