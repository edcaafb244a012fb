"""Dashboard reports, the batch job that writes them and the queries that read them."""
