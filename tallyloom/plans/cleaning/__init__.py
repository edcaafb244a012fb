"""Parse raw text into typed rows. Only deduplicating to the latest version requires a shuffle."""
