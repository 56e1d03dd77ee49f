"""Structured Streaming jobs: the change feed applied to the catalogue,
landed exports folded in as they arrive, and hourly change counts."""
