"""DataFrame -> DataFrame operators: cleaning, deduplication, rollups, joins and models."""
