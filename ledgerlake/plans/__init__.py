"""End-to-end jobs: raw feeds to silver, silver to gold, training data, models, alerts."""
