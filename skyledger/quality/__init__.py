"""Data quality checks for the archive responses, the topic, the landing table and the warehouse models."""
