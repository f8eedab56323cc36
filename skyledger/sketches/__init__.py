"""Approximate algorithms with stated error bounds, for queries that are too expensive to compute exactly."""
