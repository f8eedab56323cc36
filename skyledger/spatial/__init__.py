"""Geospatial jobs that map locations and analyse the relationships between them."""
