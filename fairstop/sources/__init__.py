"""Readers and writers: GTFS feeds, SIRI responses, GeoJSON, Parquet tables and shared scratch space."""
