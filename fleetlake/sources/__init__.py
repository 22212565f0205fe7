"""Readers of landed feed documents, GTFS files and stored tables."""
