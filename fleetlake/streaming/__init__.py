"""Structured Streaming forms of the recurring loads and live KPIs."""
