"""Runnable jobs over a folder of raw feed tables, and reference statements for testing them."""
