"""Persisted tables that are updated incrementally instead of being rebuilt on each run."""
