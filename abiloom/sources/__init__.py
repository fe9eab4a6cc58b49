"""Readers and writers for shards, CSV files, registries and job output tables."""
