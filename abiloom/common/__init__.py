"""Domain-independent Spark utilities for staging, writing, skew-safe lookup joins and tuning."""
