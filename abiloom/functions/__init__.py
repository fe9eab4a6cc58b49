"""Column expressions for hex, timestamps, strict JSON and CSV, big integers and ABI payloads."""
