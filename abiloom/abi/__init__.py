"""ABI event parsing: signatures, table schemas and log layouts."""
