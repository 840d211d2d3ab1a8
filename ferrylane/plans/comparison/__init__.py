"""Compare two copies of the same data, in full, by checksum or by sample."""
