"""Output storage: partitioned tables, tables written in numbered batches, and shared scratch space."""
