"""Readers and writers: the transactions table and stored embedding batches."""
