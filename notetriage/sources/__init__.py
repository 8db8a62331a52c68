"""Readers and writers for tables, daily CSV batches, upserted tables and persisted models."""
