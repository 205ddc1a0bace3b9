"""Queries over a data root and the batch jobs that write their outputs."""
