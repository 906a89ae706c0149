"""Batch jobs that write to a store. Each is safe to interrupt at any point and rerun."""
