"""Batch jobs that write to a warehouse. All are safe to interrupt and rerun."""
