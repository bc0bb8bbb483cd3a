"""Batch jobs that maintain a warehouse. Each is safe to rerun after an interruption at any point."""
