"""Batch jobs that read and write directories. Each takes its paths as arguments and can be rerun."""
