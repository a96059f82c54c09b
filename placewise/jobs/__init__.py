"""Batch jobs that read from input paths, write tables and can be restarted after an interruption."""
