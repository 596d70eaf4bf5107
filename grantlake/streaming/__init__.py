"""Incremental jobs that process only new data and resume from checkpoints."""
