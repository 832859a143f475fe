"""Batch jobs. Each composes operators and writes to one output directory; a rerun overwrites its outputs."""
