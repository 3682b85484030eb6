"""Batch jobs that publish their results. Output defaults to a new subdirectory of the shared directory."""
