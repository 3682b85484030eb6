"""Reusable DataFrame transformations that keep partitions balanced when keys are skewed."""
