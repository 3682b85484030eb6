"""Structured Streaming jobs.

Pushes, approval responses and audit rows can be duplicated or arrive weeks late, and none may be lost, so no job uses
a watermark. Data that must be retained indefinitely is held on disk as keyed RocksDB state and checkpointed to the
job's folder. Each micro-batch looks up only its own keys, so its cost does not grow with the history.
"""
