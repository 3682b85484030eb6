"""Safe table changes on Spark: review, snapshot, apply, audit, reconcile and restore."""

__version__ = "0.1.0"
