"""Operations on catalog tables: snapshot, evolve, apply, audit, restore and reconcile.

Executors copy and rewrite table data; the driver holds only names and the statements of a single script.
File-based tables are not transactional, so a table's new state is fully written before it replaces the old one, and
a schema must not have concurrent writers.
"""
