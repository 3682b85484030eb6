"""Readers and writers for declared input tables, script files, change sets, manifests and batch stores."""
