"""Readers and writers for exports, snapshots, the change feed and intermediate results."""
