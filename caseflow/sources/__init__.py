"""Readers and writers for input tables, snapshots, published layers and map files."""
