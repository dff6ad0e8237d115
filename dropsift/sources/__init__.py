"""Readers and writers for the store, input files, exports and external systems."""
