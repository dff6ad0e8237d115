"""Batch jobs. Each job composes operators and updates a store in a single transaction."""
