"""Synthetic test data builders and single-machine reference implementations of the queries."""
