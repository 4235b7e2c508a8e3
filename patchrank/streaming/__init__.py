"""Structured Streaming versions of the batch loads.

Late data is always accepted, so no event-time watermark is used. State is kept in the warehouse table itself,
and each micro-batch is added without rewriting existing data.
"""
