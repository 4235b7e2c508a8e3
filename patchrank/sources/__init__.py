"""Data sources and sinks: input tables, feed parsers, temporary tables and the warehouse directory."""
