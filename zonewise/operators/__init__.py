"""DataFrame operators: joins, aggregates, comparison and user-function wrappers."""
