"""DataFrame operators for tables with a binary target. Callers handle publishing the results."""
