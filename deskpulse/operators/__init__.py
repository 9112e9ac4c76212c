"""DataFrame operators of the support reports."""
