"""DataFrame transformations for each reconciliation step, from report rows to the statement and listing."""
