"""DataFrame -> DataFrame analytics over the ledger."""
