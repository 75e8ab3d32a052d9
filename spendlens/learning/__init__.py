"""Models trained on the ledger and roster. All are deterministic: the same input gives the same output."""
