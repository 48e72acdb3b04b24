"""Models trained on the ledgers, accountant reviews and the count log."""
