"""Models trained on the ledger to suggest rule changes and forecast payment releases."""
