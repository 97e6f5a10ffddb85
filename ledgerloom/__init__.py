"""Rule-driven reconciliation of marketplace payment and settlement reports on Spark."""
