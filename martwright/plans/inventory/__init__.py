"""Stock ledger jobs: periodic snapshots and semi-additive reports."""
