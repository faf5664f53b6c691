"""Row-level and aggregate column expressions for metrics, labels and text parsing."""
