"""Statistical models of engagement: regressions, intervals, predictions, segments and themes."""
