"""Writers and readers of the saved outputs: listings, route results, reports,
report history and the run log."""
