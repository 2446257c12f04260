"""DataFrame-to-DataFrame operators: rollups, analytics, lookups, retention."""
