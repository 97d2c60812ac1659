"""DataFrame-to-DataFrame operators: rollups, reports, topic checks and view rules."""
