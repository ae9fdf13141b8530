"""DataFrame-to-DataFrame operators: bots, rollups, reports, behaviour, quality."""
