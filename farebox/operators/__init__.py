"""DataFrame operators: percentiles, rollups, batch sets, quality and upserts."""
