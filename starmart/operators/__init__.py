"""Generic DataFrame operators: joins behind size checks, dedup, ranking,
positions, forward fill, profiles, quality checks and sketches."""
