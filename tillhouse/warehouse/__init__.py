"""Build, persist and incrementally update the star schema tables."""
