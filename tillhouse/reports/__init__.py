"""Revenue reports over the star schema. Each takes a warehouse and returns a DataFrame."""
