"""Column-level functions: time parsing, fuel codes, coordinates, payload rules."""
