"""Column-level building blocks: JSON typing, surrogate keys, match results, calendar."""
