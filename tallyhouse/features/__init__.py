"""Feature tables for the mining tasks, built from the star schema."""
