"""DataFrame operators: layers (bronze, silver, gold), scoring, checks and profiles."""
