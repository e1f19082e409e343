"""Column functions: dates, reply parsing, prompts, HTML text."""
