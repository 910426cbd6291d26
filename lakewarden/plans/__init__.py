"""Jobs that read input tables, compose operators and publish their outputs."""
