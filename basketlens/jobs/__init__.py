"""Jobs that read input tables and commit their results to an output directory."""
