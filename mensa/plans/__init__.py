"""Jobs and named queries: sources bound to operators, ready to run."""
