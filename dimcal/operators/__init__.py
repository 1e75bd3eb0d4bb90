"""DataFrame-to-DataFrame operators: merges, type 2 loads, checks, the employee report."""
