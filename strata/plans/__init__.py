"""Table builds: silver cleansing, the gold star schema, checks and reports."""
