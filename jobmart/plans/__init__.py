"""Query plans: the star schema, reports, chart datasets, checks and loads."""
