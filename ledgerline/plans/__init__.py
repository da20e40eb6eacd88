"""Query plans: cleaning, star schema, metrics, reports and loads."""
