"""Cost, utilization, provider and data-quality reports over the plan tables."""
