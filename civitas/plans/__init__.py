"""The analyses (spending, revenue, flows, building jobs) and the whole jobs."""
