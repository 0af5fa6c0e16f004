"""Building blocks for Structured Streaming jobs.

Per-key state that a stateful operator would hold in a single task is stored in tables instead and
updated with regular joins and aggregations, so a hot key is distributed across the cluster just as
it is in a batch query.
"""
