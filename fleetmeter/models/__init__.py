"""Statistical models over windows and readings, and the scaling agent that uses them.

Per-deployment models run on windowed aggregates, never on raw rows. This caps each time series at 5,760 rows per
day, whether the deployment uses one GPU or a third of the fleet.
"""
