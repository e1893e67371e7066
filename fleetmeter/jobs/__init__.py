"""Batch jobs that run operators and write the results to tables. Each job writes under its given output folder."""
