"""fleetlens: compute-cluster telemetry analytics on Spark.

Process, GPU and batch-scheduler samples become typed tables; rollups turn
them into per-bucket load, and reports answer who used which host, how much,
how efficiently, and how much capacity is left. Every job is a DataFrame
plan, so Spark distributes the work; ``fleetlens.streaming`` keeps the
derived tables current.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
