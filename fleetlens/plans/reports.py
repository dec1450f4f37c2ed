"""Composite reports: the overview per host, per-user series, cluster
analytics, one process's history and the capacity document.

Each report joins independent long-form plans; series are nested into
arrays only at the end, per host, so an array's length is bounded by the
buckets of the report range.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators import capacity, processes, rollup, timelines, usage
from fleetlens.sources.archive import scan_time_range, stored


def _series(df: DataFrame, key: str, fields: list[str], name: str) -> DataFrame:
    """Per ``key``, the rows as a time-ordered array of structs."""
    return (df.groupBy(key)
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name)))


def overview_report(hosts: DataFrame, capped: DataFrame, gpu: DataFrame, nodes: DataFrame,
                    jobs: DataFrame, start: date, end: date, now: datetime,
                    open_since: datetime | None = None) -> DataFrame:
    """One record per monitored host with its limits and time-ordered series:
    load (cores, memory, capped memory) with its largest contributors, GPU, scheduler allocation with the
    jobs present, reboots and drain periods. An absent series is NULL."""
    resampled = stored(rollup.resample_load(capped, start, end), "resampled-load")
    width = rollup.report_width_minutes(start, end)
    load = timelines.host_load_series(resampled, hosts)
    contributors = timelines.top_contributors(resampled, hosts)
    gpu_series = timelines.resample_gpu(timelines.gpu_host_totals(scan_time_range(gpu, start, end)), hosts, width)
    nodes = scan_time_range(nodes, start, end)
    alloc = stored(timelines.resample_allocation(nodes, width), "allocation")
    intervals = timelines.job_node_intervals(jobs, start, end, now, open_since)
    present = timelines.jobs_at_bucket(alloc, intervals, start, end)
    alloc = alloc.drop("jobs").join(present, ["host", "snapshot_datetime"], "left")
    reboots = timelines.reboot_events(nodes)
    drains = timelines.drain_intervals(alloc, width)
    out = hosts.select("host", "cpu_limit", "mem_limit", "has_gpu")
    parts = [
        _series(load, "host", ["snapshot_datetime", "cpu", "mem", "mem_capped"], "load"),
        _series(contributors, "host", ["snapshot_datetime", "metric", "rank", "username", "comm", "value"], "contributors"),
        _series(gpu_series, "host", ["snapshot_datetime", "utilization_pct", "memory_used_mb",
                                     "memory_total_mb", "gpu_count", "gpu_processes"], "gpu"),
        _series(alloc, "host", ["snapshot_datetime", "alloc_cpus", "alloc_mem_gb", "drain", "jobs"], "allocation"),
        _series(reboots, "host", ["snapshot_datetime", "boot_time"], "reboots"),
        _series(drains, "host", ["start", "end", "ongoing"], "drains"),
    ]
    for p in parts:
        out = out.join(p, "host", "left")
    return out


def per_user_report(hosts: DataFrame, capped: DataFrame, start: date, end: date) -> DataFrame:
    """Per monitored host: top-user CPU and memory series (others folded into
    'other') and the per-user mean and peak consumers."""
    resampled = stored(rollup.resample_load(capped, start, end), "resampled-load")
    series = usage.user_series(resampled, hosts)
    consumers = usage.top_consumers(resampled, hosts)
    s = (series.groupBy("host", "metric", "username")
         .agg(F.array_sort(F.collect_list(F.struct("snapshot_datetime", "value"))).alias("points"))
         .groupBy("host")
         .agg(F.array_sort(F.collect_list(F.struct("metric", "username", "points"))).alias("series")))
    c = (consumers.groupBy("host")
         .agg(F.array_sort(F.collect_list(F.struct(
             (-F.col("peak_cpu")).alias("order"), "username", "avg_cpu", "peak_cpu", "avg_mem", "peak_mem")))
              .alias("c"))
         .select("host", F.transform("c", lambda x: x.dropFields("order")).alias("consumers")))
    return hosts.select("host").join(s, "host", "left").join(c, "host", "left")


def _packed(df: DataFrame, order) -> DataFrame:
    """All rows of a small report as one array, ordered by ``order``."""
    cols = [c for c in df.columns if c != "_o"]
    rows = F.array_sort(F.collect_list(F.struct(order.alias("_o"), *cols)),
                        lambda a, b: F.when(a["_o"] < b["_o"], -1).when(a["_o"] > b["_o"], 1).otherwise(0))
    return df.select(F.transform(rows, lambda x: x.dropFields("_o")))


def analytics_report(spark: SparkSession, hosts: DataFrame, capped: DataFrame) -> DataFrame:
    """One row: host utilization, top users by core-hours and by GB-hours and
    top programs, each an ordered array. Each part is a small aggregate
    evaluated once as a scalar subquery."""
    util = usage.host_utilization(capped, hosts)
    return spark.range(1).select(
        _packed(util, F.struct(-F.col("total_core_hours"), F.col("host"))).scalar().alias("host_utilization"),
        _packed(usage.top_users_core_hours(capped), F.col("rank")).scalar().alias("top_users_core_hours"),
        _packed(usage.top_users_gb_hours(capped), F.col("rank")).scalar().alias("top_users_gb_hours"),
        _packed(usage.top_programs(capped), F.col("rank")).scalar().alias("top_programs"))


def process_history_report(samples: DataFrame, keys: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """For each requested (host, pid): the latest run's CPU and memory
    timeline and its run summary, in one record."""
    segs = processes.segment_rows(samples, start, end, keys)
    timeline = processes.process_timeline(segs)
    summary = processes.process_run_summary(segs, keys)
    series = (timeline.groupBy("host", "pid")
              .agg(F.array_sort(F.collect_list(F.struct("snapshot_time_epoch", "snapshot_datetime", "cores",
                                                        "mem_gb", "threads"))).alias("timeline")))
    return summary.join(series, ["host", "pid"], "left")


def capacity_report(snapshot: DataFrame) -> DataFrame:
    """The capacity snapshot as one JSON document."""
    return capacity.capacity_document(snapshot)
