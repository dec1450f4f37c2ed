"""Every query as a job over a telemetry archive: ``f(spark, base_dir)``.

``base_dir`` holds one Parquet dataset per table (``processes.parquet``,
``hosts.parquet``, ...). Report periods default to the archive's own period
(first to last sampled day, taken at the midnight after the last sample, see
``archive_window``); pass a ``ReportWindow`` to report on another period.
Each function returns a lazy DataFrame; jobs with side effects (writes) say
so and return what they stored.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.columns import ntz_literal
from fleetlens.operators import alerts, anomalies, blind_spots, capacity, jobs, maintenance, processes, rollup, timelines, usage
from fleetlens.plans import jobs as plan_jobs
from fleetlens.plans import reports
from fleetlens.sources import archive, captures
from fleetlens.sources.archive import (ReportWindow, allocation_window, archive_window, default_window, job_history, job_window, new_workspace,
                                       read_table, scan_time_range as scan_range, table_exists, table_folders, table_path)
from fleetlens.sources.store import StoredTable
from fleetlens.streaming import jobs as streams

LINE_STATS = "host STRING, command STRING, snapshot_time_epoch BIGINT, lines BIGINT, parsed BIGINT, skipped BIGINT"


def _window(spark, base_dir, window):
    return window or archive_window(spark, base_dir)


# Open job records that started this long before a report period are
# treated as stale (never closed) rather than running.
STALE_OPEN_JOB_AGE = timedelta(days=7)


def stale_cutoff(window: ReportWindow) -> datetime:
    return datetime.combine(window.start, datetime.min.time()) - STALE_OPEN_JOB_AGE


def _processes(spark, base_dir):
    return read_table(spark, base_dir, "processes")


def _hosts(spark, base_dir):
    return read_table(spark, base_dir, "hosts")


def load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5-minute load table: the maintained ``load_summary`` table when
    the folder has one (reports then never touch raw samples), else rebuilt
    from the process samples."""
    if table_exists(spark, base_dir, "load_summary"):
        return read_table(spark, base_dir, "load_summary")
    return rollup.load_from_processes(_processes(spark, base_dir))


def load_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5-minute load table computed from the process samples."""
    return rollup.load_from_processes(_processes(spark, base_dir))


def capped(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load with memory capped at each listed host's limit."""
    return rollup.capped_load(load(spark, base_dir), _hosts(spark, base_dir))


def resampled(spark: SparkSession, base_dir: str, window: ReportWindow | None = None,
              time_averaged: bool = False) -> DataFrame:
    w = _window(spark, base_dir, window)
    return rollup.resample_load(capped(spark, base_dir), w.start, w.end, time_averaged)


# ------------------------------------------------------------ rollups

def filter_service_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.filter_service_accounts(_processes(spark, base_dir))


def cpu_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.cpu_rate(_processes(spark, base_dir))


def process_summary(spark: SparkSession, base_dir: str, since=None) -> DataFrame:
    return rollup.process_summary(_processes(spark, base_dir), since)


def effective_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.effective_memory(load(spark, base_dir))


def cap_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return capped(spark, base_dir)


def resample_load(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return resampled(spark, base_dir, window)


def time_averaged_load(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return resampled(spark, base_dir, window, time_averaged=True)


def zero_fill_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return rollup.zero_fill_metrics(read_table(spark, base_dir, "gpu_stats"))


# ------------------------------------------------------------ usage

def user_series(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return usage.user_series(resampled(spark, base_dir, window), _hosts(spark, base_dir))


def top_consumers(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return usage.top_consumers(resampled(spark, base_dir, window), _hosts(spark, base_dir))


def host_utilization(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.host_utilization(capped(spark, base_dir), _hosts(spark, base_dir))


def top_users_core_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.top_users_core_hours(capped(spark, base_dir))


def top_users_gb_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.top_users_gb_hours(capped(spark, base_dir))


def top_programs(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.top_programs(capped(spark, base_dir))


def list_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.list_users(load(spark, base_dir))


def filter_report(spark: SparkSession, base_dir: str, text: str = "",
                  columns=("username", "host"), sort: str = "peak_cpu", ascending: bool = False,
                  limit: int | None = 20, window: ReportWindow | None = None) -> DataFrame:
    """Filter, sort and limit the top-consumers report (20 rows by default)."""
    return usage.filter_report(top_consumers(spark, base_dir, window), text, columns, sort,
                               ascending, limit, tie_breakers=("username", "host"))


def daily_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.daily_usage(capped(spark, base_dir))


def host_load_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.host_load_quantiles(capped(spark, base_dir), _hosts(spark, base_dir))


def approx_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.approx_active_users(load(spark, base_dir))


def user_activity_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.user_activity_sessions(load(spark, base_dir))


def load_anomalies(spark: SparkSession, base_dir: str) -> DataFrame:
    return anomalies.load_anomalies(capped(spark, base_dir), _hosts(spark, base_dir))


# ------------------------------------------------------------ host timelines

def _nodes(spark, base_dir):
    return read_table(spark, base_dir, "slurm_node_alloc")


def _jobs(spark, base_dir):
    return read_table(spark, base_dir, "slurm_jobs")


def host_load_series(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return timelines.host_load_series(resampled(spark, base_dir, window), _hosts(spark, base_dir))


def top_contributors(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return timelines.top_contributors(resampled(spark, base_dir, window), _hosts(spark, base_dir))


def gpu_host_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return timelines.gpu_host_totals(read_table(spark, base_dir, "gpu_stats"))


def resample_gpu(spark: SparkSession, base_dir: str, width: int = 30) -> DataFrame:
    return timelines.resample_gpu(gpu_host_totals(spark, base_dir), _hosts(spark, base_dir), width)


def resample_allocation(spark: SparkSession, base_dir: str, width: int = 30) -> DataFrame:
    return timelines.resample_allocation(_nodes(spark, base_dir), width)


def reboot_events(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    return timelines.reboot_events(_nodes(spark, base_dir), start, end)


def drain_intervals(spark: SparkSession, base_dir: str, width: int = 30) -> DataFrame:
    return timelines.drain_intervals(resample_allocation(spark, base_dir, width), width)


def job_node_intervals(spark: SparkSession, base_dir: str, window: ReportWindow | None = None,
                       open_since: datetime | None = None) -> DataFrame:
    """Job intervals per node over the report period. ``open_since`` drops
    open job records that started before it (by default the stale-record
    cutoff, a week before the period)."""
    w = window or job_window(spark, base_dir)
    return timelines.job_node_intervals(_jobs(spark, base_dir), w.start, w.end, w.now,
                                        open_since or stale_cutoff(w))


def jobs_at_bucket(spark: SparkSession, base_dir: str, window: ReportWindow | None = None,
                   open_since: datetime | None = None, width: int = 30) -> DataFrame:
    w = window or allocation_window(spark, base_dir)
    return timelines.jobs_at_bucket(resample_allocation(spark, base_dir, width),
                                    job_node_intervals(spark, base_dir, w, open_since), w.start, w.end)


def host_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return timelines.host_catalog(_hosts(spark, base_dir), load(spark, base_dir))


def allocation_vs_usage(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return timelines.allocation_vs_usage(_half_hours(spark, base_dir, window), resample_allocation(spark, base_dir, 30))


def _half_hours(spark, base_dir, window, time_averaged=False):
    """Host load in 30-minute buckets, whatever the length of the period."""
    w = _window(spark, base_dir, window)
    load_ = rollup.resample_load(capped(spark, base_dir), w.start, w.end, time_averaged, width=30)
    return timelines.host_load_series(load_, _hosts(spark, base_dir))


# ------------------------------------------------------------ jobs

def memory_efficiency(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    w = window or job_history(spark, base_dir)
    return jobs.memory_efficiency(_jobs(spark, base_dir), w.start, w.end)


def cpu_efficiency(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    w = window or job_history(spark, base_dir)
    return jobs.cpu_efficiency(_jobs(spark, base_dir), w.start, w.end)


def efficiency_report(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    w = window or job_history(spark, base_dir)
    return jobs.efficiency_report(memory_efficiency(spark, base_dir, w), cpu_efficiency(spark, base_dir, w))


def stale_open_jobs(spark: SparkSession, base_dir: str, cutoff: datetime | None = None,
                    window: ReportWindow | None = None) -> DataFrame:
    """Open job records that started before ``cutoff`` (by default one week
    before the report period)."""
    w = window or job_window(spark, base_dir)
    return jobs.stale_open_jobs(_jobs(spark, base_dir), cutoff or stale_cutoff(w), w.now)


def job_memory_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted peak memory and a right-sized request for every job, from
    the measured history of all finished jobs."""
    js = _jobs(spark, base_dir)
    return jobs.job_memory_forecast(js, js)


# ------------------------------------------------------------ processes

def _summary(spark, base_dir):
    return rollup.process_summary(_processes(spark, base_dir))


def search_processes(spark: SparkSession, base_dir: str, user: str = "all", host: str = "all",
                     window: str = "active", search: str = "", start=None, end=None,
                     now: datetime | None = None) -> DataFrame:
    now = now or archive_window(spark, base_dir).now
    return processes.search_processes(_summary(spark, base_dir), now, user, host, window, search, start, end)


def top_processes(spark: SparkSession, base_dir: str, k: int = 500, **search) -> DataFrame:
    return processes.top_processes(search_processes(spark, base_dir, **search), k)


def process_segments(spark: SparkSession, base_dir: str, window: ReportWindow | None = None,
                     keys: DataFrame | None = None) -> DataFrame:
    """Segments of every (or the given) process id from the start of the
    report period to the day after ``now``."""
    w = _window(spark, base_dir, window)
    start = datetime.combine(w.start, datetime.min.time())
    return processes.process_segments(_processes(spark, base_dir), start, w.now + timedelta(days=1), keys)


def _segment_rows(spark, base_dir, window):
    w = _window(spark, base_dir, window)
    start = datetime.combine(w.start, datetime.min.time())
    return processes.segment_rows(_processes(spark, base_dir), start, w.now + timedelta(days=1))


def process_timeline(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return processes.process_timeline(_segment_rows(spark, base_dir, window))


def process_run_summary(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    keys = processes.process_keys(_processes(spark, base_dir))
    return processes.process_run_summary(_segment_rows(spark, base_dir, window), keys)


def duplicate_sample_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return processes.duplicate_sample_audit(_processes(spark, base_dir))


def process_ancestry(spark: SparkSession, base_dir: str) -> DataFrame:
    return processes.process_ancestry(_processes(spark, base_dir))


# ------------------------------------------------------------ captures and capacity

def _captures(spark, base_dir):
    return read_table(spark, base_dir, "captures")


def parse_process_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.parse_process_lines(_captures(spark, base_dir))


def filter_process_noise(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.filter_process_noise(parse_process_lines(spark, base_dir))


def attach_pss(spark: SparkSession, base_dir: str) -> DataFrame:
    caps = _captures(spark, base_dir)
    return captures.attach_pss(captures.filter_process_noise(captures.parse_process_lines(caps)), caps)


def parse_gpu_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.parse_gpu_lines(_captures(spark, base_dir))


def gpu_process_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.gpu_process_owners(_captures(spark, base_dir))


def parse_job_accounting(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.parse_job_accounting(_captures(spark, base_dir))


def job_step_peak_memory(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.job_step_peak_memory(_captures(spark, base_dir))


def parse_running_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.parse_running_jobs(_captures(spark, base_dir))


def parse_node_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return captures.parse_node_state(_captures(spark, base_dir))


def parse_quotas(spark: SparkSession, base_dir: str, pool: str = captures.DEFAULT_POOL) -> DataFrame:
    return captures.parse_quotas(_captures(spark, base_dir), pool)


def jobs_by_node(spark: SparkSession, base_dir: str) -> DataFrame:
    caps = _captures(spark, base_dir)
    return captures.jobs_by_node(captures.parse_node_state(caps), captures.parse_running_jobs(caps))


def cluster_capacity(spark: SparkSession, base_dir: str, pool: str = captures.DEFAULT_POOL) -> DataFrame:
    return capacity.cluster_capacity(parse_node_state(spark, base_dir), pool)


def user_running_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.user_running_usage(parse_running_jobs(spark, base_dir))


def quota_usage(spark: SparkSession, base_dir: str, pool: str = captures.DEFAULT_POOL) -> DataFrame:
    return capacity.quota_usage(user_running_usage(spark, base_dir), parse_quotas(spark, base_dir, pool))


def capacity_snapshot(spark: SparkSession, base_dir: str, pool: str = captures.DEFAULT_POOL) -> DataFrame:
    snap = capacity.capacity_snapshot(cluster_capacity(spark, base_dir, pool), quota_usage(spark, base_dir, pool))
    return snap.select(*capacity.SNAPSHOT_COLUMNS)


# ------------------------------------------------------------ reports

def overview_report(spark: SparkSession, base_dir: str, window: ReportWindow | None = None,
                    open_since: datetime | None = None) -> DataFrame:
    w = _window(spark, base_dir, window)
    return reports.overview_report(_hosts(spark, base_dir), capped(spark, base_dir),
                                   read_table(spark, base_dir, "gpu_stats"), _nodes(spark, base_dir),
                                   _jobs(spark, base_dir), w.start, w.end, w.now, open_since or stale_cutoff(w))


def per_user_report(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    w = _window(spark, base_dir, window)
    return reports.per_user_report(_hosts(spark, base_dir), capped(spark, base_dir), w.start, w.end)


def analytics_report(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    """Cluster analytics over the whole archive or the period of ``window``."""
    rows = load(spark, base_dir)
    if window is not None:
        rows = scan_range(rows, window.start, window.end)
    hosts = _hosts(spark, base_dir)
    return reports.analytics_report(spark, hosts, rollup.capped_load(rows, hosts))


def process_history_report(spark: SparkSession, base_dir: str, host: str | None = None,
                           pid: int | None = None, window: ReportWindow | None = None) -> DataFrame:
    """History of one process id over the period of ``window``, by default the 7
    days before the archive's end; by default the process id sampled most often
    in that range."""
    samples = _processes(spark, base_dir)
    if window is not None:
        start = datetime.combine(window.start, datetime.min.time())
        end = datetime.combine(window.end + timedelta(days=1), datetime.min.time())
    else:
        now = archive_window(spark, base_dir).now
        start, end = datetime.combine(now.date() - timedelta(days=7), datetime.min.time()), now + timedelta(days=1)
    if host is None or pid is None:
        recent = samples.filter(F.col("host").isNotNull() & F.col("pid").isNotNull()
                                & F.col("snapshot_datetime").between(ntz_literal(start), ntz_literal(end)))
        keys = (recent.groupBy("host", "pid").count().orderBy(F.desc("count"), "host", "pid").limit(1)
                .select("host", "pid"))
    else:
        keys = spark.createDataFrame([(host, pid)], "host string, pid int")
    return reports.process_history_report(samples, keys, start, end)


def capacity_report(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the live capacity document to ``target`` (a stored table,
    replacing the previous document) and return it."""
    doc = reports.capacity_report(capacity_snapshot_full(spark, base_dir))
    table = StoredTable(spark, target or new_workspace(spark, "capacity_report"), "json STRING")
    table.replace(doc)
    return table.read()


def capacity_snapshot_full(spark: SparkSession, base_dir: str, pool: str = captures.DEFAULT_POOL) -> DataFrame:
    return capacity.capacity_snapshot(cluster_capacity(spark, base_dir, pool), quota_usage(spark, base_dir, pool))


def export_json(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the top-users report as JSON lines to ``target`` and return
    (rank, json) read back from it."""
    target = target or new_workspace(spark, "export_json")
    doc = maintenance.export_json(top_users_core_hours(spark, base_dir))
    doc.write.mode("errorifexists").text(target)
    lines = spark.read.text(target)
    return lines.select(F.get_json_object("value", "$.rank").cast("int").alias("rank"), F.col("value").alias("json"))


def scan_time_range(spark: SparkSession, base_dir: str, start=None, end=None, now: datetime | None = None) -> DataFrame:
    """Process samples of a date range; by default 14 days before ``now`` to
    the day after it."""
    if start is None or end is None:
        d = default_window(now or archive_window(spark, base_dir).now)
        start, end = start or d.start, end or d.end
    return archive.scan_time_range(_processes(spark, base_dir), start, end)


def expire_process_summary(spark: SparkSession, base_dir: str, days: int = 90, now: datetime | None = None) -> DataFrame:
    now = now or archive_window(spark, base_dir).now
    return maintenance.expire_process_summary(_summary(spark, base_dir), now, days)


def upsert_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The job table after folding in every accounting capture."""
    return maintenance.upsert_jobs(_jobs(spark, base_dir), captures.accounting_rows(_captures(spark, base_dir)))


def upsert_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The node history after upserting every node-state capture."""
    fresh = plan_jobs.node_rows(_captures(spark, base_dir))
    return maintenance.upsert_latest(_nodes(spark, base_dir), fresh).select(*maintenance.NODE_COLUMNS)


# ------------------------------------------------------------ batch jobs (write to a workspace)

def ingest_process_captures(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_workspace(spark, "ingest_process_captures")
    history = StoredTable(spark, f"{root}/processes", schemas.PROCESSES, by_day="snapshot_datetime")
    stats = StoredTable(spark, f"{root}/line_stats", LINE_STATS)
    plan_jobs.ingest_process_captures(_captures(spark, base_dir), history, stats)
    return history.read()


def ingest_gpu_captures(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_workspace(spark, "ingest_gpu_captures")
    history = StoredTable(spark, f"{root}/gpu_stats", schemas.GPU_STATS, by_day="snapshot_datetime")
    stats = StoredTable(spark, f"{root}/line_stats", LINE_STATS)
    plan_jobs.ingest_gpu_captures(_captures(spark, base_dir), history, stats)
    return history.read()


def backfill_load_summary(spark: SparkSession, base_dir: str, window: ReportWindow | None = None,
                          root: str | None = None) -> DataFrame:
    """Rebuild the archive period of the load table in one job."""
    w = _window(spark, base_dir, window)
    table = StoredTable(spark, root or new_workspace(spark, "load_summary"), schemas.LOAD_SUMMARY,
                        by_day="snapshot_datetime")
    start = datetime.combine(w.start, datetime.min.time())
    end = datetime.combine(w.end + timedelta(days=1), datetime.min.time())
    return plan_jobs.backfill_load_summary(_processes(spark, base_dir), table, start, end)


def collect_job_accounting(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    table = plan_jobs.job_table(spark, root or new_workspace(spark, "slurm_jobs"), _jobs(spark, base_dir))
    return plan_jobs.collect_job_accounting(_captures(spark, base_dir), table)


def collect_capacity(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_workspace(spark, "capacity")
    history = plan_jobs.node_history(spark, f"{root}/slurm_node_alloc", _nodes(spark, base_dir))
    live = StoredTable(spark, f"{root}/live_snapshot", plan_jobs.SNAPSHOT_STORE)
    return plan_jobs.collect_capacity(_captures(spark, base_dir), history, live)


# ------------------------------------------------------------ streams (run to completion)

def stream_load_rollup(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_workspace(spark, "stream_load_rollup")
    history = StoredTable(spark, f"{root}/processes", schemas.PROCESSES, by_day="snapshot_datetime")
    load_table = StoredTable(spark, f"{root}/load_summary", schemas.LOAD_SUMMARY, by_day="snapshot_datetime")
    src = streams.read_stream(spark, table_path(base_dir, "processes"), schemas.PROCESSES)
    last = StoredTable(spark, f"{root}/last_samples", schemas.PROCESSES, by_day="snapshot_datetime")
    streams.run_to_end(streams.stream_load_rollup(src, history, load_table, f"{root}/_checkpoint", last))
    return load_table.read()


def stream_process_summary(spark: SparkSession, base_dir: str, root: str | None = None,
                           now: datetime | None = None) -> DataFrame:
    return process_summary_by_part(spark, base_dir, root, now).drop("part")


def process_summary_by_part(spark: SparkSession, base_dir: str, root: str | None = None,
                            now: datetime | None = None) -> DataFrame:
    """The streamed per-process summary with the part that holds each row."""
    now = now or archive_window(spark, base_dir).now
    root = root or new_workspace(spark, "stream_process_summary")
    table = plan_jobs.summary_table(spark, f"{root}/process_summary")
    src = streams.read_stream(spark, table_path(base_dir, "processes"), schemas.PROCESSES)
    streams.run_to_end(streams.stream_process_summary(src, table, f"{root}/_checkpoint", now))
    return table.read()


def stream_capacity_alerts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Alerts on hosts near their capacity, kept current by a stream of samples."""
    root = root or new_workspace(spark, "stream_capacity_alerts")
    history, load_table, found, changes = (
        StoredTable(spark, f"{root}/{name}", ddl, by_day="snapshot_datetime")
        for name, ddl in (("processes", schemas.PROCESSES), ("load_summary", schemas.LOAD_SUMMARY), ("alerts", alerts.ALERTS),
                          ("alert_changes", alerts.CHANGES)))
    src = streams.read_stream(spark, table_path(base_dir, "processes"), schemas.PROCESSES)
    streams.run_to_end(streams.stream_capacity_alerts(src, _hosts(spark, base_dir), history, load_table, found, changes, f"{root}/_checkpoint"))
    return found.read()


def stream_jobs(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_workspace(spark, "stream_jobs")
    table = plan_jobs.job_table(spark, f"{root}/slurm_jobs", _jobs(spark, base_dir))
    src = streams.read_stream(spark, table_path(base_dir, "captures"), schemas.CAPTURES)
    streams.run_to_end(streams.stream_jobs(src, table, f"{root}/_checkpoint"))
    return plan_jobs.current_jobs(table)


def stream_capacity(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_workspace(spark, "stream_capacity")
    history = plan_jobs.node_history(spark, f"{root}/slurm_node_alloc", _nodes(spark, base_dir))
    live = StoredTable(spark, f"{root}/live_snapshot", plan_jobs.SNAPSHOT_STORE)
    src = streams.read_stream(spark, table_path(base_dir, "captures"), schemas.CAPTURES)
    streams.run_to_end(streams.stream_capacity(src, history, live, f"{root}/_checkpoint"))
    return history.read().select(*maintenance.NODE_COLUMNS)


# ------------------------------------------------------------ oversight

def monitoring_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return blind_spots.monitoring_gaps(_processes(spark, base_dir), _hosts(spark, base_dir))


def idle_memory_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return blind_spots.idle_memory_hours(_processes(spark, base_dir))


def off_scheduler_usage(spark: SparkSession, base_dir: str, open_since: datetime | None = None) -> DataFrame:
    """Jobs still open that started over a week before the archive count as never closed."""
    open_since = open_since or stale_cutoff(archive_window(spark, base_dir))
    return blind_spots.off_scheduler_usage(load(spark, base_dir), _jobs(spark, base_dir), _nodes(spark, base_dir), open_since)


def unmeasured_job_memory(spark: SparkSession, base_dir: str, open_since: datetime | None = None) -> DataFrame:
    """Jobs still open that started over a week before the archive count as never closed."""
    open_since = open_since or stale_cutoff(archive_window(spark, base_dir))
    return blind_spots.unmeasured_job_memory(_processes(spark, base_dir), _jobs(spark, base_dir), open_since)


def job_failure_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.job_failure_report(_jobs(spark, base_dir))


def node_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    return capacity.node_availability(_nodes(spark, base_dir))


def gpu_idle_holders(spark: SparkSession, base_dir: str) -> DataFrame:
    return blind_spots.gpu_idle_holders(*[read_table(spark, base_dir, t) for t in ("gpu_stats", "gpu_process_samples")])


def user_monthly_statement(spark: SparkSession, base_dir: str) -> DataFrame:
    return usage.user_monthly_statement(capped(spark, base_dir))


def efficiency_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return jobs.efficiency_trend(_jobs(spark, base_dir))


def repair_process_history(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The process samples as a stored history, after its repair. Their own files stay as they are."""
    root = root or new_workspace(spark, "repair_process_history")
    history = StoredTable(spark, f"{root}/processes", schemas.PROCESSES, by_day="snapshot_datetime")
    if not history.applied("initial"):
        history.adopt(table_folders(spark, base_dir, "processes"), tag="initial")
    return plan_jobs.repair_process_history(history, StoredTable(spark, f"{root}/removed", plan_jobs.REPAIRED_OUT, by_key="repair"))


def repair_job_table(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """A copy of the job table as a stored one, after its repair from the node history."""
    table = plan_jobs.job_table(spark, root or new_workspace(spark, "repair_job_table"), _jobs(spark, base_dir))
    return plan_jobs.repair_job_table(table, _nodes(spark, base_dir))


# ------------------------------------------------------------ added reports

def queue_wait_report(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    w = window or job_history(spark, base_dir)
    return jobs.queue_wait_report(_jobs(spark, base_dir), w.start, w.end)


def gpu_user_hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return timelines.gpu_user_hours(read_table(spark, base_dir, "gpu_stats"))


def idle_reserved_hours(spark: SparkSession, base_dir: str, window: ReportWindow | None = None) -> DataFrame:
    return timelines.idle_reserved_hours(_half_hours(spark, base_dir, window, time_averaged=True),
                                         resample_allocation(spark, base_dir, 30))
