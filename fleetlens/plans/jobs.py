"""Scheduled batch jobs: ingest captures, refresh and backfill the load
table, refresh the per-process summary, fold job accounting and capacity.

Each job reads its inputs as DataFrames, computes with the operators and
commits to a ``StoredTable``, so a stopped job can be re-run: rows are only
visible once the manifest naming them is written, and merges are idempotent.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.columns import ntz_literal
from fleetlens.operators import alerts, capacity, maintenance, rollup, usage
from fleetlens.sources import captures as cap
from fleetlens.sources.archive import scan_time_range, stored
from fleetlens.sources.store import WHOLE, StoredTable

PROCESS_COLUMNS = schemas.column_names(schemas.PROCESSES)
GPU_COLUMNS = schemas.column_names(schemas.GPU_STATS)
LOAD_COLUMNS = schemas.column_names(schemas.LOAD_SUMMARY)


def _days(lo: date, hi: date) -> list[date]:
    return [lo + timedelta(days=i) for i in range((hi - lo).days + 1)]


def _new_captures(rows: DataFrame, history: StoredTable) -> DataFrame:
    """Rows of captures (host, epoch) not yet in the history: reads only the
    history days the new rows fall on."""
    bounds = rows.agg(F.min("snapshot_datetime").alias("lo"), F.max("snapshot_datetime").alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    stored = history.read(_days(bounds["lo"].date(), bounds["hi"].date()))
    seen = stored.select("host", "snapshot_time_epoch").distinct()
    return rows.join(seen, ["host", "snapshot_time_epoch"], "left_anti")


def _append_stats(fresh: DataFrame, stats: StoredTable) -> None:
    """Add line counts of captures that have none yet."""
    keys = ["host", "command", "snapshot_time_epoch"]
    stats.append(fresh.join(stats.read().select(*keys), keys, "left_anti"))


def append_snapshots(batch: DataFrame, history: StoredTable, tag: str | None = None) -> bool:
    """Append sampled rows to a history partitioned by local day, without
    deduplication. With ``tag`` a second append of the same batch is skipped.

    Existing files are untouched, but for past days that many appends have spread
    over as many folders: these are merged."""
    added = history.append(batch, tag=tag)
    history.merge_folders()
    return added


def replace_load_range(fresh: DataFrame, load_table: StoredTable, start: datetime, end: datetime) -> DataFrame:
    """Replace [start, end) of the load table with ``fresh`` rows, rewriting
    only the days the range touches (a day left without rows is cleared)."""
    days = _days(start.date(), (end - timedelta(microseconds=1)).date())
    content = maintenance.replace_time_range(load_table.read(days), fresh, start, end)
    load_table.replace_days(content, days)
    return load_table.read()


def ingest_process_captures(captures: DataFrame, history: StoredTable, stats: StoredTable | None = None,
                            tz: str = cap.DEFAULT_TZ) -> DataFrame:
    """Sampling job: parse ``ps`` captures, drop noise, attach PSS and append
    the rows to the process history (partitioned by local day). Captures
    already in the history are not appended again; per-capture line counts
    (parsed, skipped) go to ``stats``. Returns the appended rows."""
    rows = cap.attach_pss(cap.filter_process_noise(cap.parse_process_lines(captures, tz)), captures)
    rows = _new_captures(rows.select(*PROCESS_COLUMNS), history)
    history.append(rows)
    if stats is not None:
        _append_stats(cap.process_line_stats(captures, tz), stats)
    return rows


def ingest_gpu_captures(captures: DataFrame, history: StoredTable, stats: StoredTable | None = None,
                        tz: str = cap.DEFAULT_TZ) -> DataFrame:
    """Sampling job: GPU captures to labelled device rows appended to the GPU
    history; replayed captures are skipped, malformed lines counted."""
    rows = _new_captures(cap.parse_gpu_lines(captures, tz).select(*GPU_COLUMNS), history)
    history.append(rows)
    if stats is not None:
        _append_stats(cap.gpu_line_stats(captures), stats)
    return rows


def last_samples(processes: DataFrame) -> DataFrame:
    """The last sample of every (host, pid) and local day, service accounts aside:
    about a hundredth of the samples, and all that rates on later days need of a day."""
    day = F.to_date("snapshot_datetime").alias("_day")
    return (rollup.filter_service_accounts(processes).groupBy("host", "pid", day)
            .agg(F.max_by(F.struct(*processes.columns), F.struct("snapshot_time_epoch", "cputimes")).alias("r"))
            .select("r.*"))


def samples_with_predecessors(processes: DataFrame, start: datetime, last: DataFrame | None = None) -> DataFrame:
    """Kept samples from the day of ``start`` on, plus the last earlier one of each
    process id, which rates need however old it is.

    Earlier days are read from ``last`` (a maintained table of ``last_samples``)
    or, without one, from all samples in one grouped scan."""
    midnight = ntz_literal(start.replace(hour=0, minute=0, second=0, microsecond=0))
    ts = F.col("snapshot_datetime")

    def kept(rows: DataFrame) -> DataFrame:
        return rollup.filter_service_accounts(rows).filter(F.col("host").isNotNull() & F.col("pid").isNotNull())

    recent = kept(processes).filter(ts >= midnight)
    earlier = kept(processes if last is None else last).filter(ts < midnight)
    order = F.struct("snapshot_time_epoch", "cputimes")
    return recent.unionByName(earlier.groupBy("host", "pid").agg(F.max_by(F.struct(*processes.columns), order).alias("r")).select("r.*"))


def rebuild_load(processes: DataFrame, load_table: StoredTable, start: datetime,
                 end: datetime | None = None, tag: str | None = None, last: DataFrame | None = None) -> None:
    """Recompute load buckets in [start, end) (open-ended without ``end``)
    from process samples, with every rate's previous sample found (see
    ``samples_with_predecessors``), and replace those buckets in the load
    table. Days the range only partly covers keep their rows outside it."""
    samples = samples_with_predecessors(processes, start, last)
    if end is not None:
        samples = samples.filter(F.col("snapshot_datetime") < ntz_literal(end))
    fresh = rollup.load_rollup(rollup.cpu_rate(samples))
    inside = F.col("snapshot_datetime") >= ntz_literal(start)
    if end is not None:
        inside = inside & (F.col("snapshot_datetime") < ntz_literal(end))
    fresh = fresh.filter(inside)
    if end is None:
        hi = fresh.agg(F.max("snapshot_datetime")).first()[0]
        last_day = max(hi.date() if hi else start.date(), start.date())
        days = [date.fromisoformat(d) for d in load_table.days() if d >= start.date().isoformat()]
        days = sorted(set(days) | set(_days(start.date(), last_day)))
    else:
        days = _days(start.date(), (end - timedelta(microseconds=1)).date())
    old = load_table.read(days)
    keep = ~inside if end is not None else F.col("snapshot_datetime") < ntz_literal(start)
    content = old.filter(keep).unionByName(fresh.select(*LOAD_COLUMNS))
    load_table.replace_days(content, days, tag=tag)


def last_sample_table(history: StoredTable) -> StoredTable:
    """Where a process history keeps its ``last_samples``."""
    return StoredTable(history.spark, f"{history.root}/last_samples", schemas.PROCESSES, by_day="snapshot_datetime")


def add_samples(batch: DataFrame, history: StoredTable, load_table: StoredTable, last: StoredTable | None = None,
                tag: str | None = None) -> list[date]:
    """Store new process samples and bring the load table up to date, whatever days the
    samples are from. Returns the days whose load may have changed.

    Besides its own bucket, a sample changes the rate of its successor. That one is
    on the same day, or the first of its process id on a later day; ``last`` (a
    maintained table of ``last_samples``) tells which. So only the batch's days, and
    those few later ones, are computed anew, with predecessors from ``last``. Their
    older samples are read from the history, the new ones taken from ``batch``, which
    is best persisted. Run again under the same ``tag``, nothing changes."""
    last = last or last_sample_table(history)
    before = history.manifest()
    added = append_snapshots(batch, history, tag)

    def samples(days: list[date]) -> DataFrame:
        """What the history now holds of ``days``, all of the batch's among them."""
        if not added:
            return history.read(days)
        old, dated = history.read(days, before), batch.filter(F.col("snapshot_datetime").isNotNull())
        return old.unionByName(dated, allowMissingColumns=True).select(*old.columns)

    local_day = F.to_date("snapshot_datetime").alias("day")
    own = {r[0] for r in batch.select(local_day).filter("day is not null").distinct().collect()}
    if not own:
        return []
    missing = {date.fromisoformat(d) for d in set(history.days()) - set(last.days()) if d[:1].isdigit()}
    last.replace_days(last_samples(samples(sorted(own | missing))), sorted(own | missing))
    days = sorted(own)
    later = [d for d in last.days() if d > days[0].isoformat()]
    if set(later) - {d.isoformat() for d in own}:  # the batch's own days are computed anew in any case
        keys = batch.select("host", "pid", local_day).filter("day is not null").distinct()
        after = (last.read(later).select("host", "pid", local_day.alias("later")).join(keys, ["host", "pid"]).filter("later > day")
                 .groupBy("host", "pid", "day").agg(F.min("later").alias("later")).select("later").distinct())
        days = sorted(own | {r[0] for r in after.collect()})
    if tag is None or not load_table.applied(tag):
        earlier = [d for d in last.days() if d < days[-1].isoformat() and date.fromisoformat(d) not in days]
        fresh = rollup.load_from_processes(samples(days).unionByName(last.read(earlier)))
        load_table.replace_days(fresh.filter(F.to_date("snapshot_datetime").isin(days)).select(*LOAD_COLUMNS), days, tag=tag)
    return days


def update_alerts(hosts: DataFrame, load_table: StoredTable, alerts_table: StoredTable, changes: StoredTable, days: list[date],
                  tag: str | None = None) -> None:
    """Bring the capacity alerts of some days in line with the load table.

    What changed is first appended to ``changes``, once per ``tag``, for those who
    act on alerts: each raised, corrected or withdrawn one appears there once."""
    if not days or (tag is not None and alerts_table.applied(tag)):
        return
    fresh = alerts.capacity_alerts(rollup.capped_load(load_table.read(days), hosts), hosts).persist()
    changes.append(alerts.alert_changes(alerts_table.read(days), fresh), tag=tag)
    alerts_table.replace_days(fresh, days, tag=tag)
    fresh.unpersist()


def publish_usage_report(processes: DataFrame, hosts: DataFrame, load_table: StoredTable, report: StoredTable, now: datetime,
                         start: date, end: date, last: DataFrame | None = None) -> DataFrame:
    """Scheduled report: refresh the stored load table, then publish usage by host, user
    and program from ``start`` to ``end`` (both inclusive) in place of the last report.

    Only the refresh reads process samples; readers see the old report until the new
    one is complete."""
    refresh_load_summary(processes, load_table, now, last)
    load = scan_time_range(load_table.read(_days(start, end + timedelta(days=1))), start, end)
    report.replace(usage.usage_totals(rollup.capped_load(load, hosts)))
    return report.read()


REPAIRED_OUT = schemas.PROCESSES + ", repair INT"


def repair_process_history(history: StoredTable, removed: StoredTable) -> DataFrame:
    """Repair job: put exchanged memory columns right and take the extra samples of a
    second collector out of the history, into ``removed`` (``REPAIRED_OUT``, by repair).

    The rows are marked and written once, by day, kept and extra ones apart; then the
    extra ones are copied into ``removed``, and a single commit replaces the days that
    change. A job that stops before it leaves the old history in place, and its number
    and removed rows to the next one. Run again, it finds nothing to do."""
    number = history.last_applied("repair") + 1
    old, adopted = history.read(), WHOLE in history.days()
    kept, extra = history.prepare(maintenance.mark_extra_samples(maintenance.restore_memory_columns(old)), "extra")
    exchanged = old.filter(maintenance.EXCHANGED).select(F.to_date("snapshot_datetime")).distinct().collect()
    changed = {WHOLE, *kept, *extra} if adopted else {str(r[0]) for r in exchanged} | set(extra)
    if changed:
        removed.replace_days(history.read_folders({d: [folder] for d, folder in extra.items()}).withColumn("repair", F.lit(number)), [number])
        history.replace_days({d: folder for d, folder in kept.items() if d in changed}, sorted(changed), tag=f"repair#{number}")
    return history.read()


def refresh_load_summary(processes: DataFrame, load_table: StoredTable, now: datetime,
                         last: DataFrame | None = None) -> DataFrame:
    """Periodic rollup: recompute the trailing day (from ``now`` - 1 day,
    floored to 5 minutes) and replace it. Safe to run again. With ``last`` (a
    table of ``last_samples``) it reads two days of samples at most."""
    since = now - timedelta(days=1)
    since = since - timedelta(minutes=since.minute % 5, seconds=since.second, microseconds=since.microsecond)
    rebuild_load(processes, load_table, since, last=last)
    return load_table.read()


def backfill_load_summary(processes: DataFrame, load_table: StoredTable, start: datetime,
                          end: datetime) -> DataFrame:
    """Rebuild [start, end) of the load table in one job, every day at once;
    each day's first samples keep their rate because earlier samples are
    read too."""
    rebuild_load(processes, load_table, start, end)
    return load_table.read()


PARTS = 64


def summary_table(spark, root: str) -> StoredTable:
    """A per-process summary in parts by a hash of the key, each rewritten on its own."""
    return StoredTable(spark, root, f"part INT, {schemas.PROCESS_SUMMARY}", by_key="part")


def fold_summary(fresh: DataFrame, table: StoredTable, now: datetime, retention_days: int = 90, parts: int = PARTS,
                 tag: str | None = None) -> None:
    """Merge summarized samples into a ``summary_table`` and drop rows unseen for
    ``retention_days``, rewriting only the parts that either touches.

    The number of parts must stay the same for a table. Expired rows are found by the
    files' statistics of one column."""
    if tag is not None and table.applied(tag):
        return
    part = F.pmod(F.xxhash64(*maintenance.SUMMARY_KEY), F.lit(parts)).cast("int").alias("part")
    fresh = fresh.persist()
    expired = table.read().filter(F.col("last_seen") < ntz_literal(now - timedelta(days=retention_days))).select("part")
    touched = [r[0] for r in fresh.select(part).union(expired).distinct().collect()]
    merged = maintenance.merge_process_summary(table.read(touched).drop("part"), fresh, greatest_args=True)
    table.replace_days(maintenance.expire_process_summary(merged, now, retention_days).select(part, "*"), touched, tag=tag)
    fresh.unpersist()


def refresh_process_summary(processes: DataFrame, summary_table: StoredTable, now: datetime,
                            retention_days: int = 90) -> DataFrame:
    """Summarize the trailing day, merge into the stored summary and expire
    rows unseen for ``retention_days``; written as a new table version."""
    fresh = rollup.process_summary(processes, since=now - timedelta(days=1))
    merged = maintenance.merge_process_summary(summary_table.read(), fresh)
    summary_table.replace(maintenance.expire_process_summary(merged, now, retention_days))
    return summary_table.read()


def job_table(spark, root: str, initial: DataFrame | None = None) -> StoredTable:
    """The job table with its fold keys, partitioned by job-id block; seeded
    from ``initial`` (stored rows sort before every capture) when empty."""
    table = StoredTable(spark, root, maintenance.JOB_STORE, by_key="_block")
    if initial is not None and not table.manifest()["parts"]:
        table.replace(maintenance.with_job_order(initial), tag="initial")
    return table


def current_jobs(table: StoredTable) -> DataFrame:
    return table.read().filter("_first is not null").select(*maintenance.JOB_COLUMNS)


def collect_job_accounting(captures: DataFrame, table: StoredTable, tag: str | None = None) -> DataFrame:
    """Hourly job: parse accounting captures (with step peak memory) and
    fold them into the job table; replaying captures changes nothing, and a
    capture may come in pieces, in any order. Only the id blocks the captures
    touch are read and rewritten (their list is a handful of numbers)."""
    if tag is not None and table.applied(tag):
        return current_jobs(table)
    rows = maintenance.with_job_order(cap.accounting_rows(captures), "snapshot_time_epoch", "line_no")
    fresh = rows.unionByName(maintenance.peak_rows(cap.job_step_peak_memory(captures))).persist()
    blocks = [r[0] for r in fresh.select("_block").distinct().collect()]
    merged = maintenance.fold_jobs_and_peaks(table.read(blocks).unionByName(fresh))
    table.replace_days(merged, blocks, tag=tag)
    fresh.unpersist()
    return current_jobs(table)


def repair_job_table(table: StoredTable, nodes: DataFrame) -> DataFrame:
    """Repair job: complete the stored job table from the node history (see
    ``maintenance.repair_jobs``) as a new version of it.

    The repaired rows are stored first; then one commit replaces the id blocks that
    change. A job that stops before it leaves the old table in place, and a second run
    finds nothing to do."""
    old = table.read()
    fixed = ["start_time", "node_list", "alloc_cpus", "end_time"]
    known = old.filter("_first is not null").withColumn("_was", F.struct(*fixed))
    repaired = stored(maintenance.repair_jobs(known, nodes).withColumn("_changed", ~F.col("_was").eqNullSafe(F.struct(*fixed))).drop("_was"),
                      "repaired-jobs")
    blocks = [r[0] for r in repaired.filter("_changed").select("_block").distinct().collect()]
    if blocks:
        rows = repaired.filter(F.col("_block").isin(blocks)).drop("_changed")
        table.replace_days(rows.unionByName(table.read(blocks).filter("_first is null")), blocks)
    return current_jobs(table)


NODE_STORE = schemas.SLURM_NODE_ALLOC + ", snapshot_time_epoch BIGINT"
SNAPSHOT_STORE = (
    "updated_at TIMESTAMP_NTZ, cpu_used_pct DOUBLE, mem_used_pct DOUBLE, cpu_free BIGINT, "
    f"mem_free_gb DOUBLE, pressure STRING, users ARRAY<{capacity.USER_STRUCT}>, "
    "cluster STRUCT<cpu_total: BIGINT, cpu_used: BIGINT, mem_total_gb: DOUBLE, mem_used_gb: DOUBLE, "
    "nodes_accepting: BIGINT>, snapshot_time_epoch BIGINT"
)


def node_rows(captures: DataFrame, tz: str = cap.DEFAULT_TZ) -> DataFrame:
    """Node-state rows with their running jobs, in node-history columns plus
    the capture epoch."""
    nodes = cap.parse_node_state(captures, tz)
    placed = cap.jobs_by_node(nodes, cap.parse_running_jobs(captures))
    return (nodes.join(placed, ["snapshot_time_epoch", "host"], "left")
            .select(*maintenance.NODE_COLUMNS, "snapshot_time_epoch"))


def node_history(spark, root: str, initial: DataFrame | None = None) -> StoredTable:
    table = StoredTable(spark, root, NODE_STORE, by_day="snapshot_datetime")
    if initial is not None and not table.manifest()["parts"]:
        table.append(initial.select(*maintenance.NODE_COLUMNS,
                                    F.lit(-1).cast("bigint").alias("snapshot_time_epoch")), tag="initial")
    return table


def upsert_nodes(fresh: DataFrame, history: StoredTable) -> None:
    """Whole-row upsert of node minutes by (minute, host), rewriting only
    the days the fresh rows fall on; the newest capture wins."""
    bounds = fresh.agg(F.min("snapshot_datetime"), F.max("snapshot_datetime")).first()
    if bounds[0] is None:
        return
    days = _days(bounds[0].date(), bounds[1].date())
    old = history.read(days)
    merged = maintenance.upsert_latest(old, old.unionByName(fresh))
    history.replace_days(merged, days)


def collect_capacity(captures: DataFrame, history: StoredTable, live: StoredTable,
                     pool: str = cap.DEFAULT_POOL, tz: str = cap.DEFAULT_TZ) -> DataFrame:
    """Per-minute job: the three scheduler captures of a minute together
    extend the node history and replace the live capacity snapshot (only by
    a newer capture). Returns the snapshot."""
    upsert_nodes(node_rows(captures, tz), history)
    nodes = cap.parse_node_state(captures, tz)
    usage = capacity.user_running_usage(cap.parse_running_jobs(captures))
    snap = capacity.capacity_snapshot(capacity.cluster_capacity(nodes, pool),
                                      capacity.quota_usage(usage, cap.parse_quotas(captures, pool)), tz)
    epoch = nodes.select(F.max("snapshot_time_epoch")).scalar()
    snap = snap.withColumn("snapshot_time_epoch", epoch)
    newest = snap.select("snapshot_time_epoch").first()
    current = live.read().select(F.max("snapshot_time_epoch")).first()[0]
    if newest is not None and (current is None or newest[0] >= current):
        live.replace(snap)
    return live.read().select(*capacity.SNAPSHOT_COLUMNS)
