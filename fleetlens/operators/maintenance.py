"""Keeping stored tables current: range replacement, keyed merges and
expiry, as pure DataFrame functions.

Every merge here is a grouped ``min_by``/``max_by`` over the union of old
and fresh rows. Those are associative and commutative, so applying batches
in any order, or applying one twice, gives the same table: this is what makes
the refresh and streaming jobs safe to re-run after a failure.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.columns import ntz_literal, round_even
from fleetlens.operators.jobs import NO_NODES

SUMMARY_KEY = ["host", "pid", "username", "comm"]
# Columns of a job that change while it runs; the rest keep their first value.
JOB_PROGRESS_COLUMNS = ("max_rss_gb", "total_cpu_seconds", "elapsed_seconds", "state", "end_time")
NODE_KEY = ["snapshot_datetime", "host"]


def replace_time_range(old: DataFrame, fresh: DataFrame, start: datetime, end: datetime,
                       ts: str = "snapshot_datetime") -> DataFrame:
    """Old rows outside [start, end) plus fresh rows inside it."""
    lo, hi = ntz_literal(start), ntz_literal(end)
    inside = (F.col(ts) >= lo) & (F.col(ts) < hi)
    return old.filter(~inside).unionByName(fresh.filter(inside))


#: Samples that were stored with RSS and PSS exchanged.
EXCHANGED = "rss = 0 and pss > 0"


def restore_memory_columns(processes: DataFrame) -> DataFrame:
    """Samples whose RSS is 0 while their PSS isn't were stored with both exchanged:
    puts the value back into ``rss``."""
    exchanged = F.expr(EXCHANGED)
    return processes.withColumns({"rss": F.when(exchanged, F.col("pss")).otherwise(F.col("rss")),
                                  "pss": F.when(exchanged, F.lit(0).cast("long")).otherwise(F.col("pss"))})


def mark_extra_samples(processes: DataFrame, seconds: int = 300) -> DataFrame:
    """Adds ``extra``: whether a process has a better sample in the same interval of
    ``seconds``, as it has where a second collector ran.

    Samples with a measured PSS are better, then later ones; the remaining columns
    make the order total, so the choice doesn't depend on how rows arrive. Samples
    without host or process id can't be matched and are never extra.

    Rows come out roughly in order of time, so they can be written by day as they are."""
    first = [F.col("pss") > 0, *map(F.col, ("snapshot_time_epoch", "cputimes", "pss", "rss"))]
    rest = [F.col(c) for c in processes.columns if c not in ("snapshot_time_epoch", "cputimes", "pss", "rss")]
    best = F.row_number().over(Window.partitionBy("host", "pid", "username", "comm", "_interval").orderBy(*[c.desc_nulls_last() for c in first + rest]))
    return (processes.withColumn("_interval", F.floor(F.col("snapshot_time_epoch") / seconds))
            .repartitionByRange("_interval", "host", "pid")  # also serves the window
            .withColumn("extra", (best > 1) & F.col("host").isNotNull() & F.col("pid").isNotNull()).drop("_interval"))


def merge_process_summary(old: DataFrame, fresh: DataFrame, greatest_args: bool = False) -> DataFrame:
    """One row per key of either side (NULL keys match NULL keys): the
    greatest peaks, maxima, last sighting and sample count; the least first
    sighting; fresh ``args`` when the key is in fresh, or the greatest of both with
    ``greatest_args`` (then batches may come in any order). Merging the same fresh
    rows again changes nothing."""
    tagged = (old.withColumn("_fresh", F.lit(0)).unionByName(fresh.withColumn("_fresh", F.lit(1))))
    agg = tagged.groupBy(*SUMMARY_KEY).agg(
        (F.max("args") if greatest_args else F.max_by("args", "_fresh")).alias("args"),
        *[F.max(c).alias(c) for c in ("peak_rss", "peak_pss", "peak_mem", "max_cputimes",
                                      "max_thcount", "max_etimes", "last_seen", "snapshot_count")],
        F.min("first_seen").alias("first_seen"))
    return agg.select(*schemas.column_names(schemas.PROCESS_SUMMARY))


def expire_process_summary(summary: DataFrame, now: datetime, days: int = 90) -> DataFrame:
    """Drop rows whose last sighting is more than ``days`` before ``now``;
    a NULL sighting survives."""
    cutoff = ntz_literal(now - timedelta(days=days))
    return summary.filter(F.col("last_seen").isNull() | (F.col("last_seen") >= cutoff))


JOB_COLUMNS = schemas.column_names(schemas.SLURM_JOBS)
# The stored job table: with the order keys that folds go by, and each job's block.
JOB_STORE = (schemas.SLURM_JOBS + ", _first STRUCT<e: BIGINT, n: BIGINT>, _last STRUCT<e: BIGINT, n: BIGINT>, "
             "_block BIGINT")


# Job ids grow with submission time; ids per stored block of the job table.
JOB_ID_BLOCK = 100_000


def job_block(job_id="job_id"):
    """Stored block of a job: its numeric id prefix divided by
    ``JOB_ID_BLOCK`` (-1 for ids without one). It never changes for a job and
    recent jobs share few blocks, so a fold touches few blocks."""
    prefix = F.regexp_extract(F.col(job_id), r"^([0-9]+)", 1).try_cast("bigint")
    return F.coalesce(F.floor(prefix / JOB_ID_BLOCK), F.lit(-1)).cast("bigint")


def with_job_order(jobs: DataFrame, epoch=None, line=None) -> DataFrame:
    """Attach the order key an upsert folds by: stored rows sort before any
    capture (-1), parsed rows by (capture epoch, line number); and the
    job's stored block."""
    e = F.lit(-1).cast("bigint") if epoch is None else F.col(epoch).cast("bigint")
    n = F.lit(-1).cast("bigint") if line is None else F.col(line).cast("bigint")
    return jobs.select(*JOB_COLUMNS, F.struct(e.alias("e"), n.alias("n")).alias("_first"),
                       F.struct(e.alias("e"), n.alias("n")).alias("_last"), job_block().alias("_block"))


def fold_jobs(ordered: DataFrame, progress: Sequence[str] = JOB_PROGRESS_COLUMNS) -> DataFrame:
    """Fold rows carrying ``_first``/``_last`` order keys into one row per
    job: the ``progress`` columns from the row with the greatest key, all
    others from the row with the least. Keeps the keys for later folds."""
    rest = [c for c in JOB_COLUMNS if c != "job_id" and c not in progress]
    agg = ordered.groupBy("job_id").agg(
        F.min_by(F.struct(*rest), "_first").alias("b"),
        F.max_by(F.struct(*progress), "_last").alias("p"),
        F.min("_first").alias("_first"), F.max("_last").alias("_last"))
    cols = [F.col("job_id")]
    for c in JOB_COLUMNS[1:]:
        cols.append(F.col(f"p.{c}" if c in progress else f"b.{c}").alias(c))
    return agg.select(*cols, "_first", "_last", job_block().alias("_block"))


def repair_jobs(jobs: DataFrame, nodes: DataFrame) -> DataFrame:
    """``jobs`` with what the node history tells about them: the start and nodes of jobs
    first stored as pending, and the end of jobs that accounting never saw end.

    A job ran at least from the first to the last minute in which a node lists it, and
    for ``elapsed_seconds``. It counts as ended only if that is before the newest
    complete minute, one in which every node with busy cores names its jobs. Known
    values stay, so a second repair changes nothing. Other columns of ``jobs`` stay."""
    at, start, end = F.col("snapshot_datetime"), F.col("start_time"), F.col("end_time")
    unnamed = F.col("jobs").isNull() | ((F.size("jobs") == 0) & (F.coalesce("alloc_cpus", F.lit(0)) > 0))
    newest = nodes.groupBy(at).agg(F.bool_or(unnamed).alias("gaps")).filter("not gaps").agg(F.max(at)).scalar()
    listed = (nodes.select(at, "host", F.explode("jobs").alias("job")).groupBy(F.col("job.jobid").alias("job_id"))
              .agg(F.struct(F.min(at).alias("first"), F.max(at).alias("last"), F.max("job.cpus").alias("cpus"),
                            F.array_join(F.array_sort(F.collect_set("host")), ",").alias("hosts")).alias("_listed")))
    ran = F.make_dt_interval(secs=F.col("elapsed_seconds"))
    without_nodes = F.col("node_list").isNull() | F.col("node_list").isin("", NO_NODES)
    return (jobs.join(listed, "job_id", "left")
            .withColumns({
                "start_time": F.coalesce(start, F.when(end.isNotNull() & (F.col("elapsed_seconds") > 0), end - ran).otherwise(F.col("_listed.first"))),
                "node_list": F.when(without_nodes & F.col("_listed").isNotNull(), F.col("_listed.hosts")).otherwise(F.col("node_list")),
                "alloc_cpus": F.when(F.col("alloc_cpus") == 0, F.coalesce("_listed.cpus", "alloc_cpus")).otherwise(F.col("alloc_cpus"))})
            .withColumn("_ended", F.when(start.isNotNull(), F.greatest("_listed.last", start + ran)))
            .withColumn("end_time", F.coalesce(end, F.when(F.col("_ended") < newest, F.col("_ended"))))
            .select(*jobs.columns))


def peak_rows(peaks: DataFrame) -> DataFrame:
    """Step peaks of captures (snapshot_time_epoch, job_id, max_rss_gb) as rows of the
    job table that say nothing else about their job (``_first`` is NULL)."""
    known = {"job_id": F.col("job_id"), "max_rss_gb": round_even("max_rss_gb", 2),
             "_last": F.struct(F.col("snapshot_time_epoch").alias("e"), F.lit(-1).cast("bigint").alias("n")), "_block": job_block()}
    return peaks.select(*[known.get(name, F.lit(None).cast(kind)).alias(name) for name, kind in schemas.columns(JOB_STORE)])


def fold_jobs_and_peaks(rows: DataFrame) -> DataFrame:
    """``fold_jobs`` for captures that may arrive in pieces: a job's peak memory is the
    greatest of all step rows of its latest capture, even of those that came in
    earlier or later than the job's own row. Peaks of captures whose own row is still
    to come are kept as rows of their own (see ``peak_rows``)."""
    jobs = fold_jobs(rows.filter("_first is not null"))
    peaks = (rows.groupBy("job_id", F.col("_last.e").alias("snapshot_time_epoch")).agg(F.max("max_rss_gb").alias("max_rss_gb"))
             .join(jobs.select("job_id", F.col("_last.e").alias("seen")), "job_id", "left"))
    mine = peaks.filter("snapshot_time_epoch = seen").select("job_id", F.col("max_rss_gb").alias("peak"))
    return (jobs.join(mine, "job_id", "left").withColumn("max_rss_gb", F.greatest("max_rss_gb", "peak")).drop("peak")
            .unionByName(peak_rows(peaks.filter("seen is null or snapshot_time_epoch > seen"))))


def upsert_jobs(old: DataFrame, fresh: DataFrame, progress: Sequence[str] = JOB_PROGRESS_COLUMNS) -> DataFrame:
    """Fold parsed accounting rows (with ``snapshot_time_epoch`` and
    ``line_no``) into the job table: a new job takes its earliest row; every
    job with fresh rows takes the ``progress`` columns from its latest row
    (even NULL); other columns keep their first stored value, so a job first
    seen pending never gains a start time."""
    folded = fold_jobs(with_job_order(old).unionByName(
        with_job_order(fresh, "snapshot_time_epoch", "line_no")), progress)
    return folded.select(*JOB_COLUMNS)


NODE_COLUMNS = schemas.column_names(schemas.SLURM_NODE_ALLOC)


def upsert_latest(old: DataFrame, fresh: DataFrame, key=NODE_KEY, order: str = "snapshot_time_epoch") -> DataFrame:
    """Whole-row replacement by key: old rows whose key is absent from fresh,
    plus one fresh row per key (the one with the greatest ``order``)."""
    cols = [c for c in old.columns]
    value_cols = [c for c in cols if c not in key]
    newest = (fresh.groupBy(*key)
              .agg(F.max_by(F.struct(*value_cols), order).alias("v"))
              .select(*key, *[F.col(f"v.{c}").alias(c) for c in value_cols]))
    return old.join(newest.select(*key), key, "left_anti").unionByName(newest.select(*cols))


def export_json(report: DataFrame, key: str | None = None) -> DataFrame:
    """Each report row as a JSON object holding every column by name:
    numbers as numbers, maps as objects, arrays in order, NULL as null,
    timestamps as 'YYYY-MM-DDTHH:MM:SS'. ``key`` is kept beside it."""
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss",
            "ignoreNullFields": "false"}
    doc = F.to_json(F.struct(*[F.col(c) for c in report.columns]), opts).alias("json")
    return report.select(F.col(key), doc) if key else report.select(doc)


def expire_process_summary_sql(summary_sql: str, cutoff: str) -> str:
    """DuckDB statement of ``expire_process_summary`` with the cutoff time."""
    return f"SELECT * FROM ({summary_sql}) WHERE last_seen IS NULL OR last_seen >= TIMESTAMP '{cutoff}'"
