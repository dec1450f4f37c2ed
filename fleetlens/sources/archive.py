"""Reading the telemetry archive: one Parquet dataset per table under a
base folder, always with a declared schema."""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.columns import ntz_literal
from fleetlens.sources.store import StoredTable


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` under ``base_dir`` with its declared schema: a plain
    Parquet dataset, or the current version of a ``StoredTable``."""
    if _exists(spark, f"{table_path(base_dir, name)}/_manifest"):
        return StoredTable(spark, table_path(base_dir, name), schemas.TABLES[name]).read()
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def table_folders(spark: SparkSession, base_dir: str, name: str) -> list[str]:
    """Where the files of table ``name`` are."""
    path = table_path(base_dir, name)
    return StoredTable(spark, path, schemas.TABLES[name]).folders() if _exists(spark, f"{path}/_manifest") else [path]


def table_exists(spark: SparkSession, base_dir: str, name: str) -> bool:
    """Whether ``base_dir`` holds a dataset for table ``name``."""
    return _exists(spark, table_path(base_dir, name))


def _exists(spark: SparkSession, location: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


@dataclass(frozen=True)
class ReportWindow:
    """The period a report covers and the moment it is produced.

    ``start`` and ``end`` are dates, both inclusive (the range reaches the
    midnight after ``end``); ``now`` is the time the report is taken at."""

    start: date
    end: date
    now: datetime

    @property
    def days(self) -> int:
        return (self.end - self.start).days


def archive_window(spark: SparkSession, base_dir: str) -> ReportWindow:
    """The archive's own period: from the first to the last sampled day, taken
    at the midnight after the last sample.

    Replaying an archive needs a fixed ``now``; the wall clock of the machine
    running the job would make every result depend on when it ran. Reads one
    column of the process table (a tiny aggregate), or of the maintained load
    table when the folder holds no process samples."""
    source = "processes" if table_exists(spark, base_dir, "processes") else "load_summary"
    lo, hi = (read_table(spark, base_dir, source)
              .agg(F.min("snapshot_datetime").alias("lo"), F.max("snapshot_datetime").alias("hi"))
              .first())
    return _whole_days(lo, hi)


def job_history(spark: SparkSession, base_dir: str) -> ReportWindow:
    """The whole job table: from the first day on which a job started to the
    last one. Reads one column of it."""
    return _whole_days(*read_table(spark, base_dir, "slurm_jobs").agg(F.min("start_time"), F.max("start_time")).first())


# Days up to the last submission whose jobs are laid out by node.
JOB_LAYOUT_DAYS = 10


def job_window(spark: SparkSession, base_dir: str) -> ReportWindow:
    """The period for which jobs are laid out over nodes, and before which open
    records are stale: the last ``JOB_LAYOUT_DAYS`` days on which jobs were
    submitted. Reads one column of the job table."""
    hi = read_table(spark, base_dir, "slurm_jobs").agg(F.max("submit_time")).first()[0]
    return _whole_days(hi and hi - timedelta(days=JOB_LAYOUT_DAYS - 1), hi)


def allocation_window(spark: SparkSession, base_dir: str) -> ReportWindow:
    """The period of a report on jobs by node bucket: that of ``job_window``,
    extended to every day the node table has. Reads one column of it."""
    w = job_window(spark, base_dir)
    lo, hi = (read_table(spark, base_dir, "slurm_node_alloc")
              .agg(F.min("snapshot_datetime"), F.max("snapshot_datetime")).first())
    if lo is None:
        return w
    first, last = (datetime.combine(d, datetime.min.time()) for d in (w.start, w.end))
    return _whole_days(min(lo, first), max(hi, last))


def _whole_days(lo: datetime | None, hi: datetime | None) -> ReportWindow:
    if lo is None:
        lo = hi = datetime.combine(date.today(), datetime.min.time())
    return ReportWindow(lo.date(), hi.date(), datetime.combine(hi.date() + timedelta(days=1), datetime.min.time()))


def default_window(now: datetime) -> ReportWindow:
    """Interactive default: from 14 days before ``now`` to the day after it."""
    return ReportWindow((now - timedelta(days=14)).date(), (now + timedelta(days=1)).date(), now)


def range_bounds(start: date, end: date) -> tuple[Column, Column]:
    """Lower and upper bound of an inclusive date range: ``start`` 00:00 and
    the midnight after ``end``."""
    return ntz_literal(start), ntz_literal(end + timedelta(days=1))


def scan_time_range(df: DataFrame, start: date, end: date, ts: str = "snapshot_datetime") -> DataFrame:
    """Rows whose ``ts`` lies between ``start`` 00:00 and the midnight after
    ``end``, both bounds inclusive (so the next midnight's samples count).

    A plain range predicate on the stored column, so Parquet row groups and
    date partitions outside the range are skipped."""
    lo, hi = range_bounds(start, end)
    return df.filter(F.col(ts).between(lo, hi))


# Columns that older stored rows may lack and read as 0; any other absent
# column (gpu_processes, boot_time, jobs, ...) reads as NULL.
ZERO_WHEN_ABSENT = ("pss", "total_cpu_seconds")


def conform_schema(frames: list[DataFrame], table: str) -> DataFrame:
    """Read rows stored under older and newer layouts of ``table`` together.

    Each frame is brought to the declared columns: a column it lacks is filled
    with 0 (``pss``, ``total_cpu_seconds``) or NULL (``gpu_processes``,
    ``boot_time``, ``jobs``), others with NULL; a missing ``peak_mem`` is the
    greater of the stored peaks; and present columns are cast to
    the declared type. Repeated rows stay."""
    types = dict(schemas.columns(schemas.TABLES[table]))
    out = None
    for df in frames:
        have = set(df.columns)
        cols = []
        for name in types:
            if name == "peak_mem" and name not in have:
                peak = F.greatest("peak_rss", "peak_pss") if "peak_pss" in have else F.col("peak_rss")
                cols.append(peak.cast(types[name]).alias(name))
            elif name in have:
                cols.append(F.col(name).cast(types[name]).alias(name))
            else:
                fill = F.lit(0) if name in ZERO_WHEN_ABSENT else F.lit(None)
                cols.append(fill.cast(types[name]).alias(name))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Taken from the SparkContext's checkpoint directory or the
    ``spark.checkpoint.dir`` setting. Only a single-machine (``local``)
    session without one gets its own temporary folder; on a cluster a
    machine-local folder would not be shared, so the job refuses to run."""
    sc = spark.sparkContext
    directory = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not directory and sc.master.startswith("local"):
        directory = tempfile.mkdtemp(prefix="fleetlens-")
        sc.setCheckpointDir(directory)
    if not directory:
        raise RuntimeError(
            "no checkpoint directory: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    return directory.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/fleetlens/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a fresh workspace and read back, so that plans which use
    it several times compute it once, and lost executors don't undo it."""
    path = new_workspace(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scan_time_range_sql(start: str, end_next: str) -> str:
    """DuckDB statement of ``scan_time_range`` over a ``processes`` view."""
    return (f"SELECT * FROM processes WHERE snapshot_datetime "
            f"BETWEEN TIMESTAMP '{start} 00:00:00' AND TIMESTAMP '{end_next} 00:00:00'")
