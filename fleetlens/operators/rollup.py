"""From raw process samples to the 5-minute load table and its derived views.

Write side: ``filter_service_accounts`` -> ``cpu_rate`` -> ``load_rollup``.
Read side: ``effective_memory`` -> ``cap_memory`` -> ``resample_load``.

Partitioning: the rate needs each process id's samples in time order, so it
shuffles on (host, pid) -- never on host alone, as a fleet has few hosts and
one host can carry a large share of rows. The rollup is a plain grouped sum with map-side partial
aggregation.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_double, exact, floor_minutes, ntz_literal, round_exact
from fleetlens.operators.series import with_previous
from fleetlens.sources.archive import scan_time_range

# Accounts excluded from usage by default: system and scheduler daemons.
DEFAULT_EXCLUDED_USERS = ("root", "daemon", "bin", "nobody", "munge", "slurm", "sshd")
# Name prefixes of service accounts.
DEFAULT_SERVICE_PREFIXES = ("svc-",)
# Plausible cores for one process; higher rates are counter glitches.
MAX_RATE = 10000
BUCKET_MINUTES = 5


def filter_service_accounts(processes: DataFrame,
                            excluded_users=DEFAULT_EXCLUDED_USERS,
                            prefixes=DEFAULT_SERVICE_PREFIXES) -> DataFrame:
    """Drop samples of listed accounts, service-prefixed names and all-digit
    names (user ids that did not resolve). Exact, case-sensitive."""
    user = F.col("username")
    keep = ~user.isin(list(excluded_users)) & ~user.rlike(r"\A[0-9]+\z")
    for prefix in prefixes:
        keep = keep & ~user.startswith(prefix)
    return processes.filter(keep)


def cpu_rate(processes: DataFrame) -> DataFrame:
    """Cores in use per sample from the cumulative CPU counter.

    Within each (host, pid), in order of epoch then counter, the rate is the
    counter increase over the epoch increase. First samples, idle samples,
    counter drops (pid reuse) and zero intervals give no positive rate and are
    dropped together with their memory; so are implausible rates. Adds
    ``cpu_norm``."""
    cols = processes.columns
    rows = processes.filter(F.col("host").isNotNull() & F.col("pid").isNotNull())
    rows = with_previous(rows, ["host", "pid"], ["snapshot_time_epoch", "cputimes"],
                         ["snapshot_time_epoch", "cputimes"])
    prev_epoch, prev_cpu = F.col("prev_snapshot_time_epoch"), F.col("prev_cputimes")
    dt = F.col("snapshot_time_epoch") - prev_epoch
    rate = F.when(prev_epoch.isNull() | (dt == 0), F.lit(0.0)).otherwise(
        F.try_divide((F.col("cputimes") - prev_cpu).cast("double"), dt.cast("double")))
    return (rows.withColumn("cpu_norm", rate)
            .filter((F.col("cpu_norm") > 0) & (F.col("cpu_norm") < MAX_RATE))
            .select(*cols, "cpu_norm"))


def load_rollup(rated: DataFrame) -> DataFrame:
    """The 5-minute load table from rated samples.

    Memory turns from KB into GB at 4 decimals per sample (KB / 1e6), then
    cores and memory are summed per (bucket, host, user, command). Buckets
    floor the stored wall clock, so a repeated autumn hour shares buckets.
    Sums run over scaled integers and decimals, so they do not depend on addition order."""
    def gb4(c):
        # KB / 1e6 at 4 decimals, as a count of 1e-4 GB units.
        return F.rint(F.col(c) / F.lit(100.0)).cast("long")

    grouped = (rated
               .select(floor_minutes("snapshot_datetime", BUCKET_MINUTES).alias("snapshot_datetime"),
                       "host", "username", "comm", "cpu_norm",
                       gb4("rss").alias("rss_u"), gb4("pss").alias("pss_u"))
               .groupBy("snapshot_datetime", "host", "username", "comm")
               .agg(F.sum(exact("cpu_norm")).alias("cpu_norm"),
                    F.sum("rss_u").alias("rss_u"), F.sum("pss_u").alias("pss_u")))
    return (grouped
            .select("snapshot_datetime", "host", "username", "comm",
                    round_exact("cpu_norm", 4).alias("cpu_norm"),
                    (F.col("rss_u") / F.lit(1e4)).alias("rss"),
                    (F.col("pss_u") / F.lit(1e4)).alias("pss"))
            .filter((F.col("cpu_norm") > 0) | (F.col("rss") > 0)))


def load_from_processes(processes: DataFrame, excluded_users=DEFAULT_EXCLUDED_USERS,
                        prefixes=DEFAULT_SERVICE_PREFIXES) -> DataFrame:
    """The whole write side: filter accounts, rate, roll up."""
    return load_rollup(cpu_rate(filter_service_accounts(processes, excluded_users, prefixes)))


def process_summary(processes: DataFrame, since=None) -> DataFrame:
    """One row per observed (host, pid, user, command), NULLs grouping
    together: peaks, maxima, first and last sighting and sample count.

    ``args`` is the first 500 characters of the greatest command line in
    binary order. No account filter applies."""
    df = processes
    if since is not None:
        df = df.filter(F.col("snapshot_datetime") >= ntz_literal(since))
    agg = df.groupBy("host", "pid", "username", "comm").agg(
        F.max("args").alias("args_max"),
        F.max("rss").alias("peak_rss"), F.max("pss").alias("peak_pss"),
        F.max("cputimes").alias("max_cputimes"), F.max("thcount").alias("max_thcount"),
        F.max("etimes").alias("max_etimes"),
        F.min("snapshot_datetime").alias("first_seen"), F.max("snapshot_datetime").alias("last_seen"),
        F.count(F.lit(1)).alias("snapshot_count"))
    return agg.select(
        "host", "pid", "username", "comm",
        F.substring("args_max", 1, 500).alias("args"),
        F.col("peak_rss").cast("double").alias("peak_rss"),
        F.col("peak_pss").cast("double").alias("peak_pss"),
        F.greatest("peak_rss", "peak_pss").cast("double").alias("peak_mem"),
        F.col("max_cputimes").cast("double").alias("max_cputimes"),
        F.col("max_thcount").cast("int").alias("max_thcount"),
        F.col("max_etimes").cast("double").alias("max_etimes"),
        "first_seen", "last_seen", "snapshot_count")


def effective_memory(load: DataFrame) -> DataFrame:
    """Adds ``mem``: PSS when measured (above 0), else RSS. Chosen per load
    row after summing, so a group where only some processes had PSS reports
    the partial PSS."""
    return load.withColumn("mem", F.when(F.col("pss") > 0, F.col("pss")).otherwise(F.col("rss")))


def cap_memory(load_mem: DataFrame, hosts: DataFrame) -> DataFrame:
    """Scale memory so a listed host's bucket total never exceeds its limit.

    PSS-else-RSS still counts shared pages more than once; scaling every row
    of a (bucket, host) by min(1, limit / total) keeps each row's share. A host
    missing from ``hosts`` has no limit: its memory becomes NULL while its
    cores stay. ``hosts`` is the monitored host list; Spark broadcasts it when
    its size is under the broadcast threshold and shuffles otherwise."""
    w = Window.partitionBy("snapshot_datetime", "host")
    total = F.sum("mem").over(w)
    limits = hosts.select("host", F.col("mem_limit").alias("_limit"))
    factor = F.when(total > 0, F.least(F.lit(1.0), F.col("_limit") / total)).otherwise(F.lit(1.0))
    return (load_mem.join(limits, "host", "left")
            .withColumn("mem", F.when(F.col("_limit").isNull(), F.lit(None).cast("double"))
                        .otherwise(F.col("mem") * factor))
            .select("snapshot_datetime", "host", "username", "comm", "cpu_norm", "rss", "pss", "mem"))


def capped_load(load: DataFrame, hosts: DataFrame) -> DataFrame:
    return cap_memory(effective_memory(load), hosts)


def report_width_minutes(start: date, end: date) -> int:
    """Bucket width for a report range: over 7 days 30 minutes, over 3 days
    15 minutes, else 5."""
    days = (end - start).days
    if days > 7:
        return 30
    if days > 3:
        return 15
    return BUCKET_MINUTES


def resample_load(capped: DataFrame, start: date, end: date, time_averaged: bool = False,
                  width: int | None = None) -> DataFrame:
    """Coarsen capped load for a report range, to ``width`` minutes or the range's usual width.

    Per (bucket, host, user, command) cores are summed and memory averaged
    over present rows. Summing a rate overstates steady use at wider buckets;
    with ``time_averaged`` the sum is divided by the number of 5-minute
    sub-buckets, so steady use reads the same at every width."""
    width = width or report_width_minutes(start, end)
    rows = scan_time_range(capped, start, end)
    cpu = F.sum(exact("cpu_norm"))
    if time_averaged:
        cpu = cpu / F.lit(width // BUCKET_MINUTES)
    return (rows.groupBy(floor_minutes("snapshot_datetime", width).alias("snapshot_datetime"),
                         "host", "username", "comm")
            .agg(as_double(cpu).alias("cpu_norm"), as_double(F.avg(exact("mem"))).alias("mem")))


def zero_fill_metrics(gpu: DataFrame) -> DataFrame:
    """GPU metrics that are NULL, NaN or infinite become 0.0 and a missing
    process label becomes empty text, so later means count them as zero."""
    def clean(c):
        x = F.col(c)
        bad = x.isNull() | F.isnan(x) | x.isin(float("inf"), float("-inf"))
        return F.when(bad, F.lit(0.0)).otherwise(x).alias(c)

    cols = []
    for c in gpu.columns:
        if c in ("utilization_pct", "memory_used_mb", "memory_total_mb"):
            cols.append(clean(c))
        elif c == "gpu_processes":
            cols.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        else:
            cols.append(F.col(c))
    return gpu.select(*cols)


# Independent statements of the write side in DuckDB SQL over views named
# after the tables; the tests compare the Spark jobs with them.
FILTER_SERVICE_ACCOUNTS_SQL = """
SELECT * FROM processes
WHERE username NOT IN ('root', 'daemon', 'bin', 'nobody', 'munge', 'slurm', 'sshd')
  AND NOT regexp_full_match(username, '[0-9]+')
  AND NOT starts_with(username, 'svc-')
"""

LOAD_ROLLUP_SQL = """
WITH kept AS (
  SELECT * FROM (""" + FILTER_SERVICE_ACCOUNTS_SQL + """) WHERE host IS NOT NULL AND pid IS NOT NULL
), lagged AS (
  SELECT *, lag(cputimes) OVER w AS prev_cpu, lag(snapshot_time_epoch) OVER w AS prev_epoch
  FROM kept WINDOW w AS (PARTITION BY host, pid ORDER BY snapshot_time_epoch, cputimes)
), rated AS (
  SELECT *, CASE WHEN prev_epoch IS NULL OR snapshot_time_epoch = prev_epoch THEN 0.0
                 ELSE (cputimes - prev_cpu)::DOUBLE / (snapshot_time_epoch - prev_epoch) END AS cpu_norm
  FROM lagged
), grouped AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, snapshot_datetime) AS snapshot_datetime, host, username, comm,
         sum(cpu_norm) AS cpu, sum(round_even(rss / 100.0, 0)) AS rss_u, sum(round_even(pss / 100.0, 0)) AS pss_u
  FROM rated WHERE cpu_norm > 0 AND cpu_norm < 10000
  GROUP BY ALL
)
SELECT snapshot_datetime, host, username, comm, round_even(cpu * 10000, 0) / 10000 AS cpu_norm,
       rss_u / 10000 AS rss, pss_u / 10000 AS pss
FROM grouped WHERE round_even(cpu * 10000, 0) > 0 OR rss_u > 0
"""

PROCESS_SUMMARY_SQL = """
SELECT host, pid, username, comm, left(max(args), 500) AS args,
       max(rss)::DOUBLE AS peak_rss, max(pss)::DOUBLE AS peak_pss,
       greatest(max(rss), max(pss))::DOUBLE AS peak_mem, max(cputimes)::DOUBLE AS max_cputimes,
       max(thcount) AS max_thcount, max(etimes)::DOUBLE AS max_etimes,
       min(snapshot_datetime) AS first_seen, max(snapshot_datetime) AS last_seen, count(*) AS snapshot_count
FROM processes GROUP BY host, pid, username, comm
"""

CPU_RATE_SQL = """
WITH lagged AS (
  SELECT *, lag(cputimes) OVER w AS prev_cpu, lag(snapshot_time_epoch) OVER w AS prev_epoch
  FROM processes WHERE host IS NOT NULL AND pid IS NOT NULL
  WINDOW w AS (PARTITION BY host, pid ORDER BY snapshot_time_epoch, cputimes)
), rated AS (
  SELECT * EXCLUDE (prev_cpu, prev_epoch),
         CASE WHEN prev_epoch IS NULL OR snapshot_time_epoch = prev_epoch THEN 0.0
              ELSE (cputimes - prev_cpu)::DOUBLE / (snapshot_time_epoch - prev_epoch) END AS cpu_norm
  FROM lagged
)
SELECT * FROM rated WHERE cpu_norm > 0 AND cpu_norm < 10000
"""

EFFECTIVE_MEMORY_SQL = (
    "SELECT *, CASE WHEN pss > 0 THEN pss ELSE rss END AS mem FROM (" + LOAD_ROLLUP_SQL + ")")

CAP_MEMORY_SQL = """
WITH m AS (""" + EFFECTIVE_MEMORY_SQL + """),
c AS (SELECT m.*, h.mem_limit AS lim, sum(m.mem) OVER (PARTITION BY m.snapshot_datetime, m.host) AS total
      FROM m LEFT JOIN hosts h ON m.host = h.host)
SELECT snapshot_datetime, host, username, comm, cpu_norm, rss, pss,
       CASE WHEN lim IS NULL THEN NULL WHEN total > 0 THEN mem * least(1.0, lim / total) ELSE mem END AS mem
FROM c
"""


def resample_load_sql(minutes: int = 30, time_averaged: bool = False,
                      start: str = "2025-10-27", end_next: str = "2025-11-06") -> str:
    """DuckDB statement of ``resample_load`` over the capped load."""
    cpu = "sum(cpu_norm::DECIMAL(38,10))"
    if time_averaged:
        cpu = f"{cpu} / {minutes // BUCKET_MINUTES}"
    return f"""
SELECT time_bucket(INTERVAL {minutes} MINUTE, snapshot_datetime) AS snapshot_datetime, host, username, comm,
       ({cpu})::DOUBLE AS cpu_norm, avg(mem::DECIMAL(38,10))::DOUBLE AS mem
FROM ({CAP_MEMORY_SQL})
WHERE snapshot_datetime BETWEEN TIMESTAMP '{start}' AND TIMESTAMP '{end_next}'
GROUP BY ALL
"""


ZERO_FILL_METRICS_SQL = """
SELECT host, gpu_index, gpu_name,
       CASE WHEN utilization_pct IS NULL OR isnan(utilization_pct) OR isinf(utilization_pct) THEN 0.0
            ELSE utilization_pct END AS utilization_pct,
       CASE WHEN memory_used_mb IS NULL OR isnan(memory_used_mb) OR isinf(memory_used_mb) THEN 0.0
            ELSE memory_used_mb END AS memory_used_mb,
       CASE WHEN memory_total_mb IS NULL OR isnan(memory_total_mb) OR isinf(memory_total_mb) THEN 0.0
            ELSE memory_total_mb END AS memory_total_mb,
       coalesce(gpu_processes, '') AS gpu_processes, snapshot_time_epoch, snapshot_datetime
FROM gpu_stats
"""
