"""Usage accounting over the load table: who used how much, where.

Inputs are the 5-minute load table (``rollup.load_rollup``), its capped form
(``rollup.capped_load``, each row standing for 5/60 hour) or the report-range
resampling (``rollup.resample_load``). Top-k reports aggregate each key's
breakdown (bounded by the number of hosts or accounts) in the same pass and
then rank with a distributed ``orderBy().limit()``, so the load is read once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_double, exact, round_exact, safe_div
from fleetlens.operators.rollup import BUCKET_MINUTES, CAP_MEMORY_SQL, LOAD_ROLLUP_SQL, resample_load_sql
from fleetlens.operators.series import top_rows

METRICS = ("cpu", "mem")


def _listed(df: DataFrame, hosts: DataFrame) -> DataFrame:
    return df.join(hosts.select("host"), "host", "left_semi")


def _ranked(df: DataFrame, order: list, k: int) -> DataFrame:
    """Keep the first ``k`` rows in ``order`` (a distributed top-k) and number
    them from 1; the numbering window sees at most ``k`` rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def user_series(resampled: DataFrame, hosts: DataFrame, k: int = 10) -> DataFrame:
    """Per listed host, one series per top-``k`` user by range total (per
    metric), the rest folded into ``other``; zero-filled over the buckets
    observed on that host; values at 2 decimals.

    Both metrics come out of one aggregate per (host, bucket, user). Users are
    ranked on their totals, a table of one row per host and user, and only
    their labels go back to the buckets. Each bucket's values become a small label
    map that is expanded over the host's labels (at most k + 1), which fills in zeros.
    Output: metric, host, username, snapshot_datetime, value."""
    per = (_listed(resampled, hosts)
           .groupBy("host", "snapshot_datetime", "username")
           .agg(F.sum(exact("cpu_norm")).alias("cpu"),
                F.sum(exact(F.coalesce(F.col("mem"), F.lit(0.0)))).alias("mem")))
    by_metric = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in METRICS])).alias("m")
    totals = (per.groupBy("host", "username").agg(*[F.sum(m).alias(m) for m in METRICS])
              .select("host", "username", by_metric).select("m.metric", "host", "username", "m.v"))
    host_w = Window.partitionBy("metric", "host")
    rank = F.row_number().over(host_w.orderBy(F.desc("v"), F.asc("username")))
    names = (totals.withColumn("label", F.when(rank <= k, F.col("username")).otherwise(F.lit("other")))
             .select("metric", "host", "username", "label"))
    labels = names.groupBy("metric", "host").agg(F.collect_set("label").alias("labels"))
    labelled = (per.select("host", "snapshot_datetime", "username", by_metric)
                .select("m.metric", "host", "snapshot_datetime", "username", "m.v")
                .join(names, ["metric", "host", "username"]))
    # A label with several users ('other') appears several times in a bucket;
    # sum its entries instead of letting the map keep one.
    per_bucket = (labelled.groupBy("metric", "host", "snapshot_datetime", "label")
                  .agg(F.sum("v").alias("v"))
                  .groupBy("metric", "host", "snapshot_datetime")
                  .agg(F.map_from_entries(F.collect_list(F.struct("label", "v"))).alias("_values"))
                  .join(labels, ["metric", "host"]))
    zero = F.lit(0).cast("decimal(38,10)")
    return (per_bucket.select("metric", "host", "snapshot_datetime", "_values",
                              F.explode("labels").alias("username"))
            .select("metric", "host", "username", "snapshot_datetime",
                    round_exact(F.coalesce(F.element_at("_values", F.col("username")), zero), 2).alias("value")))


def top_consumers(resampled: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per (listed host, user): mean and peak cores and memory over that
    user's rows (one per bucket and command), at 1 decimal."""
    return (_listed(resampled, hosts)
            .groupBy("host", "username")
            .agg(round_exact(F.avg(exact("cpu_norm")), 1).alias("avg_cpu"),
                 round_exact(F.max(exact("cpu_norm")), 1).alias("peak_cpu"),
                 round_exact(F.avg(exact("mem")), 1).alias("avg_mem"),
                 round_exact(F.max(exact("mem")), 1).alias("peak_mem")))


def host_utilization(capped: DataFrame, hosts: DataFrame) -> DataFrame:
    """Per hosts row: mean and peak of per-bucket totals as a share of the CPU
    and memory limits, and core-hours; means cover observed buckets only; a
    host without rows gets zeros. Ordered by core-hours, descending."""
    per_bucket = (capped.groupBy("host", "snapshot_datetime")
                  .agg(F.sum(exact("cpu_norm")).alias("cpu_total"), F.sum(exact("mem")).alias("mem_total")))
    per_host = per_bucket.groupBy("host").agg(
        F.avg("cpu_total").alias("avg_cpu"), F.max("cpu_total").alias("peak_cpu"),
        F.avg("mem_total").alias("avg_mem"), F.max("mem_total").alias("peak_mem"),
        F.sum("cpu_total").alias("cpu_sum"))
    j = hosts.join(per_host, "host", "left")

    def pct(v, limit):
        share = F.when(F.col(limit) != 0, F.col(v) * 100 / F.col(limit).cast("decimal(20,4)"))
        return F.coalesce(round_exact(share, 1), F.lit(0.0))

    return (j.select("host", "cpu_limit", "mem_limit",
                     pct("avg_cpu", "cpu_limit").alias("avg_cpu_pct"),
                     pct("peak_cpu", "cpu_limit").alias("peak_cpu_pct"),
                     pct("avg_mem", "mem_limit").alias("avg_mem_pct"),
                     pct("peak_mem", "mem_limit").alias("peak_mem_pct"),
                     F.coalesce(round_exact(F.col("cpu_sum") * BUCKET_MINUTES / 60, 1), F.lit(0.0))
                     .alias("total_core_hours"))
            .orderBy(F.desc("total_core_hours"), "host"))


def _top_users_by(capped: DataFrame, value, name: str, k: int) -> DataFrame:
    """Per user the total and a host -> hours map in one aggregation (a
    user's map is bounded by the number of hosts), then a distributed top-k:
    the load is read once and nothing is joined back."""
    per_host = (capped.groupBy("username", "host").agg(F.sum(exact(value)).alias("s"))
                .withColumn("h", F.col("s") * BUCKET_MINUTES / 60))
    per_user = (per_host.groupBy("username")
                .agg((F.sum("s") * BUCKET_MINUTES / 60).alias(name),
                     F.map_from_entries(F.collect_list(F.struct("host", round_exact("h", 1)))).alias("servers")))
    top = _ranked(per_user, [F.desc(name), F.asc("username")], k)
    return top.select("rank", "username", round_exact(name, 1).alias(name), "servers").orderBy("rank")


def top_users_core_hours(capped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most core-hours (ranked before rounding, ties by
    name) with core-hours per host; unlisted hosts count."""
    return _top_users_by(capped, F.col("cpu_norm"), "core_hours", k)


def top_users_gb_hours(capped: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most capped memory GB-hours; memory of unlisted
    hosts (NULL) counts 0 and their hosts show 0.0."""
    return _top_users_by(capped, F.coalesce(F.col("mem"), F.lit(0.0)), "gb_hours", k)


def top_programs(capped: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commands with most core-hours (ranked after rounding, ties by
    command), with GB-hours and their users in ascending binary order (a
    command's user set is bounded by the number of accounts)."""
    per_comm = capped.groupBy("comm").agg(
        round_exact(F.sum(exact("cpu_norm")) * BUCKET_MINUTES / 60, 1).alias("core_hours"),
        round_exact(F.sum(exact(F.coalesce(F.col("mem"), F.lit(0.0)))) * BUCKET_MINUTES / 60, 1).alias("gb_hours"),
        F.array_sort(F.collect_set("username")).alias("users"))
    top = _ranked(per_comm, [F.desc("core_hours"), F.asc("comm")], k)
    return top.select("rank", "comm", "core_hours", "gb_hours", "users").orderBy("rank")


def list_users(load: DataFrame) -> DataFrame:
    """Distinct users of the load table, sorted."""
    return load.select("username").distinct().orderBy("username")


def filter_report(report: DataFrame, text: str, columns, sort: str, ascending: bool = False,
                  limit: int | None = None, tie_breakers=()) -> DataFrame:
    """Keep rows where any chosen column contains ``text`` ignoring case (a
    literal, not a pattern), sort by ``sort`` with NULL lowest, then by the
    tie-breakers, and keep the first ``limit`` rows."""
    df = report
    if text:
        needle = F.lit(text.lower())
        cond = None
        for c in columns:
            hit = F.coalesce(F.contains(F.lower(F.col(c)), needle), F.lit(False))
            cond = hit if cond is None else (cond | hit)
        df = df.filter(cond)
    key = F.asc_nulls_first(sort) if ascending else F.desc_nulls_last(sort)
    df = df.orderBy(key, *[F.asc(c) for c in tie_breakers])
    return df.limit(limit) if limit else df


def daily_usage(capped: DataFrame) -> DataFrame:
    """Core-hours and capped GB-hours per local day, host and user (NULL
    memory of unlisted hosts counts 0), unrounded, for chargeback."""
    return (capped.groupBy(F.to_date("snapshot_datetime").alias("day"), "host", "username")
            .agg((as_double(F.sum(exact("cpu_norm"))) * (BUCKET_MINUTES / 60)).alias("core_hours"),
                 (as_double(F.sum(exact(F.coalesce(F.col("mem"), F.lit(0.0))))) * (BUCKET_MINUTES / 60))
                 .alias("gb_hours")))


def host_load_quantiles(capped: DataFrame, hosts: DataFrame, probabilities=(0.5, 0.9, 0.99),
                        accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of per-bucket host CPU totals for listed hosts.

    ``percentile_approx`` keeps a mergeable summary per partition, so the cost
    does not grow with the period; its rank error is at most n / accuracy and
    every value returned is an observed total."""
    per_bucket = (_listed(capped, hosts).groupBy("host", "snapshot_datetime")
                  .agg(as_double(F.sum(exact("cpu_norm"))).alias("cpu_total")))
    probs = list(probabilities)
    q = per_bucket.groupBy("host").agg(
        F.percentile_approx("cpu_total", probs, accuracy).alias("values"))
    return q.select("host", F.posexplode("values").alias("i", "value")).select(
        "host", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
        "value")


def approx_active_users(load: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct users per host and local day.

    A DataSketches HLL sketch per group is built map-side and merged, so a
    long period costs one small sketch per (host, day); its coupon modes count
    small groups exactly."""
    return (load.groupBy("host", F.to_date("snapshot_datetime").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("username", lg_config_k)).alias("users")))


def user_activity_sessions(load: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user on a host: distinct buckets in time order, a new
    session after a gap of more than ``gap_minutes``.

    The window sees one row per (host, user, bucket), so even a dominant
    account costs at most one row per bucket of the period."""
    per_bucket = (load.groupBy("host", "username", "snapshot_datetime")
                  .agg(F.sum(exact("cpu_norm")).alias("cpu")))
    w = Window.partitionBy("host", "username").orderBy("snapshot_datetime")
    gap = F.timestamp_diff("SECOND", F.lag("snapshot_datetime").over(w), F.col("snapshot_datetime"))
    starts = per_bucket.withColumn(
        "new", F.when(gap.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    sessions = starts.withColumn(
        "session", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (sessions.groupBy("host", "username", "session")
            .agg(F.min("snapshot_datetime").alias("start"),
                 (F.max("snapshot_datetime") + F.expr(f"INTERVAL {BUCKET_MINUTES} MINUTES")).alias("end"),
                 F.count(F.lit(1)).alias("buckets"),
                 (as_double(F.sum("cpu")) * (BUCKET_MINUTES / 60)).alias("core_hours"))
            .drop("session"))


def _hours(total) -> Column:
    """Hours from a sum over 5-minute rows."""
    return as_double(total) * (BUCKET_MINUTES / 60)


USAGE_TOTALS = "section STRING, name STRING, core_hours DOUBLE, gb_hours DOUBLE"


def usage_totals(capped: DataFrame) -> DataFrame:
    """Core-hours and memory GB-hours by host, by user and by program: one row per
    section ('host', 'user', 'program') and name.

    All three come from one pass with grouping sets, so every section has the same
    total. Memory of unlisted hosts counts as 0."""
    sections = {"host": "host", "user": "username", "program": "comm"}
    totals = capped.groupingSets([[F.col(c)] for c in sections.values()], *sections.values()).agg(
        F.sum(exact("cpu_norm")).alias("cpu"), F.sum(exact(F.coalesce("mem", F.lit(0.0)))).alias("mem"),
        *[F.grouping(c).alias(f"no_{c}") for c in sections.values()])
    section, name = (F.coalesce(*[F.when(F.col(f"no_{c}") == 0, v) for c, v in pairs]) for pairs in (
        [(c, F.lit(s)) for s, c in sections.items()], [(c, F.col(c)) for c in sections.values()]))
    return totals.select(section.alias("section"), name.alias("name"), _hours("cpu").alias("core_hours"), _hours("mem").alias("gb_hours"))


def user_monthly_statement(capped: DataFrame, programs: int = 10) -> DataFrame:
    """Per local month and user: core-hours and memory GB-hours, their shares of all use
    in the month (NULL without any), and the commands with the most core-hours.

    The load is summed once per (month, user, command); totals and shares come from
    that far smaller table. Memory of unlisted hosts counts as 0."""
    month = F.trunc("snapshot_datetime", "month").alias("month")
    used = capped.groupBy(month, "username", "comm").agg(
        F.sum(exact("cpu_norm")).alias("cpu"), F.sum(exact(F.coalesce("mem", F.lit(0.0)))).alias("mem"))
    users = used.groupBy("month", "username").agg(F.sum("cpu").alias("cpu"), F.sum("mem").alias("mem"))
    everyone = users.groupBy("month").agg(F.sum("cpu").alias("all_cpu"), F.sum("mem").alias("all_mem"))
    top = (top_rows(used, ["month", "username"], [F.desc("cpu"), "comm"], programs).groupBy("month", "username")
           .agg(F.array_sort(F.collect_list(F.struct("_nth", "comm", _hours("cpu").alias("core_hours")))).alias("top")))
    return (users.join(everyone, "month").join(top, ["month", "username"])
            .select("month", "username", _hours("cpu").alias("core_hours"), _hours("mem").alias("gb_hours"),
                    (100 * safe_div(F.col("cpu"), F.col("all_cpu"))).alias("cpu_share_pct"),
                    (100 * safe_div(F.col("mem"), F.col("all_mem"))).alias("mem_share_pct"),
                    F.transform("top", lambda t: F.struct(t["comm"].alias("comm"), t["core_hours"].alias("core_hours"))).alias("top_programs")))


# Independent statements in DuckDB SQL over views named after the tables;
# the tests compare the Spark jobs with them.
LIST_USERS_SQL = "SELECT DISTINCT username FROM (" + LOAD_ROLLUP_SQL + ")"

DAILY_USAGE_SQL = """
WITH load AS (""" + LOAD_ROLLUP_SQL + """),
m AS (SELECT *, CASE WHEN pss > 0 THEN pss ELSE rss END AS mem FROM load),
c AS (SELECT m.*, h.mem_limit, sum(m.mem) OVER (PARTITION BY m.snapshot_datetime, m.host) AS total
      FROM m LEFT JOIN hosts h ON m.host = h.host)
SELECT CAST(snapshot_datetime AS DATE) AS day, host, username,
       sum(cpu_norm) * 5 / 60 AS core_hours,
       sum(coalesce(CASE WHEN mem_limit IS NULL THEN NULL
                         WHEN total > 0 THEN mem * least(1.0, mem_limit / total) ELSE mem END, 0)) * 5 / 60
         AS gb_hours
FROM c GROUP BY ALL
"""

TOP_CONSUMERS_SQL = """
SELECT r.host, r.username,
       round_even(avg(cpu_norm::DECIMAL(38,10)), 1)::DOUBLE AS avg_cpu,
       round_even(max(cpu_norm::DECIMAL(38,10)), 1)::DOUBLE AS peak_cpu,
       round_even(avg(mem::DECIMAL(38,10)), 1)::DOUBLE AS avg_mem,
       round_even(max(mem::DECIMAL(38,10)), 1)::DOUBLE AS peak_mem
FROM (""" + resample_load_sql() + """) r
WHERE r.host IN (SELECT host FROM hosts)
GROUP BY r.host, r.username
"""

HOST_UTILIZATION_SQL = """
WITH b AS (
  SELECT host, snapshot_datetime, sum(cpu_norm::DECIMAL(38,10)) AS cpu_total,
         sum(mem::DECIMAL(38,10)) AS mem_total
  FROM (""" + CAP_MEMORY_SQL + """) GROUP BY host, snapshot_datetime
), p AS (
  SELECT host, avg(cpu_total) AS avg_cpu, max(cpu_total) AS peak_cpu, avg(mem_total) AS avg_mem,
         max(mem_total) AS peak_mem, sum(cpu_total) AS cpu_sum
  FROM b GROUP BY host
)
SELECT h.host, h.cpu_limit, h.mem_limit,
       coalesce(round_even(100 * p.avg_cpu / h.cpu_limit, 1)::DOUBLE, 0.0) AS avg_cpu_pct,
       coalesce(round_even(100 * p.peak_cpu / h.cpu_limit, 1)::DOUBLE, 0.0) AS peak_cpu_pct,
       coalesce(round_even(100 * p.avg_mem / h.mem_limit::DECIMAL(38,10), 1)::DOUBLE, 0.0) AS avg_mem_pct,
       coalesce(round_even(100 * p.peak_mem / h.mem_limit::DECIMAL(38,10), 1)::DOUBLE, 0.0) AS peak_mem_pct,
       coalesce(round_even(p.cpu_sum * 5 / 60, 1)::DOUBLE, 0.0) AS total_core_hours
FROM hosts h LEFT JOIN p ON h.host = p.host
"""


def _top_users_sql(value: str, name: str) -> str:
    return f"""
WITH ph AS (
  SELECT username, host, sum(({value})::DECIMAL(38,10)) AS s FROM ({CAP_MEMORY_SQL}) GROUP BY username, host
), pu AS (
  SELECT username, sum(s) AS s, row_number() OVER (ORDER BY sum(s) DESC, username) AS rank
  FROM ph GROUP BY username
)
SELECT pu.rank::INTEGER AS rank, pu.username, round_even(pu.s * 5 / 60, 1)::DOUBLE AS {name},
       map_from_entries(list(struct_pack(k := ph.host, v := round_even(ph.s * 5 / 60, 1)::DOUBLE))) AS servers
FROM pu JOIN ph ON pu.username = ph.username
WHERE pu.rank <= 20
GROUP BY pu.rank, pu.username, pu.s
"""


TOP_USERS_CORE_HOURS_SQL = _top_users_sql("cpu_norm", "core_hours")
TOP_USERS_GB_HOURS_SQL = _top_users_sql("coalesce(mem, 0)", "gb_hours")

TOP_PROGRAMS_SQL = """
WITH c AS (
  SELECT comm, round_even(sum(cpu_norm::DECIMAL(38,10)) * 5 / 60, 1)::DOUBLE AS core_hours,
         round_even(sum(coalesce(mem, 0)::DECIMAL(38,10)) * 5 / 60, 1)::DOUBLE AS gb_hours,
         list_sort(list(DISTINCT username)) AS users
  FROM (""" + CAP_MEMORY_SQL + """) GROUP BY comm
), r AS (SELECT *, row_number() OVER (ORDER BY core_hours DESC, comm) AS rank FROM c)
SELECT rank::INTEGER AS rank, comm, core_hours, gb_hours, users FROM r WHERE rank <= 10
"""


def user_series_sql(k: int = 10) -> str:
    """DuckDB statement of ``user_series`` over the 30-minute resampling."""
    return f"""
WITH r AS ({resample_load_sql()}),
p AS (SELECT host, snapshot_datetime, username, sum(cpu_norm::DECIMAL(38,10)) AS cpu,
             sum(coalesce(mem, 0)::DECIMAL(38,10)) AS mem
      FROM r WHERE host IN (SELECT host FROM hosts) GROUP BY ALL),
s AS (SELECT 'cpu' AS metric, host, snapshot_datetime, username, cpu AS v FROM p
      UNION ALL SELECT 'mem', host, snapshot_datetime, username, mem FROM p),
t AS (SELECT metric, host, username, sum(v) AS total FROM s GROUP BY ALL),
rk AS (SELECT *, row_number() OVER (PARTITION BY metric, host ORDER BY total DESC, username) AS r FROM t),
l AS (SELECT s.*, CASE WHEN rk.r <= {k} THEN s.username ELSE 'other' END AS label
      FROM s JOIN rk ON s.metric = rk.metric AND s.host = rk.host AND s.username = rk.username),
sums AS (SELECT metric, host, label, snapshot_datetime, sum(v) AS v FROM l GROUP BY ALL),
labels AS (SELECT DISTINCT metric, host, label FROM sums),
buckets AS (SELECT DISTINCT host, snapshot_datetime FROM p)
SELECT labels.metric, labels.host, labels.label AS username, buckets.snapshot_datetime,
       round_even(coalesce(sums.v, 0), 2)::DOUBLE AS value
FROM labels JOIN buckets ON labels.host = buckets.host
LEFT JOIN sums ON sums.metric = labels.metric AND sums.host = labels.host AND sums.label = labels.label
              AND sums.snapshot_datetime = buckets.snapshot_datetime
"""


def filter_report_sql(text: str, limit: int = 20) -> str:
    """DuckDB statement of the top-consumers report filtered on ``text`` in
    username or host, by peak cores descending."""
    needle = text.lower().replace("'", "''")
    return f"""
SELECT * FROM ({TOP_CONSUMERS_SQL})
WHERE contains(lower(username), '{needle}') OR contains(lower(host), '{needle}')
ORDER BY peak_cpu DESC NULLS LAST, username, host
LIMIT {limit}
"""


USER_ACTIVITY_SESSIONS_SQL = """
WITH b AS (SELECT host, username, snapshot_datetime, sum(cpu_norm::DECIMAL(38,10)) AS cpu
           FROM (""" + LOAD_ROLLUP_SQL + """) GROUP BY ALL),
g AS (SELECT *, CASE WHEN lag(snapshot_datetime) OVER w IS NULL
                       OR snapshot_datetime - lag(snapshot_datetime) OVER w > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new
      FROM b WINDOW w AS (PARTITION BY host, username ORDER BY snapshot_datetime)),
s AS (SELECT *, sum(new) OVER (PARTITION BY host, username ORDER BY snapshot_datetime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM g)
SELECT host, username, min(snapshot_datetime) AS start, max(snapshot_datetime) + INTERVAL 5 MINUTE AS "end",
       count(*) AS buckets, (sum(cpu) * 5 / 60)::DOUBLE AS core_hours
FROM s GROUP BY host, username, session
"""
