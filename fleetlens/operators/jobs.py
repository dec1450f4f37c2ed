"""Batch-job accounting: efficiency of finished jobs, stale open records and
right-sizing memory requests.

All of it is conditional aggregation per user (or per user and partition),
so each job row is read once and combined map-side.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import exact, node_names, ntz_literal, round_even, round_exact, safe_div
from fleetlens.sources.archive import range_bounds

# Job states whose usage figures are final.
FINISHED_STATES = ("COMPLETED", "TIMEOUT", "CANCELLED")
# Job states in which the work was lost.
FAILED_STATES = ("FAILED", "OUT_OF_MEMORY", "NODE_FAIL")
# What the scheduler writes as the node list of a job without nodes.
NO_NODES = "None assigned"


def finished_jobs(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Jobs started in [start 00:00, midnight after end], both inclusive,
    in a final state."""
    lo, hi = range_bounds(start, end)
    return jobs.filter(F.col("start_time").between(lo, hi) & F.col("state").isin(*FINISHED_STATES))


def memory_efficiency(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Per user: share of requested memory actually used by finished jobs.

    Measured jobs have both peak and request above 0. Waste is 100 minus
    the rounded efficiency (negative when usage exceeds the request); wasted
    GB-hours clamp each job at 0. Users without a measured job are left out.
    Ordered by waste, descending."""
    rows = finished_jobs(jobs, start, end)
    measured = (F.col("max_rss_gb") > 0) & (F.col("req_mem_gb") > 0)

    def m(c):
        return F.when(measured, c)

    # Sums of 2-decimal values are kept exact, so ties round the same way
    # however the rows are partitioned.
    agg = rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(measured).alias("measured"),
        F.sum(m(exact("max_rss_gb"))).alias("used"),
        F.sum(m(exact("req_mem_gb"))).alias("req"),
        F.sum(m(F.greatest(F.lit(0).cast("decimal(38,10)"), exact("req_mem_gb") - exact("max_rss_gb"))
                * F.col("elapsed_seconds"))).alias("wasted_gb_seconds"),
        F.avg(m(exact("req_mem_gb"))).alias("avg_req"),
        F.avg(m(exact("max_rss_gb"))).alias("avg_used"))
    eff = round_exact(F.when(F.col("req") != 0, F.col("used") * 100 / F.col("req")), 1)
    return (agg.filter(F.col("measured") > 0)
            .select("username", "jobs", "measured",
                    round_even(safe_div(F.col("measured") * 100.0, F.col("jobs")), 1).alias("coverage_pct"),
                    eff.alias("efficiency_pct"),
                    round_even(F.lit(100.0) - eff, 1).alias("waste_pct"),
                    round_exact(F.col("wasted_gb_seconds") / 3600, 1).alias("wasted_gb_hours"),
                    round_exact("avg_req", 1).alias("avg_req_gb"),
                    round_exact("avg_used", 1).alias("avg_used_gb"))
            .orderBy(F.desc("waste_pct"), "username"))


def cpu_efficiency(jobs: DataFrame, start: date, end: date) -> DataFrame:
    """Per user: share of allocated core time actually used by finished jobs.

    Measured jobs have CPU time, cores and elapsed time above 0. With
    A = sum(cores x elapsed) in exact integers and U = sum(CPU seconds),
    waste is 100 minus the rounded 100 U / A and wasted core-hours
    max(0, A - U) / 3600, clamped per user."""
    rows = finished_jobs(jobs, start, end)
    measured = (F.col("total_cpu_seconds") > 0) & (F.col("alloc_cpus") > 0) & (F.col("elapsed_seconds") > 0)

    def m(c):
        return F.when(measured, c)

    agg = rows.groupBy("username").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count_if(measured).alias("measured"),
        F.sum(m(F.col("alloc_cpus").cast("long") * F.col("elapsed_seconds"))).alias("A"),
        F.sum(m(exact("total_cpu_seconds"))).alias("U"),
        F.sum(m(F.col("elapsed_seconds"))).alias("E"))
    a_dec = F.col("A").cast("decimal(38,0)")
    eff = round_exact(F.when(F.col("A") != 0, F.col("U") * 100 / a_dec), 1)
    return (agg.filter(F.col("measured") > 0)
            .select("username", "jobs", "measured",
                    round_even(safe_div(F.col("measured") * 100.0, F.col("jobs")), 1).alias("coverage_pct"),
                    eff.alias("efficiency_pct"),
                    round_even(F.lit(100.0) - eff, 1).alias("waste_pct"),
                    round_exact(F.greatest(F.lit(0).cast("decimal(38,10)"), a_dec - F.col("U")) / 3600, 1)
                    .alias("wasted_core_hours"),
                    round_exact(F.when(F.col("E") != 0, a_dec / F.col("E")), 1).alias("avg_alloc_cores"),
                    round_exact(F.when(F.col("E") != 0, F.col("U") / F.col("E")), 2).alias("avg_used_cores"))
            .orderBy(F.desc("waste_pct"), "username"))


def efficiency_report(memory: DataFrame, cpu: DataFrame) -> DataFrame:
    """Memory and CPU efficiency side by side, one row per user on either."""
    m = memory.select("username", F.col("jobs").alias("m_jobs"), F.col("waste_pct").alias("mem_waste_pct"),
                      "wasted_gb_hours", F.col("coverage_pct").alias("mem_coverage_pct"))
    c = cpu.select("username", F.col("jobs").alias("c_jobs"), F.col("waste_pct").alias("cpu_waste_pct"),
                   "wasted_core_hours", F.col("coverage_pct").alias("cpu_coverage_pct"))
    return (m.join(c, "username", "full")
            .select("username", F.coalesce("m_jobs", "c_jobs").alias("jobs"),
                    "mem_waste_pct", "wasted_gb_hours", "mem_coverage_pct",
                    "cpu_waste_pct", "wasted_core_hours", "cpu_coverage_pct"))


def efficiency_trend(jobs: DataFrame) -> DataFrame:
    """Per user and week (from Monday, by start time): how much of the memory requested
    and of the core time reserved the finished jobs used, in percent.

    Each percentage covers the jobs measured for it, and is NULL without any."""
    week = F.date_trunc("week", "start_time").cast("date").alias("week")
    mem = (F.col("max_rss_gb") > 0) & (F.col("req_mem_gb") > 0)
    cpu = (F.col("total_cpu_seconds") > 0) & (F.col("alloc_cpus") > 0) & (F.col("elapsed_seconds") > 0)
    reserved = (F.col("alloc_cpus").cast("long") * F.col("elapsed_seconds")).cast("decimal(20,0)")

    def share(measured, used, of):
        return round_exact(F.sum(F.when(measured, exact(used))) * 100 / F.sum(F.when(measured, of)), 1)

    return (jobs.filter(F.col("start_time").isNotNull() & F.col("state").isin(*FINISHED_STATES)).groupBy("username", week)
            .agg(F.count("*").alias("jobs"), F.count_if(mem).alias("mem_measured"),
                 share(mem, "max_rss_gb", exact("req_mem_gb")).alias("mem_efficiency_pct"), F.count_if(cpu).alias("cpu_measured"),
                 share(cpu, "total_cpu_seconds", reserved).alias("cpu_efficiency_pct")))


def stale_open_jobs(jobs: DataFrame, cutoff: datetime, now: datetime) -> DataFrame:
    """Jobs with no end time that started before ``cutoff``: records that
    never closed and would otherwise count as running until ``now``."""
    rows = jobs.filter(F.col("end_time").isNull() & F.col("start_time").isNotNull()
                       & (F.col("start_time") < ntz_literal(cutoff)))
    open_days = F.floor(F.timestamp_diff("SECOND", F.col("start_time"), ntz_literal(now)) / 86400)
    return rows.select("job_id", "username", "state", "start_time", open_days.cast("long").alias("open_days"))


# ---------------------------------------------------------------- forecast

def _request_band(c):
    """Requested memory on a log2 scale (GB), so similar requests pool."""
    return F.when(c > 0, F.floor(F.log2(c))).otherwise(F.lit(-99)).cast("int")


def job_memory_forecast(history: DataFrame, targets: DataFrame, headroom: float = 1.2,
                        prior_jobs: float = 5.0) -> DataFrame:
    """Predict each target job's peak memory and suggest a request.

    The model is the used/requested ratio of measured finished jobs, pooled
    from coarse to fine: whole fleet, request band (log2 GB), partition,
    user, and user with request band and core count. Each level is shrunk
    toward its parent by ``prior_jobs`` pseudo-jobs, so a user with two jobs
    mostly follows the partition while one with hundreds follows their own
    history. A target that is itself in the history is left out of its own
    prediction. All levels are grouped aggregates joined back by key: no row
    ever meets more than one statistic per level.

    Output per target: job_id, username, partition_name, req_mem_gb,
    alloc_cpus, predicted_peak_gb, suggested_req_gb (``headroom`` x the
    prediction, at least 1 GB, 2 decimals), basis_jobs."""
    measured = history.filter(F.col("state").isin(*FINISHED_STATES)
                              & (F.col("max_rss_gb") > 0) & (F.col("req_mem_gb") > 0))
    feats = measured.select(
        "username", F.coalesce("partition_name", F.lit("")).alias("part"),
        _request_band(F.col("req_mem_gb")).alias("band"), F.col("alloc_cpus").alias("cpus"),
        "job_id", (F.col("max_rss_gb") / F.col("req_mem_gb")).alias("ratio"))
    overall = feats.agg(F.struct(F.sum("ratio").alias("s"), F.count("ratio").alias("n")).alias("all"))
    own = feats.groupBy("job_id").agg(F.sum("ratio").alias("own_s"), F.count("ratio").alias("own_n"))
    levels = [("band",), ("part",), ("username",), ("username", "band", "cpus")]
    t = targets.select(
        "job_id", "username", "partition_name", "req_mem_gb", "alloc_cpus",
        F.coalesce("partition_name", F.lit("")).alias("part"),
        _request_band(F.col("req_mem_gb")).alias("band"), F.col("alloc_cpus").alias("cpus"))
    t = t.join(own, "job_id", "left").fillna(0, ["own_s", "own_n"]).withColumn("all", overall.select("all").scalar())
    t = t.withColumn("r", F.try_divide(F.col("all.s") - F.col("own_s"), F.col("all.n") - F.col("own_n"))).drop("all")
    t = t.withColumn("n_basis", F.lit(0).cast("long"))
    for i, keys in enumerate(levels):
        stats = feats.groupBy(*keys).agg(F.sum("ratio").alias(f"s{i}"), F.count(F.lit(1)).alias(f"n{i}"))
        t = t.join(stats, list(keys), "left")
        s = F.coalesce(F.col(f"s{i}") - F.col("own_s"), F.lit(0.0))
        n = F.greatest(F.coalesce(F.col(f"n{i}") - F.col("own_n"), F.lit(0)), F.lit(0))
        t = (t.withColumn("r", (s + F.lit(prior_jobs) * F.col("r")) / (n + F.lit(prior_jobs)))
             .withColumn("n_basis", F.greatest(F.col("n_basis"), n.cast("long")))
             .drop(f"s{i}", f"n{i}"))
    pred = F.coalesce(F.col("r"), F.lit(1.0)) * F.col("req_mem_gb")
    return t.select("job_id", "username", "partition_name", "req_mem_gb", "alloc_cpus",
                    round_even(pred, 2).alias("predicted_peak_gb"),
                    round_even(F.greatest(F.lit(1.0), pred * headroom), 2).alias("suggested_req_gb"),
                    F.col("n_basis").alias("basis_jobs"))


def forecast_error(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean absolute error of predicted peaks against measured peaks, next to
    the error of simply trusting the request."""
    j = predictions.join(actual.select("job_id", "max_rss_gb"), "job_id").filter(F.col("max_rss_gb") > 0)
    return j.agg(F.count(F.lit(1)).alias("jobs"),
                 F.avg(F.abs(F.col("predicted_peak_gb") - F.col("max_rss_gb"))).alias("mae_model"),
                 F.avg(F.abs(F.col("req_mem_gb") - F.col("max_rss_gb"))).alias("mae_request"))



# Independent statements in DuckDB SQL over a ``slurm_jobs`` view, for the
# period 2025-10-27 to 2025-11-05 used by the tests.
_FINISHED_IN_PERIOD = """
  SELECT * FROM slurm_jobs
  WHERE start_time BETWEEN TIMESTAMP '2025-10-27 00:00:00' AND TIMESTAMP '2025-11-06 00:00:00'
    AND state IN ('COMPLETED', 'TIMEOUT', 'CANCELLED')
"""

MEMORY_EFFICIENCY_SQL = """
WITH j AS (""" + _FINISHED_IN_PERIOD + """), a AS (
  SELECT username, count(*) AS jobs,
         count(*) FILTER (WHERE max_rss_gb > 0 AND req_mem_gb > 0) AS measured,
         sum(max_rss_gb) FILTER (WHERE max_rss_gb > 0 AND req_mem_gb > 0) AS used,
         sum(req_mem_gb) FILTER (WHERE max_rss_gb > 0 AND req_mem_gb > 0) AS req,
         sum(greatest(0, req_mem_gb - max_rss_gb) * elapsed_seconds / 3600.0)
           FILTER (WHERE max_rss_gb > 0 AND req_mem_gb > 0) AS wasted,
         avg(req_mem_gb) FILTER (WHERE max_rss_gb > 0 AND req_mem_gb > 0) AS avg_req,
         avg(max_rss_gb) FILTER (WHERE max_rss_gb > 0 AND req_mem_gb > 0) AS avg_used
  FROM j GROUP BY username)
SELECT username, jobs, measured, round_even(100.0 * measured / jobs, 1) AS coverage_pct,
       round_even(100 * used / req, 1) AS efficiency_pct,
       round_even(100 - round_even(100 * used / req, 1), 1) AS waste_pct,
       round_even(wasted, 1) AS wasted_gb_hours, round_even(avg_req, 1) AS avg_req_gb,
       round_even(avg_used, 1) AS avg_used_gb
FROM a WHERE measured > 0
"""

CPU_EFFICIENCY_SQL = """
WITH j AS (""" + _FINISHED_IN_PERIOD + """), a AS (
  SELECT username, count(*) AS jobs,
         count(*) FILTER (WHERE total_cpu_seconds > 0 AND alloc_cpus > 0 AND elapsed_seconds > 0) AS measured,
         sum(alloc_cpus::BIGINT * elapsed_seconds)
           FILTER (WHERE total_cpu_seconds > 0 AND alloc_cpus > 0 AND elapsed_seconds > 0) AS a,
         sum(total_cpu_seconds)
           FILTER (WHERE total_cpu_seconds > 0 AND alloc_cpus > 0 AND elapsed_seconds > 0) AS u,
         sum(elapsed_seconds)
           FILTER (WHERE total_cpu_seconds > 0 AND alloc_cpus > 0 AND elapsed_seconds > 0) AS e
  FROM j GROUP BY username)
SELECT username, jobs, measured, round_even(100.0 * measured / jobs, 1) AS coverage_pct,
       round_even(100 * u / a, 1) AS efficiency_pct,
       round_even(100 - round_even(100 * u / a, 1), 1) AS waste_pct,
       round_even(greatest(0, a - u) / 3600, 1) AS wasted_core_hours,
       round_even(a / e, 1) AS avg_alloc_cores, round_even(u / e, 2) AS avg_used_cores
FROM a WHERE measured > 0
"""

STALE_OPEN_JOBS_SQL = """
SELECT job_id, username, state, start_time,
       (epoch(TIMESTAMP '2025-11-06 00:00:00') - epoch(start_time))::BIGINT // 86400 AS open_days
FROM slurm_jobs
WHERE end_time IS NULL AND start_time IS NOT NULL AND start_time < TIMESTAMP '2025-10-20 00:00:00'
"""

EFFICIENCY_REPORT_SQL = """
SELECT coalesce(m.username, c.username) AS username, coalesce(m.jobs, c.jobs) AS jobs,
       m.waste_pct AS mem_waste_pct, m.wasted_gb_hours, m.coverage_pct AS mem_coverage_pct,
       c.waste_pct AS cpu_waste_pct, c.wasted_core_hours, c.coverage_pct AS cpu_coverage_pct
FROM (""" + MEMORY_EFFICIENCY_SQL + """) m FULL OUTER JOIN (""" + CPU_EFFICIENCY_SQL + """) c
  ON m.username = c.username
"""


def queue_wait_report(jobs: DataFrame, start: date, end: date, accuracy: int = 10000) -> DataFrame:
    """Per user and partition, how long started jobs waited in the queue.

    Jobs whose start lies in the period (both ends inclusive, as for the
    efficiency reports) with a submit time; wait = start - submit in seconds,
    never negative. Output: username, partition_name, jobs, median_wait_min,
    p90_wait_min (``percentile_approx``, mergeable across partitions),
    max_wait_min and mean_wait_min, minutes at 1 decimal."""
    lo, hi = range_bounds(start, end)
    rows = jobs.filter(F.col("start_time").between(lo, hi) & F.col("submit_time").isNotNull())
    wait = F.greatest(F.lit(0), F.timestamp_diff("SECOND", F.col("submit_time"), F.col("start_time")))
    waits = rows.select("username", "partition_name", wait.alias("wait"))
    q = waits.groupBy("username", "partition_name").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.percentile_approx("wait", [0.5, 0.9], accuracy).alias("q"),
        F.max("wait").alias("max_wait"), F.avg("wait").alias("mean_wait"))
    return q.select("username", "partition_name", "jobs",
                    round_even(F.col("q")[0] / 60.0, 1).alias("median_wait_min"),
                    round_even(F.col("q")[1] / 60.0, 1).alias("p90_wait_min"),
                    round_even(F.col("max_wait") / 60.0, 1).alias("max_wait_min"),
                    round_even(F.col("mean_wait") / 60.0, 1).alias("mean_wait_min"))


def job_failure_report(jobs: DataFrame) -> DataFrame:
    """Ended jobs by how they failed, and the core-hours that failures lost, in three
    sections: by user, by partition and by node.

    Finds faulty nodes and failing workloads, which the efficiency reports leave out.
    Each node of a job is charged the whole job, as any of them may have caused the
    failure; so only the other two sections add up to the same totals. All sections
    come from one pass that combines rows before the shuffle."""
    ended = jobs.filter(F.col("start_time").isNotNull() & F.col("state").isin(*FINISHED_STATES, *FAILED_STATES))

    def entry(section, name):
        return F.struct(F.lit(section).alias("section"), name.alias("name"))

    placed = F.col("node_list").isNotNull() & (F.col("node_list") != NO_NODES)
    nodes = F.when(placed, F.transform(node_names("node_list"), lambda n: entry("host", n)))
    entries = F.concat(F.array(entry("user", F.col("username")), entry("partition", F.col("partition_name"))),
                       F.coalesce(nodes, F.array().cast("array<struct<section:string,name:string>>")))
    failed = F.col("state").isin(*FAILED_STATES)
    core_seconds = F.when(failed, F.col("alloc_cpus").cast("bigint") * F.col("elapsed_seconds"))
    return (ended.select(F.explode(entries).alias("of"), "state", core_seconds.alias("lost"))
            .groupBy("of.section", "of.name")
            .agg(F.count("*").alias("jobs"), *[F.count_if(F.col("state") == s).alias(s.lower()) for s in FAILED_STATES],
                 F.coalesce(F.sum("lost"), F.lit(0)).alias("lost"))
            .select("section", "name", "jobs", "failed", "out_of_memory", "node_fail",
                    (100.0 * (F.col("failed") + F.col("out_of_memory") + F.col("node_fail")) / F.col("jobs")).alias("failure_pct"),
                    (F.col("lost") / 3600.0).cast("double").alias("lost_core_hours")))
