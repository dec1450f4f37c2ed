"""What the load reports don't show: times without samples, memory held by idle
processes, work that bypasses the scheduler, and GPUs held without being used."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_double, exact, node_names, ntz_literal
from fleetlens.operators.rollup import BUCKET_MINUTES, filter_service_accounts
from fleetlens.operators.series import with_previous

# Seconds between two sweeps from which samples count as missing; sweeps take about 330.
LONGEST_SWEEP = 600
# Percent of utilization up to which a GPU counts as idle.
IDLE_GPU_PCT = 5
HOURS = BUCKET_MINUTES / 60


def monitoring_gaps(processes: DataFrame, hosts: DataFrame, longest_sweep: int = LONGEST_SWEEP) -> DataFrame:
    """Periods over ``longest_sweep`` seconds in which a listed host delivered no samples.

    The archive's first and last sweep, whatever their host, stand as sentinels at
    both ends of every host's sweeps. So hosts that started late, stopped
    (``ongoing``) or never reported have gaps too. Windows hold one row per host and
    sweep, however many processes it ran."""
    sweeps = processes.select("host", F.col("snapshot_time_epoch").alias("epoch")).distinct()
    bounds = sweeps.agg(F.min("epoch").alias("first"), F.max("epoch").alias("last"))
    ends = (hosts.select("host").crossJoin(F.broadcast(bounds))  # one row
            .select("host", F.explode(F.array("first", "last")).alias("epoch"), F.lit(False).alias("sampled")))
    listed = sweeps.join(hosts.select("host"), "host", "left_semi").withColumn("sampled", F.lit(True))
    rows = listed.union(ends).filter(F.col("epoch").isNotNull()).groupBy("host", "epoch").agg(F.max("sampled").alias("sampled"))
    return (rows.withColumn("start", F.lag("epoch").over(Window.partitionBy("host").orderBy("epoch")))
            .filter(F.col("epoch") - F.col("start") > longest_sweep)
            .select("host", F.col("start").alias("gap_start"), F.col("epoch").alias("gap_end"),
                    (F.col("epoch") - F.col("start")).alias("missing_seconds"), (~F.col("sampled")).alias("ongoing")))


def idle_memory_hours(processes: DataFrame) -> DataFrame:
    """Per host, user and local day: GB-hours of memory held by processes that used no
    CPU since their previous sample, and how many process ids did so.

    The load table leaves such samples out, as it counts what is in use. Each holds
    its memory (PSS when measured, else RSS) for the time since the sample before it.
    A repeated sample holds nothing, so storing samples twice changes nothing."""
    kept = filter_service_accounts(processes).filter(F.col("host").isNotNull() & F.col("pid").isNotNull())
    rows = kept.select("host", "pid", "username", F.to_date("snapshot_datetime").alias("day"), "snapshot_time_epoch", "cputimes",
                       F.when(F.col("pss") > 0, F.col("pss")).otherwise(F.col("rss")).alias("kb"))
    rows = with_previous(rows, ["host", "pid"], ["snapshot_time_epoch", "cputimes", "kb"], ["snapshot_time_epoch", "cputimes"])
    held = F.col("snapshot_time_epoch") - F.col("prev_snapshot_time_epoch")
    return (rows.filter((F.col("cputimes") == F.col("prev_cputimes")) & (held > 0)).groupBy("host", "username", "day")
            .agg(F.sum(F.col("kb").cast("decimal(20,0)") * held).alias("kb_seconds"), F.count_distinct("pid").alias("idle_processes"))
            .select("host", "username", "day", (as_double("kb_seconds") / 1e6 / 3600).alias("idle_gb_hours"), "idle_processes"))


def off_scheduler_usage(load: DataFrame, jobs: DataFrame, nodes: DataFrame, open_since: datetime) -> DataFrame:
    """Per scheduler node, user and local day with work outside jobs: core-hours in all,
    and those measured while the user had no job on the node.

    ``nodes`` names the scheduler's nodes in ``host``. A job covers a load bucket that
    it overlaps on a node of its list. Jobs never closed (started before
    ``open_since``) are ignored. Instead of matching buckets with jobs, both are put in
    order of time and the latest end of the jobs begun so far tells whether one still
    runs: a bucket counts once, whatever number of jobs covers it, and a window holds
    one user's buckets and jobs on one node."""
    end = F.col("snapshot_datetime") + F.make_dt_interval(mins=F.lit(BUCKET_MINUTES))
    buckets = (load.join(nodes.select("host").distinct(), "host", "left_semi").groupBy("host", "username", "snapshot_datetime")
               .agg(F.sum(exact("cpu_norm")).alias("cores"))
               .select("host", "username", end.alias("at"), F.lit(0).alias("is_job"), "snapshot_datetime", "cores",
                       F.lit(None).cast("timestamp_ntz").alias("runs_to")))
    started = jobs.filter(F.col("start_time").isNotNull() & (F.col("end_time").isNotNull() | (F.col("start_time") >= ntz_literal(open_since))))
    runs = started.select(F.explode(node_names("node_list")).alias("host"), "username", F.col("start_time").alias("at"), F.lit(1).alias("is_job"),
                          F.lit(None).cast("timestamp_ntz").alias("snapshot_datetime"), F.lit(None).cast(buckets.schema["cores"].dataType).alias("cores"),
                          F.coalesce("end_time", ntz_literal("9999-12-31")).alias("runs_to"))
    # A job that begins when a bucket ends comes after it.
    before = Window.partitionBy("host", "username").orderBy("at", "is_job").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    covered = F.coalesce(F.max("runs_to").over(before) > F.col("snapshot_datetime"), F.lit(False))
    return (buckets.union(runs).withColumn("covered", covered).filter("is_job = 0")
            .groupBy("host", "username", F.to_date("snapshot_datetime").alias("day"))
            .agg(F.sum("cores").alias("all"), F.sum(F.when(~F.col("covered"), F.col("cores"))).alias("off"))
            .filter(F.col("off").isNotNull())
            .select("host", "username", "day", (as_double("all") * HOURS).alias("core_hours"),
                    (as_double("off") * HOURS).alias("off_scheduler_core_hours")))


def unmeasured_job_memory(processes: DataFrame, jobs: DataFrame, open_since: datetime) -> DataFrame:
    """Peak memory of finished jobs for which accounting has none, from the samples of
    their user on their nodes while they ran.

    ``upper_gb`` is the greatest memory of the user in one sweep of a node, and may
    include other work of theirs; ``peak_gb`` looks only at the ``sole_sweeps`` in
    which they had no other job there. Jobs never closed (started before
    ``open_since``) own no samples. Samples are first cut to the days, nodes and users
    of such jobs, then summed per sweep; jobs meet them on (host, user, day), so a
    long job or a busy user is spread over its days."""
    def spans(rows: DataFrame) -> DataFrame:
        days = F.sequence(F.to_date("start_time"), F.to_date("runs_to"))
        return (rows.filter(F.col("start_time") <= F.col("runs_to")).withColumn("day", F.explode(days))
                .withColumn("host", F.explode(node_names("node_list"))))

    unmeasured = F.col("end_time").isNotNull() & (F.col("max_rss_gb") == 0)
    last = jobs.filter(unmeasured).agg(F.max("end_time")).scalar()
    started = jobs.filter(F.col("end_time").isNotNull() | (F.col("start_time") >= ntz_literal(open_since)))
    runs = spans(started.select("job_id", "username", "req_mem_gb", "node_list", "start_time", F.coalesce("end_time", last).alias("runs_to"),
                                F.coalesce(unmeasured, F.lit(False)).alias("unmeasured")))
    key = ["host", "username", "day"]
    kb = F.when(F.col("pss") > 0, F.col("pss")).otherwise(F.col("rss"))
    held = (processes.filter(F.col("host").isNotNull() & F.col("pid").isNotNull())
            .select("host", "username", F.to_date("snapshot_datetime").alias("day"), "snapshot_time_epoch", "snapshot_datetime", "pid", kb.alias("kb"))
            .join(runs.filter("unmeasured").select(*key).distinct(), key, "left_semi")
            .groupBy(*key, "snapshot_time_epoch", "snapshot_datetime", "pid").agg(F.max("kb").alias("kb"))
            .groupBy(*key, "snapshot_time_epoch", "snapshot_datetime").agg(F.sum("kb").alias("kb")))
    owners = F.count("*").over(Window.partitionBy(*key, "snapshot_time_epoch"))
    owned = (held.join(runs, key).filter(F.col("snapshot_datetime").between(F.col("start_time"), F.col("runs_to")))
             .withColumn("sole", owners == 1).filter("unmeasured"))
    return (owned.groupBy("job_id", "username", "req_mem_gb")
            .agg(F.count("*").alias("sweeps"), (F.max("kb") / 1048576).alias("upper_gb"), F.count_if("sole").alias("sole_sweeps"),
                 (F.max(F.when(F.col("sole"), F.col("kb"))) / 1048576).alias("peak_gb")))


def gpu_idle_holders(gpu: DataFrame, samples: DataFrame, idle_pct: float = IDLE_GPU_PCT) -> DataFrame:
    """Per sweep, the GPU devices that do nothing while processes hold their memory: how
    much, and whose processes (``?`` for an unknown owner).

    ``samples`` has one row per process and device. A device is idle when the greatest
    utilization read in the sweep is at most ``idle_pct``; without a reading it isn't.
    Rows stored twice count once."""
    key = ["host", "snapshot_time_epoch", "gpu_index"]
    idle = gpu.groupBy(*key).agg(F.max("utilization_pct").alias("pct")).filter(F.col("pct") <= idle_pct).select(*key)
    held = (samples.filter(F.col("memory_mb") > 0).distinct().groupBy(*key)
            .agg(F.sum("memory_mb").alias("held_mb"), F.array_sort(F.collect_set(F.coalesce("username", F.lit("?")))).alias("users")))
    return held.join(idle, key, "left_semi").select(*key, "held_mb", "users")
