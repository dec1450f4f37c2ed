"""Unusual host load: buckets whose cores or memory depart from the host's
usual level for that hour of the day.

The baseline is learned per (host, hour of day) with grouped means and
standard deviations, then joined back by key. A bucket is taken out of its own
baseline, so that a single outlier cannot hide behind the spread it causes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.columns import round_even, safe_div

DEFAULT_Z = 3.0
# Minimum other buckets behind a baseline before it may flag anything.
MIN_BASELINE_BUCKETS = 8


def load_anomalies(capped: DataFrame, hosts: DataFrame, z: float = DEFAULT_Z,
                   min_buckets: int = MIN_BASELINE_BUCKETS) -> DataFrame:
    """Flag listed-host buckets whose total cores or memory lie more than
    ``z`` standard deviations from that host's mean for the same hour of day.

    Output: host, snapshot_datetime, cpu, cpu_expected, cpu_z, mem,
    mem_expected, mem_z, anomaly ('cpu', 'mem', 'cpu+mem' or NULL), for every
    bucket; expected values and scores are NULL with fewer than ``min_buckets``
    other buckets. Filter on ``anomaly`` for the alerts."""
    per_bucket = (capped.join(hosts.select("host"), "host", "left_semi")
                  .groupBy("host", "snapshot_datetime")
                  .agg(F.sum("cpu_norm").alias("cpu"), F.coalesce(F.sum("mem"), F.lit(0.0)).alias("mem"))
                  .withColumn("hour", F.hour("snapshot_datetime")))
    base = per_bucket.groupBy("host", "hour").agg(
        F.avg("cpu").alias("cpu_mean"), F.var_pop("cpu").alias("cpu_var"),
        F.avg("mem").alias("mem_mean"), F.var_pop("mem").alias("mem_var"),
        F.count(F.lit(1)).alias("n"))
    j = per_bucket.join(base, ["host", "hour"])
    usable, others = F.col("n") > min_buckets, F.col("n") - 1
    for c in ("cpu", "mem"):  # mean and deviation of the other buckets
        off = F.col(c) - F.col(f"{c}_mean")
        spread = F.greatest(F.col(f"{c}_var") * F.col("n") - off * off * F.col("n") / others, F.lit(0.0))
        j = j.withColumns({f"{c}_expected": F.when(usable, F.col(f"{c}_mean") - off / others),
                           f"{c}_sd": F.when(usable, F.sqrt(spread / (others - 1)))})
    cpu_z = safe_div(F.col("cpu") - F.col("cpu_expected"), F.col("cpu_sd"))
    mem_z = safe_div(F.col("mem") - F.col("mem_expected"), F.col("mem_sd"))
    scored = j.select("host", "snapshot_datetime", "cpu", "cpu_expected", cpu_z.alias("cpu_z"),
                      "mem", "mem_expected", mem_z.alias("mem_z"))
    cpu_hit = F.coalesce(F.abs("cpu_z") > z, F.lit(False))
    mem_hit = F.coalesce(F.abs("mem_z") > z, F.lit(False))
    label = (F.when(cpu_hit & mem_hit, "cpu+mem").when(cpu_hit, "cpu").when(mem_hit, "mem"))
    return scored.select("host", "snapshot_datetime",
                         round_even("cpu", 4).alias("cpu"), round_even("cpu_expected", 4).alias("cpu_expected"),
                         round_even("cpu_z", 2).alias("cpu_z"),
                         round_even("mem", 4).alias("mem"), round_even("mem_expected", 4).alias("mem_expected"),
                         round_even("mem_z", 2).alias("mem_z"), label.alias("anomaly"))
