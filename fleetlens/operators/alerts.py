"""Alerts on hosts near their capacity, and how they change as samples arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import as_double, exact

# Percent of a host's limit from which its load is alerted, and from which it is high.
ELEVATED_PCT, HIGH_PCT = 70, 90
ALERTS = ("host STRING, snapshot_datetime TIMESTAMP_NTZ, resource STRING, level STRING, pct DOUBLE, "
          "top_users ARRAY<STRUCT<username: STRING, value: DOUBLE>>")
ALERT_KEY = ["host", "snapshot_datetime", "resource"]


def capacity_alerts(capped: DataFrame, hosts: DataFrame, users: int = 10) -> DataFrame:
    """One row per listed host, 5-minute bucket and resource ('cpu', 'mem') at
    ``ELEVATED_PCT`` of its limit or more, with the ``users`` that load it most.

    A limit of 0 gives no alert. Totals, ranks and the final rows all follow from one
    shuffle on (host, bucket, resource), after summing per user."""
    used = capped.groupBy("host", "snapshot_datetime", "username").agg(
        F.sum(exact("cpu_norm")).alias("cpu"), F.sum(exact("mem")).alias("mem"))
    limits = hosts.select("host", exact("cpu_limit").alias("cpu_limit"), exact("mem_limit").alias("mem_limit"))
    rows = used.join(limits, "host").select("host", "snapshot_datetime", "username", F.inline(F.array(*[
        F.struct(F.lit(r).alias("resource"), F.col(r).cast("decimal(28,10)").alias("value"), F.col(f"{r}_limit").cast("decimal(28,10)").alias("limit"))
        for r in ("cpu", "mem")])))
    bucket = Window.partitionBy(*ALERT_KEY)
    near = (rows.filter(F.col("limit") > 0).withColumn("total", F.sum("value").over(bucket))
            .filter(F.col("total") * 100 >= F.col("limit") * ELEVATED_PCT)
            .withColumn("nth", F.row_number().over(bucket.orderBy(F.desc("value"), "username"))).filter(F.col("nth") <= users))
    top = F.array_sort(F.collect_list(F.struct("nth", "username", as_double("value").alias("value"))))
    return (near.groupBy(*ALERT_KEY).agg(F.first("total").alias("total"), F.first("limit").alias("limit"), top.alias("top"))
            .select(*ALERT_KEY, F.when(F.col("total") * 100 >= F.col("limit") * HIGH_PCT, "high").otherwise("elevated").alias("level"),
                    (100 * as_double("total") / as_double("limit")).alias("pct"),
                    F.transform("top", lambda t: F.struct(t["username"].alias("username"), t["value"].alias("value"))).alias("top_users")))


CHANGES = "change STRING, " + ALERTS


def alert_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What to tell those who saw ``old``: the alerts of ``new`` that are 'raised' or
    'corrected' (another level, percentage or users), and those of ``old`` 'withdrawn'."""
    before, after = (df.select(*ALERT_KEY, F.struct("level", "pct", "top_users").alias(side)) for df, side in ((old, "before"), (new, "after")))
    change = (F.when(F.col("before").isNull(), "raised").when(F.col("after").isNull(), "withdrawn")
              .when(~F.col("before").eqNullSafe(F.col("after")), "corrected"))
    return (before.join(after, ALERT_KEY, "full").withColumn("change", change).filter(F.col("change").isNotNull())
            .select("change", *ALERT_KEY, F.inline(F.array(F.coalesce("after", "before")))))
