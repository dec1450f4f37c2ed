"""Windows over the time series of a key: previous samples, runs and the first rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_SECONDS = 86400
DAY = "_day"


def with_day(df: DataFrame, epoch: str = "snapshot_time_epoch") -> DataFrame:
    """Adds the UTC day of ``epoch``, which orders like the epoch itself."""
    return df.withColumn(DAY, F.floor(F.col(epoch) / DAY_SECONDS))


def with_previous(df: DataFrame, keys: list[str], order: list[str], values: list[str],
                  prefix: str = "prev_") -> DataFrame:
    """Adds ``prev_<v>`` for each of ``values``: the value on the previous row
    of the same key in ``order`` (NULL on a key's first row).

    One shuffle on ``keys``. Meant for keys with one row per sweep, such as a
    process id on a host: about 100,000 rows in a year."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns({prefix + v: F.lag(v).over(w) for v in values})


def top_rows(df: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each key in ``order``, numbered from 1 as ``_nth``.

    Spark keeps the first ``k`` of each task's rows before it shuffles them, so a
    key with very many rows moves few."""
    return df.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter(F.col("_nth") <= k)


def segmented(df: DataFrame, keys: list[str], order: list[str], counter: str) -> DataFrame:
    """Numbers each key's runs: a drop of ``counter`` below the previous
    row's starts a new segment. Adds ``prev_<counter>``, ``prev_<order[0]>``,
    ``_dropped`` (this row starts a segment after the first), ``segment`` and
    ``_top`` (the key's highest segment).

    One pass: rows are sorted once, per (key, day), and their runs counted within
    the day; a per-(key, day) summary (first and last row, in-day drops) feeds one
    small window per key that yields each day's carried-in previous row, segment
    offset and the key's highest segment, joined back once."""
    part = [*keys, DAY]
    epoch = order[0]
    w = Window.partitionBy(*part).orderBy(*order)
    rows = (df.withColumn("_p_c", F.lag(counter).over(w)).withColumn("_p_e", F.lag(epoch).over(w))
            .withColumn("_in_drop", F.when(F.col(counter) < F.col("_p_c"), 1).otherwise(0)))
    running = F.sum("_in_drop").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    row = F.struct(*[F.col(c) for c in order], F.col(counter).alias("_c"), F.col(epoch).alias("_e"))
    days = rows.groupBy(*part).agg(F.min(row).alias("_first"), F.max(row).alias("_last"),
                                   F.sum("_in_drop").alias("_drops"))
    per_key = Window.partitionBy(*keys).orderBy(DAY)
    days = days.withColumn("_carry", F.lag("_last").over(per_key))
    days = days.withColumn("_carry_drop", F.when(F.col("_first._c") < F.col("_carry._c"), 1).otherwise(0))
    days = days.withColumn("_total", F.col("_drops") + F.col("_carry_drop"))
    days = (days.withColumn("_offset", F.col("_carry_drop") + F.coalesce(F.sum("_total").over(
                per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("_top", F.lit(1) + F.sum("_total").over(Window.partitionBy(*keys)))
            .select(*part, F.col("_carry._c").alias("_carry_c"), F.col("_carry._e").alias("_carry_e"),
                    "_offset", "_top"))
    first = F.row_number().over(w) == 1
    rows = (rows.withColumn("_first_row", first).withColumn("_running", running).join(days, part, "left")
            .withColumn("prev_" + counter, F.when(F.col("_first_row"), F.col("_carry_c")).otherwise(F.col("_p_c")))
            .withColumn("prev_" + epoch, F.when(F.col("_first_row"), F.col("_carry_e")).otherwise(F.col("_p_e")))
            .withColumn("_dropped", F.when(F.col(counter) < F.col("prev_" + counter), 1).otherwise(0)))
    return (rows.withColumn("segment", (F.lit(1) + F.col("_offset") + F.col("_running")).cast("int"))
            .withColumn("_top", F.col("_top").cast("int"))
            .drop("_p_c", "_p_e", "_in_drop", "_running", "_first_row", "_carry_c", "_carry_e", "_offset"))
