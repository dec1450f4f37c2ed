"""Stored tables, merges, streams, plans and model accuracy."""

import math
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import jobs, maintenance, rollup, usage
from fleetlens.plans import jobs as plan_jobs
from fleetlens.plans import runs
from fleetlens.sources import captures as cap
from fleetlens.sources.archive import read_table
from fleetlens.sources.store import StoredTable
from helpers import rows_of, same_rows


def test_append_is_replay_safe_and_replace_clears_days(spark, sf, workdir):
    procs = read_table(spark, sf, "processes")
    table = StoredTable(spark, f"{workdir}/p", schemas.PROCESSES, by_day="snapshot_datetime")
    assert table.append(procs, tag="a")
    assert not table.append(procs, tag="a")
    assert table.read().count() == procs.count()
    load = StoredTable(spark, f"{workdir}/l", schemas.LOAD_SUMMARY, by_day="snapshot_datetime")
    load.append(rollup.load_from_processes(procs))
    before = load.read().count()
    empty = load.read().limit(0)
    plan_jobs.replace_load_range(empty, load, datetime(2025, 11, 1), datetime(2025, 11, 2))
    after = load.read()
    assert after.filter(F.to_date("snapshot_datetime") == date(2025, 11, 1)).count() == 0
    assert after.count() < before
    assert "2025-11-01" not in load.days()


def test_refresh_and_backfill_equal_full_rollup(spark, sf, workdir):
    procs = read_table(spark, sf, "processes")
    full = rows_of(rollup.load_from_processes(procs))
    load = StoredTable(spark, f"{workdir}/l", schemas.LOAD_SUMMARY, by_day="snapshot_datetime")
    load.append(rollup.load_from_processes(procs.filter(F.col("snapshot_datetime") < F.lit("2025-11-05 12:00:00")
                                                         .cast("timestamp_ntz"))))
    plan_jobs.refresh_load_summary(procs, load, datetime(2025, 11, 6))
    first = rows_of(load.read())
    plan_jobs.refresh_load_summary(procs, load, datetime(2025, 11, 6))
    assert same_rows(first, rows_of(load.read()))
    back = StoredTable(spark, f"{workdir}/b", schemas.LOAD_SUMMARY, by_day="snapshot_datetime")
    plan_jobs.backfill_load_summary(procs, back, datetime(2025, 10, 27), datetime(2025, 11, 6))
    assert same_rows(rows_of(back.read()), full)


def test_job_upsert_is_idempotent_and_order_free(spark, sf):
    old = read_table(spark, sf, "slurm_jobs")
    fresh = cap.accounting_rows(read_table(spark, sf, "captures"))
    once = rows_of(maintenance.upsert_jobs(old, fresh))
    twice = rows_of(maintenance.upsert_jobs(old, fresh.unionByName(fresh)))
    assert same_rows(once, twice)
    epochs = sorted({r[0] for r in fresh.select("snapshot_time_epoch").distinct().collect()})
    staged = maintenance.with_job_order(old)
    for e in reversed(epochs):
        part = fresh.filter(F.col("snapshot_time_epoch") == e)
        staged = maintenance.fold_jobs(staged.unionByName(
            maintenance.with_job_order(part, "snapshot_time_epoch", "line_no")))
    assert same_rows(once, rows_of(staged.select(*maintenance.JOB_COLUMNS)))


def test_merge_summary_idempotent(spark, sf):
    procs = read_table(spark, sf, "processes")
    old = rollup.process_summary(procs.filter(F.col("snapshot_datetime") < F.lit("2025-11-03").cast("timestamp_ntz")))
    fresh = rollup.process_summary(procs, since=datetime(2025, 11, 2))
    once = maintenance.merge_process_summary(old, fresh)
    assert same_rows(rows_of(once), rows_of(maintenance.merge_process_summary(once, fresh)))


def test_approx_users_within_bound(spark, sf):
    load = runs.load(spark, sf)
    approx = {(r.host, r.day): r.users for r in usage.approx_active_users(load).collect()}
    exact = {(r.host, r.day): r.n for r in load.groupBy("host", F.to_date("snapshot_datetime").alias("day"))
             .agg(F.count_distinct("username").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] == n if n <= 20 else abs(approx[k] - n) <= 0.05 * n


def test_quantiles_are_observed_values_within_rank_error(spark, sf):
    capped = runs.capped(spark, sf)
    hosts = read_table(spark, sf, "hosts")
    totals = (capped.join(hosts.select("host"), "host", "left_semi").groupBy("host", "snapshot_datetime")
              .agg(F.sum(F.col("cpu_norm").cast("decimal(38,10)")).cast("double").alias("v")))
    values = {}
    for r in totals.collect():
        values.setdefault(r.host, []).append(r.v)
    for r in usage.host_load_quantiles(capped, hosts).collect():
        vs = sorted(values[r.host])
        assert r.value in vs
        target = math.ceil(r.p * len(vs))
        ranks = [i + 1 for i, v in enumerate(vs) if v == r.value]
        assert min(abs(k - target) for k in ranks) <= 0.01 * len(vs) + 1


def test_forecast_beats_trusting_the_request_on_later_jobs(spark, sf):
    js = read_table(spark, sf, "slurm_jobs")
    cut = F.lit("2025-10-30 00:00:00").cast("timestamp_ntz")
    train = js.filter(F.col("submit_time") < cut)
    test = js.filter((F.col("submit_time") >= cut) & F.col("state").isin(*jobs.FINISHED_STATES)
                     & (F.col("max_rss_gb") > 0) & (F.col("req_mem_gb") > 0))
    err = jobs.forecast_error(jobs.job_memory_forecast(train, test), test).first()
    assert err.jobs > 10
    assert err.mae_model < err.mae_request


def test_plans_push_filters_and_stay_in_jvm(spark, sf):
    plan = runs.memory_efficiency(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "IsNotNull(start_time)" in plan
    load_plan = runs.load(spark, sf)._jdf.queryExecution().executedPlan().toString()
    for slow in ("BatchEvalPython", "ArrowEvalPython"):
        assert slow not in load_plan
    assert "ReadSchema" in load_plan and "vsz" not in load_plan.split("ReadSchema")[1].split("\n")[0]


def test_reports_read_a_stored_load_table(spark, sf, workdir):
    load = rollup.load_from_processes(read_table(spark, sf, "processes"))
    load.write.parquet(f"{workdir}/load_summary.parquet")
    read_table(spark, sf, "hosts").write.parquet(f"{workdir}/hosts.parquet")
    # No process samples in this folder: the reports must come from the stored table.
    assert same_rows(rows_of(runs.top_programs(spark, workdir)), rows_of(runs.top_programs(spark, sf)))
    assert same_rows(rows_of(runs.top_consumers(spark, workdir)), rows_of(runs.top_consumers(spark, sf)))


def test_interval_lookup_is_an_equi_join(spark, sf):
    plan = runs.jobs_at_bucket(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_early_node_buckets_get_their_jobs(spark, sf, workdir):
    def earlier(df, *times):
        return df.withColumns({t: F.col(t) - F.expr("INTERVAL 40 DAYS") for t in times})

    nodes = read_table(spark, sf, "slurm_node_alloc").withColumn("jobs", F.filter("jobs", lambda _: F.lit(False)))
    jobs = read_table(spark, sf, "slurm_jobs")
    nodes.union(earlier(nodes, "snapshot_datetime")).write.parquet(f"{workdir}/slurm_node_alloc.parquet")
    old = earlier(jobs.filter("end_time is not null"), "submit_time", "start_time", "end_time")
    jobs.union(old.withColumn("job_id", F.concat(F.lit("9"), "job_id").cast(jobs.schema["job_id"].dataType))).write.parquet(f"{workdir}/slurm_jobs.parquet")
    filled = runs.jobs_at_bucket(spark, workdir).filter(F.size("jobs") > 0)
    days = {r[0] for r in nodes.select(F.to_date("snapshot_datetime")).distinct().collect()}
    assert {r[0] for r in filled.select(F.to_date("snapshot_datetime")).distinct().collect()} == days | {d - timedelta(days=40) for d in days}


def test_results_do_not_depend_on_partitioning(spark, sf):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    outputs = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            outputs.append([rows_of(runs.top_users_core_hours(spark, sf)), rows_of(runs.host_load_series(spark, sf)),
                            rows_of(runs.memory_efficiency(spark, sf))])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for a, b in zip(outputs[0], outputs[1]):
        assert a == b


def test_ingest_and_capacity_jobs_are_replay_safe(spark, sf, workdir):
    caps = read_table(spark, sf, "captures")
    history = StoredTable(spark, f"{workdir}/p", schemas.PROCESSES, by_day="snapshot_datetime")
    gpu = StoredTable(spark, f"{workdir}/g", schemas.GPU_STATS, by_day="snapshot_datetime")
    plan_jobs.ingest_process_captures(caps, history)
    plan_jobs.ingest_gpu_captures(caps, gpu)
    first_p, first_g = rows_of(history.read()), rows_of(gpu.read())
    assert first_p and first_g
    # The same captures again, one of them stored twice: nothing new is appended.
    plan_jobs.ingest_process_captures(caps.unionByName(caps), history)
    plan_jobs.ingest_gpu_captures(caps, gpu)
    assert rows_of(history.read()) == first_p and rows_of(gpu.read()) == first_g

    nodes = plan_jobs.node_history(spark, f"{workdir}/n", read_table(spark, sf, "slurm_node_alloc"))
    live = StoredTable(spark, f"{workdir}/live", plan_jobs.SNAPSHOT_STORE)
    snap = rows_of(plan_jobs.collect_capacity(caps, nodes, live))
    node_rows = rows_of(nodes.read())
    assert rows_of(plan_jobs.collect_capacity(caps, nodes, live)) == snap
    assert rows_of(nodes.read()) == node_rows
    assert same_rows(rows_of(nodes.read().drop("snapshot_time_epoch")), rows_of(runs.upsert_latest(spark, sf)))
