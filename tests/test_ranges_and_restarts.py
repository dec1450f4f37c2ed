"""Reports over other periods than the archive's, and jobs that are run again."""

from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.operators import anomalies, jobs, maintenance, rollup
from fleetlens.plans import jobs as plan_jobs
from fleetlens.plans import runs
from fleetlens.sources import captures as cap
from fleetlens.sources.archive import ReportWindow, conform_schema, job_window, read_table
from fleetlens.sources.store import StoredTable
from helpers import rows_of, same_rows

TWO_DAYS = ReportWindow(date(2025, 11, 3), date(2025, 11, 4), datetime(2025, 11, 5))
SAMPLE = "host string, pid int, username string, comm string, cputimes long, rss long, snapshot_time_epoch long, snapshot_datetime timestamp_ntz, args string"


def samples(spark, rows):
    """Made-up process samples with all stored columns."""
    return conform_schema([spark.createDataFrame(rows, SAMPLE)], "processes")


def inside(df, window):
    """Whether all rows lie in the window (true without rows)."""
    lo, hi = df.agg(F.min("snapshot_datetime"), F.max("snapshot_datetime")).first()
    midnight = datetime.min.time()
    return lo is None or (datetime.combine(window.start, midnight) <= lo and hi <= datetime.combine(window.end + timedelta(days=1), midnight))


def test_every_series_of_the_overview_obeys_the_range(spark, sf):
    report = runs.overview_report(spark, sf, TWO_DAYS)
    for name in ("load", "contributors", "gpu", "allocation"):
        assert inside(report.select(F.explode(name).alias("p")).select("p.*"), TWO_DAYS), name


def test_usage_is_compared_in_half_hours_for_short_ranges(spark, sf):
    hosts = {r.host for r in read_table(spark, sf, "hosts").collect()}
    used = defaultdict(float)
    for r in runs.load(spark, sf).collect():
        if r.host in hosts and datetime(2025, 11, 3) <= r.snapshot_datetime <= datetime(2025, 11, 5):
            used[(r.host, r.snapshot_datetime.replace(minute=r.snapshot_datetime.minute // 30 * 30))] += r.cpu_norm
    got = rows_of(runs._half_hours(spark, sf, TWO_DAYS), ["host", "snapshot_datetime", "cpu"])
    assert same_rows(got, sorted((*k, v) for k, v in used.items()), tol=0.0051)


def test_analytics_and_history_obey_the_range(spark, sf):
    load = runs.load(spark, sf).filter("snapshot_datetime between timestamp_ntz'2025-11-03' and timestamp_ntz'2025-11-05'")
    whole = {r.username for r in load.select("username").distinct().collect()}
    row = runs.analytics_report(spark, sf, TWO_DAYS).first()
    assert {u.username for u in row.top_users_core_hours} <= whole
    total = sum(h.total_core_hours for h in row.host_utilization)
    assert total < sum(h.total_core_hours for h in runs.analytics_report(spark, sf).first().host_utilization)
    assert inside(runs.process_history_report(spark, sf, window=TWO_DAYS).select(F.explode("timeline").alias("p")).select("p.*"), TWO_DAYS)


def test_job_reports_need_only_the_job_table(spark, sf, workdir):
    read_table(spark, sf, "slurm_jobs").write.parquet(f"{workdir}/slurm_jobs.parquet")
    assert job_window(spark, workdir) == ReportWindow(date(2025, 10, 27), date(2025, 11, 5), datetime(2025, 11, 6))
    for report in (runs.efficiency_report, runs.stale_open_jobs, runs.job_node_intervals, runs.queue_wait_report):
        assert same_rows(rows_of(report(spark, workdir)), rows_of(report(spark, sf)))


def test_efficiency_and_waits_cover_all_jobs_by_default(spark, sf):
    js = read_table(spark, sf, "slurm_jobs")
    finished = js.filter(F.col("start_time").isNotNull() & F.col("state").isin("COMPLETED", "TIMEOUT", "CANCELLED"))
    jobs = dict(finished.groupBy("username").count().collect())
    for report in (runs.memory_efficiency, runs.cpu_efficiency):
        got = {r.username: r.jobs for r in report(spark, sf).collect()}
        assert got and got.items() <= jobs.items()


def test_new_samples_are_rated_without_reading_them_back(spark, workdir, monkeypatch):
    history, load = (StoredTable(spark, f"{workdir}/{n}", ddl, by_day="snapshot_datetime") for n, ddl in
                     (("h", schemas.PROCESSES), ("l", schemas.LOAD_SUMMARY)))

    def at(minute, cpu, host="n1", pid=7, day=2):
        return (host, pid, "ann", "job", cpu, 4000, 60 * minute, day and datetime(2025, 11, day) + timedelta(minutes=minute), "x")

    # Repeated samples, and some without a host, process id or time.
    batches = [[at(0, 0), at(10, 300), at(10, 300), at(20, 500, host=None), at(20, 500, pid=None), at(5, 299, day=None)],
               [at(5, 100), at(5, 100), at(30, 900), at(7, 120, day=None)], [at(1500, 2000)]]
    read = []
    monkeypatch.setattr(rollup, "load_from_processes", lambda df, job=rollup.load_from_processes: read.append(df.inputFiles()) or job(df))
    for i, rows in enumerate(batches):
        older = {f for f in history.read().inputFiles() if "/day=2025" in f}
        plan_jobs.add_samples(samples(spark, rows), history, load, tag=f"s#{i}")
        assert {f for f in read[-1] if "/h/data/" in f} == (older if i == 1 else set())
    monkeypatch.undo()
    stored = history.read()
    assert stored.count() == sum(map(len, batches))
    assert same_rows(rows_of(load.read()), rows_of(rollup.load_from_processes(stored.filter("snapshot_datetime is not null"))))
    before = rows_of(load.read())
    plan_jobs.add_samples(samples(spark, batches[-1]), history, load, tag="s#2")
    assert same_rows(rows_of(load.read()), before)


def test_last_samples_of_a_batch_are_taken_from_it(spark, workdir, monkeypatch):
    history, load, last = (StoredTable(spark, f"{workdir}/{n}", ddl, by_day="snapshot_datetime") for n, ddl in
                           (("h", schemas.PROCESSES), ("l", schemas.LOAD_SUMMARY), ("s", schemas.PROCESSES)))

    def at(minute, cpu, pid=7, host="n1", user="ann", day=2):
        return (host, pid, user, "job", cpu, 4000, 60 * minute, day and datetime(2025, 11, day) + timedelta(minutes=minute), "x")

    def add(rows, tag):
        """Returns whether only samples that were stored before were read from the history for the last ones."""
        older, read = history.read().inputFiles(), []
        with monkeypatch.context() as patch:
            patch.setattr(plan_jobs, "last_samples", lambda df, job=plan_jobs.last_samples: read.extend(df.inputFiles()) or job(df))
            plan_jobs.add_samples(samples(spark, rows), history, load, last, tag)
        stored = history.read().filter("snapshot_datetime is not null")
        known = ["host", "pid", "snapshot_time_epoch", "cputimes"]
        assert same_rows(rows_of(last.read(), known), rows_of(plan_jobs.last_samples(stored), known))
        assert same_rows(rows_of(load.read()), rows_of(rollup.load_from_processes(stored)))
        return {f for f in read if "/h/data/" in f} <= set(older)

    # Repeated samples, and some of service accounts or without a host, process id or time.
    assert add([at(0, 0), at(10, 300), at(10, 300), at(10, 5, pid=None), at(2000, 5, user="root")], "s#0")
    assert add([at(5, 100), at(20, 700), at(20, 700), at(20, 9, host=None), at(9, 9, day=None), at(3, 1, pid=8)], "s#1")
    history.append(samples(spark, [at(40, 1500), at(41, 50, pid=9)]))  # by another job
    assert add([at(30, 900)], "s#2")
    stopped = [at(60, 1700), at(1700, 2500)]
    history.append(samples(spark, stopped), tag="s#3")  # and then the job stopped
    assert add(stopped, "s#3")
    assert history.read().count() == 16


def test_successors_are_only_looked_for_on_days_that_the_batch_leaves_out(spark, workdir, monkeypatch):
    history, load, last = (StoredTable(spark, f"{workdir}/{n}", ddl, by_day="snapshot_datetime") for n, ddl in
                           (("h", schemas.PROCESSES), ("l", schemas.LOAD_SUMMARY), ("s", schemas.PROCESSES)))

    def at(day, cpu, pid=7):
        return ("n1", pid, "ann", "job", cpu, 4000, 86400 * day, datetime(2025, 11, day), "x")

    def add(*rows):
        """Returns the changed days, and those whose last samples were read."""
        read = []
        with monkeypatch.context() as patch:
            patch.setattr(last, "read", lambda days, job=last.read: read.extend(days) or job(days))
            days = plan_jobs.add_samples(samples(spark, rows), history, load, last)
        assert same_rows(rows_of(load.read()), rows_of(rollup.load_from_processes(history.read())))
        return [d.day for d in days], read

    assert add(at(2, 100), at(3, 900), at(3, 900), at(5, 3000), at(6, 4000), at(6, 9, pid=None)) == ([2, 3, 5, 6], [])
    assert add(at(4, 1000), at(4, 5, pid=None)) == ([4, 5], ["2025-11-05", "2025-11-06", "2025-11-02", "2025-11-03"])


def test_a_large_day_is_written_as_several_files(spark, workdir):
    table = StoredTable(spark, f"{workdir}/t", "ts timestamp_ntz, x string", by_day="ts")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    try:
        table.append(spark.range(40_000, numPartitions=8).select(F.lit("2025-11-01").cast("timestamp_ntz").alias("ts"), F.sha2(F.col("id").cast("string"), 256).alias("x")))
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", before)
    assert len(table.read().inputFiles()) > 1 and table.read().count() == 40_000


def test_reports_read_a_load_table_after_replacements(spark, sf, workdir):
    procs = read_table(spark, sf, "processes")
    read_table(spark, sf, "hosts").write.parquet(f"{workdir}/hosts.parquet")
    load = StoredTable(spark, f"{workdir}/load_summary.parquet", schemas.LOAD_SUMMARY, by_day="snapshot_datetime")
    load.append(rollup.load_from_processes(procs))
    for _ in range(2):
        plan_jobs.refresh_load_summary(procs, load, datetime(2025, 11, 6), plan_jobs.last_samples(procs))
    assert same_rows(rows_of(runs.top_programs(spark, workdir)), rows_of(runs.top_programs(spark, sf)))


def test_line_counts_are_kept_once(spark, sf, workdir):
    caps = read_table(spark, sf, "captures")
    history = StoredTable(spark, f"{workdir}/p", schemas.PROCESSES, by_day="snapshot_datetime")
    stats = StoredTable(spark, f"{workdir}/s", runs.LINE_STATS)
    plan_jobs.ingest_process_captures(caps, history, stats)
    first = rows_of(stats.read())
    plan_jobs.ingest_process_captures(caps, history, stats)
    assert first and rows_of(stats.read()) == first


def test_forecast_does_not_use_the_jobs_own_peak(spark, sf):
    table = read_table(spark, sf, "slurm_jobs")
    job = table.filter("state = 'COMPLETED' and max_rss_gb > 0 and req_mem_gb > 0").orderBy("job_id").first().job_id
    changed = table.withColumn("max_rss_gb", F.when(F.col("job_id") == job, F.col("max_rss_gb") * 50).otherwise(F.col("max_rss_gb")))
    a, b = (jobs.job_memory_forecast(t, t).filter(F.col("job_id") == job).first().predicted_peak_gb for t in (table, changed))
    assert a == pytest.approx(b, abs=0.011)


def test_one_outlier_among_nine_buckets_is_flagged(spark):
    rows = [("n1", datetime(2025, 11, 1 + i, 10), "ann", 50.0 if i == 4 else 2.0 + i / 10, 1.0) for i in range(9)]
    capped = spark.createDataFrame(rows, "host string, snapshot_datetime timestamp_ntz, username string, cpu_norm double, mem double")
    found = anomalies.load_anomalies(capped, spark.createDataFrame([("n1",)], "host string"))
    assert [r.snapshot_datetime.day for r in found.filter("anomaly is not null").collect()] == [5]


def test_small_rules(spark):
    old = spark.createDataFrame([("n", 1, 5.0, 9.0)], "host string, pid int, peak_rss double, peak_pss double")
    assert conform_schema([old], "process_summary").first().peak_mem == 9.0
    line = "ann".ljust(30) + "cpu=4,mem=2G"
    caps = conform_schema([spark.createDataFrame([("ctl", "squeue", 1, 0, line)], schemas.CAPTURES)], "captures")
    row = cap.parse_running_jobs(caps, cap.USER_FIELDS).first()
    assert (row.user, row.cpus, row.mem_gb) == ("ann", 4, 2.0)
    table = spark.createDataFrame([("1", "ann", "main", "RUNNING")], "job_id string, username string, partition_name string, state string")
    stored = conform_schema([table], "slurm_jobs")
    fresh = stored.withColumns({"partition_name": F.lit("long"), "state": F.lit("COMPLETED"), "snapshot_time_epoch": F.lit(5), "line_no": F.lit(1)})
    row = maintenance.upsert_jobs(stored, fresh, ["partition_name"]).first()
    assert (row.partition_name, row.state) == ("long", "RUNNING")
