"""Worked examples on small hand-built rows, odd rows included.

All host names, users, commands and captured lines here are made up for
the tests.
"""

import re
from datetime import date, datetime

from fleetlens import schemas
from fleetlens.operators import jobs, rollup, usage
from fleetlens.sources import captures as cap

T0 = datetime(2024, 1, 1, 0, 0, 10)
E0 = 1704067210  # T0 as UTC epoch seconds


def _procs(spark, rows):
    full = []
    for host, pid, minute, cpu, rss, pss in rows:
        full.append((pid, 1, "u1", "sim", cpu, rss, pss, 2 * rss, 4, 60, "00:00", "sim --n 4",
                     E0 + minute * 60, datetime(2024, 1, 1, 0, minute, 10), host))
    return spark.createDataFrame(full, schemas.PROCESSES)


EXAMPLE_A = [
    ("h0", 1, 0, 100, 2000000, 1000000),
    ("h0", 1, 5, 700, 2000000, 1000000),
    ("h0", 1, 10, 700, 2000000, 1000000),
    ("h0", 1, 15, 20, 2000000, 1000000),
    ("h0", 1, 20, 320, 4000000, 0),
    ("h0", 2, 0, 50, 3000000, 0),
    ("h0", 2, 5, 200, 3000000, 0),
]


def _hosts(spark):
    return spark.createDataFrame([("h0", 4, 3.0, False)], schemas.HOSTS)


def test_rates_rollup_cap_and_utilization(spark):
    procs = _procs(spark, EXAMPLE_A)
    rated = rollup.cpu_rate(procs)
    assert sorted(r.cpu_norm for r in rated.collect()) == [0.5, 1.0, 2.0]
    load = rollup.load_rollup(rated)
    got = {r.snapshot_datetime.minute: (r.cpu_norm, r.rss, r.pss) for r in load.collect()}
    assert got == {5: (2.5, 5.0, 1.0), 20: (1.0, 4.0, 0.0)}
    capped = rollup.capped_load(load, _hosts(spark))
    assert sorted(r.mem for r in capped.collect()) == [1.0, 3.0]
    coarse = rollup.resample_load(capped, date(2023, 12, 20), date(2024, 1, 1)).collect()
    assert [(r.cpu_norm, r.mem) for r in coarse] == [(3.5, 2.0)]
    util = usage.host_utilization(capped, _hosts(spark)).first()
    assert (util.avg_cpu_pct, util.peak_cpu_pct, util.avg_mem_pct, util.peak_mem_pct,
            util.total_core_hours) == (43.8, 62.5, 66.7, 100.0, 0.3)


def test_cap_leaves_unknown_host_cores_and_nulls_memory(spark):
    load = spark.createDataFrame(
        [(datetime(2024, 1, 1), "h0", "u1", "a", 1.0, 2.0, 0.0),
         (datetime(2024, 1, 1), "h0", "u2", "b", 1.0, 4.0, 0.0),
         (datetime(2024, 1, 1), "zz", "u1", "a", 3.0, 9.0, 0.0),
         (datetime(2024, 1, 1), None, "u1", "a", 3.0, 9.0, 0.0)], schemas.LOAD_SUMMARY)
    capped = rollup.capped_load(load, _hosts(spark))
    rows = {(r.host, r.username): r.mem for r in capped.collect()}
    assert rows[("h0", "u1")] == 1.0 and rows[("h0", "u2")] == 2.0
    assert rows[("zz", "u1")] is None and rows[(None, "u1")] is None


def test_filter_service_accounts_is_exact(spark):
    rows = [(1, 1, u, "c", 1, 1, 0, 1, 1, 1, None, "", 1, datetime(2024, 1, 1), "h0")
            for u in ["root", "Root", "svc-x", "svcx", "1001", "１２", "u1 ", "12a"]]
    df = spark.createDataFrame(rows, schemas.PROCESSES)
    kept = sorted(r.username for r in rollup.filter_service_accounts(df).collect())
    assert kept == ["12a", "Root", "svcx", "u1 ", "１２"]
    twice = rollup.filter_service_accounts(rollup.filter_service_accounts(df))
    assert twice.count() == len(kept)


def _captures(spark, command, lines, host="h0", epoch=E0):
    return spark.createDataFrame([(host, command, epoch, i, line) for i, line in enumerate(lines)],
                                 schemas.CAPTURES)


def test_parse_process_line_with_pipes_and_header(spark):
    lines = ["|    PID |    PID    PPID |    PID USER |    PID COMMAND | x",
             "| 41 41 | 41 1 | 41 u1 | 41 sim | 41 700 | 41 2000000 | 41 9000000 | 41 4 | 41 900 | 41 Jan  1 "
             "| 41 sim --n  4 | grep  x",
             "login banner: welcome",
             "| 42 42 | 42 1 | 42 u1 | 42 sim | 42 7x0 | 42 1 | 42 1 | 42 1 | 42 1 | 42 Jan 1 | 42 a"]
    caps = _captures(spark, "ps", lines).unionByName(_captures(spark, "ps", lines[:2]))
    rows = cap.parse_process_lines(caps).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.pid, r.bdstart, r.args, r.pss) == (41, "Jan 1", "sim --n 4 | grep x", 0)
    assert r.snapshot_datetime == datetime(2023, 12, 31, 18, 0, 10)
    stats = cap.process_line_stats(caps).first()
    assert (stats.lines, stats.parsed, stats.skipped) == (4, 1, 3)


def test_attach_pss_last_valid_line_wins(spark):
    rows = spark.createDataFrame([(41, 1, "u1", "sim", 700, 1, 0, 1, 1, 1, None, "", E0, T0, "h0"),
                                  (43, 1, "u1", "sim", 700, 1, 0, 1, 1, 1, None, "", E0, T0, "h0")],
                                 schemas.PROCESSES)
    caps = _captures(spark, "pss", ["41|1000.9", "42|", "banner", "41|5.2", " 41 | 7 ", "43|-5"])
    got = {r.pid: r.pss for r in cap.attach_pss(rows, caps).collect()}
    assert got == {41: 5, 43: 0}


SACCT = [
    "101|u1|main|4|16G||02:00:00|COMPLETED|h0|2024-01-01T00:00:00|2024-01-01T00:10:00|2024-01-01T02:10:00|04:00:00",
    "101.batch|||4||4194304K|02:00:00|COMPLETED|h0|2024-01-01T00:10:00|2024-01-01T00:10:00|2024-01-01T02:10:00|04:00:00",
    "102|u1|main|2|8192M|10G|01:00:00|CANCELLED by 7|h0,h1|2024-01-01T00:00:00|2024-01-01T01:00:00|"
    "2024-01-01T02:00:00|30:00.000",
    "103|u1|main|1|4000Mc||00:00:00|PENDING|None assigned|2024-01-01T00:00:00|Unknown|Unknown",
    "sacct: error: truncated|line",
]


def test_job_accounting_and_efficiency(spark):
    parsed = {r.job_id: r for r in cap.parse_job_accounting(_captures(spark, "sacct", SACCT, host="ctl")).collect()}
    assert set(parsed) == {"101", "102", "103"}
    assert parsed["101"].max_rss_gb == 4.0 and parsed["101"].req_mem_gb == 16.0
    assert parsed["102"].state == "CANCELLED" and parsed["102"].total_cpu_seconds == 1800.0
    assert parsed["103"].req_mem_gb == 0.0 and parsed["103"].start_time is None
    assert parsed["103"].total_cpu_seconds == 0.0 and parsed["101"].elapsed_seconds == 7200
    table = cap.parse_job_accounting(_captures(spark, "sacct", SACCT, host="ctl"))
    mem = jobs.memory_efficiency(table, date(2024, 1, 1), date(2024, 1, 1)).first()
    assert (mem.measured, mem.efficiency_pct, mem.waste_pct, mem.wasted_gb_hours, mem.avg_req_gb,
            mem.avg_used_gb) == (2, 58.3, 41.7, 24.0, 12.0, 7.0)
    cpu = jobs.cpu_efficiency(table, date(2024, 1, 1), date(2024, 1, 1)).first()
    assert (cpu.waste_pct, cpu.wasted_core_hours, cpu.avg_alloc_cores, cpu.avg_used_cores) == \
        (55.0, 5.5, 3.3, 1.5)


def test_conform_schema_fills_columns_older_layouts_lack(spark):
    from fleetlens.sources.archive import conform_schema
    old_jobs = spark.createDataFrame([("1", "u1", 2, 8.0, 1.0, 60, "COMPLETED")],
                                     "job_id string, username string, alloc_cpus int, req_mem_gb double, "
                                     "max_rss_gb double, elapsed_seconds bigint, state string")
    job = conform_schema([old_jobs], "slurm_jobs").first()
    assert job.total_cpu_seconds == 0.0 and job.partition_name is None and job.alloc_cpus == 2
    old_gpu = spark.createDataFrame([("h0", 0, 5.0, E0, T0)],
                                    "host string, gpu_index int, utilization_pct double, "
                                    "snapshot_time_epoch bigint, snapshot_datetime timestamp_ntz")
    assert conform_schema([old_gpu], "gpu_stats").first().gpu_processes is None
    old_nodes = spark.createDataFrame([(T0, "h0", 1, 2, 1.0, 2.0, "IDLE")],
                                      "snapshot_datetime timestamp_ntz, host string, alloc_cpus int, "
                                      "total_cpus int, alloc_mem_gb double, total_mem_gb double, state string")
    node = conform_schema([old_nodes], "slurm_node_alloc").first()
    assert node.boot_time is None and node.jobs is None
    full = spark.createDataFrame([(T0, "h0", 1, 2, 1.0, 2.0, "IDLE", T0, [])], schemas.SLURM_NODE_ALLOC)
    both = conform_schema([old_nodes, full], "slurm_node_alloc")
    assert both.count() == 2 and both.columns == schemas.column_names(schemas.SLURM_NODE_ALLOC)
