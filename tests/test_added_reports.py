"""Queue waits and GPU memory-hours against plain Python over the tables."""

import math
import re
from collections import defaultdict
from datetime import date, datetime

import duckdb
import pytest

from fleetlens.plans import runs
from fleetlens.sources.archive import ReportWindow, read_table

FOLDERS = ["sf0.01", "odd"]


def _r1(x):
    return round(x * 10) / 10


@pytest.mark.parametrize("folder", FOLDERS)
def test_queue_waits(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = duckdb.sql(f"SELECT username, partition_name, submit_time, start_time "
                      f"FROM read_parquet('{base}/slurm_jobs.parquet')").fetchall()
    lo, hi = datetime(2025, 10, 27), datetime(2025, 11, 6)
    waits = defaultdict(list)
    for user, part, submit, start in rows:
        if start is None or submit is None or not (lo <= start <= hi):
            continue
        waits[(user, part)].append(max(0, int((start - submit).total_seconds())))
    got = {(r.username, r.partition_name): r for r in runs.queue_wait_report(spark, base, ReportWindow(lo.date(), date(2025, 11, 5), hi)).collect()}
    assert set(got) == set(waits)
    for key, ws in waits.items():
        ws = sorted(ws)
        r = got[key]
        assert r.jobs == len(ws)
        assert r.max_wait_min == _r1(ws[-1] / 60)
        assert math.isclose(r.mean_wait_min, _r1(sum(ws) / len(ws) / 60), abs_tol=0.051)
        for p, v in ((0.5, r.median_wait_min), (0.9, r.p90_wait_min)):
            target = ws[max(0, math.ceil(p * len(ws)) - 1)]
            assert v == _r1(target / 60)


@pytest.mark.parametrize("folder", FOLDERS)
def test_gpu_user_hours(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    rows = duckdb.sql(f"SELECT host, snapshot_time_epoch, min(gpu_processes) FROM read_parquet('{base}/gpu_stats.parquet') "
                      f"GROUP BY host, snapshot_time_epoch ORDER BY host, snapshot_time_epoch").fetchall()
    by_host = defaultdict(list)
    for host, epoch, label in rows:
        by_host[host].append((epoch, label))
    want = defaultdict(float)
    for host, sweeps in by_host.items():
        for i, (epoch, label) in enumerate(sweeps):
            secs = min(sweeps[i + 1][0] - epoch, 900) if i + 1 < len(sweeps) else 900
            for entry in (label or "").split(", "):
                m = re.fullmatch(r"([^:]*):(.*)\(([0-9]+(?:\.[0-9]+)?)MB\)", entry)
                if label and m:
                    want[(host, m.group(1))] += float(m.group(3)) * secs / 1024 / 3600
    got = {(r.host, r.username): r.gpu_gb_hours for r in runs.gpu_user_hours(spark, base).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, rel_tol=1e-9)


def test_idle_reserved_hours_sum_the_bucket_comparison(spark, sf):
    want = defaultdict(lambda: [0.0, 0.0, 0.0, 0])
    # Cores in use, averaged over each half hour's six buckets.
    hosts = {r.host for r in read_table(spark, sf, "hosts").collect()}
    total = defaultdict(float)
    for r in runs.load(spark, sf).collect():
        total[(r.host, r.snapshot_datetime.replace(minute=r.snapshot_datetime.minute // 30 * 30))] += r.cpu_norm / 6
    series = {k: v for k, v in total.items() if k[0] in hosts}
    for r in runs.resample_allocation(spark, sf).collect():
        key = (r.host, r.snapshot_datetime)
        if key in series:
            w = want[(r.host, r.snapshot_datetime.date())]
            w[0] += r.alloc_cpus * 0.5
            w[1] += series[key] * 0.5
            w[2] += max(0.0, r.alloc_cpus - series[key]) * 0.5
            w[3] += 1
    got = {(r.host, r.day): r for r in runs.idle_reserved_hours(spark, sf).collect()}
    assert set(got) == set(want)
    for k, (res, used, idle, n) in want.items():
        r = got[k]
        assert r.buckets == n
        for a, b in ((r.reserved_core_hours, res), (r.used_core_hours, used), (r.idle_reserved_core_hours, idle)):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=0.25)
