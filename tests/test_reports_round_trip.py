"""Composite reports, JSON documents, anomalies and ancestry: round trips
against their parts and brute-force versions."""

import json
import math
import statistics
from collections import defaultdict

import pytest
from fleetlens.plans import runs
from fleetlens.sources.archive import read_table
from helpers import norm


def test_overview_series_equal_their_parts(spark, sf):
    over = {r.host: r for r in runs.overview_report(spark, sf).collect()}
    hosts = {r.host for r in read_table(spark, sf, "hosts").collect()}
    assert set(over) == hosts
    load = defaultdict(list)
    for r in runs.host_load_series(spark, sf).collect():
        load[r.host].append((r.snapshot_datetime, r.cpu, r.mem, r.mem_capped))
    for host, rec in over.items():
        got = [(p.snapshot_datetime, p.cpu, p.mem, p.mem_capped) for p in (rec.load or [])]
        assert got == sorted(load.get(host, []))
    drains = {(r.host, r.start) for r in runs.drain_intervals(spark, sf).collect()}
    assert {(h, d.start) for h, rec in over.items() for d in (rec.drains or [])} == drains


def test_analytics_report_equals_its_parts(spark, sf):
    rep = runs.analytics_report(spark, sf).first()
    assert [norm(r) for r in rep.top_users_core_hours] == [norm(r) for r in
                                                           runs.top_users_core_hours(spark, sf).collect()]
    assert [norm(r) for r in rep.top_programs] == [norm(r) for r in runs.top_programs(spark, sf).collect()]
    assert sorted(norm(r) for r in rep.host_utilization) == sorted(
        norm(r) for r in runs.host_utilization(spark, sf).collect())


def test_per_user_report_equals_series(spark, sf):
    rep = runs.per_user_report(spark, sf).collect()
    flat = sorted((r.host, s.metric, s.username, p.snapshot_datetime, p.value)
                  for r in rep for s in (r.series or []) for p in s.points)
    series = sorted((r.host, r.metric, r.username, r.snapshot_datetime, r.value)
                    for r in runs.user_series(spark, sf).collect())
    assert flat == series


def test_process_history_report_matches_timeline(spark, sf):
    rec = runs.process_history_report(spark, sf).first()
    assert rec.segments >= 1 and rec.timeline
    tl = [p.cores for p in rec.timeline]
    assert tl[0] == 0.0 and all(0.0 <= c <= 300.0 for c in tl)


def test_capacity_document_round_trip(spark, sf):
    doc = json.loads(runs.capacity_report(spark, sf).first().json)
    snap = runs.capacity_snapshot_full(spark, sf).first()
    assert doc["cluster"] == snap.cluster.asDict()
    assert doc["users"] == [u.asDict() for u in snap.users]
    assert doc["updated_at"] == snap.updated_at.strftime("%Y-%m-%dT%H:%M:%S")


def test_export_json_round_trip(spark, sf):
    exported = {r.rank: json.loads(r.json) for r in runs.export_json(spark, sf).collect()}
    for r in runs.top_users_core_hours(spark, sf).collect():
        assert exported[r.rank] == {"rank": r.rank, "username": r.username, "core_hours": r.core_hours,
                                    "servers": r.servers}


def test_load_anomalies_brute_force(spark, sf):
    capped = runs.capped(spark, sf)
    hosts = {r.host for r in read_table(spark, sf, "hosts").collect()}
    per = defaultdict(lambda: [0.0, 0.0])
    for r in capped.collect():
        if r.host in hosts:
            per[(r.host, r.snapshot_datetime)][0] += r.cpu_norm
            per[(r.host, r.snapshot_datetime)][1] += r.mem or 0.0
    groups = defaultdict(list)
    for (h, t), v in per.items():
        groups[(h, t.hour)].append(v)
    got = {(r.host, r.snapshot_datetime): r for r in runs.load_anomalies(spark, sf).collect()}
    assert set(got) == set(per)
    for (h, t), r in got.items():
        vals = groups[(h, t.hour)]
        if len(vals) <= 8:
            assert r.cpu_z is None and r.cpu_expected is None and r.anomaly is None
            continue
        for i, (z_col, exp_col) in enumerate((("cpu_z", "cpu_expected"), ("mem_z", "mem_expected"))):
            xs = [v[i] for v in vals]
            xs.remove(per[(h, t)][i])
            mean, sd = statistics.fmean(xs), statistics.stdev(xs)
            assert math.isclose(getattr(r, exp_col), mean, abs_tol=1e-4)
            z = (per[(h, t)][i] - mean) / sd if sd > 1e-9 else None
            if z is None:
                continue
            else:
                assert math.isclose(getattr(r, z_col), round(z, 2), abs_tol=0.011, rel_tol=1e-3)
        flagged = [n for n, zc in (("cpu", r.cpu_z), ("mem", r.mem_z)) if zc is not None and abs(zc) > 3.0]
        if flagged:
            assert r.anomaly is not None
