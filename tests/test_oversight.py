"""Reports on what the load reports leave out, and the jobs that keep them, against
expected values computed in plain Python from the same rows."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetlens import schemas
from fleetlens.functions.columns import node_names
from fleetlens.operators import alerts, blind_spots, maintenance, rollup, usage
from fleetlens.plans import jobs as plan_jobs
from fleetlens.plans import runs
from fleetlens.sources.store import StoredTable
from helpers import duck, norm, rows_of, same_rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])
FIVE = timedelta(minutes=5)


def table(base, name):
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def load_rows(base):
    """Capped load from an independent statement: bucket, host, user, command, cores, memory."""
    return duck(base, f"SELECT snapshot_datetime, host, username, comm, cpu_norm, mem FROM ({rollup.CAP_MEMORY_SQL})")


def kept(rows):
    return [r for r in rows if r["username"] not in rollup.DEFAULT_EXCLUDED_USERS and not r["username"].startswith("svc-")
            and not (r["username"].isascii() and r["username"].isdigit())]


def check(df, expected):
    got = rows_of(df)
    assert len(got) == len(expected) > 0
    assert same_rows(got, sorted((tuple(norm(v) for v in r) for r in expected), key=lambda r: [str(v) for v in r]), 1e-6) \
        or same_rows(sorted(got, key=str), sorted((tuple(norm(v) for v in r) for r in expected), key=str), 1e-6)


@FOLDERS
def test_monitoring_gaps(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    procs = table(base, "processes")
    first, last = (f(r["snapshot_time_epoch"] for r in procs) for f in (min, max))
    expected = []
    for h in table(base, "hosts"):
        own = {r["snapshot_time_epoch"] for r in procs if r["host"] == h["host"]}
        times = sorted(own | {first, last})
        expected += [(h["host"], a, b, b - a, not any(e >= b for e in own)) for a, b in zip(times, times[1:]) if b - a > 600]
    assert any(r[-1] for r in expected)
    check(runs.monitoring_gaps(spark, base), expected)


def test_gaps_at_both_ends_and_of_silent_hosts(spark):
    rows = [("early", 0), ("late", 1000), ("late", 2000), ("early", 500), ("early", 500), (None, 3000)]
    procs = spark.createDataFrame(rows, "host string, snapshot_time_epoch long")
    hosts = spark.createDataFrame([("early",), ("late",), ("never",)], "host string")
    got = {tuple(r) for r in blind_spots.monitoring_gaps(procs, hosts).collect()}
    assert got == {("early", 500, 3000, 2500, True), ("late", 0, 1000, 1000, False), ("late", 1000, 2000, 1000, False),
                   ("late", 2000, 3000, 1000, True), ("never", 0, 3000, 3000, True)}
    assert blind_spots.monitoring_gaps(procs.limit(0), hosts).count() == 0


@FOLDERS
def test_idle_memory_hours(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    series = defaultdict(list)
    for r in kept(table(base, "processes")):
        if r["host"] is not None and r["pid"] is not None:
            series[r["host"], r["pid"]].append((r["snapshot_time_epoch"], r["cputimes"], r["pss"] if r["pss"] > 0 else r["rss"],
                                                r["username"], r["snapshot_datetime"].date()))
    hours, pids = defaultdict(float), defaultdict(set)
    for (host, pid), rows in series.items():
        rows.sort(key=lambda r: r[:3])
        for a, b in zip(rows, rows[1:]):
            if a[1] == b[1] and b[0] > a[0]:
                hours[host, b[3], b[4]] += b[2] / 1e6 * (b[0] - a[0]) / 3600
                pids[host, b[3], b[4]].add(pid)
    check(runs.idle_memory_hours(spark, base), [(*k, v, len(pids[k])) for k, v in hours.items()])


def test_node_lists_name_every_node(spark):
    lists = {"cn00[01,03-05]": ["cn0001", "cn0003", "cn0004", "cn0005"], "a,b,a": ["a", "b"], "n[9-11],x[1]-ib, m": ["n9", "n10", "n11", "x1-ib", "m"],
             "g[a,7]": ["ga", "g7"], "": [], "None assigned": ["None assigned"]}
    df = spark.createDataFrame([(k,) for k in lists], "l string")
    assert {r.l: r.n for r in df.select("l", node_names("l").alias("n")).collect()} == lists


def expand(text):
    """The nodes of a list such as ``a[1,3-4],b``, character by character."""
    out, start, depth = [], 0, 0
    for i, ch in enumerate((text or "") + ","):
        depth += (ch == "[") - (ch == "]")
        if ch == "," and not depth:
            entry, start = text[start:i], i + 1
            head, _, rest = entry.partition("[")
            inside, _, tail = rest.partition("]")
            for part in inside.split(",") if rest else [None]:
                low, _, high = (part or "").partition("-")
                out += [entry] if part is None else [f"{head}{n:0{len(low)}}{tail}" for n in range(int(low), int(high or low) + 1)]
    return set(out)


@FOLDERS
def test_off_scheduler_usage(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    runs_of = defaultdict(list)
    for j in table(base, "slurm_jobs"):
        if j["start_time"] and (j["end_time"] or j["start_time"] >= datetime(2025, 10, 20)):
            for node in expand(j["node_list"]) if j["node_list"] else ():
                runs_of[node, j["username"]].append((j["start_time"], j["end_time"] or datetime.max))
    nodes = {r["host"] for r in table(base, "slurm_node_alloc")}
    hours, off = defaultdict(float), defaultdict(float)
    for at, host, user, _, cores, _ in load_rows(base):
        if host in nodes:
            key = host, user, at.date()
            hours[key] += cores / 12
            if not any(start < at + FIVE and end > at for start, end in runs_of[host, user]):
                off[key] += cores / 12
    check(runs.off_scheduler_usage(spark, base), [(*k, hours[k], v) for k, v in off.items()])


@FOLDERS
def test_gpu_idle_holders(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    pct, held = {}, defaultdict(set)
    for r in table(base, "gpu_stats"):
        key = r["host"], r["snapshot_time_epoch"], r["gpu_index"]
        if r["utilization_pct"] is not None:
            pct[key] = max(pct.get(key, 0), r["utilization_pct"])
    for r in table(base, "gpu_process_samples"):
        if r["memory_mb"]:
            held[r["host"], r["snapshot_time_epoch"], r["gpu_index"]].add(tuple(r.items()))
    expected = [(*k, sum(dict(r)["memory_mb"] for r in rs), sorted({dict(r)["username"] or "?" for r in rs}))
                for k, rs in held.items() if pct.get(k, 100) <= 5]
    check(runs.gpu_idle_holders(spark, base), expected)


@FOLDERS
def test_user_monthly_statement(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    used = defaultdict(lambda: defaultdict(lambda: [0, 0.0]))
    for at, _, user, comm, cores, mem in load_rows(base):
        mine = used[at.date().replace(day=1), user][comm]
        mine[0] += round(cores * 10_000)
        mine[1] += (mem or 0) / 12
    total = defaultdict(lambda: [0, 0.0])
    for (month, _), programs in used.items():
        for cpu, mem in programs.values():
            total[month][0] += cpu
            total[month][1] += mem
    expected = []
    for (month, user), programs in used.items():
        cpu, mem = (sum(p[i] for p in programs.values()) for i in (0, 1))
        top = sorted(programs.items(), key=lambda p: (-p[1][0], p[0].encode()))[:10]
        expected.append((month, user, cpu / 120_000, mem, 100 * cpu / total[month][0], 100 * mem / total[month][1],
                         [{"comm": c, "core_hours": v[0] / 120_000} for c, v in top]))
    statement = runs.user_monthly_statement(spark, base)
    check(statement, expected)
    for r in statement.groupBy("month").agg(F.sum("cpu_share_pct").alias("c"), F.sum("mem_share_pct").alias("m")).collect():
        assert abs(r.c - 100) < 1e-6 and abs(r.m - 100) < 1e-6


@FOLDERS
def test_efficiency_trend(spark, data_dir, folder):
    base = f"{data_dir}/{folder}"
    weeks = defaultdict(list)
    for j in table(base, "slurm_jobs"):
        if j["start_time"] and j["state"] in ("COMPLETED", "TIMEOUT", "CANCELLED"):
            weeks[j["username"], j["start_time"].date() - timedelta(days=j["start_time"].weekday())].append(j)
    got = {(r.username, r.week): r for r in runs.efficiency_trend(spark, base).collect()}
    assert got.keys() == weeks.keys() and got
    for key, js in weeks.items():
        mem = [j for j in js if j["max_rss_gb"] > 0 and j["req_mem_gb"] > 0]
        cpu = [j for j in js if j["total_cpu_seconds"] > 0 and j["alloc_cpus"] > 0 and j["elapsed_seconds"] > 0]
        r = got[key]
        assert (r.jobs, r.mem_measured, r.cpu_measured) == (len(js), len(mem), len(cpu))
        for value, rows, used, of in ((r.mem_efficiency_pct, mem, lambda j: j["max_rss_gb"], lambda j: j["req_mem_gb"]),
                                      (r.cpu_efficiency_pct, cpu, lambda j: j["total_cpu_seconds"], lambda j: j["alloc_cpus"] * j["elapsed_seconds"])):
            assert value is None if not rows else abs(value - 100 * sum(map(used, rows)) / sum(map(of, rows))) <= 0.0500001


def expected_alerts(base):
    limits = {h["host"]: (h["cpu_limit"], h["mem_limit"]) for h in table(base, "hosts")}
    users = defaultdict(lambda: defaultdict(float))
    for at, host, user, _, cores, mem in load_rows(base):
        if host in limits:
            users[host, at, "cpu"][user] += cores
            users[host, at, "mem"][user] += mem
    out = []
    for (host, at, resource), by_user in users.items():
        limit = limits[host][resource == "mem"]
        pct = 100 * sum(by_user.values()) / limit if limit else 0
        if pct >= 70 - 1e-9:
            top = sorted(by_user.items(), key=lambda u: (-round(u[1], 9), u[0].encode()))[:10]
            out.append((host, at, resource, "high" if pct >= 90 - 1e-9 else "elevated", pct, [{"username": u, "value": v} for u, v in top]))
    return out


def day_table(spark, root, ddl):
    return StoredTable(spark, root, ddl, by_day="snapshot_datetime")


def test_a_late_sample_withdraws_an_alert(spark, workdir):
    def samples(*rows):
        return spark.createDataFrame([(1, 0, user, "c", cpu, 10, 0, 1, 1, 1, None, "", epoch, datetime(2024, 1, 1) + timedelta(seconds=epoch), "h")
                                      for user, cpu, epoch in rows], schemas.PROCESSES)

    history, load, found, changes = (day_table(spark, f"{workdir}/{i}", ddl) for i, ddl in enumerate(
        (schemas.PROCESSES, schemas.LOAD_SUMMARY, alerts.ALERTS, alerts.CHANGES)))
    hosts = spark.createDataFrame([("h", 10, 0.0, False)], schemas.HOSTS)
    # 8 of 10 cores from one day to the next; then a sample in between shows that most was used early.
    for tag, batch in (("s#0", samples(("u", 0, 80_000), ("u", 80_000, 90_000))), ("s#1", samples(("u", 79_000, 86_000)))):
        for _ in range(2):  # the second time as after a stop
            days = plan_jobs.add_samples(batch, history, load, tag=tag)
            plan_jobs.update_alerts(hosts, load, found, changes, days, tag)
    assert [tuple(r) for r in changes.read().orderBy("snapshot_datetime", "change").select("change", "level").collect()] == [
        ("raised", "high"), ("raised", "elevated"), ("withdrawn", "elevated")]
    assert found.read().count() == 1 and history.read().count() == 3


def test_usage_report_comes_from_the_refreshed_table(spark, sf, workdir):
    procs, hosts = runs._processes(spark, sf), runs._hosts(spark, sf)
    load = day_table(spark, f"{workdir}/load", schemas.LOAD_SUMMARY)
    load.append(rollup.load_from_processes(procs.filter(F.col("snapshot_datetime") < F.lit("2025-11-05 12:00:00").cast("timestamp_ntz"))))
    report = StoredTable(spark, f"{workdir}/report", usage.USAGE_TOTALS)
    sums = defaultdict(lambda: [0.0, 0.0])
    for at, host, user, comm, cores, mem in load_rows(sf):
        if datetime(2025, 11, 3) <= at <= datetime(2025, 11, 6):
            for key in (("host", host), ("user", user), ("program", comm)):
                sums[key][0] += cores / 12
                sums[key][1] += (mem or 0) / 12
    for _ in range(2):
        out = plan_jobs.publish_usage_report(procs, hosts, load, report, datetime(2025, 11, 6), date(2025, 11, 3), date(2025, 11, 5))
        check(out, [(*k, *v) for k, v in sums.items()])


def repaired(rows):
    """What is left of samples (dicts) after the repair, one choice at a time."""
    groups, out = defaultdict(list), []
    rank = lambda v: (v is not None, v.encode() if isinstance(v, str) else v if v is not None else 0)
    for r in rows:
        if r["rss"] == 0 and r["pss"] > 0:
            r = r | {"rss": r["pss"], "pss": 0}
        if r["host"] is None or r["pid"] is None:
            out.append(r)
        else:
            groups[r["host"], r["pid"], r["username"], r["comm"], r["snapshot_time_epoch"] // 300].append(r)
    first = ("snapshot_time_epoch", "cputimes", "pss", "rss")
    return out + [max(g, key=lambda r: (r["pss"] > 0, *[rank(r[c]) for c in first], *[rank(v) for v in r.values()])) for g in groups.values()]


@FOLDERS
def test_history_repair(spark, data_dir, folder, workdir):
    base = f"{data_dir}/{folder}"
    history = day_table(spark, f"{workdir}/h", schemas.PROCESSES)
    removed = StoredTable(spark, f"{workdir}/r", plan_jobs.REPAIRED_OUT, by_key="repair")
    history.append(runs._processes(spark, base))
    rows = table(base, "processes")
    expected = [tuple(r[c] for c in plan_jobs.PROCESS_COLUMNS) for r in repaired(rows)]
    assert sorted(map(tuple, plan_jobs.repair_process_history(history, removed).collect()), key=str) == sorted(expected, key=str)
    assert removed.read().count() == len(rows) - len(expected) > 0
    version = history.manifest()["seq"]
    plan_jobs.repair_process_history(history, removed)
    assert history.manifest()["seq"] == version and removed.read().count() == len(rows) - len(expected)


def test_a_stopped_repair_leaves_the_old_history(spark, sf, workdir, monkeypatch):
    history = day_table(spark, f"{workdir}/h", schemas.PROCESSES)
    removed = StoredTable(spark, f"{workdir}/r", plan_jobs.REPAIRED_OUT, by_key="repair")
    history.append(runs._processes(spark, sf))
    before = history.manifest()

    def stop(*_, **__):
        raise RuntimeError("stopped")

    monkeypatch.setattr(history, "replace_days", stop)
    with pytest.raises(RuntimeError):
        plan_jobs.repair_process_history(history, removed)
    assert history.manifest() == before
    monkeypatch.undo()
    gone = before and runs._processes(spark, sf).count() - plan_jobs.repair_process_history(history, removed).count()
    assert removed.read().count() == gone


def test_a_repair_moves_and_writes_samples_once(spark, sf, workdir):
    history = day_table(spark, f"{workdir}/h", schemas.PROCESSES)
    history.append(runs._processes(spark, sf))
    size = lambda: sum(f.stat().st_size for f in Path(workdir, "h").rglob("*.parquet"))
    before = size()
    plan_jobs.repair_process_history(history, StoredTable(spark, f"{workdir}/r", plan_jobs.REPAIRED_OUT, by_key="repair"))
    assert size() < 2.5 * before
    plan = maintenance.mark_extra_samples(history.read())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan


def test_adopted_files_are_repaired_into_days(spark, sf, workdir):
    samples = runs._processes(spark, sf)
    history = day_table(spark, f"{workdir}/h", schemas.PROCESSES)
    history.adopt([f"{sf}/processes.parquet"])
    day = samples.agg(F.to_date(F.min("snapshot_datetime"))).first()[0]
    assert history.read().count() == samples.count()
    assert history.read([day]).count() == samples.filter(F.to_date("snapshot_datetime") == day).count() > 0
    with pytest.raises(ValueError):
        history.replace_days(samples.limit(0), [day])
    removed = StoredTable(spark, f"{workdir}/r", plan_jobs.REPAIRED_OUT, by_key="repair")
    left = plan_jobs.repair_process_history(history, removed)
    assert left.count() + removed.read().count() == samples.count()
    assert history.days() == sorted(str(r[0]) for r in left.select(F.to_date("snapshot_datetime")).distinct().collect())


def test_summary_rewrites_only_touched_parts(spark, sf, workdir):
    procs = runs._processes(spark, sf)
    summary = plan_jobs.summary_table(spark, f"{workdir}/s")
    plan_jobs.fold_summary(rollup.process_summary(procs), summary, datetime(2025, 11, 6), tag="s#0")
    before = summary.manifest()["parts"]
    few = procs.filter("host is not null").orderBy("host", "pid", "snapshot_time_epoch").limit(3).persist()
    for _ in range(2):
        plan_jobs.fold_summary(rollup.process_summary(few), summary, datetime(2025, 11, 6), tag="s#1")
    after = summary.manifest()["parts"]
    assert 1 <= sum(before[p] != after[p] for p in before) <= 3
    assert same_rows(rows_of(summary.read().drop("part")), rows_of(rollup.process_summary(procs)))
    assert summary.read().select("part").distinct().count() == len(before)
    plan_jobs.fold_summary(rollup.process_summary(few.limit(0)), summary, datetime(2026, 6, 1))
    assert summary.read().count() == 0


def test_folders_of_past_days_are_merged(spark, workdir):
    history = day_table(spark, f"{workdir}/h", schemas.PROCESSES)
    row = (1, 0, "u", "c", 1, 10, 0, 1, 1, 1, None, "", 0)
    for i in range(12):
        plan_jobs.append_snapshots(spark.createDataFrame([(*row, datetime(2024, 1, d), "h") for d in (1, 2)], schemas.PROCESSES), history, f"a#{i}")
    folders = {day: len(paths) for day, paths in history.manifest()["parts"].items()}
    assert folders["2024-01-01"] < 10 and folders["2024-01-02"] == 12 and history.read().count() == 24
