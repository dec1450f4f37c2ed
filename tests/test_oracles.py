"""Spark jobs against independent DuckDB statements over the same tables."""

from datetime import date, datetime
from functools import partial

import pytest

from fleetlens.operators import jobs, maintenance, rollup, usage
from fleetlens.plans import runs
from fleetlens.sources import archive
from helpers import _key, duck, rows_of, same_rows

TEN_DAYS = archive.ReportWindow(date(2025, 10, 27), date(2025, 11, 5), datetime(2025, 11, 6))


def _search(spark, base):
    return runs.search_processes(spark, base, window="7d", search="python train")


def _top(spark, base):
    return runs.top_processes(spark, base, window="7d", search="python train")


def _expire(spark, base):
    return runs.expire_process_summary(spark, base, days=5)


def _scan(spark, base):
    return runs.scan_time_range(spark, base, start=date(2025, 10, 30), end=date(2025, 11, 1))


def _filtered(spark, base):
    return runs.filter_report(spark, base, text="QH")


CASES = {
    "filter_service_accounts": (runs.filter_service_accounts, rollup.FILTER_SERVICE_ACCOUNTS_SQL),
    "cpu_rate": (runs.cpu_rate, rollup.CPU_RATE_SQL),
    "load_rollup": (runs.load_rollup, rollup.LOAD_ROLLUP_SQL),
    "effective_memory": (runs.effective_memory, rollup.EFFECTIVE_MEMORY_SQL),
    "cap_memory": (runs.cap_memory, rollup.CAP_MEMORY_SQL),
    "resample_load": (runs.resample_load, rollup.resample_load_sql()),
    "time_averaged_load": (runs.time_averaged_load, rollup.resample_load_sql(time_averaged=True)),
    "zero_fill_metrics": (runs.zero_fill_metrics, rollup.ZERO_FILL_METRICS_SQL),
    "process_summary": (runs.process_summary, rollup.PROCESS_SUMMARY_SQL),
    "top_consumers": (runs.top_consumers, usage.TOP_CONSUMERS_SQL),
    "host_utilization": (runs.host_utilization, usage.HOST_UTILIZATION_SQL),
    "top_users_core_hours": (runs.top_users_core_hours, usage.TOP_USERS_CORE_HOURS_SQL),
    "top_users_gb_hours": (runs.top_users_gb_hours, usage.TOP_USERS_GB_HOURS_SQL),
    "top_programs": (runs.top_programs, usage.TOP_PROGRAMS_SQL),
    "list_users": (runs.list_users, usage.LIST_USERS_SQL),
    "daily_usage": (runs.daily_usage, usage.DAILY_USAGE_SQL),
    "memory_efficiency": (partial(runs.memory_efficiency, window=TEN_DAYS), jobs.MEMORY_EFFICIENCY_SQL),
    "cpu_efficiency": (partial(runs.cpu_efficiency, window=TEN_DAYS), jobs.CPU_EFFICIENCY_SQL),
    "stale_open_jobs": (runs.stale_open_jobs, jobs.STALE_OPEN_JOBS_SQL),
    "expire_process_summary": (_expire, maintenance.expire_process_summary_sql(rollup.PROCESS_SUMMARY_SQL,
                                                                                "2025-11-01 00:00:00")),
    "scan_time_range": (_scan, archive.scan_time_range_sql("2025-10-30", "2025-11-02")),
    "filter_report": (_filtered, usage.filter_report_sql("QH")),
    "user_series": (runs.user_series, usage.user_series_sql()),
    "user_activity_sessions": (runs.user_activity_sessions, usage.USER_ACTIVITY_SESSIONS_SQL),
    "efficiency_report": (partial(runs.efficiency_report, window=TEN_DAYS), jobs.EFFICIENCY_REPORT_SQL),
}


# Rows that tie on (host, pid, epoch, counter) but differ elsewhere may swap
# which of them carries the rate; compare what the ordering determines.
COLUMNS = {
    "cpu_rate": [["host", "pid", "snapshot_time_epoch", "cputimes", "cpu_norm"]],
    "process_timeline": [["host", "pid", "snapshot_time_epoch", "snapshot_datetime", "cores"],
                         ["host", "pid", "snapshot_time_epoch", "mem_gb", "threads"]],
    "process_run_summary": [["host", "pid", "comm", "cputimes", "peak_mem_gb", "first_seen", "last_seen",
                             "segments"]],
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, name, folder):
    base = f"{data_dir}/{folder}"
    fn, sql = CASES[name]
    df = fn(spark, base)
    for cols in COLUMNS.get(name, [None]):
        got = rows_of(df, cols)
        query = f"SELECT {', '.join(cols)} FROM ({sql})" if cols else sql
        want = sorted(duck(base, query), key=_key)
        assert len(got) == len(want)
        assert same_rows(got, want, tol=1e-6)
