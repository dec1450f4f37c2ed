"""Declared schemas of every stored table (never inferred).

Units: process memory in KB, GPU memory in MB, other memory in GB, times as
local wall clock without zone (TIMESTAMP_NTZ) plus UTC epoch seconds.
"""

JOB_STRUCT = "STRUCT<user: STRING, jobid: STRING, cpus: INT, mem_gb: DOUBLE>"

PROCESSES = (
    "pid INT, ppid INT, username STRING, comm STRING, cputimes BIGINT, rss BIGINT, "
    "pss BIGINT, vsz BIGINT, thcount INT, etimes BIGINT, bdstart STRING, args STRING, "
    "snapshot_time_epoch BIGINT, snapshot_datetime TIMESTAMP_NTZ, host STRING"
)
GPU_STATS = (
    "host STRING, gpu_index INT, gpu_name STRING, utilization_pct DOUBLE, "
    "memory_used_mb DOUBLE, memory_total_mb DOUBLE, gpu_processes STRING, "
    "snapshot_time_epoch BIGINT, snapshot_datetime TIMESTAMP_NTZ"
)
SLURM_JOBS = (
    "job_id STRING, username STRING, partition_name STRING, alloc_cpus INT, "
    "req_mem_gb DOUBLE, max_rss_gb DOUBLE, total_cpu_seconds DOUBLE, elapsed_seconds BIGINT, "
    "state STRING, node_list STRING, submit_time TIMESTAMP_NTZ, start_time TIMESTAMP_NTZ, "
    "end_time TIMESTAMP_NTZ"
)
SLURM_NODE_ALLOC = (
    "snapshot_datetime TIMESTAMP_NTZ, host STRING, alloc_cpus INT, total_cpus INT, "
    f"alloc_mem_gb DOUBLE, total_mem_gb DOUBLE, state STRING, boot_time TIMESTAMP_NTZ, "
    f"jobs ARRAY<{JOB_STRUCT}>"
)
GPU_PROCESS_SAMPLES = (
    "host STRING, gpu_index INT, pid BIGINT, username STRING, process_name STRING, "
    "memory_mb BIGINT, snapshot_time_epoch BIGINT, snapshot_datetime TIMESTAMP_NTZ"
)
HOSTS = "host STRING, cpu_limit INT, mem_limit DOUBLE, has_gpu BOOLEAN"
CAPTURES = (
    "host STRING, command STRING, snapshot_time_epoch BIGINT, line_no INT, line STRING"
)
LOAD_SUMMARY = (
    "snapshot_datetime TIMESTAMP_NTZ, host STRING, username STRING, comm STRING, "
    "cpu_norm DOUBLE, rss DOUBLE, pss DOUBLE"
)
PROCESS_SUMMARY = (
    "host STRING, pid INT, username STRING, comm STRING, args STRING, peak_rss DOUBLE, "
    "peak_pss DOUBLE, peak_mem DOUBLE, max_cputimes DOUBLE, max_thcount INT, "
    "max_etimes DOUBLE, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, "
    "snapshot_count BIGINT"
)

TABLES = {
    "processes": PROCESSES,
    "gpu_stats": GPU_STATS,
    "gpu_process_samples": GPU_PROCESS_SAMPLES,
    "slurm_jobs": SLURM_JOBS,
    "slurm_node_alloc": SLURM_NODE_ALLOC,
    "hosts": HOSTS,
    "captures": CAPTURES,
    "load_summary": LOAD_SUMMARY,
    "process_summary": PROCESS_SUMMARY,
}


def columns(ddl: str) -> list[tuple[str, str]]:
    """Top-level column names of a DDL schema string, with their types."""
    found, depth, token = [], 0, ""
    for ch in ddl + ",":
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            name, kind = token.strip().split(None, 1)
            found.append((name, kind))
            token = ""
        else:
            token += ch
    return found


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in columns(ddl)]
