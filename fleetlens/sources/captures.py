"""Parsing captured command output into typed tables.

``captures`` holds one row per output line: (host, command,
snapshot_time_epoch, line_no, line); a capture is one (host, command, epoch).
Parsers work on whole columns with built-in string functions. Where a line's
meaning depends on earlier lines (section markers, last line wins) they use
``line_no`` inside the capture, never the order rows arrive in. Exact
repeated capture rows (a capture stored twice) count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.columns import (
    accounting_mem_gb, cpu_time_seconds, elapsed_seconds, epoch_to_local, floor_minutes,
    is_unsigned_int, resource_mem_gb, round_even, strip_ws, to_number, ws_tokens)

# Site time zone of the sampled hosts' wall clock.
DEFAULT_TZ = "America/Chicago"
# Default scheduler partition whose capacity is reported.
DEFAULT_POOL = "main"


def capture_lines(captures: DataFrame, command: str) -> DataFrame:
    """Lines of one command's captures, exact repeats counted once."""
    return (captures.filter(F.col("command") == command)
            .select("host", "command", "snapshot_time_epoch", "line_no", "line")
            .dropDuplicates(["host", "command", "snapshot_time_epoch", "line_no", "line"]))


def line_stats(lines: DataFrame, parsed_flag: str) -> DataFrame:
    """Per capture: lines seen, parsed and skipped (``parsed_flag`` is a
    boolean column of ``lines``)."""
    return (lines.groupBy("host", "command", "snapshot_time_epoch")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col(parsed_flag)).alias("parsed"))
            .withColumn("skipped", F.col("lines") - F.col("parsed")))


# ---------------------------------------------------------------- ps

PROCESS_FIELDS = ["pid", "ppid", "username", "comm", "cputimes", "rss", "vsz", "thcount",
                  "etimes", "bdstart", "args"]
_INT_FIELDS = {"pid": "int", "ppid": "int", "cputimes": "bigint", "rss": "bigint", "vsz": "bigint",
               "thcount": "int", "etimes": "bigint"}


def _field_value(piece):
    """A listing field: its white-space tokens without the first (the
    repeated pid), joined by one space."""
    return F.array_join(F.slice(ws_tokens(piece), 2, 1 << 30), " ")


def process_lines(captures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Every ``ps`` line with its parsed fields and a ``valid`` flag.

    A line is split on '|' into at most 12 pieces; piece 0 is ignored,
    pieces 1-10 are the fields up to the start time and piece 11 keeps the
    rest of the line, so pipes inside a command line stay in ``args``."""
    lines = capture_lines(captures, "ps")
    pieces = F.split(F.col("line"), r"\|", 12)
    cols = {name: _field_value(F.get(pieces, i + 1)) for i, name in enumerate(PROCESS_FIELDS)}
    df = lines.select("host", "command", "snapshot_time_epoch", "line_no",
                      *[c.alias(name) for name, c in cols.items()])
    valid = F.lit(True)
    for name in _INT_FIELDS:
        valid = valid & is_unsigned_int(F.col(name)) & F.col(name).try_cast(_INT_FIELDS[name]).isNotNull()
    valid = valid & (F.coalesce(F.length("username"), F.lit(0)) > 0) & (F.coalesce(F.length("comm"), F.lit(0)) > 0)
    return df.withColumn("valid", valid).withColumn("tz_local", epoch_to_local("snapshot_time_epoch", tz))


def parse_process_lines(captures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``ps`` captures to process rows; malformed lines are skipped (see
    ``process_line_stats`` for the counts). ``pss`` is 0 until attached."""
    df = process_lines(captures, tz).filter("valid")
    return df.select(
        *[F.col(n).try_cast(_INT_FIELDS[n]).alias(n) if n in _INT_FIELDS else F.col(n)
          for n in ["pid", "ppid", "username", "comm", "cputimes", "rss"]],
        F.lit(0).cast("bigint").alias("pss"),
        F.col("vsz").try_cast("bigint").alias("vsz"), F.col("thcount").try_cast("int").alias("thcount"),
        F.col("etimes").try_cast("bigint").alias("etimes"),
        "bdstart", F.coalesce(F.col("args"), F.lit("")).alias("args"),
        "snapshot_time_epoch", F.col("tz_local").alias("snapshot_datetime"), "host")


def process_line_stats(captures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    return line_stats(process_lines(captures, tz), "valid")


# Accounts and commands dropped at ingest: system daemons and shells.
DEFAULT_NOISE_USERS = ("root", "daemon", "bin", "nobody", "munge", "slurm", "sshd")
DEFAULT_NOISE_COMMANDS = ("bash", "sshd", "(sd-pam)", "screen", "systemd")


def filter_process_noise(rows: DataFrame, min_cpu: int = 10, users=DEFAULT_NOISE_USERS,
                         commands=DEFAULT_NOISE_COMMANDS) -> DataFrame:
    """Keep processes with at least ``min_cpu`` CPU seconds whose user and
    command are on neither exclusion list (exact, case-sensitive)."""
    return rows.filter((F.col("cputimes") >= min_cpu) & ~F.col("username").isin(list(users))
                       & ~F.col("comm").isin(list(commands)))


def pss_values(captures: DataFrame) -> DataFrame:
    """Per (host, epoch, pid) the proportional set size in KB from ``pss``
    captures: 'pid|KB' lines (the whole line trimmed), KB truncated toward
    zero; the last valid line wins."""
    lines = capture_lines(captures, "pss")
    rx = r"\A\s*([0-9]+)\|([0-9]+(?:\.[0-9]*)?|\.[0-9]+)\s*\z"
    ok = lines.filter(F.col("line").rlike(rx))
    kb_text = F.regexp_extract("line", rx, 2)
    kb = F.coalesce(F.nullif(F.substring_index(kb_text, ".", 1), F.lit("")), F.lit("0")).try_cast("bigint")
    vals = ok.select("host", "snapshot_time_epoch", F.regexp_extract("line", rx, 1).try_cast("int").alias("pid"),
                     "line_no", kb.alias("kb"))
    return (vals.filter(F.col("pid").isNotNull() & F.col("kb").isNotNull())
            .groupBy("host", "snapshot_time_epoch", "pid")
            .agg(F.max_by("kb", "line_no").alias("kb")))


def attach_pss(rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Replace ``pss`` by the value from the PSS capture of the same host and
    time, 0 when none matches."""
    cols = rows.columns
    joined = rows.join(pss_values(captures), ["host", "snapshot_time_epoch", "pid"], "left")
    return joined.select(*[F.coalesce(F.col("kb"), F.lit(0)).cast("bigint").alias("pss") if c == "pss"
                           else F.col(c) for c in cols])


# ---------------------------------------------------------------- gpu

_GPU_PROCS = "---GPU_PROCS---"
_PS_DATA = "---PS_DATA---"


def _gpu_sections(captures: DataFrame) -> DataFrame:
    """GPU capture lines tagged with their section: 0 devices (every line
    before the first GPU-process marker), 1 GPU processes, 2 process owners;
    after the first marker, each marker switches the section for the lines
    after it."""
    lines = capture_lines(captures, "gpu")
    t = strip_ws(F.col("line"))
    marker = F.when(t == _GPU_PROCS, 1).when(t == _PS_DATA, 2)
    capture = Window.partitionBy("host", "snapshot_time_epoch")
    running = capture.orderBy("line_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first_procs = F.min(F.when(marker == 1, F.col("line_no"))).over(capture)
    section = (F.when(first_procs.isNull() | (F.col("line_no") < first_procs), F.lit(0))
               .otherwise(F.last("marker", ignorenulls=True).over(running)))
    return (lines.withColumn("marker", marker)
            .withColumn("section", section)
            .filter(F.col("marker").isNull()))


def _comma_pieces(c):
    return F.transform(F.split(c, ","), lambda p: strip_ws(p))


def _gpu_labels(sections: DataFrame) -> DataFrame:
    procs = (sections.filter(F.col("section") == 1)
             .select("host", "snapshot_time_epoch", "line_no", _comma_pieces(F.col("line")).alias("p"))
             .filter(F.size("p") >= 3)
             .select("host", "snapshot_time_epoch", "line_no", F.col("p")[0].alias("pid"),
                     F.col("p")[1].alias("name"), F.col("p")[2].alias("mem")))
    owners = (sections.filter(F.col("section") == 2)
              .select("host", "snapshot_time_epoch", "line_no", ws_tokens(F.col("line")).alias("t"))
              .filter(F.size("t") >= 2)
              .groupBy("host", "snapshot_time_epoch", F.col("t")[0].alias("pid"))
              .agg(F.max_by(F.col("t")[1], "line_no").alias("owner")))
    labelled = procs.join(owners, ["host", "snapshot_time_epoch", "pid"], "left").select(
        "host", "snapshot_time_epoch", "line_no",
        F.concat(F.coalesce(F.col("owner"), F.lit("?")), F.lit(":"), F.col("name"), F.lit("("),
                 F.col("mem"), F.lit("MB)")).alias("label"))
    return (labelled.groupBy("host", "snapshot_time_epoch")
            .agg(F.array_sort(F.collect_list(F.struct("line_no", "label"))).alias("ls"))
            .select("host", "snapshot_time_epoch",
                    F.array_join(F.transform("ls", lambda x: x["label"]), ", ").alias("gpu_processes")))


def gpu_process_owners(captures: DataFrame) -> DataFrame:
    """One label per GPU capture, 'owner:name(memMB)' per GPU process in line
    order joined by ', ', '?' for an unknown owner; NULL with no process."""
    sections = _gpu_sections(captures)
    caps = capture_lines(captures, "gpu").select("host", "snapshot_time_epoch").distinct()
    return caps.join(_gpu_labels(sections), ["host", "snapshot_time_epoch"], "left")


def gpu_device_lines(captures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    sections = _gpu_sections(captures)
    dev = sections.filter(F.col("section") == 0).withColumn("p", _comma_pieces(F.col("line")))
    valid = (F.size("p") >= 5) & F.coalesce(F.col("p")[0].rlike(r"\A[+-]?[0-9]+\z"), F.lit(False))
    return dev.withColumn("valid", valid).withColumn("snapshot_datetime",
                                                     epoch_to_local("snapshot_time_epoch", tz))


def parse_gpu_lines(captures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """GPU captures to one row per device line (5+ comma fields, integer
    index); unreadable metrics are NULL; each device carries the capture's
    process label."""
    dev = gpu_device_lines(captures, tz).filter("valid")
    labels = _gpu_labels(_gpu_sections(captures))
    rows = dev.select("host", F.col("p")[0].try_cast("int").alias("gpu_index"),
                      F.nullif(F.col("p")[1], F.lit("")).alias("gpu_name"),
                      to_number(F.col("p")[2]).alias("utilization_pct"),
                      to_number(F.col("p")[3]).alias("memory_used_mb"),
                      to_number(F.col("p")[4]).alias("memory_total_mb"),
                      "snapshot_time_epoch", "snapshot_datetime")
    return (rows.join(labels, ["host", "snapshot_time_epoch"], "left")
            .select("host", "gpu_index", "gpu_name", "utilization_pct", "memory_used_mb",
                    "memory_total_mb", "gpu_processes", "snapshot_time_epoch", "snapshot_datetime"))


def gpu_line_stats(captures: DataFrame) -> DataFrame:
    return line_stats(gpu_device_lines(captures), "valid")


# ---------------------------------------------------------------- sacct

def _accounting_fields(captures: DataFrame) -> DataFrame:
    lines = capture_lines(captures, "sacct")
    f = F.split(F.col("line"), r"\|", -1)
    return lines.select("snapshot_time_epoch", "line_no", f.alias("f")).filter(F.size("f") >= 12)


def job_step_peak_memory(captures: DataFrame) -> DataFrame:
    """Per capture and parent job id (text before the first '.'), the
    largest peak RSS in GB over the job's own row and its step rows."""
    f = _accounting_fields(captures)
    return (f.select("snapshot_time_epoch", F.substring_index(F.col("f")[0], ".", 1).alias("job_id"),
                     accounting_mem_gb(F.col("f")[5]).alias("rss"))
            .groupBy("snapshot_time_epoch", "job_id").agg(F.max("rss").alias("max_rss_gb")))


def _time_or_null(c):
    t = strip_ws(c)
    return F.when(~t.isin("", "Unknown", "None"), t.try_cast("timestamp_ntz"))


def accounting_rows(captures: DataFrame) -> DataFrame:
    """Job rows of accounting captures with ``line_no`` kept for ordering."""
    f = _accounting_fields(captures)
    jobs = f.filter(~F.col("f")[0].contains(".") & (F.length(F.col("f")[1]) > 0))
    peaks = job_step_peak_memory(captures)
    state = F.get(F.split(strip_ws(F.col("f")[7]), r"\s+"), 0)
    part = strip_ws(F.col("f")[2])
    rows = jobs.select(
        F.col("f")[0].alias("job_id"), F.col("f")[1].alias("username"),
        F.when(part != "", part).alias("partition_name"),
        F.coalesce(strip_ws(F.col("f")[3]).try_cast("int"), F.lit(0)).alias("alloc_cpus"),
        round_even(accounting_mem_gb(F.col("f")[4]), 2).alias("req_mem_gb"),
        round_even(F.coalesce(cpu_time_seconds(F.get(F.col("f"), 12)), F.lit(0.0)), 1).alias("total_cpu_seconds"),
        elapsed_seconds(F.col("f")[6]).alias("elapsed_seconds"),
        F.nullif(state, F.lit("")).alias("state"),
        F.col("f")[8].alias("node_list"),
        _time_or_null(F.col("f")[9]).alias("submit_time"),
        _time_or_null(F.col("f")[10]).alias("start_time"),
        _time_or_null(F.col("f")[11]).alias("end_time"),
        "snapshot_time_epoch", "line_no")
    rows = rows.join(peaks, ["snapshot_time_epoch", "job_id"], "left")
    return rows.select("job_id", "username", "partition_name", "alloc_cpus", "req_mem_gb",
                       round_even(F.coalesce(F.col("max_rss_gb"), F.lit(0.0)), 2).alias("max_rss_gb"),
                       "total_cpu_seconds", "elapsed_seconds", "state", "node_list",
                       "submit_time", "start_time", "end_time", "snapshot_time_epoch", "line_no")


def parse_job_accounting(captures: DataFrame) -> DataFrame:
    """Accounting captures to one typed row per job line and capture:
    memory in GB (2 decimals), elapsed seconds, CPU seconds (1 decimal),
    first word of the state, NULL for empty or unknown times."""
    return accounting_rows(captures).drop("line_no")


# ---------------------------------------------------------------- squeue

# Widths of the node, user and job-id fields of a running-job line; and of lines
# that name only the user.
JOB_FIELDS = (220, 40, 24)
USER_FIELDS = (0, 30, 0)


def parse_running_jobs(captures: DataFrame, fields: tuple[int, int, int] = JOB_FIELDS) -> DataFrame:
    """Fixed-width running-job captures: nodes, user and job id in the given
    widths (220, 40 and 24 characters), then resources ``cpu=..,mem=..``. Lines with no
    node field are skipped; a missing resource is 0; memory without a unit
    is MB."""
    lines = capture_lines(captures, "squeue")
    line = F.col("line")
    res = F.expr(f"substring(line, {sum(fields) + 1})")
    mem_rx = r"mem=([0-9.]+)([KMGTP]?)"
    has_mem = res.rlike(mem_rx)
    mem = resource_mem_gb(F.regexp_extract(res, mem_rx, 1), F.regexp_extract(res, mem_rx, 2))
    rows = lines.select(
        "snapshot_time_epoch", "line_no",
        strip_ws(F.substring(line, 1, fields[0])).alias("nodes"),
        strip_ws(F.substring(line, fields[0] + 1, fields[1])).alias("user"),
        strip_ws(F.substring(line, fields[0] + fields[1] + 1, fields[2])).alias("jobid"),
        F.coalesce(F.regexp_extract(res, r"cpu=([0-9]+)", 1).try_cast("int"), F.lit(0)).alias("cpus"),
        F.when(has_mem, F.coalesce(mem, F.lit(0.0))).otherwise(F.lit(0.0)).alias("mem_gb"))
    return rows.filter(F.length("nodes" if fields[0] else "user") > 0)


# ---------------------------------------------------------------- scontrol

def _kv(key: str):
    """Text after ``key=`` up to white space, the key starting a word."""
    return F.regexp_extract(F.col("line"), rf"(?:^|\s){key}=(\S*)", 1)


def _count(key: str):
    v = _kv(key)
    return F.when(v.rlike(r"\A[0-9]+\z"), v.try_cast("bigint")).otherwise(F.lit(0)).cast("bigint")


def parse_node_state(captures: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Node-state captures to one row per node and minute, for all nodes.
    Missing or non-numeric counts are 0; memory MB / 1024 at 1 decimal;
    an unreadable boot time is NULL."""
    lines = capture_lines(captures, "scontrol").filter(F.length(_kv("NodeName")) > 0)
    parts = _kv("Partitions")
    rows = lines.select(
        "snapshot_time_epoch",
        floor_minutes(epoch_to_local("snapshot_time_epoch", tz), 1).alias("snapshot_datetime"),
        _kv("NodeName").alias("host"),
        _count("CPUAlloc").cast("int").alias("alloc_cpus"),
        _count("CPUTot").cast("int").alias("total_cpus"),
        _count("RealMemory").alias("real_memory_mb"),
        _count("AllocMem").alias("alloc_mem_mb"),
        F.nullif(_kv("State"), F.lit("")).alias("state"),
        _kv("BootTime").try_cast("timestamp_ntz").alias("boot_time"),
        F.when(parts == "", F.array().cast("array<string>")).otherwise(F.split(parts, ",")).alias("partitions"))
    return rows.select("snapshot_time_epoch", "snapshot_datetime", "host", "alloc_cpus", "total_cpus",
                       round_even(F.col("alloc_mem_mb") / 1024.0, 1).alias("alloc_mem_gb"),
                       round_even(F.col("real_memory_mb") / 1024.0, 1).alias("total_mem_gb"),
                       "state", "boot_time", "partitions", "real_memory_mb", "alloc_mem_mb")


# ---------------------------------------------------------------- sacctmgr

def parse_quotas(captures: DataFrame, pool: str = DEFAULT_POOL) -> DataFrame:
    """Per capture and user, the CPU and memory quota on ``pool``; each from
    the last line of that user naming the resource, NULL when none does."""
    lines = capture_lines(captures, "sacctmgr")
    f = F.split(F.col("line"), r"\|", -1)
    kept = (lines.select("snapshot_time_epoch", "line_no", f.alias("f"))
            .filter((F.size("f") >= 3) & (F.length(F.col("f")[0]) > 0) & (F.col("f")[1] == pool)))
    limits = F.col("f")[2]
    cpu_rx, mem_rx = r"cpu=([0-9]+)", r"mem=([0-9.]+)([KMGTP]?)"
    cpu = F.when(limits.rlike(cpu_rx), F.regexp_extract(limits, cpu_rx, 1).try_cast("bigint"))
    mem = F.when(limits.rlike(mem_rx),
                 resource_mem_gb(F.regexp_extract(limits, mem_rx, 1), F.regexp_extract(limits, mem_rx, 2)))
    vals = kept.select("snapshot_time_epoch", F.col("f")[0].alias("user"), "line_no",
                       cpu.alias("cpu"), mem.alias("mem"))
    # max over (line_no, value) structs ignores lines that do not name the resource.
    return (vals.groupBy("snapshot_time_epoch", "user")
            .agg(F.max(F.when(F.col("cpu").isNotNull(), F.struct("line_no", "cpu"))).alias("c"),
                 F.max(F.when(F.col("mem").isNotNull(), F.struct("line_no", "mem"))).alias("m"))
            .select("snapshot_time_epoch", "user", F.col("c.cpu").alias("cpu_max"),
                    F.col("m.mem").alias("mem_max_gb")))


def jobs_by_node(nodes: DataFrame, running: DataFrame) -> DataFrame:
    """Attach to each node of a node-state capture the running jobs placed on
    it (their node list split on ',' includes the node), in line order, with
    memory at 1 decimal; empty when none. Each node is charged the whole job."""
    placed = (running.select("snapshot_time_epoch", "line_no",
                             F.explode(F.split("nodes", ",")).alias("host"),
                             F.struct("user", "jobid", "cpus", round_even("mem_gb", 1).alias("mem_gb")).alias("job"))
              .withColumn("host", strip_ws(F.col("host"))))
    per_node = (placed.groupBy("snapshot_time_epoch", "host")
                .agg(F.array_sort(F.collect_list(F.struct("line_no", "job"))).alias("js"))
                .select("snapshot_time_epoch", "host", F.transform("js", lambda x: x["job"]).alias("jobs")))
    empty = F.array().cast("array<struct<user:string,jobid:string,cpus:int,mem_gb:double>>")
    return (nodes.select("snapshot_time_epoch", "host")
            .join(per_node, ["snapshot_time_epoch", "host"], "left")
            .select("snapshot_time_epoch", "host", F.coalesce(F.col("jobs"), empty).alias("jobs")))
