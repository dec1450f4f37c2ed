"""Stored tables on plain Parquet, updated without overwriting in place.

A table lives under one root folder::

    root/data/<version>/[day=YYYY-MM-DD/ | key=KEY/]part-*.parquet   immutable data
    root/_manifest/<seq>.json                                        which data is current

Every write puts new files in a fresh ``data/<version>`` folder and then
commits a new manifest naming, per day (or ``*`` for tables kept whole), the
folders that make up the table. Readers take the newest manifest. A job that
stops between the two steps leaves an unreferenced folder and the previous
table intact, so every job can simply be re-run. Old versions are never
removed here; retention belongs to whoever operates the storage.

Day-partitioned tables rewrite only the days a change touches, so refreshing
the trailing day of a year of history writes one or two days; key-partitioned
tables (the job table, by job-id block) likewise rewrite only touched keys.
The manifest remembers the tags of all writes, so a replayed one is skipped.
The batches of a stream, tagged ``name#number``, take one entry: its last number.
"""

from __future__ import annotations

import json
import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The partition of tables kept whole, and of adopted files.
WHOLE = "*"
DAY = "day"
KEY = "key"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _ls(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new file that other readers see whole or not at all."""
    fs, p = _fs(spark, path)
    _, part = _fs(spark, f"{path}.{uuid.uuid4().hex}.part")
    out = fs.create(part, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(part, p):
        raise RuntimeError(f"{path} was written by another job; run this one again")


def _split_tag(tag: str) -> tuple[str, int]:
    name, _, number = tag.partition("#")
    return name, int(number or 0)


def _applied(manifest: dict, tag: str) -> bool:
    name, number = _split_tag(tag)
    return manifest["applied"].get(name, -1) >= number


def _with_tag(manifest: dict, tag: str | None) -> dict:
    if tag is None:
        return manifest["applied"]
    name, number = _split_tag(tag)
    return manifest["applied"] | {name: number}


def _part_name(value) -> str:
    return value.isoformat() if isinstance(value, date) else str(value)


class StoredTable:
    """A versioned Parquet table at ``root`` with schema ``ddl``.

    ``by_day`` names a timestamp column: the table is then partitioned by its
    local date and changes rewrite only the days they touch. ``by_key``
    instead names a column whose values are the partitions (for example a
    block of ids)."""

    def __init__(self, spark: SparkSession, root: str, ddl: str, by_day: str | None = None,
                 by_key: str | None = None):
        self.spark, self.root, self.ddl = spark, root.rstrip("/"), ddl
        self.by_day, self.by_key = by_day, by_key
        self.partitioned = bool(by_day or by_key)

    # -------------------------------------------------------- manifest
    def manifest(self) -> dict:
        names = [n for n in _ls(self.spark, f"{self.root}/_manifest") if n.endswith(".json")]
        if not names:
            return {"seq": 0, "parts": {}, "applied": {}}
        return json.loads(_read_text(self.spark, f"{self.root}/_manifest/{names[-1]}"))

    def _commit(self, manifest: dict) -> None:
        seq = manifest["seq"] + 1
        manifest = dict(manifest, seq=seq)
        _write_text(self.spark, f"{self.root}/_manifest/{seq:012d}.json", json.dumps(manifest, sort_keys=True))

    def applied(self, tag: str) -> bool:
        """Whether a write tagged ``tag`` (for example a stream batch id) is
        already part of the table."""
        return _applied(self.manifest(), tag)

    def last_applied(self, name: str) -> int:
        """The number of the last write tagged ``name#number``, or 0."""
        return self.manifest()["applied"].get(name, 0)

    # -------------------------------------------------------- read
    def read(self, days: list | None = None, manifest: dict | None = None) -> DataFrame:
        """The current table, or only the given partitions (dates of a
        day-partitioned table, key values otherwise); the other partitions'
        files are not even listed. With an earlier ``manifest``, the table as it was then."""
        parts = (manifest or self.manifest())["parts"]
        if days is None or not self.partitioned:
            return self.read_folders(parts)
        wanted = {_part_name(d) for d in days}
        rows = self.read_folders({k: v for k, v in parts.items() if k in wanted})
        if parts.get(WHOLE):
            rows = rows.union(self.read_folders({WHOLE: parts[WHOLE]}).filter(self._partition().isin(*wanted)))
        return rows

    def read_folders(self, parts: dict[str, list[str]]) -> DataFrame:
        """The rows of some folders, given by partition as in the manifest."""
        paths = self._paths(parts)
        return self.spark.read.schema(self.ddl).parquet(*paths) if paths else self.spark.createDataFrame([], self.ddl)

    def _paths(self, parts: dict[str, list[str]]) -> list[str]:
        return [p if ":/" in p else f"{self.root}/{p}" for ps in parts.values() for p in ps]

    def folders(self) -> list[str]:
        """Where the current table's files are."""
        return self._paths(self.manifest()["parts"])

    def days(self) -> list[str]:
        return sorted(k for k, v in self.manifest()["parts"].items() if v)

    # -------------------------------------------------------- write
    def _partition(self) -> Column:
        return (F.to_date(F.col(self.by_day)) if self.by_day else F.col(self.by_key)).cast("string")

    def _write(self, df: DataFrame) -> tuple[str, dict]:
        version = f"data/{uuid.uuid4().hex}"
        target = f"{self.root}/{version}"
        if self.partitioned:
            name = DAY if self.by_day else KEY
            (df.withColumn(name, self._partition())
             .hint("rebalance", name).write.mode("errorifexists").partitionBy(name).parquet(target))
            written = self._written(version)
        else:
            df.write.mode("errorifexists").parquet(target)
            written = {WHOLE: version}
        return version, written

    def _written(self, folder: str) -> dict[str, str]:
        name = DAY if self.by_day else KEY
        return {n.split("=", 1)[1]: f"{folder}/{n}" for n in _ls(self.spark, f"{self.root}/{folder}") if n.startswith(f"{name}=")}

    def prepare(self, df: DataFrame, apart: str) -> tuple[dict[str, str], dict[str, str]]:
        """Write rows that aren't part of the table yet, and return their folders by
        partition: those for ``replace_days``, and those where ``apart`` is true.

        Rows are written as they are dealt to tasks, without a shuffle; each
        partition's should lie in few of them."""
        version, name = f"data/{uuid.uuid4().hex}", DAY if self.by_day else KEY
        (df.withColumn(name, self._partition()).write.mode("errorifexists")
         .partitionBy(apart, name).parquet(f"{self.root}/{version}"))
        return self._written(f"{version}/{apart}=false"), self._written(f"{version}/{apart}=true")

    def adopt(self, folders: list[str], tag: str | None = None) -> None:
        """Make Parquet files that lie elsewhere the whole table, without a copy.

        They belong to no partition (``*``) and are never changed or removed: who
        replaces partitions has to replace ``*`` with them."""
        qualified = [fs.makeQualified(p).toString() for fs, p in (_fs(self.spark, f) for f in folders)]
        current = self.manifest()
        self._commit(dict(current, parts={WHOLE: qualified}, applied=_with_tag(current, tag)))

    def append(self, df: DataFrame, tag: str | None = None) -> bool:
        """Add rows. With ``tag``, a second append under the same tag is
        skipped. Returns whether anything was written."""
        current = self.manifest()
        if tag is not None and _applied(current, tag):
            return False
        _, written = self._write(df)
        parts = {k: list(v) for k, v in current["parts"].items()}
        for key, path in written.items():
            parts.setdefault(key, []).append(path)
        self._commit(dict(current, parts=parts, applied=_with_tag(current, tag)))
        return True

    def merge_folders(self, folders: int = 10) -> list[str]:
        """Rewrite as one folder each partition that appends have spread over
        ``folders`` or more, but for the greatest, which still grows. Returns them.

        Keeps the number of paths a reader lists near the number of days, however
        often rows are appended."""
        parts = self.manifest()["parts"]
        spread = [k for k, paths in parts.items() if len(paths) >= folders and k != max(parts)]
        if spread:
            self.replace_days(self.read(spread), spread)
        return spread

    def replace_days(self, df: DataFrame | dict[str, str], days: list, tag: str | None = None) -> None:
        """Make ``df`` (rows, or folders from ``prepare``) the whole content of the
        given partitions (``days``: dates, or key values); a listed partition
        without rows in ``df`` becomes empty. Other partitions are untouched."""
        current = self.manifest()
        if self.partitioned and current["parts"].get(WHOLE) and WHOLE not in days:
            raise ValueError("adopted files can only be replaced whole")
        written = df if isinstance(df, dict) else self._write(df)[1]
        parts = {k: list(v) for k, v in current["parts"].items()}
        names = {_part_name(d) for d in days}
        for key in names:
            parts[key] = [written[key]] if key in written else []
        for key in written:
            if key not in names:
                raise ValueError(f"rows for partition {key} outside the replaced ones")
        self._commit(dict(current, parts=parts, applied=_with_tag(current, tag)))

    def replace(self, df: DataFrame, tag: str | None = None) -> None:
        """Make ``df`` the whole table (a new version)."""
        current = self.manifest()
        _, written = self._write(df)
        self._commit(dict(current, parts={k: [v] for k, v in written.items()},
                          applied=_with_tag(current, tag)))
