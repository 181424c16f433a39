"""A keyed table on shared storage that is changed without being rewritten.

Every version adds only its own changed rows.  Rows are dealt into buckets by
a hash of their key, and merging (``compact``) rewrites only the buckets that
have gathered many changes, so the cost of a small change does not grow with
the table.  Reading takes, bucket by bucket, the last merged state and the
changes after it, and keeps the last row of each key.

A version counts once its success marker is written; what a stopped write
left behind is passed over, and the same version is written again beside it.
Nothing is deleted, so every version stays readable.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metaharvest.operators.latest import latest_by

_VERSION = re.compile(r"version=(\d+)-\w+")


class VersionedCopy:
    """``schema`` lists columns and types as in SQL.  ``order`` decides which row of a key counts, the greatest one first; it
    may use ``version``, the version that brought a row.  ``buckets`` is fixed
    when a copy is created and should keep a bucket below about a gigabyte."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str], order: Sequence[str] = ("version",), buckets: int = 16
    ) -> None:
        self._spark, self._root, self._keys, self._order, self._buckets = spark, root.rstrip("/"), list(keys), list(order), buckets
        self._schema = T.StructType.fromDDL(f"{schema}, version int")
        self._columns = self._schema.fieldNames()[:-1]

    def _folders(self, kind: str) -> dict[int, str]:
        """The complete folders of a kind by version."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self._root}/{kind}")
        fs = path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[int, str] = {}
        for status in fs.listStatus(path) if fs.exists(path) else []:
            name = _VERSION.fullmatch(status.getPath().getName())
            if name and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                version = int(name[1])
                found[version] = min(found.get(version, "~"), name[0])
        return found

    def _parts(self, kind: str, folder: str) -> dict[int, str]:
        """The buckets that a version's folder holds."""
        jvm = self._spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(f"{self._root}/{kind}/{folder}")
        names = [s.getPath().getName() for s in path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        return {int(n.split("=")[1]): f"{self._root}/{kind}/{folder}/{n}" for n in names if n.startswith("bucket=")}

    def _write(self, rows: DataFrame, kind: str, version: int) -> None:
        rows = rows.withColumn("bucket", F.pmod(F.hash(*self._keys), F.lit(self._buckets)))
        rows.repartition("bucket").write.partitionBy("bucket").parquet(f"{self._root}/{kind}/version={version:08d}-{uuid.uuid4().hex[:8]}")

    def versions(self) -> list[int]:
        """All complete versions, in order."""
        return sorted(self._folders("changes"))

    def commit(self, version: int, rows: DataFrame) -> bool:
        """Add a version with its changed rows; false if it exists already,
        so that a repeated commit changes nothing."""
        if version in self._folders("changes"):
            return False
        self._write(rows.select(*self._columns, F.lit(version).alias("version")), "changes", version)
        return True

    def _state(self, version: int | None) -> tuple[dict[int, str], dict[int, list[str]]]:
        """For each bucket its last merged state and the changes after it."""
        merged: dict[int, tuple[int, str]] = {}
        for v, folder in sorted(self._folders("merged").items()):
            if version is None or v <= version:
                merged |= {bucket: (v, path) for bucket, path in self._parts("merged", folder).items()}
        changes = defaultdict(list)
        for v, folder in sorted(self._folders("changes").items()):
            if version is None or v <= version:
                for bucket, path in self._parts("changes", folder).items():
                    if bucket not in merged or v > merged[bucket][0]:
                        changes[bucket].append(path)
        return {bucket: path for bucket, (_, path) in merged.items()}, changes

    def _rows(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self._spark.createDataFrame([], self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def read(self, version: int | None = None) -> DataFrame:
        """The table as of a version, by default the newest."""
        merged, changes = self._state(version)
        rows = self._rows([*merged.values(), *(path for paths in changes.values() for path in paths)])
        return latest_by(rows, self._keys, self._order).select(*self._columns)

    def compact(self, most: int = 8) -> list[int]:
        """Merge the buckets with more than ``most`` changes; returns them."""
        versions = self.versions()
        merged, changes = self._state(versions[-1] if versions else None)
        due = sorted(bucket for bucket, paths in changes.items() if len(paths) > most)
        if due:
            rows = self._rows([path for b in due for path in (*([merged[b]] if b in merged else []), *changes[b])])
            self._write(latest_by(rows, self._keys, self._order), "merged", versions[-1])
        return due
