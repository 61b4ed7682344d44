"""A stored result kept in parts, so that an increment rewrites only what it touches."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grist.streaming.common import hadoop_path


class PartTable:
    """A table below ``folder``, current after every increment.

    An increment writes the parts that it touches to a folder of its own. They
    count once its manifest, which names the folder of every current part, is
    in place; so readers never see half an increment, and a replayed one
    changes nothing. Folders that neither of the last two manifests names are
    removed if this object wrote them. Those of an earlier process stay: each
    restart can leave the parts that were current at the stop.
    """

    def __init__(self, folder: str, schema: str):
        self.folder, self.schema = folder, schema
        self._written: dict[str, set[str]] = {}
        self._manifests: list[int] = []

    def increments(self, spark: SparkSession) -> list[int]:
        """Numbers of the increments whose manifests are kept, ascending."""
        fs, path = hadoop_path(spark, f"{self.folder}/manifests")
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json") and not n.startswith("."))

    def parts(self, spark: SparkSession, before: int | None = None) -> dict[str, str]:
        """Folder of every part, as of the last increment (``before`` the given one)."""
        found = [n for n in self.increments(spark) if before is None or n < before]
        return json.loads(spark.read.text(self._manifest(found[-1])).first()[0]) if found else {}

    def read(self, spark: SparkSession, only: Iterable[str] | None = None, before: int | None = None) -> DataFrame:
        """The current rows, of the parts named in ``only`` if given."""
        parts = self.parts(spark, before)
        paths = [f"{self.folder}/{parts[p]}" for p in (parts if only is None else only) if p in parts]
        return spark.read.schema(self.schema).parquet(*paths) if paths else spark.createDataFrame([], self.schema)

    def replace(self, rows: DataFrame, part: Column, touched: Iterable[str], number: int) -> None:
        """Put ``rows`` in place of the ``touched`` parts, as increment ``number``."""
        spark = rows.sparkSession
        if number in self.increments(spark):
            return
        gone = set(touched)
        parts = {p: where for p, where in self.parts(spark, number).items() if p not in gone}
        name = f"increment-{number}-{uuid.uuid4().hex[:8]}"
        # Rebalancing gives a small part one file and splits a large one over several tasks.
        placed = rows.withColumn("part", part.cast("string")).hint("rebalance", "part")
        placed.write.partitionBy("part").parquet(f"{self.folder}/{name}")
        fs, path = hadoop_path(spark, f"{self.folder}/{name}")
        found = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
        new = {p.removeprefix("part="): f"{name}/{p}" for p in found}
        self._written[name] = set(new.values())

        _, draft = hadoop_path(spark, f"{self.folder}/manifests/.{name}")
        out = fs.create(draft)
        out.write(bytearray(json.dumps(parts | new).encode()))
        out.close()
        if not fs.rename(draft, hadoop_path(spark, self._manifest(number))[1]):
            raise RuntimeError(f"increment {number} of {self.folder} could not be committed")
        self._manifests.append(number)
        self._remove_unused(spark, set((parts | new).values()) | set(self.parts(spark, number).values()))

    def _manifest(self, number: int) -> str:
        return f"{self.folder}/manifests/{number}.json"

    def _remove_unused(self, spark: SparkSession, named: set[str]) -> None:
        for name, parts in list(self._written.items()):
            unused = parts - named
            for folder in [name] if unused == parts else unused:
                fs, path = hadoop_path(spark, f"{self.folder}/{folder}")
                fs.delete(path, True)
            parts -= unused
            if not parts:
                del self._written[name]
        while len(self._manifests) > 2:
            fs, path = hadoop_path(spark, self._manifest(self._manifests.pop(0)))
            fs.delete(path, False)
