"""A keyed Parquet table that is replaced part by part and never half-written.

Rows are grouped in parts by a function of their key.  An update reads the
parts that its rows fall in, writes their new state to a new version folder and
then writes a log entry that names the folder of every part.  Readers follow the
newest log entry alone, so an update that fails or crashes anywhere leaves the table
as it was, and running it again completes it.  Of two updates at the same time, the
second to finish fails.

Only a missing path counts as an empty table; any other read error stops the
update.  An instance removes its own version folders once no part uses them, so
use a DataFrame from ``read`` before the next update.
"""

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, schema: str, part: Callable[[], Column]):
        self.spark, self.path, self.schema, self._part = spark, path, schema, part
        self._made: set[str] = set()

    def _at(self, name: str):
        """A path below the table's, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _newest(self) -> tuple[int, dict[int, str]]:
        """The newest version's number and each part's folder; there are only as many entries as parts."""
        log, files = self._at("log")
        versions = [f.getPath().getName() for f in files.listStatus(log)] if files.exists(log) else []
        newest = max((int(v) for v in versions if v.isdecimal()), default=0)
        if not newest:
            return 0, {}
        java = self.spark._jvm.java.io
        reader = java.BufferedReader(java.InputStreamReader(files.open(self._at(f"log/{newest}")[0]), "UTF-8"))
        try:
            return newest, {int(part): folder for part, folder in json.loads(reader.readLine()).items()}
        finally:
            reader.close()

    def _rows(self, folders: dict[int, str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        data = f"{self.path}/data"
        names = self.spark.createDataFrame([], self.schema).columns
        return (self.spark.read.schema(f"{self.schema}, folder string, part int").option("basePath", data)
                .parquet(*[f"{data}/folder={f}/part={p}" for p, f in sorted(folders.items())]).select(*names))

    def _parts(self, rows: DataFrame) -> list[int]:
        return [r.part for r in rows.select(self._part().alias("part")).distinct().collect()]

    def read(self, beside: DataFrame | None = None) -> DataFrame:
        """All rows, or those of the parts that the rows of ``beside`` fall in."""
        folders = self._newest()[1]
        if beside is None:
            return self._rows(folders)
        return self._rows({p: folders[p] for p in self._parts(beside) if p in folders})

    def update(self, rows: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace every part that ``rows`` fall in by ``combine(stored rows of those parts, rows)``."""
        rows = rows.persist()
        try:
            parts = self._parts(rows)
            if not parts:
                return
            version, folders = self._newest()
            merged = combine(self._rows({p: f for p, f in folders.items() if p in parts}), rows)
            folder = uuid.uuid4().hex
            # Rebalancing by part writes files of even size, whatever the number of tasks.
            (merged.withColumn("part", self._part()).hint("rebalance", "part")
             .write.partitionBy("part").parquet(f"{self.path}/data/folder={folder}"))
            folders |= dict.fromkeys(parts, folder)
            self._commit(version + 1, folders)
            self._made.add(folder)
            self._remove_unused(folders)
        finally:
            rows.unpersist()

    def _commit(self, version: int, folders: dict[int, str]) -> None:
        """Write the entry beside the log and move it in whole, unless that version is there already."""
        written, files = self._at(f"entry-{uuid.uuid4().hex}")
        out = files.create(written)
        out.write(json.dumps(folders).encode())
        out.close()
        log, entry = self._at("log")[0], self._at(f"log/{version}")[0]
        files.mkdirs(log)
        if files.exists(entry) or not files.rename(written, entry):
            files.delete(written, False)
            raise RuntimeError(f"{self.path} was updated at the same time; run this update again")

    def _remove_unused(self, folders: dict[int, str]) -> None:
        for folder in self._made - set(folders.values()):
            path, files = self._at(f"data/folder={folder}")
            files.delete(path, True)
            self._made.discard(folder)
