"""Tables that streaming jobs keep as one folder per micro-batch.

Writing a batch again replaces its own folder, so a replay changes nothing.
:class:`BatchFolders` merges its folders from time to time, so that reading the
table opens few of them however long the job has run.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

# Batches between two merges.
MERGE_EVERY = 50


def _found(spark: SparkSession, pattern: str) -> list[str]:
    """Names of what the pattern matches in any file system that Spark reads."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [f.getPath().toString() for f in found or []]


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


class BatchFolders:
    """The rows of every batch under ``path``, with ``merge`` applied to those of many batches.

    ``merge`` takes rows of several batches and returns fewer that stand for
    them; it must give the same in whatever steps it is applied. A finished
    ``snapshot=<n>`` stands for all batches up to n. Batch folders that the
    snapshot before the last replaces are removed if this object wrote them: a
    reader that has just chosen its folders still finds them.
    """

    def __init__(self, path: str, merge: Callable[[DataFrame], DataFrame], merge_every: int = MERGE_EVERY):
        self.path, self.merge, self.merge_every = path, merge, merge_every
        self._written: list[int] = []

    def _snapshots(self, spark: SparkSession) -> list[int]:
        """Finished snapshots; the marker is the last file that Spark writes."""
        return sorted(int(f.split("/")[-2].split("=")[1]) for f in _found(spark, f"{self.path}/snapshot=*/_SUCCESS"))

    def folders(self, spark: SparkSession, before: int | None = None) -> list[str]:
        """The folders that make up the table, or its state before a batch."""
        snapshots = [s for s in self._snapshots(spark) if before is None or s < before]
        last = snapshots[-1] if snapshots else -1
        batches = {int(f.rsplit("=", 1)[1]): f for f in _found(spark, f"{self.path}/batch=*")}
        later = [f for n, f in sorted(batches.items()) if n > last and (before is None or n < before)]
        return [f"{self.path}/snapshot={last}"] * bool(snapshots) + later

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, and merge when it is time."""
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")
        self._written.append(batch_id)
        if batch_id % self.merge_every == self.merge_every - 1:
            before = [s for s in self._snapshots(spark) if s < batch_id]
            folders = [*self.folders(spark, batch_id), f"{self.path}/batch={batch_id}"]
            self.merge(self._union(spark, folders)).write.mode("overwrite").parquet(f"{self.path}/snapshot={batch_id}")
            replaced = [n for n in self._written if before and n <= before[-1]]
            for n in replaced:
                _remove(spark, f"{self.path}/batch={n}")
                self._written.remove(n)

    @staticmethod
    def _union(spark: SparkSession, folders: list[str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [spark.read.parquet(f) for f in folders])

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as it is now."""
        return self.merge(self._union(spark, self.folders(spark)))
