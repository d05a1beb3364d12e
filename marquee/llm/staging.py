"""Intermediate tables in the shared working folder.

A staged table cuts lineage: later steps read its files, so a lost executor
costs a re-read, not a recomputation. Shuffle files of the step that wrote it
are released at once.
"""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_work_folder

_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(_RELEASE_SHUFFLES, "false")
    spark.conf.set(_RELEASE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(folder)
    finally:
        spark.conf.set(_RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(folder)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder under ``spark.checkpoint.dir`` and read it back."""
    return _write(df, new_work_folder(df.sparkSession, purpose))


class PassingTables:
    """Staged tables that only the steps within a ``with`` block read; they are removed at its end.

    What the block returns must not read them: stage it with ``staged`` first.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folders: list[str] = []

    def __enter__(self) -> PassingTables:
        return self

    def staged(self, df: DataFrame, purpose: str) -> DataFrame:
        folder = new_work_folder(self.spark, purpose)
        self.folders.append(folder)
        return _write(df, folder)

    def __exit__(self, kind: type | None, error: BaseException | None, trace: TracebackType | None) -> None:
        self.remove()

    def remove(self) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for folder in self.folders:
            path(folder).getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path(folder), True)
