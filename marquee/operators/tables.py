"""Lake tables: Parquet folders registered as external tables, with row-level changes.

Parquet has no MERGE or DELETE, so changes are partition rewrites:

* keyed upsert - the source is staged once as Parquet, its keys are validated in one
  aggregation that also finds the partitions it touches, then only those target
  partitions are read, anti-joined with the source on the key, unioned with it
  and written back with dynamic partition overwrite. Every caller's key includes
  the partition column, so a row never moves between partitions and the cost is
  that of the touched batches, not of the table's history;
* partition reload and delete - a static overwrite of the named partitions;
* full overwrite, create-as-select and compaction.

Writes commit per partition folder through Spark's file committer. They are not
atomic across partitions and readers are not isolated from a running write; run
one writer per table and replay a batch's delivery to recover from a failure.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.session import new_work_folder

_VALUE = re.compile(r"^[0-9A-Za-z_\-:. ]+$")
# Most rows in a Parquet row group. The writer guesses from the bytes per row when to measure its buffers again.
# Where many equal rows take less than a byte each, that guess fails in long row groups: it measures after every row.
ROW_GROUP_LIMIT = "parquet.block.row.count.limit"


class KeyViolation(ValueError):
    """A write would store a null or repeated key."""


class SchemaMismatch(ValueError):
    """A write's columns or types differ from the table's."""


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def _literal(value: str) -> str:
    if not _VALUE.match(value):
        raise ValueError(f"unsupported partition value {value!r}")
    return f"'{value}'"


class Lake:
    """External Parquet tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None,
                 compression: str = "zstd", rows_per_file: int = 2_000_000):
        self.spark = spark
        self.rows_per_file = rows_per_file
        self.root = root.rstrip("/")
        self.database = database or f"marquee_{uuid.uuid4().hex[:10]}"
        self.compression = compression
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "lake") -> "Lake":
        """A new, empty lake in its own folder under the shared checkpoint root."""
        return cls(spark, new_work_folder(spark, purpose))

    # -- catalog
    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def columns(self, table: str) -> list[str]:
        return self.read(table).columns

    def partitions(self, table: str) -> list[str]:
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]

    def _has_files(self, folder: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        fs = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.exists(path) and len(fs.listStatus(path)) > 0

    def _create(self, table: str, schema: StructType, partition_col: str | None, rows_per_group: int | None = None) -> None:
        """Register the table; a folder written by an earlier session is attached as it is."""
        existed = self._has_files(self.path(table))
        parts = f"PARTITIONED BY (`{partition_col}`)" if partition_col else ""
        groups = f", '{ROW_GROUP_LIMIT}' '{rows_per_group}'" if rows_per_group else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({_ddl(schema)}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic', compression '{self.compression}'{groups}) "
            f"{parts} LOCATION '{self.path(table)}'")
        if partition_col and existed:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")

    def register(self, table: str, schema: StructType, partition_col: str | None = None) -> DataFrame:
        """Attach a table folder written earlier (for example by another session) and read it."""
        if not self.exists(table):
            self._create(table, schema, partition_col)
        return self.read(table)

    def _check_schema(self, table: str, df: DataFrame) -> DataFrame:
        target = self.read(table).schema
        got = {f.name: f.dataType for f in df.schema.fields}
        want = {f.name: f.dataType for f in target.fields}
        if got != want:
            raise SchemaMismatch(f"{table}: columns {sorted(got.items())} do not match "
                                 f"{sorted(want.items())}")
        return df.select(target.fieldNames())

    # -- staging
    def _stage(self, df: DataFrame) -> tuple[DataFrame, str]:
        """Write ``df`` once as compressed Parquet under ``_staging`` and read it back.

        Validation and the table write then read the same rows, lineage is cut,
        and a lost executor re-reads staged files instead of recomputing inputs.
        """
        folder = f"{self.root}/_staging/{uuid.uuid4().hex}"
        df.write.option("compression", self.compression).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder), folder

    def _unstage(self, folder: str) -> None:
        """Remove a staging folder this lake created in the same run."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    @contextmanager
    def staged(self, df: DataFrame) -> Iterator[DataFrame]:
        """``df`` written once and read back, for steps that use its rows several times; removed afterwards."""
        rows, folder = self._stage(df)
        try:
            yield rows
        finally:
            self._unstage(folder)

    # -- writes
    def overwrite(self, df: DataFrame, table: str, rows_per_group: int | None = None) -> DataFrame:
        """Full load: create the table or replace all of its rows.

        Row groups of a table created here hold ``rows_per_group`` rows at most, now and in later writes.
        """
        if not self.exists(table):
            self._create(table, df.schema, None, rows_per_group)
        df = self._check_schema(table, df)
        df.write.insertInto(self.name(table), overwrite=True)
        return self.read(table)

    def create_as_select(self, df: DataFrame, table: str, rows_per_group: int | None = None) -> DataFrame:
        """Store ``df`` as a new unpartitioned table; fail if the table exists.

        Its row groups hold ``rows_per_group`` rows at most, now and in later writes.
        """
        if self.exists(table) or self._has_files(self.path(table)):
            raise FileExistsError(f"table {self.database}.{table} already exists")
        self._create(table, df.schema, None, rows_per_group)
        df.write.insertInto(self.name(table))
        return self.read(table)

    def upsert(self, df: DataFrame, table: str, keys: list[str], partition_col: str) -> DataFrame:
        """Keyed upsert: replace matched rows, insert new ones, keep the rest.

        ``keys`` must include ``partition_col``. Null or repeated source keys are
        rejected before anything is written. Returns the table.
        """
        if partition_col not in keys:
            raise ValueError("the merge key must include the partition column")
        if not self.exists(table) and self._has_files(self.path(table)):
            self._create(table, df.schema, partition_col)
        if self.exists(table):
            df = self._check_schema(table, df)
        staged, folder = self._stage(df)
        try:
            counts = _touched_partitions(staged, keys, partition_col)
        except ValueError:
            self._unstage(folder)
            raise
        if not self.exists(table):
            self._create(table, df.schema, partition_col)
            if counts:
                spread_over_files(staged, partition_col, counts, self.rows_per_file).write.insertInto(
                    self.name(table))
        elif counts:
            current = self.read(table).where(F.col(partition_col).isin(list(counts)))
            merged = (current.join(staged, keys, "left_anti").unionByName(staged)
                      .select(self.columns(table)))
            # What is written is the partition with the source's rows, not the source alone.
            for value, rows in current.groupBy(partition_col).count().collect():
                counts[value] += rows
            spread_over_files(merged, partition_col, counts, self.rows_per_file).write.insertInto(
                self.name(table), overwrite=True)
        self._unstage(folder)
        return self.read(table)

    def key_changes(self, df: DataFrame, table: str, keys: list[str], partition_col: str,
                    ignored: tuple[str, ...] = ()) -> DataFrame:
        """What an upsert of ``df`` would do to each of its keys: ``keys`` and ``change``.

        ``change`` is 'inserted', 'changed' or 'unchanged'; columns in ``ignored``, such as
        load times, make no change, and null equals only null. Must be read before the upsert writes.
        """
        values = [c for c in df.columns if c not in (*keys, *ignored)]
        new = df.select(*keys, F.struct(*values).alias("new"))
        if not self.attached(table, partition_col):
            return new.select(*keys, F.lit("inserted").alias("change"))
        touched = df.select(partition_col).distinct()
        old = (self.read(table).join(F.broadcast(touched), partition_col, "left_semi")
               .select(*keys, F.struct(*values).alias("old"), F.lit(True).alias("stored")))
        change = (F.when(F.col("stored").isNull(), "inserted").when(F.col("new").eqNullSafe(F.col("old")), "unchanged")
                  .otherwise("changed"))
        return new.join(old, keys, "left").select(*keys, change.alias("change"))

    def reload_partitions(self, df: DataFrame, table: str, keys: list[str] | None, partition_col: str,
                          values: list[str]) -> DataFrame:
        """Replace partitions ``values`` with exactly the rows of ``df``.

        Rows missing from ``df`` disappear from those partitions; a value with no
        rows in ``df`` leaves its partition empty. Other partitions are untouched.
        """
        if not self.exists(table) and self._has_files(self.path(table)):
            self._create(table, df.schema, partition_col)
        if self.exists(table):
            df = self._check_schema(table, df)
        staged, folder = self._stage(df)
        try:
            counts = _touched_partitions(staged, keys, partition_col)
            stray = sorted(set(counts) - set(values))
            if stray:
                raise ValueError(f"rows for partitions {stray} outside the reload {values}")
        except ValueError:
            self._unstage(folder)
            raise
        if not self.exists(table):
            self._create(table, df.schema, partition_col)
        emptied = set(values) - set(counts)
        if emptied:
            present = {p.split("=", 1)[1] for p in self.partitions(table)}
            for value in sorted(emptied & present):
                self._empty_partition(table, partition_col, value)
        if counts:
            spread_over_files(staged.select(self.columns(table)), partition_col, counts,
                    self.rows_per_file).write.insertInto(self.name(table), overwrite=True)
        self._unstage(folder)
        return self.read(table)

    def store_partition(self, df: DataFrame, table: str, partition_col: str, value: str,
                        rows_per_group: int | None = None) -> DataFrame:
        """Replace one partition by ``df``, which lacks the partition column and must not read that partition.

        Rows go straight to the partition's folder, without the sort of a write to many partitions,
        in row groups of ``rows_per_group`` rows at most.
        """
        if not self.attached(table, partition_col):
            self._create(table, StructType([*df.schema.fields, StructField(partition_col, StringType())]), partition_col)
        groups = {ROW_GROUP_LIMIT: rows_per_group} if rows_per_group else {}
        (df.write.mode("overwrite").options(compression=self.compression, **groups)
         .parquet(f"{self.path(table)}/{partition_col}={value}"))
        self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS PARTITION (`{partition_col}` = {_literal(value)})")
        self.spark.catalog.refreshTable(self.name(table))
        return self.read(table)

    def replace_partitions(self, df: DataFrame, table: str, partition_col: str,
                           values: list[str]) -> DataFrame:
        """Replace partitions ``values`` with the rows of ``df``, with no key check.

        For tables without a key, such as quarantines of rejected rows.
        """
        return self.reload_partitions(df, table, None, partition_col, values)

    def attached(self, table: str, partition_col: str) -> bool:
        """Whether the table is there; a folder written by an earlier session is attached first."""
        if self.exists(table):
            return True
        if not self._has_files(self.path(table)):
            return False
        stored = self.spark.read.parquet(self.path(table)).schema
        self._create(table, StructType([StructField(f.name, StringType()) if f.name == partition_col else f
                                        for f in stored]), partition_col)
        return True

    def delete_partition(self, table: str, partition_col: str, value: str) -> None:
        """Remove every row of one partition; absent tables and partitions are a no-op."""
        if not self.attached(table, partition_col):
            return
        spec = f"PARTITION (`{partition_col}` = {_literal(value)})"
        if not self.spark.sql(f"SHOW PARTITIONS {self.name(table)} {spec}").take(1):
            return
        self._empty_partition(table, partition_col, value)

    def _empty_partition(self, table: str, partition_col: str, value: str) -> None:
        spec = f"PARTITION (`{partition_col}` = {_literal(value)})"
        schema = self.read(table).schema
        empty = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`"
                          for f in schema.fields if f.name != partition_col)
        self.spark.sql(f"INSERT OVERWRITE {self.name(table)} {spec} SELECT {empty} WHERE false")
        self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {spec}")

    def store_sorted(self, df: DataFrame, table: str, partition_col: str, order: list[Column]) -> DataFrame:
        """Replace the partitions present in ``df``, each stored in ``order`` over its files by name.

        Rows are dealt out by range, so a large partition is sorted by several tasks; ``order``
        should end in columns that part equal rows. The partition column must not be null.
        """
        if not self.attached(table, partition_col):
            self._create(table, df.schema, partition_col)
        with self.staged(self._check_schema(table, df)) as rows:
            counts = _touched_partitions(rows, None, partition_col)
            if counts:
                files = sum(max(1, -(-n // self.rows_per_file)) for n in counts.values())
                # Known not to be null, the partition column needs no conversion that would undo the order.
                rows = rows.withColumn(partition_col, F.coalesce(partition_col, F.lit("")))
                (rows.repartitionByRange(files, partition_col, *order).sortWithinPartitions(partition_col, *order)
                 .write.insertInto(self.name(table), overwrite=True))
        return self.read(table)

    def store_in_parts(self, df: DataFrame, table: str, column: str, parts: int) -> DataFrame:
        """Create or replace ``table``, divided into ``parts`` by a hash of ``column`` and sorted by it.

        Tables stored alike join and aggregate by ``column`` without a shuffle.
        """
        (df.repartition(parts, column).write.bucketBy(parts, column).sortBy(column).mode("overwrite").format("parquet")
         .option("compression", self.compression).option("path", self.path(table)).saveAsTable(f"{self.database}.{table}"))
        return self.read(table)

    def compact(self, table: str, partition_col: str) -> DataFrame:
        """Rewrite every partition into as few files as ``rows_per_file`` allows, rows unchanged.

        The rows are staged first, so the rewrite never reads files it replaces.
        """
        rows, folder = self._stage(self.read(table))
        counts = _touched_partitions(rows, None, partition_col)
        if counts:
            spread_over_files(rows.select(self.columns(table)), partition_col, counts,
                    self.rows_per_file).write.insertInto(self.name(table), overwrite=True)
        self._unstage(folder)
        return self.read(table)


def _touched_partitions(staged: DataFrame, keys: list[str] | None,
                        partition_col: str) -> dict[str, int]:
    """Validate keys in one aggregation; return rows per partition value present.

    Only one summary row per touched partition reaches the driver. Without
    ``keys`` only the partition values and their row counts are found.
    """
    if keys is None:
        summary = (staged.groupBy(partition_col).agg(F.count(F.lit(1)).alias("rows"))
                   .collect())
        if any(r[partition_col] is None for r in summary):
            raise KeyViolation(f"null values in partition column {partition_col}")
        return {r[partition_col]: r["rows"] for r in summary}
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(k).isNull()
    summary = (staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
               .groupBy(partition_col)
               .agg(F.max("n").alias("max_n"), F.count_if(null_key).alias("null_keys"),
                    F.sum("n").alias("rows"))
               .collect())
    for row in summary:
        if row["null_keys"]:
            raise KeyViolation(f"null key values in partition {row[partition_col]!r}")
        if row["max_n"] > 1:
            raise KeyViolation(f"repeated key values in partition {row[partition_col]!r}")
    return {row[partition_col]: row["rows"] for row in summary}


def spread_over_files(df: DataFrame, partition_col: str, counts: dict[str, int],
            rows_per_file: int) -> DataFrame:
    """Distribute rows so each partition is written by ``ceil(rows / rows_per_file)`` tasks.

    A small partition becomes one file; a large one is split evenly by a hash of
    the whole row, so no single task writes a hot batch and files stay bounded.
    """
    files = {v: max(1, -(-n // rows_per_file)) for v, n in counts.items()}
    total = max(1, sum(files.values()))
    if all(k == 1 for k in files.values()):
        return df.repartition(total, partition_col)
    pairs = [x for v, k in sorted(files.items()) for x in (F.lit(v), F.lit(k))]
    per_value = F.coalesce(F.element_at(F.create_map(*pairs), F.col(partition_col)), F.lit(1))
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), per_value)
    return df.repartition(total, partition_col, salt)
