"""CSV delivery files: ``<root>/file_date=<yyyy-MM-dd>/part-*.csv``, or ``<root>/<yyyy-MM-dd>/movie.csv``.

Delivered text can hold commas, doubled quotes and line breaks inside quoted
fields, so files are written with every field quoted and read back with
``multiLine`` and ``escape='"'``. Fields bind by position to the declared schema.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marquee.operators.tables import spread_over_files

LINES_PER_FILE = 250_000
DATE_FOLDERS = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _by_files(df: DataFrame, batch_column: str, files_per_batch: int | None) -> DataFrame:
    """Deal the rows of each batch to as many tasks, and so files, as its size asks for."""
    if files_per_batch is None:
        counts = {r[0]: r[1] for r in df.groupBy(batch_column).count().collect()}
        return spread_over_files(df, batch_column, counts, LINES_PER_FILE)
    salted = df.withColumn("_file", F.pmod(F.xxhash64(*df.columns), F.lit(files_per_batch)))
    return salted.repartition(batch_column, "_file").drop("_file")


def land_csv_deliveries(df: DataFrame, root: str, batch_column: str = "file_date",
                        files_per_batch: int | None = None) -> None:
    """Write each batch of ``df`` as CSV files under ``root/<batch_column>=<value>``.

    A file with line breaks in its fields cannot be split on reading, so a
    batch gets one file per ``LINES_PER_FILE`` rows unless ``files_per_batch`` is given.
    """
    (_by_files(df, batch_column, files_per_batch).write.mode("append").options(**CSV_WRITE_OPTIONS)
     .partitionBy(batch_column).csv(root))


def land_dated_files(df: DataFrame, root: str, file_name: str, batch_column: str = "file_date") -> None:
    """Write each batch of ``df`` as ``root/<batch date>/<file_name>``, without the batch column.

    ``file_name`` is a folder of part files, so a large delivery is written and read by
    several tasks. All batches are written in one job to a folder of this call, and
    then put in place; a date that already has the file is an error.
    """
    spark = df.sparkSession
    landing = f"{root}/_landing-{uuid.uuid4().hex}"
    _by_files(df, batch_column, None).write.options(**CSV_WRITE_OPTIONS).partitionBy(batch_column).csv(landing)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(landing).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for folder in files.listStatus(path(landing)):
        name = folder.getPath().getName()
        if not name.startswith(f"{batch_column}="):
            continue
        target = path(f"{root}/{name.split('=', 1)[1]}/{file_name}")
        files.mkdirs(target.getParent())
        if files.exists(target) or not files.rename(folder.getPath(), target):
            raise FileExistsError(str(target))
    files.delete(path(landing), True)


def read_dated_files(spark: SparkSession, root: str, file_name: str, schema: StructType,
                     dates: list[str] | None = None) -> DataFrame:
    """Read ``root/<date>/<file_name>`` of all dates, or of ``dates``, with the date as ``file_date``.

    Fields bind by position and keep their text as it is; an empty field is null.
    """
    folders = [f"{root}/{date}/{file_name}" for date in dates] if dates else f"{root}/{DATE_FOLDERS}/{file_name}"
    lines = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(folders)
    date = F.regexp_extract("_metadata.file_path", r"/(\d{4}-\d{2}-\d{2})/" + re.escape(file_name) + "(/[^/]*)?$", 1)
    return lines.select(*[F.when(F.col(c) != "", F.col(c)).alias(c) for c in schema.fieldNames()], date.alias("file_date"))


def read_csv_delivery(spark: SparkSession, root: str, schema: StructType,
                      batch_column: str = "file_date", batch: str | None = None,
                      options: dict | None = None) -> DataFrame:
    """Read delivered CSV with ``schema`` plus the batch column taken from the folder name.

    With ``batch`` given only that batch's folder is listed and read.
    """
    opts = dict(CSV_READ_OPTIONS)
    opts.update(options or {})
    if batch is not None:
        df = spark.read.options(**opts).schema(schema).csv(f"{root}/{batch_column}={batch}")
        return df.withColumn(batch_column, F.lit(batch))
    return spark.read.options(**opts).schema(with_batch_column(schema, batch_column)).csv(root)


def with_batch_column(schema: StructType, batch_column: str = "file_date") -> StructType:
    """``schema`` followed by the string batch column read from folder names."""
    return StructType(list(schema.fields) + [StructField(batch_column, StringType(), True)])
