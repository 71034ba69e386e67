"""Tables in a storage folder that outlive the process that wrote them.

A table needs no catalog, only a place and a name.  Its rows lie in part
folders, one for each load and pickup month.  A small pointer file lists those
that make up the table, and a new version of the table is a new pointer
file, put in the old one's place by a single rename.  So readers see the old or
the new rows, never a mix, and a load that stops leaves the old table as it
was.  Parts that no pointer lists any more stay for readers still at work; to
remove them is up to the table's owner.  One process at a time may change a table.
"""

from __future__ import annotations

import json
import posixpath
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.sources.tables import conform_schema

POINTER = "current.json"
MONTH = "_month"
#: The month of rows without a date.
UNDATED = "none"

Parts = dict[str, list[str]]


def _replace_file(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` beside ``path`` and rename it there, in place of what there was."""
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    fs_package = jvm.org.apache.hadoop.fs
    target, draft = fs_package.Path(path), fs_package.Path(f"{path}.{uuid.uuid4().hex}")
    out = draft.getFileSystem(conf).create(draft)
    out.write(bytearray(text.encode()))
    out.close()
    target = target.getFileSystem(conf).makeQualified(target)
    options = spark.sparkContext._gateway.new_array(fs_package.Options.Rename, 1)
    options[0] = fs_package.Options.Rename.OVERWRITE
    fs_package.FileContext.getFileContext(target.toUri(), conf).rename(target.getFileSystem(conf).makeQualified(draft), target, options)


def table_parts(spark: SparkSession, place: str, name: str) -> Parts:
    """The part folders of each month (``2026-01``, or ``none`` without a date); empty if there is no such table."""
    try:
        found = spark.read.text(posixpath.join(place, name, POINTER), wholetext=True).first()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    return json.loads(found[0])


def point(spark: SparkSession, place: str, name: str, parts: Parts) -> None:
    """Make ``parts`` the table's contents, as one change."""
    _replace_file(spark, posixpath.join(place, name, POINTER), json.dumps(parts, indent=1, sort_keys=True))


def write_parts(df: DataFrame, place: str, name: str, schema: T.StructType, date: str) -> Parts:
    """Write rows beside the table, by the month of ``date``, without making them part of it."""
    spark, folder = df.sparkSession, posixpath.join("parts", uuid.uuid4().hex)
    rows = conform_schema(df, schema)
    month = F.coalesce(F.date_format(F.to_date(date), "yyyy-MM"), F.lit(UNDATED))
    path = posixpath.join(place, name, folder)
    rows.withColumn(MONTH, month).write.partitionBy(MONTH).parquet(path)
    written = spark.read.schema(f"{MONTH} string").parquet(path).select(MONTH).distinct().collect()  # one row a month
    return {m: [posixpath.join(folder, f"{MONTH}={m}")] for (m,) in written}


def replace_lasting(df: DataFrame, place: str, name: str, schema: T.StructType, date: str) -> None:
    """Make the rows of ``df`` the whole table."""
    point(df.sparkSession, place, name, write_parts(df, place, name, schema, date))


def read_lasting(spark: SparkSession, place: str, name: str, schema: T.StructType) -> DataFrame:
    """The table's rows as of now; fails if it was never written."""
    parts = table_parts(spark, place, name)
    if not parts and not _exists(spark, posixpath.join(place, name, POINTER)):
        raise ValueError(f"no table {name} in {place}")
    folders = [posixpath.join(place, name, p) for month in sorted(parts) for p in parts[month]]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)
