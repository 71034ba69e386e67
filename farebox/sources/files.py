"""Parquet scans that remember where each row sat in its file.

"First row" rules (keep-first dedup, previews, quarantine positions) need the
order rows had in the delivered files.  Spark does not keep that order
through a shuffle, so the scan records it explicitly from the file metadata:
``_file_path`` and ``_row_index`` identify every row, and files are ordered
by path.  Unlike ``monotonically_increasing_id`` this does not depend on how
the files are split into tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.schema import RAW_REQUIRED, RAW_TIME_COLUMNS

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"
POSITION_COLUMNS = [FILE_PATH, ROW_INDEX]

# Largest number of input files whose offset table is broadcast; one small
# row per file.  Beyond it the offsets are joined with a shuffle.
MAX_BROADCAST_FILES = 200_000
#: Footers that Spark's own reader is asked for at the same time.
FOOTERS_AT_ONCE = 16


def scan_parquet(spark: SparkSession, paths: str | Iterable[str], schema: T.StructType | None = None) -> DataFrame:
    """Read Parquet files with all their columns plus their file position.

    ``_file_path`` and ``_row_index`` are taken from the scan's hidden
    ``_metadata`` column, so they are exact for any split size.  Column
    pruning and filter pushdown still reach the files.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(*paths)
    return df.select(
        "*",
        F.col("_metadata.file_path").alias(FILE_PATH),
        F.col("_metadata.row_index").alias(ROW_INDEX),
    )


def _footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for uri in batch.column("file").to_pylist():
            where, path = fs.FileSystem.from_uri(uri)
            with where.open_input_file(path) as f:
                columns = str(pq.read_schema(f).remove_metadata())
            yield pa.RecordBatch.from_pydict({"file": [uri], "columns": [columns]})


def scan_by_schema(spark: SparkSession, paths: str | Iterable[str]) -> list[DataFrame]:
    """Scans of the Parquet files, one for each schema that occurs among them.

    Spark takes the schema of one file for all, so a column that another file
    lacks would read as NULL.  Footers are read only if there is more than one
    file: in tasks from mounted folders, and by Spark's own reader from object
    stores and other file systems, whose access only Spark's settings know.
    """
    whole = scan_parquet(spark, paths)
    files = whole.inputFiles()
    if len(files) < 2:
        return [whole]
    if all(urlsplit(f).scheme == "file" for f in files):
        listed = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 200))
        footers = listed.mapInArrow(_footers, "file string, columns string")
    else:
        columns = lambda f: (f, spark.read.parquet(unquote(f)).schema.simpleString())
        with ThreadPoolExecutor(FOOTERS_AT_ONCE) as pool:
            footers = spark.createDataFrame(list(pool.map(columns, files)), "file string, columns string")
    groups = footers.groupBy("columns").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("files").collect()
    return [whole] if len(groups) == 1 else [scan_parquet(spark, [unquote(f) for f in g["files"]]) for g in groups]


def merge_scans(scans: list[DataFrame], declared: T.StructType) -> DataFrame:
    """All rows of ``scans``; if there are several, declared columns get their declared types."""
    if len(scans) == 1:
        return scans[0]
    types = {f.name: f.dataType for f in declared.fields}
    typed = [s.select([F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in s.columns]) for s in scans]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), typed)


def data_columns(df: DataFrame) -> list[str]:
    """Columns of the files themselves, without the position columns a scan adds."""
    extra = set(POSITION_COLUMNS) | {"row_position"}
    return [c for c in df.columns if c not in extra]


def file_offsets(df: DataFrame) -> DataFrame:
    """Per input file: the number of rows in all files before it (files by path).

    Row counts per file are aggregated without reading data columns; the
    running sum runs over one row per file.
    """
    counts = df.groupBy(FILE_PATH).agg(F.count(F.lit(1)).alias("_file_rows"))
    before = Window.orderBy(FILE_PATH).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        FILE_PATH, F.coalesce(F.sum("_file_rows").over(before), F.lit(0)).cast("long").alias("_file_offset")
    )


def with_row_position(df: DataFrame, name: str = "row_position", files: DataFrame | None = None) -> DataFrame:
    """Add a zero-based position over all files: files by path, then row.

    ``files`` is the full scan the positions count over (default ``df``
    itself; pass the source scan when ``df`` holds only some of its rows).
    The offset table has one row per file; it is broadcast when the number
    of input files is within ``MAX_BROADCAST_FILES`` and shuffled otherwise.
    """
    files = df if files is None else files
    n_files = len(files.inputFiles())
    if n_files == 1:
        # One file: its row index is already the position; no counting pass.
        return df.withColumn(name, F.col(ROW_INDEX))
    offsets = file_offsets(files)
    if n_files <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return df.join(offsets, FILE_PATH).withColumn(name, F.col("_file_offset") + F.col(ROW_INDEX)).drop("_file_offset")


def _type_name(dt: T.DataType) -> str:
    return dt.simpleString().upper()


def _usable(column: str, dt: T.DataType | None) -> bool:
    if dt is None:
        return False
    if column in RAW_TIME_COLUMNS:
        return isinstance(dt, (T.TimestampType, T.TimestampNTZType))
    return isinstance(dt, T.NumericType)


def raw_schema_report(spark: SparkSession, *schemas: T.StructType) -> DataFrame:
    """One row per required raw column: present, Spark type as read, usable.

    With several schemas, a column is present or usable if it is so in all of
    them, and differing types are listed.  Names match exactly, case included.
    Extra columns are not listed.  The report describes the files' schemas
    (footer metadata), so it runs before any data is read or written.
    """
    rows = []
    for c in RAW_REQUIRED:
        found = [{f.name: f.dataType for f in s.fields}.get(c) for s in schemas]
        names = sorted({_type_name(dt) for dt in found if dt is not None})
        rows.append((c, None not in found, ", ".join(names) or None, all(_usable(c, dt) for dt in found)))
    out_schema = T.StructType(
        [
            T.StructField("column_name", T.StringType()),
            T.StructField("present", T.BooleanType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("usable", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, out_schema)


def require_raw_columns(schema: T.StructType, source: str = "raw trip input") -> None:
    """Fail, naming ``source`` and every missing or wrongly typed required column."""
    fields = {f.name: f.dataType for f in schema.fields}
    bad = []
    for c in RAW_REQUIRED:
        dt = fields.get(c)
        if dt is None:
            bad.append(f"{c} (missing)")
        elif not _usable(c, dt):
            bad.append(f"{c} (type {_type_name(dt)})")
    if bad:
        raise ValueError(f"{source} is not loadable; unusable columns: " + ", ".join(bad))
