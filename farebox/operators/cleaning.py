"""Cleaning rules for raw trip records, as composable DataFrame functions.

The load applies them in a fixed order, and the order matters:

1. keep the first row per (VendorID, pickup time) in file order -- *before*
   any validation, so an invalid first row removes its key entirely;
2. keep positive fares (NULL, NaN, zero and negative fares go);
3. keep trips whose pickup is strictly before the dropoff;
4. narrow the payment type to INT, failing on NULL or out-of-range codes;
5. store a missing passenger count as -1 and round fractional counts.

Rules 2-5 are narrow (no shuffle).  Rule 1 has two plans:

* with a unique long position (files read by ``scan_parquet`` and
  ``with_row_position``), the first position per key is a map-side combined
  hash aggregate over three narrow columns, and rows are kept by a
  semi-join on the position.  The join key cannot be skewed, the join can
  spill, and Spark drops rows failing rules 2-3 before the wide shuffle;
* with any other order (``dedup_keep_first``), a keep-first window that Spark
  plans as a partial ``WindowGroupLimit`` before the shuffle and a final one
  after it, so a hot key is cut to one row per input split before it moves.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions import col_of, is_missing, nan_to_null
from farebox.schema import MISSING_SENTINEL, RAW_KEY, STORED_SCHEMA
from farebox.sources.files import POSITION_COLUMNS

_INT_RANGES = {"int": (-(2**31), 2**31 - 1), "smallint": (-(2**15), 2**15 - 1), "tinyint": (-128, 127)}

DUPLICATE_KEY = "duplicate_key"
BAD_FARE = "bad_fare"
BAD_INTERVAL = "bad_interval"


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """Keep the whole first row of every key, first by ``order_by``.

    NULL key values compare equal (they form one group).  ``order_by`` must
    be unique per row, or "first" is not defined.
    """
    w = Window.partitionBy(*keys).orderBy(*[col_of(c) for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def fare_ok(c: str | Column = "fare_amount") -> Column:
    """Strictly positive, and neither NULL nor NaN (Spark orders NaN above every number)."""
    c = col_of(c)
    return F.coalesce((c > 0) & ~F.isnan(c), F.lit(False))


def interval_ok(start: str | Column = "tpep_pickup_datetime", end: str | Column = "tpep_dropoff_datetime") -> Column:
    """Start strictly before end; a missing time fails."""
    return F.coalesce(col_of(start) < col_of(end), F.lit(False))


def filter_positive(df: DataFrame, col: str) -> DataFrame:
    """Keep rows whose ``col`` is a number above zero."""
    return df.filter(fare_ok(col))


def filter_valid_interval(df: DataFrame, start: str, end: str) -> DataFrame:
    """Keep rows whose ``start`` is strictly before ``end``."""
    return df.filter(interval_ok(start, end))


def strict_cast(c: str | Column, dtype: str = "int", on_null: str | int = "error", name: str | None = None) -> Column:
    """Cast to an integer type, failing the job on NULL or out-of-range values.

    ``on_null`` is ``"error"`` or a value to store instead.  The checks are
    explicit, so the result does not depend on the session's ANSI setting.
    """
    c = col_of(c)
    label = name or "value"
    lo, hi = _INT_RANGES.get(dtype, (None, None))
    if on_null == "error":
        expr = F.when(c.isNull(), F.raise_error(F.lit(f"{label} is NULL and cannot be cast to {dtype}")))
    else:
        expr = F.when(c.isNull(), F.lit(on_null).cast(dtype))
    if lo is not None:
        expr = expr.when(
            (c < lo) | (c > hi),
            F.raise_error(F.concat(F.lit(f"CAST_OVERFLOW: {label} value "), c.cast("string"), F.lit(f" is out of range for {dtype}"))),
        )
    return expr.otherwise(c.cast(dtype))


def payment_type_unusable(c: str | Column = "payment_type") -> Column:
    """True for a payment type that :func:`strict_cast` refuses."""
    c, (lo, hi) = col_of(c), _INT_RANGES["int"]
    return c.isNull() | (c < lo) | (c > hi)


def cast_strict(df: DataFrame, col: str, dtype: str = "int", on_null: str | int = "error") -> DataFrame:
    """DataFrame form of :func:`strict_cast`, replacing ``col``."""
    return df.withColumn(col, strict_cast(col, dtype, on_null, name=col))


def fill_sentinel(df: DataFrame, col: str, value: int = MISSING_SENTINEL) -> DataFrame:
    """Replace NULL and NaN in ``col`` by ``value``; zero stays zero."""
    return df.withColumn(col, F.when(is_missing(col), F.lit(value)).otherwise(F.col(col)))


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select ``mapping``'s keys in order, renamed to its values; other columns go."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def rounded_count(c: str | Column) -> Column:
    """A count as INT: missing becomes -1, fractions round half away from zero."""
    c = col_of(c)
    return F.when(is_missing(c), F.lit(MISSING_SENTINEL)).otherwise(F.round(c, 0).cast("int"))


def to_stored_columns(df: DataFrame, payment_on_null: str | int = "error", extra: Sequence[str] = ()) -> DataFrame:
    """Project surviving raw rows onto the stored schema, with strict casts, then the ``extra`` columns.

    passenger_count: missing -> -1, else rounded; payment_type: INT, failing
    on NULL or overflow; NaN in the other double columns becomes NULL.
    """
    exprs = {
        "vendor_id": F.col("VendorID").cast("int"),
        "pickup_datetime": F.col("tpep_pickup_datetime").cast("timestamp_ntz"),
        "dropoff_datetime": F.col("tpep_dropoff_datetime").cast("timestamp_ntz"),
        "passenger_count": rounded_count("passenger_count"),
        "trip_distance": nan_to_null(F.col("trip_distance").cast("double")),
        "fare_amount": nan_to_null(F.col("fare_amount").cast("double")),
        "tip_amount": nan_to_null(F.col("tip_amount").cast("double")),
        "total_amount": nan_to_null(F.col("total_amount").cast("double")),
        "payment_type": strict_cast("payment_type", "int", payment_on_null, name="payment_type"),
        "pu_location_id": F.col("PULocationID").cast("int"),
        "do_location_id": F.col("DOLocationID").cast("int"),
    }
    return df.select([exprs[f.name].alias(f.name) for f in STORED_SCHEMA.fields] + list(extra))


def clean_trips(
    raw: DataFrame,
    order_by: Sequence[str | Column] = tuple(POSITION_COLUMNS),
    keys: Sequence[str] = tuple(RAW_KEY),
    payment_on_null: str | int = "error",
) -> DataFrame:
    """Raw trip rows -> typed stored rows, applying the rules in order.

    ``order_by`` is the file order; :func:`farebox.sources.scan_parquet`
    provides it.  A NULL or out-of-range payment type among the survivors
    fails the job when the result is computed.
    """
    first = dedup_keep_first(raw, keys, order_by)
    valid = first.filter(fare_ok("fare_amount") & interval_ok("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return to_stored_columns(valid, payment_on_null)


def first_positions(df: DataFrame, keys: Sequence[str] = tuple(RAW_KEY), position: str = "row_position") -> DataFrame:
    """The position of each key's first row: a narrow hash aggregate, combined map-side."""
    return df.groupBy(*keys).agg(F.min(position).alias(position)).select(position)


def keep_first_by_position(df: DataFrame, keys: Sequence[str] = tuple(RAW_KEY), position: str = "row_position") -> DataFrame:
    """Keep-first dedup by a unique long ``position``.

    The first position per key comes from :func:`first_positions`; rows are
    then kept by a semi-join on the position.  The join key is unique per
    row, so it spreads evenly however hot a key is.  Filters applied to the result are pushed below the join by
    Spark, so rows that fail them are dropped before the wide shuffle --
    while the first positions are still taken over *all* rows.
    """
    return df.join(first_positions(df, keys, position), position, "left_semi")


def _clean_firsts(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """:func:`first_positions`, failing if the cleaning keeps a first row with an unusable payment type.

    The check is part of the aggregate that finds the first rows, so it needs
    no read of its own and also holds for reports that drop the column.
    """
    bad = F.coalesce(payment_type_unusable() & fare_ok() & interval_ok(), F.lit(False))
    firsts = df.groupBy(*keys).agg(F.min(position).alias(position), F.min_by(bad, F.col(position)).alias("_bad"))
    message = F.lit("a cleaned row's payment_type is NULL or out of range for int")
    return firsts.where(F.when(F.col("_bad"), F.raise_error(message).cast("boolean")).otherwise(F.lit(True))).select(position)


def clean_trips_by_position(
    raw: DataFrame,
    position: str = "row_position",
    keys: Sequence[str] = tuple(RAW_KEY),
    payment_on_null: str | int = "error",
) -> DataFrame:
    """:func:`clean_trips` for rows with a unique long file position (see ``with_row_position``)."""
    firsts = _clean_firsts(raw, keys, position) if payment_on_null == "error" else first_positions(raw, keys, position)
    first = raw.join(firsts, position, "left_semi")
    valid = first.filter(fare_ok("fare_amount") & interval_ok("tpep_pickup_datetime", "tpep_dropoff_datetime"))
    return to_stored_columns(valid, payment_on_null)


def reject_reason(is_first: Column) -> Column:
    """First failed rule in cleaning order, NULL for a row the cleaning keeps."""
    return (
        F.when(~is_first, F.lit(DUPLICATE_KEY))
        .when(~fare_ok("fare_amount"), F.lit(BAD_FARE))
        .when(~interval_ok(), F.lit(BAD_INTERVAL))
    )


def label_first_rows(raw: DataFrame, keys: Sequence[str] = tuple(RAW_KEY), position: str = "row_position") -> DataFrame:
    """Add ``_is_first``: is this row the first of its key in file order?

    The first position of each key is found with a hash aggregate (combined
    map-side, so a hot key costs one row per split), then joined back on the
    position itself.  The position is unique per row, so that join spreads
    evenly however skewed the keys are.
    """
    firsts = first_positions(raw, keys, position).select(position, F.lit(True).alias("_is_first"))
    return raw.join(firsts, position, "left").withColumn("_is_first", F.coalesce("_is_first", F.lit(False)))


def rejected_rows(raw: DataFrame, keys: Sequence[str] = tuple(RAW_KEY), position: str = "row_position") -> DataFrame:
    """Every raw row the cleaning drops, with ``reject_reason``."""
    labelled = label_first_rows(raw, keys, position)
    return (
        labelled.withColumn("reject_reason", reject_reason(F.col("_is_first")))
        .filter(F.col("reject_reason").isNotNull())
        .drop("_is_first")
    )


def cleaning_counts(raw: DataFrame, keys: Sequence[str] = tuple(RAW_KEY), position: str = "row_position") -> DataFrame:
    """One row: raw rows, and rows left after dedup, fare and interval rules.

    Per key, the row count and the rule outcomes of the key's first row
    (``min_by`` over the position) are aggregated map-side; a second
    aggregate sums them.  Only key-sized rows are shuffled, and no cast runs,
    so a NULL payment type does not fail this report.
    """
    flags = fare_ok().cast("int") + 2 * (fare_ok() & interval_ok()).cast("int")
    per_key = raw.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"), F.min_by(flags, F.col(position)).alias("_flags")
    )
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.col("_flags") >= 1).alias("after_fare_filter"),
        F.count_if(F.col("_flags") == 3).alias("after_interval_filter"),
    )


# The stage report under its report name.
cleaning_row_counts = cleaning_counts
