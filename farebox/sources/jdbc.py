"""Delivering trips to an external relational database over JDBC.

Spark's JDBC writer commits each partition separately, so writing straight
into the target would let readers see a half-loaded table.  The rows are
written in parallel into a new staging table first; the target is then
replaced by the staging table in one database transaction (drop, rename,
commit), which a failure anywhere before it leaves untouched.  This needs a
database with transactional DDL, such as PostgreSQL.

Credentials are arguments, never constants.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _properties(user: str, password: str, driver: str | None) -> dict[str, str]:
    props = {"user": user, "password": password}
    if driver:
        props["driver"] = driver
    return props


def write_jdbc_replace(
    df: DataFrame,
    url: str,
    table: str,
    user: str,
    password: str,
    driver: str | None = None,
    batchsize: int = 10_000,
    num_partitions: int = 8,
) -> None:
    """Replace ``table`` with ``df``: parallel load into a staging table, then one swap transaction.

    The database's dialect in Spark chooses the column types.
    """
    staging = f"{table}__staging_{uuid.uuid4().hex[:12]}"
    props = _properties(user, password, driver)
    (
        df.repartition(num_partitions)
        .write.mode("errorifexists")
        .option("batchsize", batchsize)
        .jdbc(url, staging, properties=props)
    )
    _swap(df.sparkSession, url, props, staging, table)


def _swap(spark: SparkSession, url: str, props: dict[str, str], staging: str, table: str) -> None:
    jvm = spark.sparkContext._jvm
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.execute(f"DROP TABLE IF EXISTS {table}")
        stmt.execute(f"ALTER TABLE {staging} RENAME TO {table}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str,
    password: str,
    driver: str | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
) -> DataFrame:
    """Read a database table, in parallel ranges of ``partition_column`` when given.

    Database TIMESTAMP columns are read as TIMESTAMP_NTZ: wall-clock values,
    no zone shift.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("preferTimestampNTZ", "true")
        .options(**_properties(user, password, driver))
    )
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions)
        )
    return reader.load()


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Replace ``table`` in the database at ``url``; ``properties`` hold user, password and driver."""
    write_jdbc_replace(df, url, table, properties["user"], properties["password"], properties.get("driver"))
