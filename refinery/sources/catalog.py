"""Layer tables: replace, refresh without schema change, append, compact, scan.

Tables are Parquet tables in the session catalog, addressed as
``catalog.schema.table``.  Every overwrite writes a new location under the
shared work folder and then points the table at it, so files written by an
earlier run are never deleted or rewritten in place, and a failed write
leaves the previous version in place.  Old versions are left for retention
and clean-up outside the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.session import new_work_dir

DEFAULT_FORMAT = "parquet"

MAX_SCAN_TASKS = "spark.sql.files.maxPartitionNum"
SCAN_TASKS_PER_CORE = 16


class SchemaChangeError(ValueError):
    """A write would change the columns, types or column order of a table."""


def scan_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a layer table by name, as any session has left it."""
    restore_table(spark, table)
    spark.catalog.refreshTable(table)
    return spark.read.table(table)


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows ``table``."""
    return spark.catalog.tableExists(table)


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_same_schema(current: T.StructType, incoming: T.StructType, table: str) -> None:
    """Raise unless both schemas have the same column names, types and order."""
    if _shape(current) != _shape(incoming):
        raise SchemaChangeError(
            f"refusing to change the schema of {table}: "
            f"{_shape(current)} -> {_shape(incoming)}")


def fresh_location(spark: SparkSession, table: str) -> str:
    """A new, unique folder for the next version of ``table``."""
    return new_work_dir(spark, table.replace("`", "").replace(".", "__"))


def _set_aside(table: str) -> str:
    """Name under which a table's entry waits while one with another schema takes its place."""
    return f"{table}__replaced"


def _rename(spark: SparkSession, table: str, to: str) -> None:
    # The session catalog takes the new name as schema and table only.
    spark.sql(f"ALTER TABLE {table} RENAME TO {'.'.join(to.split('.')[-2:])}")


def restore_table(spark: SparkSession, table: str) -> None:
    """Give ``table`` its entry back if a replacement stopped after setting it aside."""
    if not table_exists(spark, table) and table_exists(spark, _set_aside(table)):
        _rename(spark, _set_aside(table), table)


def replace_table(df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT, files_only: Sequence[str] = ()) -> str:
    """Replace rows and schema of ``table`` (created when absent); returns the new location.

    The files have the columns ``files_only`` too, the table has not.

    The rows are written to a new folder first.  Only then does the catalog entry
    change, so a failed write leaves the old rows and schema readable.  With another
    schema the old entry is set aside until the new one exists, and comes back if
    that fails; after a stop in between, the next ``replace_table`` or ``scan_table``
    brings it back.
    """
    spark = df.sparkSession
    location = fresh_location(spark, table)
    df.write.format(fmt).save(location)
    stored = spark.read.format(fmt).load(location).drop(*files_only).schema
    restore_table(spark, table)
    if table_exists(spark, table) and _shape(spark.read.table(table).schema) == _shape(stored):
        relocate_table(spark, table, location)
        return location
    spark.sql(f"DROP TABLE IF EXISTS {_set_aside(table)}")
    if table_exists(spark, table):
        _rename(spark, table, _set_aside(table))
    try:
        spark.catalog.createTable(table, path=location, source=fmt, schema=stored)
    except Exception:
        restore_table(spark, table)
        raise
    spark.sql(f"DROP TABLE IF EXISTS {_set_aside(table)}")
    return location


def relocate_table(spark: SparkSession, table: str, location: str) -> None:
    """Point ``table`` at data already written (same schema) at ``location``."""
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
    spark.catalog.refreshTable(table)


def refresh_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Replace all rows of ``table``; reject any change of columns, types or order.

    A rejected refresh raises before anything is written, so the old rows and
    schema stay in place.  An absent table is created with ``df``'s schema.
    """
    if table_exists(spark, table):
        check_same_schema(spark.read.table(table).schema, df.schema, table)
        location = fresh_location(spark, table)
        df.write.format(fmt).save(location)
        relocate_table(spark, table, location)
    else:
        replace_table(df, table, fmt)


def append_table(spark: SparkSession, df: DataFrame, table: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Append to ``table``, creating it on first use; a schema mismatch is an error."""
    if not table_exists(spark, table):
        df.write.format(fmt).mode("append").option("path", fresh_location(spark, table)).saveAsTable(table)
        return
    check_same_schema(spark.read.table(table).schema, df.schema, table)
    df.write.mode("append").insertInto(table)


def write_batch(df: DataFrame, table: str, batch_id: int, time: str) -> None:
    """Store ``df`` as the batch ``batch_id`` of ``table``, in place of what that held.

    Writing a batch again after a stop therefore never repeats its rows.  A batch has
    a partition for each UTC day of the column ``time``, so ``other_batches`` reads
    no other days.  The table is created on first use; ``df`` must not read from it.
    """
    spark = df.sparkSession
    if not table_exists(spark, table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        spark.sql(f"CREATE TABLE {table} ({columns}, batch_id bigint, day string) USING {DEFAULT_FORMAT} "
                  f"PARTITIONED BY (batch_id, day) LOCATION '{fresh_location(spark, table)}'")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch_id = {int(batch_id)}, day) SELECT * FROM {{rows}}",
              rows=df.withColumn("day", _day(time)))


def _day(time: str) -> Column:
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd")


def other_batches(df: DataFrame, table: str, batch_id: int, time: str) -> DataFrame:
    """Rows that other batches of ``table`` hold for the days in ``df``; only those days' files are read."""
    days = [r[0] for r in df.select(_day(time)).distinct().collect() if r[0]]  # a calendar's worth at most
    return scan_table(df.sparkSession, table).where(
        (F.col("batch_id") != batch_id) & (F.col("day").isin(days) | F.col("day").isNull()))


def batch_rows(spark: SparkSession, table: str) -> DataFrame:
    """All rows of a table that grows by batches, without its partition columns."""
    return scan_table(spark, table).drop("batch_id", "day")


def compact_table(spark: SparkSession, source: DataFrame, dest: str, fmt: str = DEFAULT_FORMAT) -> None:
    """Rewrite ``source`` into few large files at the new path ``dest``.

    The ``rebalance`` hint lets adaptive execution size the output partitions to
    its advisory partition size, so the file count follows the data volume and
    not the number of input files.  Never write over the table being read.

    Spark reads only a few small files in a task, and each task sends rows to every
    output partition, so the work would grow faster than the table.  For the time of
    the write, the session therefore deals the files to a bounded number of tasks.
    """
    conf = source.sparkSession.conf
    before = conf.get(MAX_SCAN_TASKS, None)
    if before is None:
        conf.set(MAX_SCAN_TASKS, SCAN_TASKS_PER_CORE * source.sparkSession.sparkContext.defaultParallelism)
    try:
        source.hint("rebalance").write.format(fmt).mode("errorifexists").save(dest)
    finally:
        if before is None:
            conf.unset(MAX_SCAN_TASKS)


def file_count(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> int:
    """Number of data files behind a table path (listed from metadata, no rows read)."""
    return len(spark.read.format(fmt).load(path).inputFiles())
