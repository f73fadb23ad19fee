"""CSV directories on storage.

``scan_csv`` is for folders whose files share one header layout: Spark's CSV
source maps columns by position.  ``folder_records`` reads folders whose files
differ in headers and character encodings, with each record's line.  It hands
small files to the parser of ``refinery.sources.csv_drops`` whole and large ones in parts.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from refinery.sources import csv_drops

# Files up to this size are parsed whole; larger ones are cut into parts of about that size.
PART_BYTES = 16 << 20
UTF_16_MARK = b"\xff\xfe"


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             infer_types: bool = False, source_column: str = "source_file") -> DataFrame:
    """Read a CSV directory with headers; adds the file each row came from.

    Without a schema every column is read as text, so keys such as '0042'
    keep their zeros; ``infer_types=True`` runs Spark's type inference (an
    extra pass over the files).  Quoted fields may span lines.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_types:
        reader = reader.option("inferSchema", True)
    df = reader.csv(path)
    # The lineage column comes straight from the file scan's metadata.
    return df.withColumn(source_column, F.col("_metadata.file_path"))


def union_batches(*frames: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def _file_name(path: str = "path") -> Column:
    return F.url_decode(F.replace(F.regexp_extract(path, r"([^/]+)\z", 1), F.lit("+"), F.lit("%2B")))


def _whole_files(spark: SparkSession, folder: str, chosen: Column) -> DataFrame:
    """(path, encoding, body, shift) of the files for which ``chosen``, a condition on file metadata, holds."""
    files = spark.read.format("binaryFile").load(folder).where(chosen)
    encoding = F.when(F.substring("content", 1, 2) == F.lit(UTF_16_MARK), "UTF-16").when(
        F.is_valid_utf8(F.col("content").cast("string")), "UTF-8").otherwise("ISO-8859-1")
    found = files.select(F.col("_metadata.file_path").alias("path"), "content", encoding.alias("encoding"))
    body = F.coalesce(*[F.when(F.col("encoding") == name, F.decode("content", name)) for name in ("UTF-8", "UTF-16", "ISO-8859-1")])
    return found.select("path", "encoding", body.alias("body"), F.lit(0).alias("shift"))


def _numbered_lines(spark: SparkSession, folder: str, larger_than: int, part_bytes: int) -> DataFrame:
    """Lines of large files with their place, quotes and bytes within the split that they were read from."""
    lines = spark.read.option("lineSep", "\n").text(folder).where(F.col("_metadata.file_size") > larger_than).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split"),
        F.col("_metadata.file_size").alias("size"), F.monotonically_increasing_id().alias("id"), "value")
    sized = lines.withColumn("bytes", F.octet_length("value")).withColumn(
        "quotes", F.col("bytes") - F.octet_length(F.replace("value", F.lit('"'), F.lit(""))))
    place = Window.partitionBy("path", "split").orderBy("id")
    before = place.rowsBetween(Window.unboundedPreceding, -1)
    return sized.select(
        "path", "split", "size", "id", "value", "bytes", "quotes", F.row_number().over(place).alias("line"),
        F.coalesce(F.sum("quotes").over(before), F.lit(0)).alias("quotes_before"),
        F.floor(F.coalesce(F.sum(F.col("bytes") + 1).over(before), F.lit(0)) / part_bytes).alias("part"))


def _parts_of_large_files(lines: DataFrame) -> DataFrame:
    """(path, encoding, body, shift) of parts of files, each with the file's header before it.

    A file is cut at line ends with an even number of quotes before them, which
    are ends of records.  The lines of a split are numbered by themselves; a running sum
    over the splits of a file, of which there are few, gives their place in the file.
    ``shift`` is what a line's number in its part lacks to its number in the file.
    """
    odd = F.col("quotes_before") % 2
    file = Window.partitionBy("path")
    earlier = file.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    # Bytes that the lines leave over: none if the last one is ended too, or the byte-order mark that the reader drops.
    over = F.col("size") - F.sum("read").over(file)
    splits = lines.groupBy("path", "split", "size").agg(
        F.sum(F.col("bytes") + 1).alias("read"),
        F.count("*").alias("lines"), F.sum("quotes").alias("quotes"), F.bool_and(F.is_valid_utf8("value")).alias("valid"),
        F.max(F.when(odd == 0, F.col("part"))).alias("last_0"), F.max(F.when(odd == 1, F.col("part"))).alias("last_1")).select(
        "path", "split", "last_0", "last_1",
        F.bool_and("valid").over(file).alias("valid"),
        F.when(over.isin(0, 3), F.lit(None)).otherwise(F.sum("lines").over(file)).alias("unended"),
        F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("lines_before"),
        (F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2).alias("open"))
    last = F.when(F.col("open") == 0, F.col("last_0")).otherwise(F.col("last_1"))
    splits = splits.withColumn("previous", F.last(F.when(last.isNotNull(), F.struct("split", last.alias("part"))), ignorenulls=True).over(earlier))
    # A line belongs to the part of the last record that began in its split, or else in an earlier one.
    so_far = Window.partitionBy("path", "split").orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    own = F.last(F.when((F.col("quotes_before") + F.col("open")) % 2 == 0, F.struct("split", "part")), ignorenulls=True).over(so_far)
    text = F.when(F.col("valid"), F.col("value")).otherwise(F.decode(F.col("value").cast("binary"), "ISO-8859-1"))
    placed = lines.join(splits.drop("last_0", "last_1"), ["path", "split"]).select(
        "path", "valid", "unended", F.coalesce(own, "previous").alias("part"), (F.col("line") + F.col("lines_before")).alias("line"), text.alias("text"))
    parts = placed.groupBy("path", "valid", "unended", "part").agg(
        F.max("line").alias("end"), F.min("line").alias("first"), F.array_sort(F.collect_list(F.struct("line", "text"))).alias("lines")).select(
        "path", F.when(F.col("valid"), "UTF-8").otherwise("ISO-8859-1").alias("encoding"), "first",
        F.concat(F.array_join(F.col("lines.text"), "\n"), F.when(F.col("end").eqNullSafe(F.col("unended")), "").otherwise("\n")).alias("body"))
    headers = parts.where("first = 1").select("path", csv_drops.header_text(F.col("body")).alias("header"))
    breaks = F.length("header") - F.length(F.replace("header", F.lit("\n"), F.lit("")))
    later = F.col("first") > 1
    return parts.join(headers, "path").select(
        "path", "encoding", F.when(later, F.concat("header", F.lit("\n"), "body")).otherwise(F.col("body")).alias("body"),
        F.when(later, F.col("first") - breaks - 2).otherwise(0).cast("int").alias("shift"))


def folder_records(spark: SparkSession, folder: str, now: datetime, part_bytes: int = PART_BYTES) -> DataFrame:
    """The records of a folder's CSV files, as ``csv_drops.records`` has them, with the file's encoding.

    Files are named by file name and landed at ``now``.  A file that begins with the bytes FF FE
    is UTF-16; any other is UTF-8 if it is valid as such, else ISO-8859-1.  Files of more than
    ``part_bytes`` are read in splits and parsed in parts, except those in UTF-16, which are
    read whole and must stay below 2 GB.
    """
    lines = _numbered_lines(spark, folder, part_bytes, part_bytes)
    wide = [r.path for r in lines.where((F.col("split") == 0) & (F.col("line") == 1) & F.col("value").cast("binary").startswith(
        F.lit(UTF_16_MARK))).select("path").collect()]  # names of large UTF-16 files, of which the file listing has all
    path, size = F.col("_metadata.file_path"), F.col("_metadata.file_size")
    parts = union_batches(_whole_files(spark, folder, (size <= part_bytes) | path.isin(wide)),
                          _parts_of_large_files(lines.where(~F.col("path").isin(wide))))
    files = parts.select(F.concat_ws("#", "path", "shift").alias("file_id"), _file_name().alias("path"),
                         F.lit(now).cast("timestamp").alias("landed_at"), "encoding", "body", "shift")
    return csv_drops.records(files, keep=["encoding", "shift"]).withColumns(
        {"file_id": F.col("path"), "line_no": F.col("line_no") + F.col("shift")}).drop("shift")


def file_count(spark: SparkSession, folder: str) -> int:
    """Number of files in a folder, from the listing; scans leave out empty files, which count here."""
    return len(spark.read.format("binaryFile").load(folder).inputFiles())
