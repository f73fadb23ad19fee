"""Parse dropped CSV files held as whole-file text (``customer_csv.body``).

Parsing is pure Spark SQL: one regex pass splits a body into records, a second
splits each record into fields, and a running sum of line breaks per file
gives each record's physical starting line.  Rows equal in ``file_id`` are
copies, so files are deduplicated first; that shuffle hash-partitions by
``file_id`` and the line-number window reuses it, leaving one exchange in the
plan.

Rules: a leading U+FEFF is ignored; records end in LF or CRLF; fields are
comma-separated; a double-quoted field may hold commas, line breaks and
doubled quotes.  The first line is the header, its names trimmed of spaces
and lower-cased.  A later non-empty record with the header's field count is a
data row, any other non-empty record is malformed.  A field that is empty and
unquoted is NULL; a quoted field is unquoted but not trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A quoted field: quotes around runs of non-quotes and doubled quotes.
QUOTED = r'"(?:[^"]++|"")*+"'
# One record up to and including its line end (or the end of the body). An
# unquoted field runs to the next comma or LF (a CR before the LF stays in the
# record text and is removed with the line end); a quoted field not followed
# by a delimiter falls back to being read as unquoted text. The repeats give
# nothing back, so a record may have any number of fields.
FIELD = rf'(?:{QUOTED}(?=,|\r?\n|\z)|[^,\n]*+)'
RECORD_PATTERN = rf'{FIELD}(?:,{FIELD})*+(?:\r?\n|\z)'
# The header: the first record of a body, without its line end.
HEADER_PATTERN = rf'\A{FIELD}(?:,{FIELD})*+'
# Fields of a record prefixed with one comma: each match is a comma and one field.
FIELD_PATTERN = rf',({QUOTED}|[^,]*+)(?=,|\z)'
FULLY_QUOTED = rf'\A{QUOTED}\z'

CUSTOMER_FIELDS = ("customer_id", "customer_name", "email", "phone", "city", "state",
                   "postcode", "loyalty_segment", "updated_at", "region")
EXPECTED_HEADER = ("customer_id", "customer_name", "email", "phone", "city", "state",
                   "postcode", "loyalty_segment", "updated_at")
REQUIRED_HEADER = ("customer_id", "customer_name", "email", "phone")

RAW_COLUMNS = ("file_id", "path", "landed_at", "line_no", *CUSTOMER_FIELDS)


def _strip_bom(body: Column) -> Column:
    return F.regexp_replace(body, r"\A\x{FEFF}", "")


def _split_fields(record_text: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record_text), F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone; empty unquoted gives NULL.

    The quote regex only runs on fields that start with a quote.
    """
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return (F.when(field.startswith(F.lit('"')) & field.rlike(FULLY_QUOTED), inner)
            .when(field == F.lit(""), F.lit(None).cast("string"))
            .otherwise(field))


def header_text(body: Column) -> Column:
    """The first record of a body as it stands, without its line feed."""
    return F.regexp_extract(_strip_bom(body), HEADER_PATTERN, 0)


def header_names(body: Column) -> Column:
    """Header names of a body in file order, trimmed and lower-cased; empty for an empty body."""
    text = _strip_bom(body)
    header = F.regexp_extract(text, HEADER_PATTERN, 0)
    names = F.transform(_split_fields(F.regexp_replace(header, r"\r\z", "")),
                        lambda f: F.lower(F.trim(F.coalesce(unquote(f), F.lit("")))))
    return F.when(text == F.lit(""), F.array().cast("array<string>")).otherwise(names)


def distinct_files(files: DataFrame) -> DataFrame:
    """One row per file_id (repeated listings are identical copies).

    Hash-partitioning on file_id and dropping whole-row duplicates inside each
    partition moves every body once and sorts none; the result stays
    partitioned by file_id for the line-number window.
    """
    return files.repartition("file_id").distinct()


def records(files: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-blank record after the header, with its line, fields and the header.

    Columns: file_id, path, landed_at, those in ``keep``, line_no, fields (array), n_fields,
    expected (header field count), header (array of names).
    """
    lineage = ("file_id", "path", "landed_at", *keep)
    with_header = distinct_files(files).select(
        *lineage, "body", header_names(F.col("body")).alias("header"))
    exploded = with_header.select(
        *lineage, "header",
        F.posexplode(F.regexp_extract_all(_strip_bom(F.col("body")), F.lit(RECORD_PATTERN), 0))
         .alias("pos", "rec"))
    breaks = F.length("rec") - F.length(F.replace(F.col("rec"), F.lit("\n"), F.lit("")))
    text = F.regexp_replace("rec", r"\r?\n\z", "")
    # Fields are split before the window, so the field-count filter after it
    # reads a column instead of re-running the split.
    split = exploded.select(
        *lineage, "header", "pos", breaks.alias("breaks"),
        (text == F.lit("")).alias("blank"), _split_fields(text).alias("fields"))
    before = Window.partitionBy("file_id").orderBy("pos").rowsBetween(Window.unboundedPreceding, -1)
    lined = split.withColumn(
        "line_no", (F.lit(1) + F.coalesce(F.sum("breaks").over(before), F.lit(0))).cast("int"))
    data = lined.where((F.col("pos") > 0) & ~F.col("blank"))
    return data.select(*lineage, "line_no", "header", "fields") \
        .withColumns({"n_fields": F.size("fields"), "expected": F.size("header")})


def raw_rows(parsed: DataFrame, columns: Sequence[str] = CUSTOMER_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """Records with the header's field count, mapped to ``columns`` by header name, with further columns to ``keep``."""
    good = parsed.where(F.col("n_fields") == F.col("expected"))
    lineage = ["file_id", "path", "landed_at", "line_no", *keep]
    # Each step is its own projection, so a field is looked up once per row and
    # not once per reference inside the unquoting expression.
    located = good.select(*lineage, "fields", *[
        F.array_position(F.col("header"), F.lit(name)).cast("int").alias(f"_i_{name}") for name in columns])
    raw = located.select(*lineage, *[
        F.when(F.col(f"_i_{name}") > 0, F.element_at(F.col("fields"), F.col(f"_i_{name}"))).alias(f"_v_{name}")
        for name in columns])
    return raw.select(*lineage, *[unquote(F.col(f"_v_{name}")).alias(name) for name in columns])


def malformed(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Records whose field count differs from the header's, with further columns to ``keep``."""
    return parsed.where(F.col("n_fields") != F.col("expected")).select(
        "file_id", "line_no", F.col("n_fields").cast("int").alias("fields"),
        F.col("expected").cast("int").alias("expected"),
        F.array_join("fields", ",").alias("raw_text"), *keep)


def header_drift(files: DataFrame, expected: Sequence[str] = EXPECTED_HEADER,
                 required: Sequence[str] = REQUIRED_HEADER) -> DataFrame:
    """Per file: header names, missing required columns and unexpected extras."""
    exp = F.array(*[F.lit(c) for c in expected])
    req = F.array(*[F.lit(c) for c in required])
    with_header = distinct_files(files).select("file_id", "path",
                                               header_names(F.col("body")).alias("header_columns"))
    return with_header.select(
        "file_id", "path", "header_columns",
        F.filter(req, lambda c: ~F.array_contains(F.col("header_columns"), c)).alias("missing_required"),
        F.filter("header_columns", lambda c: ~F.array_contains(exp, c)).alias("extra_columns"),
    ).withColumn("columns_ok", (F.size("missing_required") == 0) & (F.size("extra_columns") == 0))
