"""Customer cleansing: key validation, latest record per key, contact cleansing, flags.

Latest-per-key is an aggregation, not a window: ``max`` of a struct led by the
ordering columns picks the newest record, and because ``max`` has a partial
(map-side) phase, a hot key -- a house account can hold a tenth of all rows --
is reduced inside every input partition before the shuffle instead of landing
whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from refinery.functions.keys import int_key, is_present_key
from refinery.functions.text import blank_to_null, clean_email, clean_name, clean_phone

REQUIRED_COLUMNS = ("customer_id", "customer_name", "email", "phone")

# Record order used to pick the kept row of a key: newest load first, then the
# greatest file name, then the greatest line.
DEFAULT_ORDER = ("landed_at", "source_file", "line_no")

SILVER_COLUMNS = ("customer_id", "customer_name", "email", "phone", "has_email", "has_phone",
                  "is_complete", "ingestion_timestamp", "silver_processed_timestamp")


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail early, naming every missing column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def clock(now: datetime | None) -> Column:
    """A run time literal; the current time when ``now`` is not given."""
    return F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()


def drop_missing_keys(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows whose key is not NULL and not the empty string, compared as text."""
    return df.where(is_present_key(key))


def cast_key(df: DataFrame, key: str = "customer_id", alias: str | None = None) -> DataFrame:
    """Replace (or add as ``alias``) the key by its 32-bit integer value, NULL when invalid."""
    return df.withColumn(alias or key, int_key(key))


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple.

    ``columns`` are carried from the winning row (default: all others).  Ties
    on the full ``order_by`` tuple are broken by the carried columns, so the
    result never depends on partitioning.
    """
    carry = [c for c in (columns if columns is not None else df.columns)
             if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in (*order_by, *carry)]).alias("_latest")
    agg = df.groupBy(*keys).agg(F.max(packed).alias("_latest"))
    return agg.select(*keys, *[F.col("_latest")[c].alias(c) for c in (*order_by, *carry)])


def clean_contacts(df: DataFrame) -> DataFrame:
    """Trimmed name, trimmed lower-case email, digits-only phone; NULL stays NULL."""
    return df.withColumns({
        "customer_name": clean_name("customer_name"),
        "email": clean_email("email"),
        "phone": clean_phone("phone"),
    })


def blanks_as_null(df: DataFrame, columns: Sequence[str] = ("customer_name", "email", "phone")) -> DataFrame:
    """Empty strings in ``columns`` become NULL."""
    return df.withColumns({c: blank_to_null(c) for c in columns})


def presence_flags(df: DataFrame) -> DataFrame:
    """has_email, has_phone: value not NULL; is_complete: name, email and phone not NULL."""
    return df.withColumns({
        "has_email": F.col("email").isNotNull(),
        "has_phone": F.col("phone").isNotNull(),
        "is_complete": (F.col("customer_name").isNotNull() & F.col("email").isNotNull()
                        & F.col("phone").isNotNull()),
    })


def valid_key_rows(raw: DataFrame, key: str = "customer_id") -> DataFrame:
    """Raw rows with a valid integer key; the key column becomes that integer."""
    return cast_key(raw, key).where(F.col(key).isNotNull())


def cleanse_customers(raw: DataFrame, now: datetime | None = None,
                      order_by: Sequence[str] = DEFAULT_ORDER,
                      load_time: str = "landed_at",
                      blank_as_null: bool = False) -> DataFrame:
    """The cleansed customer table: one row per valid integer key.

    Keys are cast and filtered before deduplication, so '42' and '0042' are one
    customer and invalid keys never form a group of their own.  The kept row is
    the newest by ``order_by``; exact repeated rows are the same record.
    """
    require_columns(raw, (*REQUIRED_COLUMNS, *order_by))
    keyed = valid_key_rows(raw.select("customer_id", "customer_name", "email", "phone",
                                      *dict.fromkeys(order_by)))
    latest = latest_per_key(keyed, ["customer_id"], order_by,
                            ["customer_name", "email", "phone"])
    cleaned = clean_contacts(latest)
    if blank_as_null:
        cleaned = blanks_as_null(cleaned)
    return (presence_flags(cleaned)
            .withColumns({"ingestion_timestamp": F.col(load_time),
                          "silver_processed_timestamp": clock(now)})
            .select(*SILVER_COLUMNS))


def cleanse_dedupe_first(raw: DataFrame, now: datetime | None = None,
                            order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """Cleansing that deduplicates on the raw key text first, then drops NULL
    and empty texts, then casts.  Texts such as '42' and '0042' both survive
    as 42, and invalid texts stay with a NULL key; kept for comparison with
    the key-first cleansing above, which it over-counts."""
    require_columns(raw, (*REQUIRED_COLUMNS, *order_by))
    latest = latest_per_key(raw.select("customer_id", "customer_name", "email", "phone",
                                       *dict.fromkeys(order_by)),
                            ["customer_id"], order_by, ["customer_name", "email", "phone"])
    kept = drop_missing_keys(latest).withColumn("key_text", F.col("customer_id"))
    cleaned = presence_flags(clean_contacts(cast_key(kept)))
    return cleaned.select(
        "key_text", *SILVER_COLUMNS[:7],
        F.col("landed_at").alias("ingestion_timestamp"),
        clock(now).alias("silver_processed_timestamp"))


def cleanse_with_order(raw: DataFrame, now: datetime | None = None,
                       order_by: Sequence[str] = DEFAULT_ORDER) -> DataFrame:
    """``cleanse_customers`` plus the kept row's ordering columns as ``_order``,
    for merges that must compare an incoming row with a stored one."""
    require_columns(raw, (*REQUIRED_COLUMNS, *order_by))
    keyed = valid_key_rows(raw.select("customer_id", "customer_name", "email", "phone",
                                      *dict.fromkeys(order_by)))
    latest = latest_per_key(keyed, ["customer_id"], order_by, ["customer_name", "email", "phone"])
    return (presence_flags(clean_contacts(latest))
            .withColumns({"ingestion_timestamp": F.col(order_by[0]),
                          "silver_processed_timestamp": clock(now),
                          "_order": F.struct(*[F.col(c) for c in order_by])})
            .select(*SILVER_COLUMNS, "_order"))
