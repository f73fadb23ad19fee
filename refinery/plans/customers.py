"""Customer refinement reports over ``customer_rows``.

Every function takes ``(spark, data_dir)`` and returns a DataFrame; ``now`` is
the run time (the current time when not given).
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from refinery.functions.dates import utc_day
from refinery.functions.keys import int_key, key_reject_reason
from refinery.functions.metrics import percentage
from refinery.functions.text import clean_email, clean_name, clean_phone
from refinery.operators import checks, cleanse, clusters, combine, coverage, profile
from refinery.plans.refine import build_layers, layer_names, log_checks
from refinery.session import new_namespace
from refinery.sources import catalog, tables

log = logging.getLogger(__name__)

RECORD_KEY = ("source_file", "line_no", "landed_at")


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.customer_rows(spark, data_dir)


def cleansed(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """The cleansed customers as a lazy plan (nothing written)."""
    return cleanse.cleanse_customers(_rows(spark, data_dir), now)


def cleanse_customers(spark: SparkSession, data_dir: str, now: datetime | None = None,
                      namespace: str | None = None) -> DataFrame:
    """Build and replace ``silver_customers``; returns the table as written.

    Rows before and after are reported through an observation attached to the
    write, so counting costs no extra pass.
    """
    ns = namespace or new_namespace(spark)
    raw = _rows(spark, data_dir)
    before = Observation("raw_rows")
    observed_raw = raw.observe(before, F.count(F.lit(1)).alias("rows"))
    silver = cleanse.cleanse_customers(observed_raw, now)
    after = Observation("silver_rows")
    catalog.replace_table(silver.observe(after, F.count(F.lit(1)).alias("rows")),
                          f"{ns}.silver_customers")
    log.info("silver_customers: %s raw rows -> %s cleansed rows", before.get["rows"], after.get["rows"])
    return spark.read.table(f"{ns}.silver_customers")


def customer_coverage_summary(spark: SparkSession, data_dir: str, now: datetime | None = None,
                              namespace: str | None = None) -> DataFrame:
    """Refresh ``gold_customer_summary`` (schema fixed) and return it."""
    ns = namespace or new_namespace(spark)
    summary = coverage.coverage_summary(cleansed(spark, data_dir, now), now)
    catalog.refresh_table(spark, summary, f"{ns}.gold_customer_summary")
    return spark.read.table(f"{ns}.gold_customer_summary")


def completeness_breakdown(spark: SparkSession, data_dir: str, now: datetime | None = None,
                           namespace: str | None = None) -> DataFrame:
    """Refresh ``gold_quality_metrics`` (schema fixed) and return it."""
    ns = namespace or new_namespace(spark)
    breakdown = coverage.completeness_breakdown(cleansed(spark, data_dir, now), now)
    catalog.refresh_table(spark, breakdown, f"{ns}.gold_quality_metrics")
    return spark.read.table(f"{ns}.gold_quality_metrics")


def cleanse_customers_dedupe_first(spark: SparkSession, data_dir: str,
                                      now: datetime | None = None) -> DataFrame:
    """Cleansed customers deduplicated on the raw key text before validation.

    Shows how many extra rows that order keeps ('42' and '0042' both survive).
    """
    return cleanse.cleanse_dedupe_first(_rows(spark, data_dir), now)


def coverage_blank_as_null(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Coverage KPIs where empty cleansed names, emails and phones count as missing."""
    silver = cleanse.cleanse_customers(_rows(spark, data_dir), now, blank_as_null=True)
    return coverage.coverage_summary(silver, now)


def silver_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the cleansed table with email, with phone and with a complete profile."""
    return coverage.quality_summary(cleansed(spark, data_dir))


def customer_preview(spark: SparkSession, data_dir: str, n: int = 5,
                     now: datetime | None = None) -> DataFrame:
    """The ``n`` cleansed rows with the smallest keys, ranked (a top-k, not a scan of all)."""
    top = cleansed(spark, data_dir, now).orderBy("customer_id").limit(n)
    return top.select(F.row_number().over(Window.orderBy("customer_id")).alias("preview_rank"),
                      *cleanse.SILVER_COLUMNS)


def daily_coverage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage KPIs of the cleansed table as it stood at the end of every UTC landing day."""
    raw = _rows(spark, data_dir)
    keyed = cleanse.valid_key_rows(raw.select("customer_id", "customer_name", "email", "phone",
                                              *RECORD_KEY))
    deltas = coverage.daily_coverage_history(keyed)
    days = raw.select(utc_day("landed_at").alias("day")).distinct()
    return coverage.accumulate_history(deltas, days)


def null_profile_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: rows and NULL counts of key, name, email and phone."""
    return profile.null_profile_by(_rows(spark, data_dir), "source_file",
                                   ["customer_id", "customer_name", "email", "phone"])


def customer_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL count of every column of the landed records."""
    return profile.null_profile(_rows(spark, data_dir))


def customer_load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct source files and first and last load time of the landed records."""
    return profile.ingestion_stats(_rows(spark, data_dir))


def customer_duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct raw key texts (NULL as one) and rows that repeat a key."""
    return profile.duplicate_count(_rows(spark, data_dir), "customer_id")


def duplicate_keys_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` raw key texts with the most rows, exposing placeholder and skewed keys."""
    return profile.top_keys(_rows(spark, data_dir), "customer_id", k)


def load_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC landing day: loads, files, rows and distinct records."""
    return profile.load_row_counts(_rows(spark, data_dir))


def drop_missing_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows whose key is present (not NULL, not empty), repeats kept."""
    return cleanse.drop_missing_keys(_rows(spark, data_dir))


def customer_key_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw key text with its integer key (or NULL) and row count."""
    return profile.key_cast_table(_rows(spark, data_dir))


def customer_key_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct records without a valid key, with the reason."""
    raw = _rows(spark, data_dir).select(*RECORD_KEY, "customer_id")
    # Rows equal in (source_file, line_no, landed_at) are copies: distinct rows are distinct records.
    rejected = raw.where(int_key("customer_id").isNull()).distinct()
    return rejected.select(*RECORD_KEY, F.col("customer_id").alias("customer_id_text"),
                           key_reject_reason("customer_id").alias("reason"))


def latest_customer_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid key: the kept record's lineage and the key's row count."""
    keyed = cleanse.valid_key_rows(_rows(spark, data_dir).select("customer_id", *RECORD_KEY))
    packed = F.struct("landed_at", "source_file", "line_no")
    agg = keyed.groupBy("customer_id").agg(F.max(packed).alias("k"),
                                           F.count(F.lit(1)).alias("versions"))
    return agg.select("customer_id", F.col("k.source_file").alias("source_file"),
                      F.col("k.line_no").alias("line_no"), F.col("k.landed_at").alias("landed_at"),
                      "versions")


def clean_contact_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed contact fields of every distinct record."""
    raw = _rows(spark, data_dir).select(*RECORD_KEY, "customer_name", "email", "phone")
    return raw.distinct().select(
        *RECORD_KEY, clean_name("customer_name").alias("customer_name"),
        clean_email("email").alias("email"), clean_phone("phone").alias("phone"))


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each refinement stage: landed, distinct records, valid keys, cleansed."""
    raw = _rows(spark, data_dir)
    # Landed and valid-key counts share one pass over the rows.
    both = raw.agg(F.count(F.lit(1)).alias("landed"),
                   F.count_if(int_key("customer_id").isNotNull()).cast("long").alias("valid_key"))
    first_pass = both.select(F.inline(F.array(
        F.struct(F.lit("landed").alias("stage"), F.col("landed").alias("rows")),
        F.struct(F.lit("valid_key").alias("stage"), F.col("valid_key").alias("rows")))))
    return first_pass.unionByName(profile.stage_counts([
        ("distinct_records", raw.select(*RECORD_KEY).distinct()),
        ("cleansed", cleanse.cleanse_customers(raw)),
    ]))


def customer_row_loss(spark: SparkSession, data_dir: str, max_pct: float = 10.0) -> DataFrame:
    """Rows lost from landing to cleansing, as a count and percentage, with a warning above ``max_pct``."""
    raw = _rows(spark, data_dir)
    return checks.row_loss(raw, cleanse.cleanse_customers(raw), max_pct)


def customer_freshness(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Latest load time and latest cleansing time held by the cleansed table."""
    return checks.freshness(cleansed(spark, data_dir, now))


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates of distinct valid keys and distinct key texts."""
    raw = _rows(spark, data_dir)
    return raw.agg(F.approx_count_distinct(int_key("customer_id"), rsd).alias("approx_customers"),
                   F.approx_count_distinct("customer_id", rsd).alias("approx_key_texts"))


def approx_coverage_summary(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Coverage estimates for very large inputs.

    The kept record per key still decides the flags, but only its three flag
    bits and ordering columns travel through the shuffle (no contact text),
    and the customer count is a HyperLogLog++ sketch merged from partials.
    """
    raw = _rows(spark, data_dir)
    keyed = cleanse.valid_key_rows(raw.select("customer_id", "customer_name", "email", "phone",
                                              *RECORD_KEY))
    flags = F.struct("landed_at", "source_file", "line_no",
                     F.col("email").isNotNull().alias("e"), F.col("phone").isNotNull().alias("p"),
                     (F.col("customer_name").isNotNull() & F.col("email").isNotNull()
                      & F.col("phone").isNotNull()).alias("c"))
    latest = keyed.groupBy("customer_id").agg(F.max(flags).alias("k"))
    est = latest.agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                     F.count(F.lit(1)).alias("n"),
                     F.count_if("k.e").alias("e"), F.count_if("k.p").alias("p"),
                     F.count_if("k.c").alias("c"))
    return est.select("approx_customers",
                      *[F.round(F.try_divide(F.col(x).cast("double"), F.col("n").cast("double")) * 100.0, 2)
                        .alias(name) for x, name in (("e", "email_coverage_pct"),
                                                     ("p", "phone_coverage_pct"),
                                                     ("c", "completeness_pct"))])


def pii_masked_customers(spark: SparkSession, data_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleansed customers with contact data masked for publication.

    Names keep their first letter; emails keep the first letter of the local
    part and the domain; phones of at least eight digits keep their last four,
    shorter ones none.
    """
    silver = cleansed(spark, data_dir, now)
    return masked(silver)


def masked(silver: DataFrame) -> DataFrame:
    """Cleansed customer rows with name, email and phone masked."""
    email = F.col("email")
    at = F.instr(email, "@")
    masked_email = F.when(at > 1, F.concat(F.substring(email, 1, 1), F.lit("***"),
                                           F.substring(email, at, 1 << 30))) \
        .when(email.isNotNull() & (email != ""), F.lit("***"))
    phone = F.col("phone")
    shown = F.when(F.length(phone) >= 8, 4).otherwise(0)
    masked_phone = F.concat(F.repeat(F.lit("*"), F.length(phone) - shown), F.right(phone, shown))
    name = F.col("customer_name")
    masked_name = F.when(F.length(name) > 0, F.concat(F.substring(name, 1, 1), F.lit("***")))
    return silver.select(
        "customer_id",
        F.coalesce(masked_name, name).alias("customer_name"),
        F.coalesce(masked_email, email).alias("email"),
        F.coalesce(masked_phone, phone).alias("phone"),
        "has_email", "has_phone", "is_complete", "ingestion_timestamp", "silver_processed_timestamp")


def customer_quality_check(spark: SparkSession, data_dir: str, now: datetime | None = None,
                           namespace: str | None = None) -> DataFrame:
    """Build the layers, check them, log the checks and return the one-row report."""
    ns = namespace or new_namespace(spark)
    raw = _rows(spark, data_dir)
    names = layer_names(ns)
    try:
        build_layers(spark, raw, ns, now)
    except PySparkException:  # the checks below report every layer that is missing
        log.exception("a layer of %s could not be built", ns)
    loaders = {names["bronze"]: lambda: raw}
    report = checks.table_health(
        spark, list(names.values()), now,
        reader=lambda name: loaders[name]() if name in loaders else spark.read.table(name))
    log_checks(spark, report, ns)
    silver = (spark.read.table(names["silver"]) if catalog.table_exists(spark, names["silver"])
              else cleanse.cleanse_customers(raw.where("false")))
    v = checks.verdict(report).select(
        "verdict", (F.col("checked") - F.col("failed")).alias("tables_ok"),
        F.col("failed").alias("tables_failed"))
    loss = checks.row_loss(raw, silver).select(
        F.col("before_records").alias("raw_records"), F.col("after_records").alias("cleansed_records"),
        "records_dropped", "drop_pct", F.col("warning").alias("drop_warning"))
    fresh = checks.freshness(silver).select(
        F.col("latest_bronze_ingestion").alias("latest_raw_ingestion"),
        F.col("latest_silver_processing").alias("latest_cleansed_processing"))
    return combine.side_by_side(v, loss, fresh)



def customer_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed customers linked, directly or through others, by equal email or phone."""
    return clusters.duplicate_clusters(cleansed(spark, data_dir))


def customer_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each customer's cleansed email and phone changed across loads, one row per version."""
    keyed = _rows(spark, data_dir).select(
        int_key("customer_id").alias("customer_id"), "landed_at", "source_file", "line_no",
        clean_email("email").alias("email"), clean_phone("phone").alias("phone")).where("customer_id is not null")
    load = ["customer_id", "landed_at", "source_file"]
    contacts = keyed.groupBy(*load).agg(F.max(F.struct("line_no", "email", "phone")).alias("k")).select(
        *load, F.struct("k.email", "k.phone").alias("now"))
    # A customer can be in every load, so loads are compared within a day; across
    # days, only one row for each customer and day is.
    day = F.coalesce(F.floor(F.unix_seconds("landed_at") / 86400), F.lit(-1 << 40))  # NULL comes first
    contacts = contacts.withColumn("day", day)
    in_day = Window.partitionBy("customer_id", "day").orderBy("landed_at", "source_file")
    days = Window.partitionBy("customer_id").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)

    def count_before(n: str) -> Column:
        return F.coalesce(F.sum(n).over(earlier), F.lit(0))

    per_day = contacts.groupBy("customer_id", "day").agg(
        F.max(F.struct("landed_at", "source_file", "now")).alias("last"), F.count("*").alias("n")).select(
        "customer_id", "day", F.lag("last.now").over(days).alias("day_before"), count_before("n").alias("n_before"))
    numbered = contacts.select(
        "*", F.lag("now").over(in_day).alias("load_before"), F.row_number().over(in_day).alias("n")).join(
        per_day, ["customer_id", "day"]).select(
        *load, "day", "now", F.coalesce("load_before", "day_before").alias("before"),
        (F.col("n") + F.col("n_before")).alias("nth"))
    # Versions start where a load differs from the one before; only their first loads are kept.
    firsts = numbered.where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    start = F.struct("nth", "landed_at")
    totals = contacts.groupBy("customer_id").agg(F.count("*").alias("total"))
    versions_per_day = firsts.groupBy("customer_id", "day").agg(
        F.min(start).alias("first"), F.count("*").alias("n")).select(
        "customer_id", "day", F.lead("first").over(days).alias("next_day"), count_before("n").alias("n_before")).join(
        totals, "customer_id")
    versions = firsts.select(
        "*", F.lead(start).over(in_day).alias("next_load"), F.row_number().over(in_day).alias("n")).join(
        versions_per_day, ["customer_id", "day"]).select(
        "*", F.coalesce("next_load", "next_day").alias("next"),
        (F.col("n") + F.col("n_before")).cast("int").alias("version"))
    first = F.col("version") == 1
    return versions.select(
        "customer_id", "version", "now.email", "now.phone",
        F.col("before.email").alias("previous_email"), F.col("before.phone").alias("previous_phone"),
        (~first & ~F.col("now.email").eqNullSafe(F.col("before.email"))).alias("email_changed"),
        (~first & ~F.col("now.phone").eqNullSafe(F.col("before.phone"))).alias("phone_changed"),
        F.col("landed_at").alias("valid_from"), F.col("next.landed_at").alias("valid_to"), "source_file",
        (F.coalesce("next.nth", F.col("total") + 1) - F.col("nth")).alias("loads"))


# A plausible email: one '@', no spaces, and a dot inside the domain part.
EMAIL_SHAPE = r"\A[^@\s]+@[^@\s.]+(\.[^@\s.]+)+\z"
# A plausible phone: 10 to 15 digits once everything else is removed.
PHONE_DIGITS = (10, 15)


def contact_validity_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source file: distinct records, and how many cleansed emails and phones
    are present (not NULL, not empty) and plausibly usable.

    Exposes files whose contact data is mostly placeholders ('n/a', blanks,
    'at' for '@') before they reach the cleansed table.
    """
    records = _rows(spark, data_dir).select(*RECORD_KEY, "email", "phone").distinct()
    email = clean_email("email")
    phone = clean_phone("phone")
    lo, hi = PHONE_DIGITS
    flagged = records.select(
        "source_file",
        (email.isNotNull() & (email != "")).alias("e_present"),
        email.rlike(EMAIL_SHAPE).alias("e_valid"),
        (phone.isNotNull() & (phone != "")).alias("p_present"),
        F.length(phone).between(lo, hi).alias("p_valid"))
    per_file = flagged.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if("e_present").cast("long").alias("emails_present"),
        F.count_if("e_valid").cast("long").alias("emails_valid"),
        F.count_if("p_present").cast("long").alias("phones_present"),
        F.count_if("p_valid").cast("long").alias("phones_valid"))
    return per_file.withColumns({
        "email_valid_pct": percentage(F.col("emails_valid"), F.col("records")),
        "phone_valid_pct": percentage(F.col("phones_valid"), F.col("records")),
    })


# Reference SQL (DuckDB, input tables as views named after them), used to test
# the reports above.  Run-time clock columns are left out: they are not data.

VALID_KEY_SQL = ("CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+') "
                 "THEN try_cast(trim(customer_id, ' ') AS INTEGER) END")

CLEANSED_CUSTOMERS_SQL = f"""
WITH keyed AS (
  SELECT {VALID_KEY_SQL} AS k, customer_name, email, phone, source_file, line_no, landed_at
  FROM customer_rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file DESC,
                                                       line_no DESC) AS rn
  FROM keyed WHERE k IS NOT NULL
), cleaned AS (
  SELECT k AS customer_id, trim(customer_name, ' ') AS customer_name,
         lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone,
         landed_at AS ingestion_timestamp
  FROM ranked WHERE rn = 1
)
SELECT customer_id, customer_name, email, phone,
       email IS NOT NULL AS has_email, phone IS NOT NULL AS has_phone,
       customer_name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AS is_complete,
       ingestion_timestamp
FROM cleaned
"""

COVERAGE_COUNTS_SQL = f"""
WITH silver AS ({CLEANSED_CUSTOMERS_SQL})
SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_records,
       CAST(count_if(has_email) AS BIGINT) AS customers_with_email,
       CAST(count_if(has_phone) AS BIGINT) AS customers_with_phone,
       CAST(count_if(is_complete) AS BIGINT) AS complete_profiles,
       round(count_if(has_email)::DOUBLE / nullif(count(DISTINCT customer_id), 0) * 100, 2) AS email_coverage_pct,
       round(count_if(has_phone)::DOUBLE / nullif(count(DISTINCT customer_id), 0) * 100, 2) AS phone_coverage_pct,
       round(count_if(is_complete)::DOUBLE / nullif(count(DISTINCT customer_id), 0) * 100, 2) AS completeness_pct,
       'customer_summary' AS metric_name
FROM silver
"""

SILVER_QUALITY_SUMMARY_SQL = f"""
WITH silver AS ({CLEANSED_CUSTOMERS_SQL})
SELECT count(*) AS total_records, CAST(count_if(has_email) AS BIGINT) AS records_with_email,
       CAST(count_if(has_phone) AS BIGINT) AS records_with_phone,
       CAST(count_if(is_complete) AS BIGINT) AS complete_records
FROM silver
"""

CUSTOMER_LOAD_STATS_SQL = """
SELECT count(*) AS total_records, count(DISTINCT source_file) AS source_files,
       min(landed_at) AS first_ingestion, max(landed_at) AS last_ingestion
FROM customer_rows
"""

CUSTOMER_NULL_PROFILE_SQL = """
SELECT """ + ",\n       ".join(
    f"CAST(count_if({c} IS NULL) AS BIGINT) AS {c}" for c in
    ("customer_id", "customer_name", "email", "phone", "city", "state", "postcode",
     "loyalty_segment", "signup_date", "updated_at", "source_file", "line_no", "landed_at")) + """
FROM customer_rows
"""

NULL_PROFILE_BY_FILE_SQL = """
SELECT source_file, count(*) AS rows,
       CAST(count_if(customer_id IS NULL) AS BIGINT) AS null_customer_id,
       CAST(count_if(customer_name IS NULL) AS BIGINT) AS null_customer_name,
       CAST(count_if(email IS NULL) AS BIGINT) AS null_email,
       CAST(count_if(phone IS NULL) AS BIGINT) AS null_phone
FROM customer_rows GROUP BY source_file
"""

CUSTOMER_DUPLICATE_COUNT_SQL = """
WITH per_key AS (SELECT customer_id, count(*) AS n FROM customer_rows GROUP BY customer_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_records, count(*) AS distinct_keys,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS duplicate_records
FROM per_key
"""

DUPLICATE_KEYS_TOP_SQL = """
WITH per_key AS (SELECT customer_id, count(*) AS n FROM customer_rows GROUP BY customer_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, customer_id ASC NULLS FIRST) AS INTEGER) AS rank,
       customer_id AS customer_id_text, n AS rows
FROM per_key ORDER BY n DESC, customer_id ASC NULLS FIRST LIMIT 20
"""

LOAD_ROW_COUNTS_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS load_day,
       count(DISTINCT (source_file, landed_at)) AS loads, count(DISTINCT source_file) AS files,
       count(*) AS rows, count(DISTINCT (source_file, line_no, landed_at)) AS distinct_rows
FROM customer_rows GROUP BY 1
"""

DROP_MISSING_CUSTOMER_KEYS_SQL = """
SELECT * FROM customer_rows WHERE customer_id IS NOT NULL AND customer_id <> ''
"""

CUSTOMER_KEY_CAST_SQL = f"""
SELECT customer_id AS customer_id_text, {VALID_KEY_SQL} AS customer_id, count(*) AS rows
FROM customer_rows GROUP BY customer_id
"""

CUSTOMER_KEY_REJECTS_SQL = f"""
SELECT DISTINCT source_file, line_no, landed_at, customer_id AS customer_id_text,
       CASE WHEN customer_id IS NULL OR trim(customer_id, ' ') = '' THEN 'missing'
            ELSE 'invalid' END AS reason
FROM customer_rows WHERE ({VALID_KEY_SQL}) IS NULL
"""

LATEST_CUSTOMER_RECORD_SQL = f"""
WITH keyed AS (SELECT {VALID_KEY_SQL} AS k, source_file, line_no, landed_at FROM customer_rows),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY k ORDER BY landed_at DESC, source_file DESC,
                                                       line_no DESC) AS rn,
         count(*) OVER (PARTITION BY k) AS versions
  FROM keyed WHERE k IS NOT NULL)
SELECT k AS customer_id, source_file, line_no, landed_at, versions FROM ranked WHERE rn = 1
"""

CLEAN_CONTACT_FIELDS_SQL = """
SELECT DISTINCT source_file, line_no, landed_at, trim(customer_name, ' ') AS customer_name,
       lower(trim(email, ' ')) AS email, regexp_replace(phone, '[^0-9]', '', 'g') AS phone
FROM customer_rows
"""

STAGE_ROW_COUNTS_SQL = f"""
SELECT 'landed' AS stage, count(*) AS rows FROM customer_rows
UNION ALL SELECT 'distinct_records', count(*) FROM (SELECT DISTINCT source_file, line_no, landed_at FROM customer_rows)
UNION ALL SELECT 'valid_key', count(*) FROM customer_rows WHERE ({VALID_KEY_SQL}) IS NOT NULL
UNION ALL SELECT 'cleansed', count(*) FROM ({CLEANSED_CUSTOMERS_SQL})
"""

CUSTOMER_ROW_LOSS_SQL = f"""
WITH c AS (SELECT (SELECT count(*) FROM customer_rows) AS b,
                  (SELECT count(*) FROM ({CLEANSED_CUSTOMERS_SQL})) AS a)
SELECT b AS before_records, a AS after_records, b - a AS records_dropped,
       CASE WHEN b = 0 THEN 0.0 ELSE (b - a)::DOUBLE / b * 100 END AS drop_pct,
       CASE WHEN b = 0 THEN 0.0 ELSE (b - a)::DOUBLE / b * 100 END > 10 AS warning
FROM c
"""

DAILY_COVERAGE_HISTORY_SQL = f"""
WITH days AS (SELECT DISTINCT CAST(timezone('UTC', landed_at) AS DATE) AS d FROM customer_rows),
keyed AS (
  SELECT {VALID_KEY_SQL} AS k, customer_name, email, phone, source_file, line_no, landed_at
  FROM customer_rows),
state_at AS (
  SELECT d, k, customer_name, email, phone,
         row_number() OVER (PARTITION BY d, k ORDER BY landed_at DESC, source_file DESC,
                                                       line_no DESC) AS rn
  FROM days JOIN keyed ON k IS NOT NULL
                      AND timezone('UTC', landed_at) < CAST(d + INTERVAL 1 DAY AS TIMESTAMP)),
flags AS (
  SELECT d, k, lower(trim(email, ' ')) IS NOT NULL AS e, phone IS NOT NULL AS p,
         customer_name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AS c
  FROM state_at WHERE rn = 1)
SELECT days.d AS snapshot_day, count(k) AS total_customers,
       CAST(count_if(e) AS BIGINT) AS customers_with_email,
       CAST(count_if(p) AS BIGINT) AS customers_with_phone,
       CAST(count_if(c) AS BIGINT) AS complete_profiles,
       round(count_if(e)::DOUBLE / nullif(count(k), 0) * 100, 2) AS email_coverage_pct,
       round(count_if(p)::DOUBLE / nullif(count(k), 0) * 100, 2) AS phone_coverage_pct,
       round(count_if(c)::DOUBLE / nullif(count(k), 0) * 100, 2) AS completeness_pct
FROM days LEFT JOIN flags ON flags.d = days.d GROUP BY days.d
"""

CUSTOMER_DUPLICATE_CLUSTERS_SQL = f"""
WITH RECURSIVE silver AS ({CLEANSED_CUSTOMERS_SQL}),
edges AS (
  SELECT a.customer_id AS x, b.customer_id AS y FROM silver a JOIN silver b
    ON a.email = b.email AND a.email <> '' AND a.customer_id <> b.customer_id
  UNION
  SELECT a.customer_id, b.customer_id FROM silver a JOIN silver b
    ON a.phone = b.phone AND a.phone <> '' AND a.customer_id <> b.customer_id),
reach(x, y) AS (
  SELECT x, x FROM edges
  UNION
  SELECT reach.x, edges.y FROM reach JOIN edges ON reach.y = edges.x),
comp AS (SELECT x AS customer_id, min(y) AS cluster_id FROM reach GROUP BY x)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
"""

CONTACT_VALIDITY_BY_FILE_SQL = """
WITH r AS (SELECT DISTINCT source_file, line_no, landed_at, lower(trim(email, ' ')) AS e,
                  regexp_replace(phone, '[^0-9]', '', 'g') AS p FROM customer_rows),
f AS (
  SELECT source_file, count(*) AS records,
         CAST(count_if(e IS NOT NULL AND e <> '') AS BIGINT) AS emails_present,
         CAST(count_if(regexp_full_match(e, '[^@\\s]+@[^@\\s.]+(\\.[^@\\s.]+)+')) AS BIGINT) AS emails_valid,
         CAST(count_if(p IS NOT NULL AND p <> '') AS BIGINT) AS phones_present,
         CAST(count_if(length(p) BETWEEN 10 AND 15) AS BIGINT) AS phones_valid
  FROM r GROUP BY source_file)
SELECT *, round(emails_valid::DOUBLE / records * 100, 2) AS email_valid_pct,
       round(phones_valid::DOUBLE / records * 100, 2) AS phone_valid_pct
FROM f
"""

CUSTOMER_PREVIEW_SQL = f"""
WITH silver AS ({CLEANSED_CUSTOMERS_SQL})
SELECT CAST(row_number() OVER (ORDER BY customer_id) AS INTEGER) AS preview_rank, *
FROM silver ORDER BY customer_id LIMIT 5
"""

CLEANSED_DEDUPE_FIRST_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, source_file DESC,
                                                                 line_no DESC) AS rn
  FROM customer_rows
), kept AS (
  SELECT customer_id AS key_text,
         CASE WHEN regexp_full_match(trim(customer_id, ' '), '[+-]?[0-9]+')
              THEN try_cast(trim(customer_id, ' ') AS INTEGER) END AS customer_id,
         trim(customer_name, ' ') AS customer_name, lower(trim(email, ' ')) AS email,
         regexp_replace(phone, '[^0-9]', '', 'g') AS phone, landed_at AS ingestion_timestamp
  FROM ranked WHERE rn = 1 AND customer_id IS NOT NULL AND customer_id <> ''
)
SELECT key_text, customer_id, customer_name, email, phone,
       email IS NOT NULL AS has_email, phone IS NOT NULL AS has_phone,
       customer_name IS NOT NULL AND email IS NOT NULL AND phone IS NOT NULL AS is_complete,
       ingestion_timestamp
FROM kept
"""

COVERAGE_BLANK_AS_NULL_SQL = f"""
WITH silver AS (
  SELECT customer_id, nullif(customer_name, '') AS n, nullif(email, '') AS e, nullif(phone, '') AS p
  FROM ({CLEANSED_CUSTOMERS_SQL}))
SELECT count(DISTINCT customer_id) AS total_customers, count(*) AS total_records,
       CAST(count_if(e IS NOT NULL) AS BIGINT) AS customers_with_email,
       CAST(count_if(p IS NOT NULL) AS BIGINT) AS customers_with_phone,
       CAST(count_if(n IS NOT NULL AND e IS NOT NULL AND p IS NOT NULL) AS BIGINT) AS complete_profiles,
       round(count_if(e IS NOT NULL)::DOUBLE / nullif(count(DISTINCT customer_id), 0) * 100, 2) AS email_coverage_pct,
       round(count_if(p IS NOT NULL)::DOUBLE / nullif(count(DISTINCT customer_id), 0) * 100, 2) AS phone_coverage_pct,
       round(count_if(n IS NOT NULL AND e IS NOT NULL AND p IS NOT NULL)::DOUBLE
             / nullif(count(DISTINCT customer_id), 0) * 100, 2) AS completeness_pct,
       'customer_summary' AS metric_name
FROM silver
"""

CUSTOMER_FRESHNESS_SQL = f"""
SELECT max(ingestion_timestamp) AS latest_bronze_ingestion FROM ({CLEANSED_CUSTOMERS_SQL})
"""
