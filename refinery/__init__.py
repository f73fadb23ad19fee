"""refinery: Spark jobs that turn landed customer records and release-note pages
into cleansed, checked, report-ready tables.

Sub-packages:

* ``sources``   -- readers and writers: input tables, CSV drops, landed pages,
  layer tables (replace, refresh, append, compact, versioned upsert tables).
* ``functions`` -- ``Column -> Column`` building blocks (key parsing, text
  cleansing, dates, keyword rules, percentages).
* ``operators`` -- ``DataFrame -> DataFrame`` steps (cleansing, profiling,
  coverage, checks, extraction, digests, duplicate clusters).
* ``plans``     -- runnable reports and jobs over a folder of input tables.
* ``streaming`` -- Structured Streaming ingestion and upsert jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
