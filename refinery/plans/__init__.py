"""Runnable reports and jobs.  Each report takes ``(spark, data_dir)``, reads the
input tables of ``data_dir`` and returns a DataFrame."""
