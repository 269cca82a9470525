"""Structured Streaming jobs over Parquet file sources.

Each job takes ``(spark, data_dir, feed_dir, out_dir)``. It streams table ``name`` from files arriving in
``<feed_dir>/<name>`` and reads static inputs from ``data_dir``. It returns its current result once all available
data is processed. Restarting with the same ``out_dir`` resumes where the job stopped, with the same fitted models
and exactly-once semantics.
"""
