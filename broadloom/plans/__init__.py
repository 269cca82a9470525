"""End-to-end batch jobs on the cell matrices.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take ``out_dir`` and
``mode`` (see ``broadloom.sources.tables.Output``) and write to their own subdirectory of ``out_dir``. If ``out_dir``
is omitted, they use a temporary directory that exists for the lifetime of the application.
"""
