"""Runnable jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` is a folder with ``accounts.parquet`` and ``product_events.parquet``
(and, for the CSV drop ingest, ``account_upload.parquet`` and
``event_upload.parquet``).  Jobs that store outputs write below the folder
named by ``spark.checkpoint.dir``.
"""
