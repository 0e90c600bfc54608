"""End-to-end jobs. Each public job takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the raw tables as ``<name>.parquet``. The DataFrame-level
building blocks (``accepted_behavior``, ``accepted_requests``, ``order_status_of``
and so on) take DataFrames, so the same logic runs on any source.
"""
