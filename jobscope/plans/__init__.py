"""End-to-end jobs. Each takes ``(spark, source_dir)``, where ``source_dir``
holds the Parquet tables ``postings``, ``posting_lines`` and ``posting_feed``,
and returns a DataFrame. Jobs whose result is a table write it under
``<warehouse>/jobscope/<name>`` and return it as read back."""
