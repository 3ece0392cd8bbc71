"""jobscope: job-posting analytics on Apache Spark.

The library profiles, cleans, ranks, encodes and clusters tables of job
postings, keeps a current-postings table up to date from a crawl feed, and
ingests raw posting CSV files with a quarantine for malformed lines.

Layout:

* ``jobscope.functions`` -- column expressions (skill tokens, experience parsing).
* ``jobscope.operators`` -- DataFrame -> DataFrame operators.
* ``jobscope.sources``   -- readers for postings, raw CSV files and the crawl feed.
* ``jobscope.plans``     -- end-to-end jobs taking ``(spark, source_dir)``.
* ``jobscope.streaming`` -- Structured Streaming jobs over the feed and file drops.
"""

from jobscope.schema import POSTING_COLUMNS, POSTINGS_SCHEMA

__all__ = ["POSTING_COLUMNS", "POSTINGS_SCHEMA"]
