"""Column names and schemas of the postings data model."""

from pyspark.sql import types as T

# The eight text columns of a posting, in file order, spelled as in the export.
POSTING_COLUMNS = ["Title", "Company", "Location", "Type", "Level", "YearsExp", "Country", "Skills"]

# Header line of a posting CSV export.
POSTING_HEADER = ",".join(POSTING_COLUMNS)

POSTINGS_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in POSTING_COLUMNS])

POSTINGS_DDL = ", ".join(f"{c} string" for c in POSTING_COLUMNS)

FEED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("posting_id", T.LongType(), True),
        T.StructField("op", T.StringType(), True),
        T.StructField("crawled_at", T.TimestampType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
    + list(POSTINGS_SCHEMA.fields)
)

LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)
