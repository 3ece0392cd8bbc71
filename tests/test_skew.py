"""Hot keys: one company, one group of copies and one posting each hold a third of the rows."""

import datetime as dt

from pyspark.sql import functions as F

from jobscope.operators import cleaning, feed, ranking
from jobscope.schema import FEED_SCHEMA, POSTINGS_SCHEMA


def test_hot_company_and_hot_copies(spark):
    n = 3000
    rows = []
    for i in range(n):
        if i % 3 == 0:
            rows.append(("Clerk", "Confidential", "Cairo", "Full Time", "Entry", "1-3 Yrs of Exp", "Egypt", "SQL"))
        elif i % 3 == 1:
            rows.append((f"Title {i}", "Confidential", "Giza", "Full Time", "Entry", "2+ Yrs of Exp", "Egypt", "Excel"))
        else:
            rows.append((f"Title {i}", f"Company {i % 50}", "Giza", "Full Time", "Entry", "2+ Yrs of Exp", "Egypt", "Excel"))
    raw = spark.createDataFrame(rows, POSTINGS_SCHEMA).repartition(12)
    jobs = cleaning.clean(raw)
    assert jobs.count() == 1 + 1000 + 1000
    top = ranking.jobs_per_company(jobs).where(F.col("rank") == 1).first()
    assert (top["Company"], top["Jobs_per_company"]) == ("Confidential", 1001)


def test_hot_posting_in_the_feed(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(3000):
        posting = 7 if i % 3 == 0 else 100 + i
        when = base + dt.timedelta(minutes=i)
        company = f"C{i % 5}"
        rows.append((i, posting, "upsert", when, when, "T", company, "L", "Full Time", "Entry", "1-3", "Egypt", "SQL"))
    events = spark.createDataFrame(rows, FEED_SCHEMA).repartition(12)
    current = feed.current_postings(feed.merge_events(None, events))
    hot = current.where(F.col("posting_id") == 7).first()
    assert hot["Company"] == "C2" and current.count() == 1 + 2000  # event 2997 is the hot posting's last
    changes = {r["column_name"]: r["changed"] for r in feed.posting_column_changes(events).collect()}
    assert changes["Company"] == 999 and changes["Title"] == 0
