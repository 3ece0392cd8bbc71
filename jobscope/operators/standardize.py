"""Rewrite spelling variants to one common form.

Values that are equal apart from case and outer white space are variants of
each other. Every variant is counted once, in one aggregate over all columns;
each class of variants then gets the form that occurs most. What has to change
is a small dictionary, compared with the rows. As long as a column's dictionary
is small it is sent to every task, and rows are rewritten where they are.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import skill_tokens, trim_white_space
from jobscope.schema import POSTING_COLUMNS
from jobscope.session import materialized

#: Up to this many changed spellings of a column are sent to every task; more are joined by a shuffle.
SENT_SPELLINGS = 200_000


def common_spellings(values: DataFrame) -> DataFrame:
    """``name``, ``value`` and ``common`` for each value that has to change.

    ``values`` has the columns ``name`` and ``value``, one row per occurrence;
    variants are only sought within one ``name``. The common form is trimmed; on
    a tie it is the least in code-point order.
    """
    counts = values.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = materialized(counts.withColumn("trimmed", trim_white_space("value")).withColumn("folded", F.lower("trimmed")))
    forms = counts.groupBy("name", "folded", "trimmed").agg(F.sum("n").alias("n"))
    best = forms.groupBy("name", "folded").agg(F.min(F.struct(-F.col("n"), "trimmed"))["trimmed"].alias("common"))
    return counts.join(best, ["name", "folded"]).where("value <> common").select("name", "value", "common")


def _replaced(tokens: Column, changes: DataFrame) -> Column:
    """An array of texts with each ``_value`` of ``changes`` replaced by its ``common`` form."""
    rows = changes.select("_value", "common").collect()
    values, forms = (pa.array([r[i] for r in rows], pa.string()) for i in (0, 1))

    @F.arrow_udf("array<string>")
    def replace(lists: pa.Array) -> pa.Array:
        found = lists.flatten()
        found = pc.coalesce(forms.take(pc.index_in(found, value_set=values)), found)
        return pa.ListArray.from_arrays(pc.subtract(lists.offsets, lists.offsets[0]), found)

    return replace(tokens)


def _joined(tokens: Column) -> Column:
    """A skill list of ``tokens`` without empty ones and repeats."""
    return F.array_join(F.array_distinct(F.filter(tokens, lambda t: t != "")), ", ")


def _with_lists_joined(jobs: DataFrame, changes: DataFrame) -> DataFrame:
    """``jobs`` with common forms in ``Skills``, for more ``changes`` than a task can hold."""
    # Many postings share a skill list, so each distinct list is rewritten once.
    lists = jobs.select("Skills").distinct()
    tokens = lists.select("Skills", F.posexplode(skill_tokens("Skills")).alias("i", "token"))
    tokens = tokens.join(changes, F.col("token") == F.col("_value"), "left")
    tokens = tokens.select("Skills", F.struct("i", F.coalesce("common", "token").alias("token")).alias("at"))
    lists = tokens.groupBy("Skills").agg(F.array_sort(F.collect_list("at")).alias("at"))
    lists = lists.select(F.col("Skills").alias("_list"), _joined(F.col("at.token")).alias("_skills"))
    out = jobs.join(lists.where("_list <> _skills"), F.col("Skills") == F.col("_list"), "left")
    return out.withColumn("Skills", F.coalesce("_skills", "Skills")).drop("_list", "_skills")


def standardize(jobs: DataFrame) -> DataFrame:
    """Cleaned postings with every spelling variant in its common form, each distinct row once.

    Skills are rewritten piece by piece; empty pieces and a posting's repeats
    after the first go, and the rest is joined by ``", "``. Standardizing the
    result again changes nothing. ``jobs`` is read several times, so it should
    be a table or a checkpoint, and must not have nulls.
    """
    plain = [c for c in POSTING_COLUMNS if c != "Skills"]
    pairs = [F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in plain]
    pieces = F.transform(skill_tokens("Skills"), lambda t: F.struct(F.lit("Skills").alias("name"), t.alias("value")))
    changes = materialized(common_spellings(jobs.select(F.inline(F.concat(F.array(*pairs), pieces)))))
    sizes = {r["name"]: r["count"] for r in changes.groupBy("name").count().collect()}  # at most one row per column

    out = jobs
    for name in plain:
        if name not in sizes:
            continue
        own = changes.where(F.col("name") == name).select(F.col("value").alias("_value"), "common")
        own = F.broadcast(own) if sizes[name] <= SENT_SPELLINGS else own
        out = out.join(own, F.col(name) == F.col("_value"), "left")
        out = out.withColumn(name, F.coalesce("common", name)).drop("_value", "common")
    own = changes.where(F.col("name") == "Skills").select(F.col("value").alias("_value"), "common")
    if sizes.get("Skills", 0) <= SENT_SPELLINGS:
        out = out.withColumn("Skills", _joined(_replaced(skill_tokens("Skills"), own)))
    else:
        out = _with_lists_joined(out, own)
    return out.select(POSTING_COLUMNS).distinct()
