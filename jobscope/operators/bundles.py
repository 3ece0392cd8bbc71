"""Sets of skills that many postings ask for together.

Larger sets are built from smaller ones: a set can only be common if it is still
common without one of its skills. To count sets fast, postings are turned into
blocks of bits, with a row of bits for each common skill and a bit for each
posting. The postings that have all skills of a set are then the bits left by
``and``. A common skill has at least a fixed share of all bits set, so blocks
grow no faster than the skills they are made from. Each task counts all sets in
its own blocks and Spark adds up the counts, so no skill is too common for a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import normalize_skill, skill_tokens
from jobscope.session import materialized

#: Bits in a block: its postings times the common skills.
BLOCK_BITS = 1 << 25

#: Sets of skills that differ in the last one only: the skills they share, and the last ones.
Family = tuple[list[int], list[int]]


def _blocks(sets: DataFrame, skills: list[str]) -> DataFrame:
    """Blocks of postings as ``bits``: for each of ``skills`` a row of 64-bit words with a bit for each posting."""
    most = max(1, BLOCK_BITS // len(skills))

    def block(codes: list[np.ndarray], places: list[np.ndarray], size: int) -> pa.RecordBatch:
        held = np.zeros((len(skills), -(-size // 64) * 64), bool)
        held[np.concatenate(codes), np.concatenate(places)] = True
        return pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], names=["bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(skills, pa.string())
        codes, places, size = [], [], 0
        for batch in batches:
            if size and size + len(batch) > most:
                yield block(codes, places, size)
                codes, places, size = [], [], 0
            found = pc.index_in(batch["items"].flatten(), value_set=known)
            common = found.is_valid().to_numpy(zero_copy_only=False)
            codes.append(found.drop_null().to_numpy())
            places.append(pc.list_parent_indices(batch["items"]).to_numpy()[common] + size)
            size += len(batch)
        if size:
            yield block(codes, places, size)

    return sets.mapInArrow(run, "bits binary")


def _joined(blocks: DataFrame, n_skills: int, families: list[Family]) -> DataFrame:
    """``items`` and ``postings`` of every union of two sets of one family."""

    def count(held: np.ndarray) -> Iterator[np.ndarray]:
        for shared, last in families:
            rows = held[last]
            if shared:
                rows &= np.bitwise_and.reduce(held[shared])
            for i in range(len(last) - 1):
                yield np.bitwise_count(rows[i] & rows[i + 1 :]).sum(axis=1, dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        postings = None
        for batch in batches:
            for bits in batch["bits"]:
                held = np.frombuffer(bits.as_buffer(), np.uint64).reshape(n_skills, -1)
                counted = np.concatenate([*count(held)])
                postings = counted if postings is None else postings + counted
        if postings is not None:
            items = [[*shared, a, b] for shared, last in families for i, a in enumerate(last) for b in last[i + 1 :]]
            columns = [pa.array(items, pa.list_(pa.int32())), pa.array(postings)]
            yield pa.RecordBatch.from_arrays(columns, names=["items", "postings"])

    counts = blocks.mapInArrow(run, "items array<int>, postings bigint")
    return counts.groupBy("items").agg(F.sum("postings").alias("postings"))


def _families(sets: DataFrame) -> list[Family]:
    """The families of two or more sets. Their number depends on the least share of a bundle, not on the postings."""
    shared = F.slice("items", 1, F.size("items") - 1).alias("shared")
    grouped = sets.groupBy(shared).agg(F.array_sort(F.collect_list(F.element_at("items", -1))).alias("last"))
    return [(r["shared"], r["last"]) for r in grouped.where(F.size("last") > 1).collect()]


def skill_bundles(jobs: DataFrame, percent: int = 1) -> DataFrame:
    """``bundle``, ``skills``, ``postings`` and ``share_pct`` of each set of two or more skills, of any size.

    A bundle is in at least ``percent`` percent of ``jobs``, whatever else these
    ask for. Skills are trimmed and lower-cased, and count once per posting;
    empty ones are dropped. Leaving a skill out of a bundle gives a bundle again.
    """
    found = F.array_distinct(F.filter(F.transform(skill_tokens("Skills"), normalize_skill), lambda t: t != ""))
    sets = materialized(jobs.select(found.alias("items")))
    total = sets.count()
    least = max(1, -(-total * percent // 100))
    counts = sets.select(F.explode("items").alias("skill")).groupBy("skill").agg(F.count(F.lit(1)).alias("n"))
    # At most 100 / percent times as many as a posting has on average. Their numbers follow code-point order.
    skills = sorted(r.skill for r in counts.where(F.col("n") >= least).collect())
    bundles = jobs.sparkSession.createDataFrame([], "items array<int>, postings bigint")
    families = [([], [*range(len(skills))])] if len(skills) > 1 else []
    blocks = materialized(_blocks(sets, skills)) if families else None
    while families:
        larger = materialized(_joined(blocks, len(skills), families).where(F.col("postings") >= least))
        bundles = bundles.unionByName(larger)
        families = _families(larger)
    names = F.lit(skills) if skills else F.array().cast("array<string>")
    return bundles.select(
        F.array_join(F.transform("items", lambda i: F.get(names, i)), ", ").alias("bundle"),
        F.size("items").alias("skills"),
        "postings",
        (F.lit(100.0) * F.col("postings") / F.lit(total)).alias("share_pct"),
    )
