"""Exact Jaccard join of texts on their word shingles with a token-group matrix.

Texts with equal shingle sets form a class, and only classes are compared.
Similar classes are put into groups; the matrix says which shingles occur in a
group's union. A class can only be similar to a member of a group if it shares
enough shingles with that union, so only the groups that pass this bound are
opened and compared member by member.

The bound needs few shingles. With a common order of all shingles, rare ones
first, two similar sets must share one among the first of each. The matrix
holds only these, and the place of a shared shingle bounds how many more can
be shared behind it.

Groups come from a first round: for each shingle in the matrix, one class with
few rarer shingles is the leader, and the other classes are compared with it.
What that links is one group, so a large group of near copies costs one
comparison for each copy and shingle, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm import words
from jobscope.llm.components import components
from jobscope.llm.tables import saved

#: Shingles whose frequency every task knows; the others count as rare. This only affects speed.
COMMON_SHINGLES = 250_000
#: Up to so many document ids are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def _common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles, in ascending order, and in how many texts they were seen together."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            tokens = np.concatenate(held)
            held.clear()
            tokens.sort()  # in place, as there are many and few are repeated
            same = np.concatenate([[False], tokens[1:] == tokens[:-1], [False]])  # as the token before
            first, last = np.flatnonzero(~same[:-1] & same[1:]), np.flatnonzero(same[:-1] & ~same[1:])
            return pa.RecordBatch.from_arrays([pa.array(tokens[first].view(np.int64)), pa.array(last - first + 1)], names=["token", "n"])

        for batch in batches:
            for block in words.blocks(batch["text"], lower=True):
                held.append(words.sorted_sets(*words.shingles(block, size))[0])
                if sum(map(len, held)) > 2_000_000:
                    yield repeated()
        if held:
            yield repeated()

    counted = docs.select("text").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "token").limit(COMMON_SHINGLES).toArrow()
    tokens, n = top["token"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.argsort(tokens)
    return tokens[order], n[order]


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id``, ``class`` (a digest of the set), ``n`` (its size) and the ``first`` shingles in the common order."""
    shipped = docs.sparkSession.sparkContext.broadcast(_common_shingles(docs, size))
    kind = docs.schema["doc_id"].dataType.simpleString()

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, seen = shipped.value
        for batch in batches:
            for block in words.blocks(batch["text"], lower=True):
                tokens, offsets = words.sorted_sets(*words.shingles(block, size))
                n = np.diff(offsets)
                often = np.zeros(len(tokens), dtype=np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, tokens), len(common) - 1)
                    often = np.where(common[at] == tokens, seen[at], 0)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.mix(tokens))])
                digest = words.mix(np.diff(sums[offsets]) + n.astype(np.uint64))
                first = []
                for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                    kept = (b - a) - -(-percent * (b - a) // 100) + 1 if b > a else 0
                    # Tokens are in ascending order already, so a stable sort breaks ties by token.
                    first.append(tokens[a:b][np.argsort(often[a:b], kind="stable")[:kept]].view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(x) for x in first])]).astype(np.int32)
                columns = [
                    batch["doc_id"].slice(block.first, block.n_texts),
                    pa.array(digest.view(np.int64)),
                    pa.array(n),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([*first, np.empty(0, np.int64)]))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "class", "n", "first"])

    return docs.select("doc_id", "text").mapInArrow(sign, f"doc_id {kind}, class long, n long, first array<long>")


def _matrix(signatures: DataFrame) -> DataFrame:
    """The first shingles that two classes or more have, as only these can link anything.

    Most shingles are in one class only. They are sent once, to where they are counted, and
    those of exact copies are not sent at all.
    """
    classes = signatures.select("class", "n", "first").dropDuplicates(["class"])
    entries = classes.select("class", "n", F.posexplode("first").alias("place", "token"))
    holders = F.count("*").over(Window.partitionBy("token"))
    return entries.withColumn("_holders", holders).where("_holders > 1").select("token", "class", "n", "place")


def _promising(pairs: DataFrame, matrix: DataFrame, percent: int) -> DataFrame:
    """The pairs whose first shingles have enough in common for the whole sets to be similar.

    Of the two sets' first shingles, those of one end no later in the common
    order. All that the sets share up to there is counted, and behind it there
    are only the rest of that set's shingles.
    """
    one = matrix.select(F.col("class").alias("a"), "token", F.col("n").alias("n_a"))
    two = matrix.select(F.col("class").alias("b"), "token", F.col("n").alias("n_b"))
    both = pairs.join(one, "a").join(two, ["b", "token"])
    counted = both.groupBy("a", "b", "n_a", "n_b").agg(F.count("*").alias("common"))
    behind = F.greatest(*[F.ceil(percent * F.col(n) / 100) for n in ("n_a", "n_b")]) - 1
    enough = (100 + percent) * (F.col("common") + behind) >= percent * (F.col("n_a") + F.col("n_b"))
    return counted.where(enough).select("a", "b")


def _linked(docs: DataFrame, signatures: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of classes ``a`` and ``b`` that are similar, by their whole sets.

    The sets are made again from one text of each class, and sent only to where their pairs are compared.
    """
    ends = saved(pairs.select(F.explode(F.array("a", "b")).alias("class"), "a", "b"))
    wanted = signatures.select("doc_id", "class").join(ends.select("class").distinct(), "class")
    chosen = saved(wanted.groupBy("class").agg(F.min("doc_id").alias("doc_id")))
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in words.blocks(batch["text"], lower=True):
                tokens, offsets = words.sorted_sets(*words.shingles(block, size))
                sets = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch["class"].slice(block.first, block.n_texts), sets], names=["class", "tokens"])

    texts = docs.select("doc_id", "text").join(chosen, "doc_id").select("class", "text")
    sets = texts.mapInArrow(collect, "class long, tokens array<long>")
    met = sets.join(ends, "class").repartition("a", "b").groupBy("a", "b")
    met = met.agg(*[F.first(F.when(F.col("class") == F.col(c), F.col("tokens")), ignorenulls=True).alias(f"_{c}") for c in "ab"])
    both = F.size(F.array_intersect("_a", "_b"))
    return met.where((100 + percent) * both >= percent * (F.size("_a") + F.size("_b"))).select("a", "b")


def _may_link(n: Column, place: Column, of_n: Column, of_place: Column, percent: int) -> Column:
    """Whether sets of these sizes can be similar if their first common shingle is at these places."""
    return (100 + percent) * F.least(n - place, of_n - of_place) >= percent * (n + of_n)


def _members(matrix: DataFrame, percent: int) -> DataFrame:
    """Entries of the matrix by which a set is found from one that is as large or larger."""
    return matrix.where((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each row's number of shingles and the group of texts it is linked with.

    Words are compared after folding A-Z. A text's set holds its distinct runs
    of ``size`` words, or its whole sequence if it has fewer; texts without
    words have an empty set and no links. Two texts are linked if their sets'
    intersection is at least ``percent`` / 100 of the union. Texts linked
    directly or through others form a group.

    ``docs`` has ``doc_id`` and ``text``. Returns ``doc_id``, ``n_shingles``
    and ``component_id``, the smallest ``doc_id`` of the group. Sets are
    compared by 64-bit hashes.
    """
    signatures = saved(_signatures(docs, size, percent))
    matrix = saved(_matrix(signatures))

    leader = F.min(F.struct("place", "n", "class")).alias("of")
    leaders = matrix.groupBy("token").agg(leader)
    met = matrix.join(leaders, "token").where(F.col("class") != F.col("of.class"))
    met = met.where(_may_link(F.col("n"), F.col("place"), F.col("of.n"), F.col("of.place"), percent))
    pairs = _promising(met.select(F.col("class").alias("a"), F.col("of.class").alias("b")).distinct(), matrix, percent)
    links = saved(_linked(docs, signatures, pairs, size, percent))

    groups = components(links).select(F.col("node").alias("class"), F.col("root"))
    grouped = saved(matrix.join(groups, "class", "left").withColumn("group", F.coalesce("root", "class")).drop("root"))
    members = _members(grouped, percent)
    unions = members.groupBy("token", F.col("group").alias("in")).agg(
        F.max(F.col("n") - F.col("place")).alias("left"), F.min("n").alias("least")
    )
    # The most that a set can share with a member of the group, against the least that it needs.
    reach = (100 + percent) * F.least(F.col("n") - F.col("place"), F.col("left")) >= percent * (F.col("n") + F.col("least"))
    opened = grouped.join(unions, "token").where((F.col("group") != F.col("in")) & reach)
    opened = opened.select("token", F.col("in").alias("group"), F.col("class").alias("a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    found = opened.join(members, ["token", "group"]).where(F.col("n") <= F.col("n_a"))
    found = found.where(_may_link(F.col("n_a"), F.col("place_a"), F.col("n"), F.col("place"), percent))
    rest = _promising(found.select("a", F.col("class").alias("b")).distinct(), matrix, percent)
    more = _linked(docs, signatures, rest, size, percent)

    roots = components(links.union(more)).select(F.col("node").alias("class"), "root")
    placed = signatures.select("doc_id", "class", "n").join(roots, "class", "left")
    placed = placed.select("doc_id", "n", F.when(F.col("n") > 0, F.coalesce("root", "class")).alias("_root"))
    smallest = placed.where("_root is not null").groupBy("_root").agg(F.min("doc_id").alias("_first"))
    return placed.join(smallest, "_root", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("_first", "doc_id").alias("component_id")
    )
