"""Tokenise documents and pack them into sequences of fixed length.

A document's ids end with an end id. Long documents are cut into full
sequences and a rest; the rests are packed first-fit decreasing: the longest
piece first, each into the first sequence with room. A tournament tree over
the free room of all sequences finds that one in logarithmic time. Packing
runs independently in groups of pieces that are dealt at random, so groups
have a bounded size and look alike, and their number grows with the corpus. Only the
lengths of pieces are packed; token ids are joined to their places afterwards.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm import words
from jobscope.llm.tables import saved

END_ID = 1
#: Pieces that are packed together; one task holds a few numbers for each.
GROUP_PIECES = 20_000
#: Words whose ids a Python worker remembers.
REMEMBERED_WORDS = 1_500_000
#: Stands between words that are encoded together; texts hardly ever hold it.
MARK = "\0"
#: Words that are encoded together. The tokenizer takes longer for each word of a very long text.
JOINED_WORDS = 100


def _appended(values: np.ndarray, used: int, more: np.ndarray) -> np.ndarray:
    """``values`` with ``more`` after the first ``used``; the room doubles, so that old values are rarely copied."""
    if used + len(more) > len(values):
        values = np.concatenate([values[:used], np.zeros(used + 2 * len(more), values.dtype)])
    values[used : used + len(more)] = more
    return values


class WordTokenizer:
    """Ids of whole columns for a tokenizer that never joins text across white space.

    Each distinct word is encoded once and remembered by its 64-bit hash;
    texts are then put together from the remembered ids. New words are encoded
    many at a time, with a mark between them whose id tells where each one ends.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.n_ids = 0
        self.bounds = np.zeros(1, dtype=np.int64)  # word i has the ids bounds[i] .. bounds[i + 1]
        self.ids = np.zeros(0, dtype=np.uint32)

    def encode_words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of some words, one after another, and how many each word has."""
        if len(self.mark) == 1:
            lines = [f" {MARK} ".join(texts[i : i + JOINED_WORDS]) for i in range(0, len(texts), JOINED_WORDS)]
            found = self.tokenizer.encode_batch_fast(lines, add_special_tokens=False)
            ids = np.concatenate([np.array(e.ids + self.mark, dtype=np.uint32) for e in found])
            marks = np.flatnonzero(ids == self.mark[0])
            if len(marks) == len(texts):  # else a word holds the mark itself
                return np.delete(ids, marks), np.diff(marks, prepend=-1) - 1
        each = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([i for x in each for i in x], dtype=np.uint32), np.array([len(x) for x in each], dtype=np.int64)

    def learn(self, hashes: list[int], texts: list[str]) -> None:
        ids, lengths = self.encode_words(texts)
        n = len(self.known)
        self.bounds = _appended(self.bounds, n + 1, self.n_ids + np.cumsum(lengths))
        self.ids = _appended(self.ids, self.n_ids, ids)
        self.n_ids += len(ids)
        self.known.update(zip(hashes, range(n, n + len(hashes)), strict=True))

    def encode(self, block: words.Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a block's texts, and the offsets of each text's ids."""
        if len(self.known) > REMEMBERED_WORDS:
            self.forget()
        distinct, first, which = np.unique(block.hashes, return_index=True, return_inverse=True)
        keys = distinct.tolist()
        slots = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = np.arange(len(self.known), len(self.known) + len(new))
            data = block.data.tobytes()
            spans = zip(block.starts[first[new]].tolist(), block.ends[first[new]].tolist(), strict=True)
            self.learn(distinct[new].tolist(), [data[a:b].decode("utf-8", "replace") for a, b in spans])
        starts = self.bounds[slots]
        lengths = (self.bounds[slots + 1] - starts)[which]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(starts[which] - ends[:-1], lengths)
        return self.ids[at], ends[block.offsets]


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker; what it remembers serves all tasks that run there."""
    return WordTokenizer(definition)


def largest_id(definition: str) -> int:
    """The largest id that a tokenizer gives."""
    found = json.loads(definition)
    return max([END_ID, *found["model"]["vocab"].values(), *(t["id"] for t in found.get("added_tokens") or [])])


def cut_into_pieces(docs: DataFrame, definition: str, length: int = 2048, id_bytes: int = 0) -> DataFrame:
    """One row per piece of at most ``length`` ids of each row's ``text``.

    ``definition`` is the JSON text of a tokenizer that drops white space and
    never joins text across it. Returns ``doc_id``, ``start`` (the document's
    ids before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian unsigned 32-bit numbers), ``doc_tokens``, with ``id_bytes``
    also ``ids`` in so many little-endian bytes each, and ``piece``, a number of
    the piece's own. A null or empty text has the end id only. Copies of a row
    are separate documents with equal ids. The result is a saved table.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    schema += ", ids binary" if id_bytes else ""
    shipped = docs.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(shipped.value)
        for batch in batches:
            for block in words.blocks(batch["text"]):
                ids, offsets = tokenizer.encode(block)
                owner, rows, kept = [], [], []
                for i in range(block.n_texts):
                    own = np.append(ids[offsets[i] : offsets[i + 1]], np.uint32(END_ID)).astype("<u4")
                    for start in range(0, len(own), length):
                        piece = own[start : start + length]
                        owner.append(block.first + i)
                        rows.append((start, len(piece), zlib.crc32(piece.tobytes()), len(own)))
                        if id_bytes:
                            kept.append(piece.astype(f"<u{id_bytes}").tobytes())
                columns = [batch["doc_id"].take(pa.array(owner, pa.int64()))]
                columns += [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)]
                if id_bytes:
                    columns.append(pa.array(kept, pa.binary()))
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"][: len(columns)]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    pieces = docs.select("doc_id", "text").mapInArrow(run, schema)
    return saved(pieces.withColumn("piece", F.monotonically_increasing_id()))


def first_fit_decreasing(lengths: np.ndarray, room: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, its sequence (from 0) and its offset there."""
    order = np.argsort(-lengths, kind="stable")
    sequence = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    n_full = int((lengths == room).sum())  # these come first and fill their sequences
    sequence[order[:n_full]] = np.arange(n_full)
    offset[order[:n_full]] = 0
    rest = order[n_full:]
    leaves = 1
    while leaves < max(len(rest), 1):
        leaves *= 2
    # most[i] is the larger of most[2 * i] and most[2 * i + 1]: the room of the roomiest sequence below.
    most = [room] * (2 * leaves)
    for piece, size in zip(rest.tolist(), lengths[rest].tolist(), strict=True):
        node = 1
        while node < leaves:
            node *= 2
            if most[node] < size:
                node += 1
        sequence[piece] = n_full + node - leaves
        offset[piece] = room - most[node]
        most[node] -= size
        while node > 1:
            node //= 2
            larger = max(most[2 * node], most[2 * node + 1])
            if most[node] == larger:
                break
            most[node] = larger
    return sequence, offset


def pack(pieces: DataFrame, length: int = 2048, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``piece`` and ``length``.

    ``pieces`` is read twice, so it should be a table or a checkpoint, and have
    small columns only. Pieces in one sequence follow each other without a gap
    from offset 0.
    """
    n_groups = max(1, -(-pieces.count() // group_pieces))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    schema += ", sequence_id long, offset long"

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "piece"], ascending=[False, True], kind="stable")
        sequence, offset = first_fit_decreasing(group["length"].to_numpy(), length)
        group["sequence_id"] = sequence + (int(key[0]) << 32)
        group["offset"] = offset
        return group.drop(columns="_group")

    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("piece"), F.lit(n_groups)))
    return dealt.groupBy("_group").applyInPandas(run, schema)


def pack_documents(docs: DataFrame, definition: str, length: int = 2048) -> DataFrame:
    """Tokenise and pack: one row per piece, with its place in a sequence but without its ids."""
    return pack(cut_into_pieces(docs, definition, length), length).drop("piece")


def sequences(docs: DataFrame, definition: str, length: int = 2048) -> DataFrame:
    """Tokenise and pack: one row per sequence of up to ``length`` ids.

    Returns ``sequence_id``, ``ids`` and ``pieces``, which tells for each
    stretch of the ids its ``offset``, ``length``, ``doc_id`` and ``start``.
    """
    id_bytes = 2 if largest_id(definition) < 1 << 16 else 4
    pieces = cut_into_pieces(docs, definition, length, id_bytes)
    places = pack(pieces.select("piece", "length", "doc_id", "start"), length)
    placed = places.join(pieces.select("piece", F.col("ids").alias("_ids")), "piece")
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "doc_id", "start", "_ids")))
    whole = placed.groupBy("sequence_id").agg(parts.alias("parts"))
    whole = whole.select("sequence_id", F.col("parts._ids").alias("ids"), F.transform("parts", lambda p: p.dropFields("_ids")).alias("pieces"))
    schema = whole.schema["pieces"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                stored = [b"".join(x) for x in part["ids"].to_pylist()]
                ends = np.cumsum([0, *(len(x) // id_bytes for x in stored)]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(stored), f"<u{id_bytes}").astype(np.int32))
                columns = [part["sequence_id"], pa.ListArray.from_arrays(pa.array(ends), ids), part["pieces"]]
                yield pa.RecordBatch.from_arrays(columns, names=["sequence_id", "ids", "pieces"])

    return whole.mapInArrow(run, f"sequence_id long, ids array<int>, pieces {schema}")


def read_definition(path: str) -> str:
    """A tokenizer's JSON text, read on the driver and sent to the tasks from there."""
    return Path(path).read_text(encoding="utf-8")
