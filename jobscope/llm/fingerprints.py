"""SimHash fingerprints of texts, and the search for fingerprints within a Hamming radius.

Every term of a text (a run of ``TERM_WORDS`` words) votes with its weight,
the number of times it occurs, for or against each bit of the fingerprint
according to its own hash. Texts that share most of their terms get
fingerprints that differ in few bits; unrelated texts differ in about half.

Fingerprints are lower-case hexadecimal strings of ``bits`` / 4 digits. A null
text counts as empty; texts without words have the fingerprint 00...0.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from jobscope.llm import words

#: Words in a term; two keep word order and still give short texts some terms.
TERM_WORDS = 2
BITS = 256

_U64 = np.uint64
#: Row b: +1 or -1 for each of the eight bits of the byte b, highest first.
_SIGNS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def votes(hashes: np.ndarray, offsets: np.ndarray, bits: int) -> np.ndarray:
    """Each text's fingerprint as ``bits`` zeros and ones, from its terms' hashes."""
    n_texts = len(offsets) - 1
    owner = np.repeat(np.arange(n_texts) * 256, np.diff(offsets))
    sums = np.empty((n_texts, bits))
    for start in range(0, bits, 64):
        word = words.mix(hashes + _U64(start + 1))
        for k in range(8):
            byte = ((word >> _U64(56 - 8 * k)) & _U64(255)).astype(np.int64)
            seen = np.bincount(owner + byte, minlength=n_texts * 256).reshape(n_texts, 256)
            sums[:, start + 8 * k : start + 8 * k + 8] = seen @ _SIGNS
    return (sums > 0).astype(np.uint8)


def fingerprint_array(texts: pa.Array, bits: int = BITS, term_words: int = TERM_WORDS) -> pa.Array:
    """Fingerprints of a string column."""
    out: list[str] = []
    for block in words.blocks(texts):
        packed = np.packbits(votes(*words.shingles(block, term_words), bits), axis=1).tobytes().hex()
        out += [packed[i : i + bits // 4] for i in range(0, len(packed), bits // 4)]
    return pa.array(out, pa.string())


def add_fingerprints(
    df: DataFrame, columns: dict[str, str], bits: int = BITS, term_words: int = TERM_WORDS
) -> DataFrame:
    """Replace text columns by their fingerprints: ``columns`` maps a text column to the new column's name.

    The other columns stay. ``bits`` is a multiple of 64. A new name that is
    already taken raises ``ValueError``.
    """
    rest = [f for f in df.schema.fields if f.name not in columns]
    clash = {f.name for f in rest} & set(columns.values())
    if clash:
        raise ValueError(f"columns exist already: {sorted(clash)}")
    schema = StructType([*rest, *[StructField(name, StringType()) for name in columns.values()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [fingerprint_array(batch[c], bits, term_words) for c in columns]
            kept = [batch[f.name] for f in rest]
            yield pa.RecordBatch.from_arrays([*kept, *made], names=[f.name for f in schema.fields])

    return df.mapInArrow(run, schema)


def _word(fingerprint: Column, i: int) -> Column:
    return F.conv(F.substring(fingerprint, 16 * i + 1, 16), 16, -10).cast("long")


def distance(a: Column, b: Column, bits: int = BITS) -> Column:
    """Number of bits in which two fingerprints differ."""
    out = F.lit(0)
    for i in range(bits // 64):
        out = out + F.bit_count(_word(a, i).bitwiseXOR(_word(b, i)))
    return out


def likeness(a: Column, b: Column, bits: int = BITS) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about 0.5 for unrelated texts."""
    return 1 - distance(a, b, bits) / F.lit(float(bits))


def _tables(radius: int, spare: int) -> tuple[int, Sequence[tuple[int, ...]]]:
    blocks = radius + spare
    return blocks, list(combinations(range(blocks), spare))


def within_radius(
    queries: DataFrame, corpus: DataFrame, radius: int = 6, spare: int = 2, bits: int = BITS
) -> DataFrame:
    """All pairs of a query and a corpus fingerprint that differ in at most ``radius`` bits.

    Both frames have a column ``fingerprint``; only distinct values are
    compared, so copies cost nothing. The bits are cut into ``radius + spare``
    blocks. At most ``radius`` of them can hold a difference, so two near
    fingerprints agree on at least ``spare`` whole blocks: one table per choice
    of ``spare`` blocks, keyed by them, finds every pair. More spare blocks
    mean more tables with longer keys, that is fewer false candidates.

    Returns the columns ``query``, ``fingerprint`` and ``distance``. Null
    fingerprints match nothing.
    """
    n_blocks, chosen = _tables(radius, spare)
    digits = bits // 4
    cuts = [round(i * digits / n_blocks) for i in range(n_blocks + 1)]

    def keyed(df: DataFrame, name: str) -> DataFrame:
        value = F.col("fingerprint")
        parts = [F.substring(value, cuts[i] + 1, cuts[i + 1] - cuts[i]) for i in range(n_blocks)]
        keys = [F.concat(F.lit(f"{t}:"), *[parts[i] for i in blocks]) for t, blocks in enumerate(chosen)]
        distinct = df.select("fingerprint").where(value.isNotNull()).distinct()
        return distinct.select(value.alias(name), F.explode(F.array(*keys)).alias("key"))

    pairs = keyed(queries, "query").join(keyed(corpus, "fingerprint"), "key")
    differ = distance(F.col("query"), F.col("fingerprint"), bits)
    return pairs.select("query", "fingerprint", differ.alias("distance")).where(F.col("distance") <= radius).distinct()
