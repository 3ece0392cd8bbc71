"""Words, shingles and their 64-bit hashes, computed on whole Arrow columns.

A word is a longest run of characters other than space and the control
characters tab to carriage return, which are single bytes in UTF-8. Texts are
therefore cut and hashed on their bytes with numpy, without a Python object
per word. Hashes are the same in every task, run and machine.

Null texts count as empty. A block holds at most ``BLOCK_BYTES`` of text, or
one longer text, so memory does not depend on the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once. Each Python worker needs about 50 times as much memory for it.
BLOCK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_U64 = np.uint64

#: Which bytes belong to words: by default all but space and the controls tab to carriage return.
WORD_BYTES = np.ones(256, dtype=bool)
WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = False

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finalizer of splitmix64)."""
    h = (h ^ (h >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U64(27))) * _U64(0x94D049BB133111EB)
    return h ^ (h >> _U64(31))


_BYTE_HASH = mix(np.arange(1, 257, dtype=np.uint64) * _U64(_MULTIPLIER))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse for every place of a block."""
    both = []
    for base in (_MULTIPLIER, _INVERSE):
        out = np.empty(BLOCK_BYTES + 1, dtype=np.uint64)
        out[0], done, step = 1, 1, base & (2**64 - 1)
        while done < len(out):  # double the filled part: x[done:2*done] = x[:done] * base**done
            more = min(done, len(out) - done)
            out[done : done + more] = out[:more] * _U64(step)
            done, step = done + more, step * step & (2**64 - 1)
        both.append(out)
    return both[0], both[1]


@dataclass
class Block:
    """The words of some consecutive texts of a column."""

    first: int  #: index of the first text within the column
    n_texts: int
    data: np.ndarray  #: UTF-8 bytes of the texts, one after another
    bounds: np.ndarray  #: where each text starts in ``data``, and the end
    starts: np.ndarray  #: where each word starts
    ends: np.ndarray
    hashes: np.ndarray  #: one per word
    offsets: np.ndarray  #: text i has the words offsets[i] .. offsets[i + 1]

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)


def blocks(texts: pa.Array, lower: bool = False, word_bytes: np.ndarray = WORD_BYTES) -> Iterator[Block]:
    """Cut a string column into words; ``lower`` folds A-Z (and no other letter) first.

    ``word_bytes`` tells for each of the 256 bytes whether words hold it. All
    bytes from 0x80 must be on one side, so that no character is cut.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    bounds = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    everything = np.frombuffer(raw, dtype=np.uint8) if raw is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK_BYTES, side="right")) - 1)
        data = everything[bounds[first] : bounds[last]]
        if lower:
            data = _LOWER[data]
        yield _block(first, data, bounds[first : last + 1] - bounds[first], word_bytes)
        first = last


def _block(first: int, data: np.ndarray, bounds: np.ndarray, word_bytes: np.ndarray) -> Block:
    n = len(data)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[bounds] = True  # a text's first byte starts a word even after another text's last one
    before = np.empty(n, dtype=bool)
    before[:1] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.empty(n, dtype=bool)
    after[-1:] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    hashes = _hashes(data, starts, ends)
    return Block(first, len(bounds) - 1, data, bounds, starts, ends, hashes, np.searchsorted(starts, bounds))


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash per word, found for words of up to ``BLOCK_BYTES`` bytes together at a time."""
    power, inverse = _powers()
    sums = np.empty(len(starts), dtype=np.uint64)
    done = 0
    while done < len(starts):
        low = starts[done]
        last = int(np.searchsorted(ends, low + BLOCK_BYTES, side="right"))
        if last > done:
            part = data[low : ends[last - 1]]
            total = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(_BYTE_HASH[part] * power[: len(part)], out=total[1:])
            a, b = starts[done:last] - low, ends[done:last] - low
            sums[done:last] = (total[b] - total[a]) * inverse[a]
        else:  # one word that is longer than a block
            last, found, scale = done + 1, 0, 1
            for at in range(low, ends[done], BLOCK_BYTES):
                part = data[at : min(at + BLOCK_BYTES, ends[done])]
                found += int((_BYTE_HASH[part] * power[: len(part)]).sum(dtype=np.uint64)) * scale
                scale = scale * int(power[BLOCK_BYTES]) % 2**64
            sums[done] = found % 2**64
        done = last
    return mix(sums)


def shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words, and the offsets of each text's runs.

    A text with fewer words has its whole sequence as its only shingle; a text
    without words has none.
    """
    words = block.hashes
    counts = block.counts()
    n_runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(n_runs)])
    # For each shingle, the position of its first word.
    at = np.arange(offsets[-1]) + np.repeat(block.offsets[:-1] - offsets[:-1], n_runs)
    length = np.repeat(np.minimum(counts, size), n_runs)
    out = length.astype(np.uint64)
    for i in range(size):
        step = out * _U64(_MULTIPLIER) + words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else out
        out = np.where(i < length, step, out)
    return mix(out), offsets


def sorted_sets(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes in ascending order, and their offsets."""
    kept = [np.unique(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
    ends = np.cumsum([len(x) for x in kept], dtype=np.int64)
    return np.concatenate([*kept, np.empty(0, dtype=np.uint64)]), np.concatenate([[0], ends]).astype(np.int64)
