"""Counts of numbers over many blocks of text, in little memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: Numbers held at once. Adding up their counts takes about 50 bytes for each.
MOST_HELD = 1_000_000


def _added_up(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.concatenate([x for x, _ in held])
    order = np.argsort(numbers, kind="stable")
    numbers = numbers[order]
    first = np.flatnonzero(np.concatenate([[True], numbers[1:] != numbers[:-1]]))
    return numbers[first], np.add.reduceat(np.concatenate([n for _, n in held])[order], first)


def tally(parts: Iterable[tuple[np.ndarray, np.ndarray]], name: str) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal numbers; each part has some numbers and their counts, and is not empty.

    Returns batches with the columns ``name`` and ``n``. A number may be in
    several of them, as they are passed on when too many distinct ones are held.
    """
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size > MOST_HELD:
            held = [_added_up(held)]
            size = len(held[0][0])
            if size > MOST_HELD // 2:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in held[0]], names=[name, "n"])
                held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in _added_up(held)], names=[name, "n"])
