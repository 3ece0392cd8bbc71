"""Per-posting state for counts that must follow postings as they change.

A posting can move between groups (a new Company in a later upsert, a
delete, or a late event that changes its first-seen day). Each function here
runs inside ``applyInPandasWithState`` keyed by ``posting_id``: it keeps the
posting's deciding fact in Spark's state store and, when that fact changes,
emits a retraction (``-1``) for the old group and an assertion (``+1``) for
the new one. Summing the deltas per group gives the current counts, so each
micro-batch writes only what changed. New events arrive as an iterator of
Arrow batches, so a posting with very many events is scanned chunk by chunk.

The functions are built by factories: a closure is shipped to the Python
workers by value, so workers need pandas but not this package installed.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

US_PER_DAY = 86_400_000_000

LATEST_STATE = "crawled_us long, event_id long, op string, value string"
LATEST_DELTAS = "value string, delta long"
FIRST_SEEN_STATE = "first_us long"
FIRST_SEEN_DELTAS = "day int, delta long"


def latest_value_deltas():
    """State function: deltas of ``value`` for live postings, the last event by (crawled_us, event_id) deciding.

    Input columns: ``crawled_us``, ``event_id``, ``op`` ('upsert' or
    'delete'), ``value``. A live posting (last event an upsert) with a
    non-null value counts +1 for that value.
    """

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        current = tuple(state.get) if state.exists else None
        best = current
        for pdf in batches:
            if pdf.empty:
                continue
            last = pdf.sort_values(["crawled_us", "event_id"], kind="mergesort").iloc[-1]
            value = None if pd.isna(last["value"]) else str(last["value"])
            candidate = (int(last["crawled_us"]), int(last["event_id"]), str(last["op"]), value)
            if best is None or candidate[:2] > best[:2]:
                best = candidate
        rows: list[tuple[str, int]] = []
        if best is not None and best != current:
            state.update(best)
            if current is not None and current[2] == "upsert" and current[3] is not None:
                rows.append((current[3], -1))
            if best[2] == "upsert" and best[3] is not None:
                rows.append((best[3], 1))
        yield pd.DataFrame(rows, columns=["value", "delta"]).astype({"value": object, "delta": "int64"})

    return step


def first_seen_deltas():
    """State function: deltas of a posting's first-seen UTC day (days since 1970-01-01) from its upserts' ``crawled_us``."""
    us_per_day = US_PER_DAY

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        current = int(state.get[0]) if state.exists else None
        best = current
        for pdf in batches:
            if pdf.empty:
                continue
            earliest = int(pdf["crawled_us"].min())
            if best is None or earliest < best:
                best = earliest
        rows: list[tuple[int, int]] = []
        if best is not None and best != current:
            state.update((best,))
            if current is not None:
                rows.append((current // us_per_day, -1))
            rows.append((best // us_per_day, 1))
        yield pd.DataFrame(rows, columns=["day", "delta"]).astype({"day": "int32", "delta": "int64"})

    return step
