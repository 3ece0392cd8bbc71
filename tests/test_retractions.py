"""The per-posting retraction logic, step by step, with a stand-in for Spark's group state."""

import pandas as pd

from jobscope.streaming.retractions import US_PER_DAY, first_seen_deltas, latest_value_deltas


class FakeState:
    def __init__(self):
        self.value = None

    @property
    def exists(self):
        return self.value is not None

    @property
    def get(self):
        return self.value

    def update(self, value):
        self.value = tuple(value)


def _events(*rows):
    return [pd.DataFrame(rows, columns=["crawled_us", "event_id", "op", "value"])]


def _deltas(fn, state, batches):
    out = pd.concat(list(fn(1, iter(batches), state)))
    return sorted(map(tuple, out.itertuples(index=False)))


def test_company_moves_deletes_and_late_events():
    s = FakeState()
    assert _deltas(latest_value_deltas(), s, _events((10, 1, "upsert", "A"))) == [("A", 1)]
    assert _deltas(latest_value_deltas(), s, _events((20, 2, "upsert", "B"), (15, 3, "upsert", "C"))) == [("A", -1), ("B", 1)]
    # A late, older event and a copy of the deciding one change nothing.
    assert _deltas(latest_value_deltas(), s, _events((12, 4, "upsert", "D"), (20, 2, "upsert", "B"))) == []
    assert _deltas(latest_value_deltas(), s, _events((30, 5, "delete", None))) == [("B", -1)]
    assert _deltas(latest_value_deltas(), s, _events((40, 6, "upsert", None))) == []
    assert _deltas(latest_value_deltas(), s, _events((40, 7, "upsert", "E"))) == [("E", 1)]


def test_first_seen_day_moves_earlier_only():
    s = FakeState()
    def day(d):
        return d * US_PER_DAY + 5

    def batch(*us):
        return [pd.DataFrame({"crawled_us": list(us)})]

    assert _deltas(first_seen_deltas(), s, batch(day(3), day(4))) == [(3, 1)]
    assert _deltas(first_seen_deltas(), s, batch(day(5))) == []
    assert _deltas(first_seen_deltas(), s, batch(day(1))) == [(1, 1), (3, -1)]
