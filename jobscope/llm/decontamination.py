"""Find and cut out passages of a training corpus that also stand in benchmark items.

The items' words go into a generalised suffix automaton, which knows every run
of words of every item. Training words are streamed through it: after each
word it tells the longest run that ends there and also stands in an item. A
*window* is ``window`` consecutive words of one item, or a whole shorter item;
every training word inside an occurrence of a window is *hit*.

The automaton only sees stretches in which each pair of neighbours is a pair
of neighbours in some item, since no window can lie elsewhere. Many stretches
advance together, one word per step.

Words are runs of ASCII letters and digits and of all characters beyond ASCII,
with A-Z folded. Null texts have no words, and items without words have no
windows. Rows with equal ids are separate documents; items with equal ids count
as one, and an item without an id marks words but is not named.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.llm import words
from jobscope.llm.tables import saved

WINDOW = 10
#: Bytes of item text in one automaton, and automata that a task holds at once (about 10 MB each).
AUTOMATON_BYTES = 1 << 20
AUTOMATA_AT_ONCE = 12
#: Words that one lane of the stream reads; a longer stretch is cut into lanes that overlap.
LANE_WORDS = 512

WORD_BYTES = np.zeros(256, dtype=bool)
WORD_BYTES[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def _find(table: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of values in a sorted table without repeats; -1 where absent."""
    if not len(table):
        return np.full(len(values), -1, dtype=np.int64)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return np.where(table[at] == values, at, -1)


@dataclass
class SuffixAutomaton:
    """All runs of words of some items. State 0 is the empty run.

    A state stands for runs that end at the same places; ``longest`` is the
    length of the longest, ``link`` the state of the longest shorter suffix.
    """

    vocabulary: np.ndarray  #: sorted word hashes; a word's code is its place
    pairs: np.ndarray  #: sorted pairs of neighbouring words: first code * size of the vocabulary + second code
    edges: np.ndarray  #: sorted steps: state * size of the vocabulary + code
    targets: np.ndarray
    link: np.ndarray
    longest: np.ndarray
    window: int
    shortest: int  #: length of the shortest window
    window_of: np.ndarray  #: for each state the one of its last ``window`` words, or 0
    item_of: np.ndarray  #: for each state the nearest suffix (or itself) that is a whole short item, or 0
    owners: np.ndarray  #: numbers of the items that hold the window of state s: owners[first[s] : first[s + 1]]
    first: np.ndarray

    @classmethod
    def build(cls, items: list[np.ndarray], window: int) -> SuffixAutomaton:
        """From each item's word hashes; an item's number is its place in the list."""
        vocabulary, codes = np.unique(np.concatenate([*items, np.empty(0, np.uint64)]), return_inverse=True)
        offsets = np.cumsum([0, *map(len, items)])
        texts = [codes[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        size = max(len(vocabulary), 1)
        steps: list[dict[int, int]] = [{}]
        link, longest, ends = [-1], [0], []
        for text in texts:
            last = 0
            for code in text.tolist():
                last = _extend(steps, link, longest, last, code)
            ends.append(last)
        edges = np.array([s * size + c for s, out in enumerate(steps) for c in out], dtype=np.int64)
        targets = np.array([t for out in steps for t in out.values()], dtype=np.int64)
        order = np.argsort(edges)
        link[0] = 0
        short = [i for i, text in enumerate(texts) if 0 < len(text) < window]
        whole = {ends[i] for i in short}
        window_of, item_of = np.zeros(len(link), np.int64), np.zeros(len(link), np.int64)
        for state in np.argsort(longest, kind="stable").tolist()[1:]:  # suffixes come first
            up = link[state]
            if longest[state] >= window:
                window_of[state] = state if longest[up] < window else window_of[up]
            item_of[state] = state if state in whole else item_of[up]
        pairs = [t[:-1] * size + t[1:] for t in texts]
        shortest = min([window, *(len(texts[i]) for i in short)])
        out = cls(
            vocabulary, np.unique(np.concatenate([*pairs, np.empty(0, np.int64)])), edges[order], targets[order],
            np.array(link), np.array(longest), window, shortest, window_of, item_of, np.empty(0, np.int64),
            np.zeros(len(link) + 1, np.int64),
        )
        # The items run through their own automaton to learn who holds which window. A short item
        # inside another one is no window of that one.
        states, items_at, _ = out.occurrences(codes, offsets)
        full = out.longest[states] >= window
        states = np.concatenate([states[full], np.array([ends[i] for i in short], np.int64)])
        items_at = np.concatenate([items_at[full], np.array(short, np.int64)])
        held = np.unique(np.stack([states, items_at], axis=1), axis=0)
        out.owners = held[:, 1]
        out.first = np.searchsorted(held[:, 0], np.arange(len(link) + 1))
        return out

    def stream(self, codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Read stretches of ``codes``: for each word read its place, the state after it and the matched length."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = starts[order], lengths[order]
        state, matched = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        size = max(len(self.vocabulary), 1)
        places, states, matches = [], [], []
        for step in range(int(lengths[0]) if len(lengths) else 0):
            n = int(np.searchsorted(-lengths, -step, side="left"))  # stretches with a word left
            at = starts[:n] + step
            code = codes[at]
            open_ = np.arange(n)
            while len(open_):
                edge = _find(self.edges, state[open_] * size + code[open_])
                found = edge >= 0
                done = open_[found]
                state[done] = self.targets[edge[found]]
                matched[done] += 1
                open_ = open_[~found]
                lost = open_[state[open_] == 0]
                matched[lost] = 0
                open_ = open_[state[open_] != 0]
                state[open_] = self.link[state[open_]]  # the longest suffix that may go on
                matched[open_] = self.longest[state[open_]]
            places.append(at)
            states.append(state[:n].copy())
            matches.append(matched[:n].copy())
        empty = [np.empty(0, np.int64)]
        return np.concatenate(places + empty), np.concatenate(states + empty), np.concatenate(matches + empty)

    def occurrences(self, codes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where windows occur in texts of word codes (-1: in no item).

        Returns the window's state and the number of the text of each
        occurrence, and for each word whether it is hit.
        """
        n = len(codes)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        joined = np.zeros(n, dtype=bool)  # the word follows the one before as in some item
        if n > 1:
            pair = codes[:-1] * len(self.vocabulary) + codes[1:]
            maybe = np.flatnonzero((codes[:-1] >= 0) & (codes[1:] >= 0) & (owner[:-1] == owner[1:]))
            joined[maybe[_find(self.pairs, pair[maybe]) >= 0] + 1] = True
        starts = np.flatnonzero(~joined)
        lengths = np.diff(np.append(starts, n))
        worth = (lengths >= self.shortest) & (codes[starts] >= 0)
        starts, lengths = starts[worth], lengths[worth]
        # Lanes overlap by all but one word of a window, so that each window lies in one of them.
        stride = LANE_WORDS
        lanes = -(-lengths // stride)
        first = np.repeat(starts, lanes) + _ranges(np.zeros(len(lanes), np.int64), lanes) * stride
        last = np.minimum(first + stride + self.window - 1, np.repeat(starts + lengths, lanes))
        places, states, matches = self.stream(codes, first, last - first)

        found, at, span = [], [], []
        full = matches >= self.window
        found.append(self.window_of[states[full]])
        at.append(places[full])
        span.append(np.full(int(full.sum()), self.window))
        if self.shortest < self.window:
            here = np.where(matches == self.longest[states], states, self.link[states])
            short = self.item_of[here]
            while (some := short > 0).any():
                short, places = short[some], places[some]
                found.append(short)
                at.append(places)
                span.append(self.longest[short])
                short = self.item_of[self.link[short]]
        found, at, span = np.concatenate(found), np.concatenate(at), np.concatenate(span)
        change = np.bincount(at - span + 1, minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
        return found, owner[at], np.cumsum(change[:n]) > 0

    def items_in(self, states: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (text, item) pairs for the windows that occur in texts."""
        if not len(states):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        seen = np.unique(np.stack([texts, states], axis=1), axis=0)
        counts = self.first[seen[:, 1] + 1] - self.first[seen[:, 1]]
        items = self.owners[_ranges(self.first[seen[:, 1]], counts)]
        pairs = np.unique(np.stack([np.repeat(seen[:, 0], counts), items], axis=1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def _extend(steps: list[dict[int, int]], link: list[int], longest: list[int], last: int, code: int) -> int:
    """Add one word behind the run of state ``last``; returns the new run's state."""

    def split(state: int, below: int) -> int:
        """Give the runs of ``below`` that also end elsewhere a state of their own."""
        copy = len(steps)
        steps.append(dict(steps[below]))
        link.append(link[below])
        longest.append(longest[state] + 1)
        link[below] = copy
        while state >= 0 and steps[state].get(code) == below:
            steps[state][code] = copy
            state = link[state]
        return copy

    known = steps[last].get(code)
    if known is not None:  # an earlier item has this run
        return known if longest[known] == longest[last] + 1 else split(last, known)
    new = len(steps)
    steps.append({})
    link.append(0)
    longest.append(longest[last] + 1)
    state = last
    while state >= 0 and code not in steps[state]:
        steps[state][code] = new
        state = link[state]
    if state >= 0:
        below = steps[state][code]
        link[new] = below if longest[below] == longest[state] + 1 else split(state, below)
    return new


def _automata(items: DataFrame, key: str, window: int) -> Iterator[tuple[SuffixAutomaton, list]]:
    """Automata of all items, each over a bounded part of them, with the items' ids."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // AUTOMATON_BYTES))
    rows = items.select(F.col(key).alias("id"), "text")
    if parts > 1:  # written once, so that each part is read without computing the items again
        rows = saved(rows.withColumn("_part", F.pmod(F.xxhash64("id", "text"), F.lit(parts))))
    for part in range(parts):
        found = (rows.where(F.col("_part") == part) if parts > 1 else rows).select("id", "text").toArrow()
        ids, texts = [], []
        for chunk in found.to_batches():
            for block in words.blocks(chunk["text"], lower=True, word_bytes=WORD_BYTES):
                texts += [block.hashes[a:b] for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)]
            ids += chunk["id"].to_pylist()
        yield SuffixAutomaton.build(texts, window), ids


_SPANS = "array<struct<word:long,n:long,start:long,stop:long>>"
_FOUND = {"n_words": "long", "n_hit": "long", "items": "array<string>", "spans": _SPANS}
Span = tuple[int, int, int, int]


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = WINDOW, key: str = "item_id") -> DataFrame:
    """Which words of each row's ``text`` stand in windows of ``items`` (``key``, ``text``).

    All columns of ``docs`` stay. Added are ``n_words``, ``n_hit``, ``items``
    (sorted distinct ids, as text) and ``spans``: for each stretch of hit words
    the number of its first ``word`` (from 0), its ``n`` words, its first byte
    and the byte behind it. Columns of ``docs`` with these names are replaced.
    Items of any number are held: those that don't fit in a task together are
    searched in turns.
    """
    docs = docs.drop(*_FOUND)
    waiting, searched = [], None
    for automaton in _automata(items, key, window):
        if len(waiting) == AUTOMATA_AT_ONCE:
            searched = saved(_search(docs if searched is None else searched, waiting))
            waiting = []
        waiting.append(automaton)
    return _search(docs if searched is None else searched, waiting)


def _search(docs: DataFrame, automata: list[tuple[SuffixAutomaton, list]]) -> DataFrame:
    """One pass over ``docs``, which may have the findings of earlier passes."""
    shipped = docs.sparkSession.sparkContext.broadcast(automata)
    kept = [f for f in docs.schema.fields if f.name not in _FOUND]
    again = len(kept) < len(docs.columns)
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept), *(f"{n} {t}" for n, t in _FOUND.items())])
    span = pa.struct([(n, pa.int64()) for n in ("word", "n", "start", "stop")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row for block in words.blocks(batch["text"], True, WORD_BYTES) for row in _findings(block, shipped.value)]
            if again:
                old = zip(batch["items"].to_pylist(), batch["spans"].to_pylist(), strict=True)
                rows = [
                    (n, named.union(names), _merged(spans + [tuple(s.values()) for s in before]))
                    for (n, named, spans), (names, before) in zip(rows, old, strict=True)
                ]
            columns = [batch[f.name] for f in kept]
            columns.append(pa.array([n for n, _, _ in rows], pa.int64()))
            columns.append(pa.array([sum(s[1] for s in spans) for _, _, spans in rows], pa.int64()))
            columns.append(pa.array([sorted(named) for _, named, _ in rows], pa.list_(pa.string())))
            spans = [[dict(zip(span.names, s, strict=True)) for s in spans] for _, _, spans in rows]
            columns.append(pa.array(spans, pa.list_(span)))
            yield pa.RecordBatch.from_arrays(columns, names=[*(f.name for f in kept), *_FOUND])

    return docs.mapInArrow(run, schema)


def _findings(block: words.Block, automata: list[tuple[SuffixAutomaton, list]]) -> Iterator[tuple[int, set[str], list[Span]]]:
    """Number of words, ids of items and hit spans of each text of a block."""
    hit = np.zeros(len(block.hashes), dtype=bool)
    named: dict[int, set[str]] = {}
    for automaton, ids in automata:
        states, texts, more = automaton.occurrences(_find(automaton.vocabulary, block.hashes), block.offsets)
        hit |= more
        for text, item in zip(*(x.tolist() for x in automaton.items_in(states, texts)), strict=True):
            if ids[item] is not None:
                named.setdefault(text, set()).add(str(ids[item]))
    for i, (a, b) in enumerate(zip(block.offsets[:-1].tolist(), block.offsets[1:].tolist(), strict=True)):
        edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0)).tolist() if hit[a:b].any() else []
        origin = int(block.bounds[i])
        spans = [
            (first, behind - first, int(block.starts[a + first]) - origin, int(block.ends[a + behind - 1]) - origin)
            for first, behind in zip(edges[::2], edges[1::2], strict=True)
        ]
        yield b - a, named.get(i, set()), spans


def _merged(spans: list[Span]) -> list[Span]:
    """Spans in order, those that touch or overlap as one."""
    out: list[Span] = []
    for word, n, start, stop in sorted(spans):
        if out and word <= out[-1][0] + out[-1][1]:
            first, m, begin, end = out[-1]
            out[-1] = (first, max(m, word + n - first), begin, max(end, stop))
        else:
            out.append((word, n, start, stop))
    return out


def decontaminate(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, longest: int = WINDOW, coverage: float = 0.5, key: str = "item_id"
) -> DataFrame:
    """Cut passages of ``items`` out of each row's ``text``; returns the columns of ``docs``.

    Spans of ``longest`` or more hit words are cut out. A row whose hit words
    make up more than ``coverage`` of its words goes as a whole. Other texts
    stay as they are, null ones too. ``docs`` must not have columns named
    ``n_words``, ``n_hit``, ``items`` or ``spans`` that are needed afterwards.
    """
    found = find_overlaps(docs, items, window, key).where(F.col("n_hit") <= F.col("n_words") * coverage)
    cut = F.filter("spans", lambda s: s["n"] >= longest)
    raw = F.col("text").cast("binary")
    begins = F.concat(F.array(F.lit(0).cast("long")), F.transform(cut, lambda s: s["stop"]))
    ends = F.concat(F.transform(cut, lambda s: s["start"]), F.array(F.octet_length("text").cast("long")))
    parts = F.transform(
        F.arrays_zip(begins.alias("a"), ends.alias("b")),
        lambda p: F.substring(raw, (p["a"] + 1).cast("int"), (p["b"] - p["a"]).cast("int")).cast("string"),
    )
    text = F.when(F.size(cut) > 0, F.array_join(parts, "")).otherwise(F.col("text"))
    return found.withColumn("text", text).select([c for c in docs.columns if c not in _FOUND])
