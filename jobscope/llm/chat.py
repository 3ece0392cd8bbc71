r"""Format conversations as training windows of limited length.

A turn is written as ``### role: text</turn>`` and a line end. Wherever a role
or text itself holds such a mark or a backslash, a backslash is put before it,
so a window can always be read back (``read_turns``).

A conversation that is too long for one window gets several. Prefix sums of
the turns' tokens choose where they end, always between turns. Every later
window starts with the conversation's system turn and as much of the latest
history as its share of the budget allows. These repeated turns give context
only: each assistant text is a target in exactly one window.

The turns of a conversation are read in order by one task that holds a single
window at a time, so its length does not matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "### ", "</turn>"
BUDGET = 1024
HISTORY = 256

_IN_TEXT = re.compile(r"\\|### |</turn>")
_IN_ROLE = re.compile(r"\\|### |</turn>|:")
_TURN = re.compile(r"### ((?:\\.|[^\\:])*): ((?:\\.|[^\\])*?)</turn>\n", re.DOTALL)
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_PIECE = re.compile(r"\w{1,6}|[^\w\s]")


def count_pieces(text: str) -> int:
    """A tokenizer-free estimate of tokens: word parts of up to six letters, and signs."""
    return sum(1 for _ in _PIECE.finditer(text))


def escape(text: str, marks: re.Pattern[str] = _IN_TEXT) -> str:
    return marks.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(window: str) -> list[tuple[str, str]]:
    """The roles and texts that a formatted window was made from."""
    return [(unescape(m[1]), unescape(m[2])) for m in _TURN.finditer(window)]


@dataclass
class _Turn:
    head: str
    body: str
    is_target: bool
    tokens: int


@dataclass
class _Conversation:
    """The windows of one conversation, as its turns arrive."""

    conv_id: int
    budget: int
    history: int
    system: _Turn | None = None
    context: list[_Turn] = field(default_factory=list)
    fresh: list[_Turn] = field(default_factory=list)
    held: int = 0  #: tokens of context and fresh turns
    n_windows: int = 0

    def add(self, turn: _Turn, role: str) -> Iterator[tuple]:
        if self.fresh and self.held + turn.tokens > self.budget:
            yield self.close()
            self.begin(turn.tokens)
        if role == "system" and self.n_windows == 0 and not self.fresh:
            self.system = turn
        self.fresh.append(turn)
        self.held += turn.tokens

    def begin(self, needed: int) -> None:
        """Start a window that has to hold ``needed`` tokens besides its repeated turns."""
        seen = [t for t in self.context + self.fresh if t is not self.system]
        room = self.budget - needed - (self.system.tokens if self.system else 0)
        room = min(room, self.history)
        first, total = len(seen), 0
        while first and total + seen[first - 1].tokens <= room:
            first -= 1
            total += seen[first].tokens
        self.context = [self.system] * (self.system is not None) + seen[first:]
        self.fresh = []
        self.held = sum(t.tokens for t in self.context)

    def close(self) -> tuple:
        text, starts, ends, at = [], [], [], 0
        for i, turn in enumerate(self.context + self.fresh):
            if turn.is_target and i >= len(self.context):
                starts.append(at + len(turn.head))
                ends.append(at + len(turn.head) + len(turn.body))
            text.append(f"{turn.head}{turn.body}{END}\n")
            at += len(text[-1])
        self.n_windows += 1
        return self.conv_id, self.n_windows, "".join(text), len(self.context), starts, ends, self.held


def format_conversations(
    turns: DataFrame, budget: int = BUDGET, history: int = HISTORY, count: Callable[[str], int] = count_pieces
) -> DataFrame:
    """One row per window of each conversation in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and
    texts are written as empty ones, null turns come first, and repeated rows
    are turns of their own. Rows without a ``conv_id`` form one conversation.
    ``budget`` limits the tokens of a window's texts as ``count`` gives them;
    a turn that is longer on its own is kept whole.

    Returns ``conv_id``, ``window`` (from 1), ``text``, ``repeated`` (the
    leading turns that an earlier window has as well), ``loss_starts`` and
    ``loss_ends`` (the places in ``text`` of the assistant texts to learn) and
    ``tokens``.
    """
    schema = (
        "conv_id long, window int, text string, repeated int, loss_starts array<int>, loss_ends array<int>, tokens int"
    )
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now: _Conversation | None = None
        out: list[tuple] = []
        for batch in batches:
            for conv_id, role, text in zip(batch["conv_id"], batch["role"], batch["text"], strict=True):
                conv_id = None if pd.isna(conv_id) else int(conv_id)
                if now is None or now.conv_id != conv_id:
                    if now is not None:
                        out.append(now.close())
                    now = _Conversation(conv_id, budget, history)
                role, text = role or "", text or ""
                turn = _Turn(f"{START}{escape(role, _IN_ROLE)}: ", escape(text), role == "assistant", count(text))
                out.extend(now.add(turn, role))
            if len(out) > 2000:
                yield pd.DataFrame(out, columns=names)
                out = []
        if now is not None:
            out.append(now.close())
        if out:
            yield pd.DataFrame(out, columns=names)

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select(F.col("conv_id"), "role", "text").mapInPandas(run, schema)
