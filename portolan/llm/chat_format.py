"""Chat formatting: conversations as training windows that keep to a token budget.

Running totals of turn tokens decide where a window ends, always between two turns. Every
window starts with the conversation's system turn and a limited stretch of the turns before
it, so that no answer loses its context. The loss mask covers the text of assistant turns,
each in the first window that holds it only.

Rows are streamed in order, so a conversation of any length needs no more memory than one
window. Control strings inside texts are escaped, and ``read_window`` restores them.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.text import matches, whole

START, END = "<|im_start|>", "<|im_end|>\n"
#: The openings of control strings in common chat templates: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = re.compile(r"([<\[])(?=\||/?s>|/?INST\])")
TURN = re.compile(r"<\|im_start\|>((?:[^\\\n]|\\.)*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
WINDOW_SCHEMA = "conv_id long, window int, text string, loss array<struct<start:int,end:int>>, n_tokens long, n_repeated int"
DIGEST_SCHEMA = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_windows long"
LOSS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
WINDOW_ROWS = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("loss", LOSS_TYPE), ("n_tokens", pa.int64()), ("n_repeated", pa.int32())])
DIGEST_ROWS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()), ("n_windows", pa.int64()),
])
#: Characters of formatted text after which a batch is handed on.
BATCH_CHARS = 4_000_000


def escape(text: str) -> str:
    return CONTROL.sub(r"\1\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where its text starts and ends."""
    head = f"{START}{escape(role)}\n".replace("\n", "\\\n", role.count("\n"))
    body = escape(text)
    return f"{head}{body}{END}", len(head), len(head) + len(body)


def read_window(text: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn in a window."""
    return [(unescape(role), unescape(body)) for role, body in TURN.findall(text)]


def escaped(text: Column) -> Column:
    """The same as ``escape``, as an expression."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit(CONTROL.pattern), F.lit(r"$1\\"))


def formatted_turn() -> Column:
    """What ``format_turn`` makes of ``role`` and ``text``, as an expression."""
    role = F.replace(escaped(whole("role")), F.lit("\n"), F.lit("\\\n"))
    return F.concat(F.lit(START), role, F.lit("\n"), escaped(whole("text")), F.lit(END))


def default_tokens() -> Column:
    """Words and punctuation marks, a close stand-in for a tokenizer's count."""
    return matches(whole("text"), r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}\s]")


@dataclass
class Conversation:
    """The state of one conversation while its turns stream by."""

    conv_id: int | None
    budget: int
    history: int
    window: int = 0
    system: tuple[str, str, int] | None = None
    repeated: list[tuple[str, str, int]] = field(default_factory=list)
    fresh: list[tuple[str, str, int]] = field(default_factory=list)
    total: int = 0
    window_start: int = 0
    overhead: int = 0
    recent: deque = field(default_factory=deque)

    def add(self, role: str, text: str, tokens: int) -> dict | None:
        """Takes the next turn; returns the window that it closes, if any."""
        closed = None
        # A system turn waits for the turn after it, whatever the size of the two.
        waits = len(self.fresh) == 1 and self.fresh[0] is self.system
        if self.fresh and not waits and self.overhead + self.total + tokens - self.window_start > self.budget:
            closed = self.close()
            self.begin(tokens)
        turn = (role, text, tokens)
        if self.total == 0 and not self.fresh and self.window == 0 and role == "system":
            self.system = turn
        self.fresh.append(turn)
        self.total += tokens
        return closed

    def begin(self, tokens: int) -> None:
        """Starts a window: the system turn, and earlier turns that fit beside the next one."""
        kept = self.system[2] if self.system else 0
        room = min(self.history, self.budget - kept - tokens)
        tail: deque = deque()
        for turn in reversed(self.recent):
            room -= turn[2]
            if room < 0:
                break
            tail.appendleft(turn)
        self.repeated = ([self.system] if self.system else []) + list(tail)
        self.overhead = sum(turn[2] for turn in self.repeated)
        self.window_start = self.total

    def close(self) -> dict:
        parts, loss, at = [], [], 0
        for i, (role, text, _) in enumerate(self.repeated + self.fresh):
            turn, start, end = format_turn(role, text)
            if role == "assistant" and i >= len(self.repeated) and end > start:
                loss.append({"start": at + start, "end": at + end})
            parts.append(turn)
            at += len(turn)
        row = {
            "conv_id": self.conv_id, "window": self.window, "text": "".join(parts), "loss": loss,
            "n_tokens": self.overhead + self.total - self.window_start, "n_repeated": len(self.repeated),
        }
        self.recent.extend(turn for turn in self.fresh if turn is not self.system)
        size = sum(turn[2] for turn in self.recent)
        while self.recent and size > self.history:
            size -= self.recent.popleft()[2]
        self.fresh, self.window = [], self.window + 1
        return row


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512, tokens: Column | None = None) -> DataFrame:
    """Windows of at most ``budget`` tokens from rows (conv_id, turn, role, text).

    Turns go by turn number, a null number last; equal numbers go by role and text, so
    repeated rows stay side by side. Null roles and texts count as empty, and rows without
    a conv_id form one conversation. ``tokens`` counts the tokens of ``text``, which at that
    point is the whole formatted turn with its role and marks. Turns stay whole: where one
    exceeds the budget, alone or beside the system turn, its window holds nothing else and
    is the only kind that is too long. A conversation's windows come out in order, in one
    partition.
    """
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", whole("role").alias("role"), whole("text").alias("body"), formatted_turn().alias("text"),
    )
    counted = rows.select("conv_id", "turn", "role", F.col("body").alias("text"), (default_tokens() if tokens is None else tokens).cast("long").alias("tokens"))
    ordered = counted.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "role", "text")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, ready, chars = None, [], 0
        for batch in batches:
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "role", "text", "tokens")]
            for conv_id, role, text, size in zip(*columns, strict=True):
                if current is None or current.conv_id != conv_id:
                    if current is not None:
                        ready.append(current.close())
                        chars += len(ready[-1]["text"])
                    current = Conversation(conv_id, budget, history)
                if closed := current.add(role, text, size):
                    ready.append(closed)
                    chars += len(closed["text"])
                if chars > BATCH_CHARS:
                    yield pa.RecordBatch.from_pylist(ready, schema=WINDOW_ROWS)
                    ready, chars = [], 0
        if current is not None:
            ready.append(current.close())
        if ready:
            yield pa.RecordBatch.from_pylist(ready, schema=WINDOW_ROWS)

    return ordered.mapInArrow(windows, WINDOW_SCHEMA)


class Digest:
    """Hashes of what one conversation's windows say, fed window by window."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = self.n_windows = 0

    def add(self, text: str, loss: list[dict], n_repeated: int) -> None:
        for role, body in read_window(text)[n_repeated:]:
            self.turns.update(f"{role}\n{body}\n".encode())
            self.n_turns += 1
        for span in loss:
            target = unescape(text[span["start"] : span["end"]])
            self.loss.update(target.encode())
            self.loss_chars += len(target)
        self.chars += len(text)
        self.n_windows += 1

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id, "n_turns": self.n_turns, "turns_sha256": self.turns.hexdigest(), "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(), "formatted_chars": self.chars, "n_windows": self.n_windows,
        }


def digest_conversations(windows: DataFrame) -> DataFrame:
    """Reads windows back and returns one row of counts and hashes per conversation.

    ``windows`` is the direct result of ``format_conversations``, whose order it relies on.
    Repeated turns are skipped, so the hashes cover every original turn once.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            done = []
            columns = [batch.column(name).to_pylist() for name in ("conv_id", "window", "text", "loss", "n_repeated")]
            for conv_id, window, text, loss, n_repeated in zip(*columns, strict=True):
                if window == 0:
                    if current is not None:
                        done.append(current.row())
                    current = Digest(conv_id)
                current.add(text, loss, n_repeated)
            yield pa.RecordBatch.from_pylist(done, schema=DIGEST_ROWS)
        if current is not None:
            yield pa.RecordBatch.from_pylist([current.row()], schema=DIGEST_ROWS)

    return windows.mapInArrow(digests, DIGEST_SCHEMA)
