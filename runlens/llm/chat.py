"""Chat transcripts as training text with a loss mask on the assistant's words.

A conversation is rendered as a whole and encoded once, with each token's
character span. The spans of the assistant's texts are sorted, and so are the
tokens', so a binary search finds the text span that a token touches. Tokens
that stick out are clipped: what the mask covers is exactly the assistant's text.
"""

from __future__ import annotations

import hashlib
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tokens import library_tokenizer, slices, tokenizer_text

START, END, LINE = "<|im_start|>", "<|im_end|>", "<|newline|>"
CONTROL = re.compile(r"<(?=[|\\])")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)
FORMATTED = (
    "conv_id long, text string, ids array<int>, loss array<boolean>, starts array<int>, ends array<int>"
)


def escape(text: str) -> str:
    """Breaks up control strings: a backslash goes after each < before | or a backslash."""
    return CONTROL.sub(r"<\\", text)


def unescape(text: str) -> str:
    return text.replace("<\\", "<")


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation and the spans of the assistant's texts in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = START + escape(role or "").replace("\n", LINE) + "\n"
        body = escape(text or "")
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += (head, body, END + "\n")
        at += len(head) + len(body) + len(END) + 1
    return "".join(parts), spans


def parse(text: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role.replace(LINE, "\n")), unescape(body)) for role, body in TURN.findall(text)]


def mask(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens touch a span, and the tokens' spans, clipped where they do."""
    if not spans or not len(starts):
        return np.zeros(len(starts), bool), starts, ends
    begin, finish = np.array(spans).T
    near = np.minimum(np.searchsorted(finish, starts, side="right"), len(spans) - 1)
    low, high = np.maximum(starts, begin[near]), np.minimum(ends, finish[near])
    touches = low < high
    return touches, np.where(touches, low, starts), np.where(touches, high, ends)


def masked_texts(text: str, loss: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The unescaped text under the mask, one string for each unbroken stretch.

    Tokens may share a character of several bytes; it counts once.
    """
    low, high = starts[loss], ends[loss]
    if not len(low):
        return []
    reached = np.maximum.accumulate(high)
    breaks = np.flatnonzero(low[1:] > reached[:-1]) + 1
    first, last = np.r_[0, breaks], np.r_[breaks, len(low)] - 1
    return [unescape(text[a:b]) for a, b in zip(low[first].tolist(), reached[last].tolist())]


@lru_cache(maxsize=2)
def offset_tokenizer(tokenizer: str):
    """One tokenizer per worker process."""
    return library_tokenizer(tokenizer)


def format_conversations(turns: DataFrame, tokenizer: str) -> DataFrame:
    """A row per conversation: its text, token ids, loss mask and character spans.

    ``turns`` has conv_id, turn, role and text. Rows are put in order of turn
    (null first), role and text; repeated rows are turns like any other; null
    roles and texts count as empty; rows without conv_id are one conversation.
    """
    spec = tokenizer_text(tokenizer)
    schema = pa.schema([
        ("conv_id", pa.int64()), ("text", pa.string()), ("ids", pa.list_(pa.int32())), ("loss", pa.list_(pa.bool_())),
        ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32())),
    ])

    def encode(batches):
        own = offset_tokenizer(spec)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keys = part.column(0).to_pylist()
                rendered = [render([(x["role"], x["text"]) for x in rows]) for rows in part.column(1).to_pylist()]
                # few at once: the library keeps far more of each text than its ids and offsets
                for run in slices([text for text, _ in rendered], 1 << 17):
                    rows = []
                    found = own.encode_batch([text for text, _ in rendered[run]], add_special_tokens=False)
                    for key, (text, spans), tokens in zip(keys[run], rendered[run], found):
                        offsets = np.array(tokens.offsets, "i4").reshape(-1, 2)
                        rows.append((key, text, np.array(tokens.ids, "i4"), *mask(offsets[:, 0], offsets[:, 1], spans)))
                    columns = [pa.array(list(x), f.type) for x, f in zip(zip(*rows), schema)]
                    yield pa.RecordBatch.from_arrays(columns, schema=schema)

    whole = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")
    )
    return whole.mapInArrow(encode, FORMATTED)


def describe(formatted: DataFrame) -> DataFrame:
    """Digests of what formatted conversations hold, read back from their texts and masks:
    n_turns, turns_sha256, loss_chars, loss_sha256 and formatted_chars."""

    def digest(batches):
        for batch in batches:
            rows = []
            for row in zip(*(batch.column(i) for i in range(6))):
                key, text = row[0].as_py(), row[1].as_py()
                loss, starts, ends = (x.values.to_numpy(zero_copy_only=False) for x in row[3:])
                turns, learnt = parse(text), "".join(masked_texts(text, loss.astype(bool), starts, ends))
                said = "".join(f"{role}\n{body}\n" for role, body in turns)
                hashed = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learnt)]
                rows.append((key, len(turns), hashed[0], len(learnt), hashed[1], len(text)))
            if rows:
                names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
                types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    columns = [x.split()[0] for x in FORMATTED.split(", ")]
    return formatted.select(*columns).mapInArrow(
        digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
