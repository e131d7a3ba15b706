"""Whole texts to token ids with a byte-pair tokenizer file.

Such a tokenizer cuts a text into pieces before it merges pairs, and never
merges across a cut. Corpora repeat their words, so the encoder cuts texts at
places where the tokenizer always cuts too, has each distinct chunk encoded
once, and joins the chunks' ids: the same ids as for the text as a whole.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Kinds of bytes in UTF-8 text, as bits.
LETTER, WHITE, STOP, HIGH, MAY_START_WHITE, MAY_PRECEDE_LAST_OF_WHITE = 1, 2, 4, 8, 16, 32


def byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, "u1")
    for bit, members in (
        (LETTER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
        (WHITE, b" \t\n\v\f\r"),
        (STOP, b".,"),
        (HIGH, bytes(range(128, 256))),
        (MAY_START_WHITE, b"\xc2\xe1\xe2\xe3"),
        (MAY_PRECEDE_LAST_OF_WHITE, b"\xc2\x80\x81\x9a"),
    ):
        kinds[list(members)] |= bit
    return kinds


KINDS = byte_kinds()
# White space as blanks and A-Z in lower case, for tokenizers that don't tell them apart.
FOLDED = np.array([32 if KINDS[x] & WHITE else x + 32 if 65 <= x <= 90 else x for x in range(256)], "u1")
SCAN, PORTION = 1 << 22, 1 << 13


def tokenizer_text(path: str) -> str:
    """A tokenizer file's text, read once where the job is planned; a few MB that travel with the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class ColumnEncoder:
    """Encodes a column of texts by its distinct chunks.

    ``cuts`` marks the bytes before which an encoder surely cuts, ``learn`` gives
    the ids of chunks, one after another, and how many each has.
    """

    folds = False

    def cuts(self, text: np.ndarray) -> np.ndarray:
        raise NotImplementedError

    def learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        raise NotImplementedError

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, one after another, and where each text's begin and the last ends."""
        texts = texts.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], "i8")[texts.offset : texts.offset + len(texts) + 1]
        stored = texts.buffers()[2]
        if not len(texts) or stored is None or offsets[-1] == offsets[0]:
            return np.zeros(0, "<u4"), np.zeros(len(texts) + 1, "i8")
        text, offsets = np.frombuffer(stored, "u1")[offsets[0] : offsets[-1]], offsets - offsets[0]
        if self.folds:
            text = FOLDED[text]
        marks = self.cuts(text)
        marks[offsets[:-1][offsets[:-1] < len(text)]] = True
        starts = np.flatnonzero(marks)
        bounds = pa.py_buffer(np.r_[starts, len(text)].astype("i8"))
        chunks = pa.Array.from_buffers(pa.large_string(), len(starts), [None, bounds, pa.py_buffer(text)]).dictionary_encode()
        ids, counts = self.learn(chunks.dictionary.to_pylist())
        which = chunks.indices.to_numpy()
        ends = np.r_[0, np.cumsum(counts[which])]
        return gathered(ids, np.cumsum(counts) - counts, counts, which), ends[np.searchsorted(starts, offsets)]


def library_tokenizer(tokenizer: str):
    """The tokenizer of a file's text. It uses one thread, as a task has one core, and reads special tokens as text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(tokenizer)
    own.encode_special_tokens = True
    return own


class TextEncoder(ColumnEncoder):
    """Encodes texts to unsigned 32-bit ids; special tokens' strings count as text."""

    def __init__(self, tokenizer: str):
        self.tokenizer = library_tokenizer(tokenizer)
        self.keeps_spaces = len(self.direct([" "])[0]) > 0
        self.folds = not self.keeps_spaces and (self.direct(["A"])[0] == self.direct(["a"])[0]).all()
        # A string that is a piece of its own between two chunks, so that many can be encoded at once.
        self.mark = "\n" if self.keeps_spaces else " \0 "
        self.mark_ids = self.direct([self.mark])[0]

    def direct(self, texts: list[str]) -> list[np.ndarray]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, "<u4") for x in found]

    def cuts(self, text: np.ndarray) -> np.ndarray:
        """Marks the bytes of UTF-8 ``text`` before which the tokenizer surely cuts.

        That is before a full stop or comma after an ASCII letter; before a blank
        between two characters that aren't white space, as it belongs to what
        follows; and on both sides of a line end between two such characters. If
        the tokenizer drops white space, it is before any blank.
        """
        marks = np.zeros(len(text) + 1, bool)
        for at in range(0, len(text), SCAN):
            low, high = max(0, at - 2), min(len(text), at + SCAN + 1)
            part = text[low:high]
            kinds = KINDS[part]
            own = marks[low:high]
            own[1:] |= (kinds[1:] & STOP > 0) & (kinds[:-1] & LETTER > 0)
            if not self.keeps_spaces:
                own |= part == 32
                continue
            white = np.flatnonzero((part[2:-1] == 32) | (part[2:-1] == 10)) + 2
            before, after = kinds[white - 1], kinds[white + 1]
            unsure = (before & HIGH > 0) & (kinds[white - 2] & MAY_PRECEDE_LAST_OF_WHITE > 0)
            white = white[(before & WHITE == 0) & ~unsure & (after & (WHITE | MAY_START_WHITE) == 0)]
            own[white] = True
            own[white[part[white] == 10] + 1] = True
        return marks[:-1]

    def learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All chunks' ids, one after another, and how many each has."""
        mark = self.mark.strip(" ")
        plain = [i for i, x in enumerate(chunks) if x and mark not in x and not x[-1].isspace()]
        counts, parts, joined = np.zeros(len(chunks), "i8"), [], []
        # In portions, as the library keeps much more than the ids of what it encodes at once.
        for at in range(0, len(plain) if len(self.mark_ids) == 1 else 0, PORTION):
            part = plain[at : at + PORTION]
            ids = self.direct([self.mark.join([*(chunks[i] for i in part), ""])])[0]
            marks = ids == self.mark_ids[0]
            ends = np.flatnonzero(marks)
            if len(ends) == len(part):
                counts[part] = np.diff(ends, prepend=-1) - 1
                parts.append(ids[~marks])
                joined += part
        plain, ids = joined, np.concatenate([np.zeros(0, "<u4"), *parts])
        rest = np.setdiff1d(np.arange(len(chunks)), plain)
        if not len(rest):
            return ids, counts
        found = [x for at in range(0, len(rest), PORTION) for x in self.direct([chunks[i] for i in rest[at : at + PORTION].tolist()])]
        counts[rest] = [len(x) for x in found]
        order = np.argsort(np.r_[plain, rest].astype(int), kind="stable")
        together, lengths = np.concatenate([ids, *found]), np.r_[counts[plain], counts[rest]].astype(int)
        return gathered(together, np.cumsum(lengths) - lengths, lengths, order), counts


def runs(texts: pa.Array, most_bytes: int = 1 << 24):
    """Parts of a column of texts of about so many bytes each; a longer text is a part of its own."""
    sizes = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + most_bytes, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, which: np.ndarray) -> np.ndarray:
    """The runs ``which`` of ``values``, one after another."""
    out = [values[:0]]
    for at in range(0, len(which), 1 << 18):
        run = which[at : at + (1 << 18)]
        length = lengths[run]
        shift = starts[run] - np.cumsum(length) + length
        out.append(values[np.repeat(shift, length) + np.arange(length.sum())])
    return np.concatenate(out)


@lru_cache(maxsize=2)
def text_encoder(tokenizer: str) -> TextEncoder:
    """One encoder per worker process and tokenizer."""
    return TextEncoder(tokenizer)


def slices(texts: list[str], characters: int = 1 << 20) -> list[slice]:
    """Runs of texts of about so many characters each; a longer text is a run of its own."""
    out, start, size = [], 0, 0
    for at, text in enumerate(texts):
        size += len(text)
        if size >= characters:
            out.append(slice(start, at + 1))
            start, size = at + 1, 0
    return out + [slice(start, len(texts))] * (start < len(texts))
