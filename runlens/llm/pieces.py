"""SentencePiece encoding and decoding with a streaming Viterbi pass.

The model file is a byte-pair vocabulary: pairs merge in the order of the
pieces' scores. For such a vocabulary every prefix of a text has exactly one
encoding, and a piece may follow another only if the two, joined, would be
encoded as just these two. So one forward pass suffices: each position keeps a
backpointer to its last piece, the longest that may follow the encoding before
it. Only a window of backpointers is retained: as soon as the paths from all
positions that a longer piece could still continue from pass through one
boundary, the ids before it are committed and forgotten.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.tokens import KINDS, LETTER, STOP, ColumnEncoder, gathered, runs

GAP = "▁"  # stands for a space in the pieces
WINDOWS = 8


class PieceModel(ColumnEncoder):
    """Pieces, scores and byte pieces of a model file, given as bytes."""

    def __init__(self, model: bytes, known: int = 600_000):
        import sentencepiece

        stored = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.names = [stored.id_to_piece(i) for i in range(stored.vocab_size())]
        plain = [i for i in range(len(self.names)) if not (stored.is_byte(i) or stored.is_control(i) or stored.is_unknown(i))]
        self.ids = {self.names[i]: i for i in plain}
        self.scores = {self.names[i]: stored.get_score(i) for i in plain}
        self.bytes = {int(x[3:5], 16): i for i, x in enumerate(self.names) if stored.is_byte(i)}
        self.values = {i: value for value, i in self.bytes.items()}
        self.longest = max(map(len, self.ids))
        self.beginnings = {x[:n] for x in self.ids for n in range(1, len(x) + 1)}
        # The model may put a gap before a text, which decoding takes away again.
        self.prefix = GAP if stored.encode("!", out_type=str)[0].startswith(GAP) else ""
        # No piece has a gap after another character or holds a line end, so no path crosses those boundaries.
        assert not any(GAP in x.lstrip(GAP) or "\n" in x for x in self.ids)
        self.spans = re.compile(f"{GAP}*[^{GAP}\n]+|{GAP}+|\n+")
        self.cuts_stops = not any(re.search("[A-Za-z][.,]", x) for x in self.ids)
        written = [bytes([self.values[i]]) if i in self.values else x.replace(GAP, " ").encode() for i, x in enumerate(self.names)]
        self.written = np.frombuffer(b"".join(written), "u1")
        self.lengths = np.array([len(x) for x in written])
        self.made: dict[str, tuple[str, str] | None] = {}
        self.follows: dict[int, bool] = {}  # by both pieces' ids
        self.encoded: dict[str, bytes] = {}  # ids of the chunks that the column before had
        self.known = known

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two pieces whose merge makes ``piece``; None if merging never makes it."""
        if piece not in self.made:
            parts = list(piece)
            while len(parts) > 2:
                pairs = [(self.scores[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores]
                if not pairs:
                    break
                i = -max(pairs)[1]
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self.made[piece] = (parts[0], parts[1]) if len(parts) == 2 else None
        return self.made[piece]

    def may_follow(self, last: str, piece: str) -> bool:
        """Whether ``last`` and ``piece``, joined, are encoded as just these two.

        Undoes the merges beside their boundary, latest first. The neighbours at
        the boundary would have merged with each other if that merge came before
        the one just undone; of equal merges the one further left came first.
        """
        left, right, undone, on_left = last, piece, None, False
        while True:
            joined = self.scores.get(left + right)
            if joined is not None and (undone is None or joined > undone or (joined == undone and not on_left)):
                return False
            if len(left) == len(right) == 1:
                return True
            on_left = len(right) == 1 or (len(left) > 1 and self.scores[left] < self.scores[right])
            undone = self.scores[left if on_left else right]
            if on_left:
                left = self.halves(left)[1]
            else:
                right = self.halves(right)[0]

    def stream(self, text: str):
        """Yields the pieces of ``text`` as they are committed."""
        back: list[str | None] = [""]  # the last piece of each prefix since the committed boundary at ``base``
        base, follows, ids = 0, self.follows, self.ids
        if len(follows) > self.known:
            follows.clear()
        for start in range(len(text)):
            last = back[start - base]
            last_id = ids.get(last)
            for end in range(start + 1, min(start + self.longest, len(text)) + 1):
                piece = text[start:end]
                if end > start + 1 and piece not in self.beginnings:
                    break
                if end - base == len(back):
                    back.append(None)
                if back[end - base] is not None:
                    continue
                one = ids.get(piece)
                if end > start + 1 and (one is None or not self.halves(piece)):
                    continue
                fits = True  # at the start, and beside a character that no piece has
                if last_id is not None and one is not None:
                    fits = follows.get(last_id << 32 | one)
                    if fits is None:
                        fits = follows[last_id << 32 | one] = self.may_follow(last, piece)
                if fits:
                    back[end - base] = piece
            if start - base > WINDOWS * self.longest:
                boundary = self.common_boundary(back, start + 1 - base)
                yield from self.path(back, boundary)
                back, base = back[boundary:], base + boundary
        yield from self.path(back, len(back) - 1)

    def common_boundary(self, back: list[str | None], end: int) -> int:
        """The last boundary that the paths to ``end`` and all positions from which a piece may pass it share."""
        alive = set(range(end - self.longest, end + 1))
        while len(alive) > 1:
            latest = max(alive)
            alive.discard(latest)
            alive.add(max(0, latest - len(back[latest])))
        return alive.pop()

    @staticmethod
    def path(back: list[str | None], end: int) -> list[str]:
        out = []
        while end > 0:
            out.append(back[end])
            end -= len(back[end])
        return out[::-1]

    def chunk_ids(self, chunk: str) -> list[int]:
        """Ids of a text as it stands. A literal gap character is written as bytes, so decoding gives it back."""
        out: list[int] = []
        for i, part in enumerate(chunk.split(GAP)):
            if i:
                out += [self.bytes[x] for x in GAP.encode()]
            for span in self.spans.findall(part.replace(" ", GAP)):
                for piece in self.stream(span):
                    found = self.ids.get(piece)
                    out += [self.bytes[x] for x in piece.encode()] if found is None else [found]
        return out

    def cuts(self, text: np.ndarray) -> np.ndarray:
        """Before the first of several blanks, around line ends, and before a full stop or comma after a letter."""
        marks, white, line = np.zeros(len(text), bool), text == 32, text == 10
        marks[1:] = (white[1:] & ~white[:-1]) | line[1:] | line[:-1]
        if self.cuts_stops:
            marks[1:] |= (KINDS[text[1:]] & STOP > 0) & (KINDS[text[:-1]] & LETTER > 0)
        return marks

    def learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        known = self.encoded
        found = [known.get(x) or np.array(self.chunk_ids(x), "<u4").tobytes() for x in chunks]
        self.encoded = dict(zip(chunks, found))
        return np.frombuffer(b"".join(found), "<u4"), np.array([len(x) // 4 for x in found])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's begin and the last ends."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if self.prefix:
            space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
            texts = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(space, texts, nothing))
        return self(texts)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The texts of runs of ids."""
        text = gathered(self.written, np.cumsum(self.lengths) - self.lengths, self.lengths, ids).tobytes()
        ends = np.r_[0, np.cumsum(self.lengths[ids])][bounds].tolist()
        prefix = " " if self.prefix else ""
        return [text[a:b].decode("utf-8", "replace").removeprefix(prefix) for a, b in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> PieceModel:
    """One model per worker process."""
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id and the piece ids of each whole ``text``; a null text counts as empty."""
    with open(model, "rb") as file:
        stored = file.read()

    def encode(batches):
        own = piece_model(stored)
        for batch in batches:
            for at, texts in runs(batch.column(1), 1 << 23):
                ids, bounds = own.encode(texts)
                column = pa.ListArray.from_arrays(pa.array(bounds.astype("i4")), pa.array(ids.astype("i4")))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(texts)), column], ["doc_id", "ids"])

    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), text).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Adds ``text``, decoded from ``ids``."""
    with open(model, "rb") as file:
        stored = file.read()

    def decode(batches):
        own = piece_model(stored)
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                ids = part.column(1).fill_null([])
                bounds = np.r_[0, np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False))].astype("i8")
                texts = own.decode(ids.flatten().to_numpy(zero_copy_only=False), bounds)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")
