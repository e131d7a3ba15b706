"""Document cleaning and paragraph packing against direct Python versions of
their rules, on made-up documents with odd content."""

import re

from runlens.operators import evalsets as E

# Made-up documents for the test: embedded data links, image URLs,
# base64-like runs, extra newlines, tabs, non-ASCII text and long paragraphs.
DOCS = [
    ("d1", "Intro line.\n\ndata:image/png;base64,AAAA\n\nSecond   paragraph\twith\t\ttabs.\n\n\n\nThird."),
    ("d2", "See https://example.org/pic.PNG\n\nhttps://example.org/pic.PNG\n\n" + "QUJD" * 40 + "\n\nkept text"),
    ("d3", "  \n\n" + "x" * 120 + "\n\nshort"),
    ("d4", "\n\n".join(f"Paragraph {i} " + "word " * (i * 17 % 90) + "é数" for i in range(30))),
    ("d5", "A" * 499 + "\n\nB\n\n" + "C " * 350 + "\n\nD" * 3),
    ("d6", ""),
    ("d7", "only data:\n\ndata:text/plain,hello"),
]

IMAGE_URL = re.compile(r"https?://\S+\.(png|jpg|jpeg|gif|svg|webp)", re.I)
BASE64_RUN = re.compile(r"[A-Za-z0-9+/=]+")


def clean(text: str) -> tuple[str, int]:
    parts = text.split("\n\n")

    def drop(p: str) -> bool:
        s = p.strip()
        return bool(s.startswith("data:") or IMAGE_URL.fullmatch(s) or (len(s) > 100 and BASE64_RUN.fullmatch(s)))

    kept = [p for p in parts if not drop(p)]
    out = re.sub(r"[ \t]+", " ", re.sub(r"\n{3,}", "\n\n", "\n\n".join(kept))).strip()
    return out, len(parts) - len(kept)


def pack(text: str, limit: int = 500) -> list[str]:
    chunks: list[str] = []
    for p in (p.strip() for p in text.split("\n\n")):
        if not p:
            continue
        if chunks and len(chunks[-1]) + 2 + len(p) <= limit:
            chunks[-1] += "\n\n" + p
        else:
            chunks.append(p)
    return chunks


def test_clean_document_text_matches_rules(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, text string")
    got = {r.doc_id: (r.clean_text, r.n_removed) for r in E.clean_document_text(docs).collect()}
    assert got == {d: clean(t) for d, t in DOCS}


def test_pack_paragraphs_matches_greedy_rule(spark):
    cleaned = spark.createDataFrame([(d, clean(t)[0]) for d, t in DOCS], "doc_id string, clean_text string")
    got = {}
    for r in E.pack_paragraphs(cleaned).collect():
        got.setdefault(r.doc_id, {})[r.chunk_no] = (r.chunk_text, r.n_chars)
    want = {}
    for d, t in DOCS:
        chunks = pack(clean(t)[0])
        if chunks:
            want[d] = {i + 1: (c, len(c)) for i, c in enumerate(chunks)}
    assert got == want
    assert any(n > 500 for per in got.values() for _, n in per.values())
    assert any(len(per) > 2 for per in got.values())
