"""Personal data in texts by weak supervision.

Fixed rules find the plain cases. Beyond them, looser shapes propose spans, and
four labelers vote on each: the rules, a checksum or range test, gazetteers of
known prefixes and endings, and the words before the span. Expectation-
maximisation estimates from all documents' votes how reliable each labeler is
and how likely each combination of votes is personal data. With that as target a
logistic classifier over votes and surroundings is trained; it decides which
proposals join the spans of the rules.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# What may not stand before a match is looked at after the match's first character: a search passes
# over letters quickly only if the pattern begins with the characters that a match begins with.
# A match never starts within a run of digits, as it would have started with the run.
IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?<![0-9][0-9])(?:[ -]?[0-9]){13,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Looser shapes of the same kinds, each a whole number or address of its own.
PROPOSALS = {
    "email": re.compile(
        r"(?<![\w.@+-])[A-Za-z0-9][\w.+-]{0,63}(?:"
        r" ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,10}){1,3}"
        r"| at [A-Za-z0-9-]{1,63}(?: dot [A-Za-z]{2,10}){1,3})(?![\w@-])",
        re.ASCII,
    ),
    "ip": re.compile(r"[0-9](?<![\w.:][0-9])[0-9]{0,2}(?:\.[0-9]{1,3}){3}(?![\w:]|\.[0-9])", re.ASCII),
    "ipv6": re.compile(r"(?<![\w.:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}(?![\w:]|\.[0-9])", re.ASCII),
    "card": re.compile(
        r"[0-9](?<![\w+.-][0-9])(?:[0-9]{12,18}|[0-9]{3}(?:([ -])[0-9]{4})(?:\1[0-9]{4}){2}|[0-9]{3}([ -])[0-9]{6}\2[0-9]{5})(?![\w-]|\.[0-9])",
        re.ASCII,
    ),
    "phone": re.compile(
        r"[+(0-9](?<![\w+.-].)(?:"
        r"(?<=\+)[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])"
        r"|(?<=\()[0-9]{2,4}\) ?"
        r"|(?<=[0-9])[0-9]{1,3}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])",
        re.ASCII,
    ),
}
# Without these no such shape occurs.
EMAIL_HINTS = (" dot ", "(at)", "[at]", "(at]", "[at)")
IPV6_HINT = re.compile(r":[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){6}")

# Common endings of mail addresses; first digits of card issuers; calling codes with many subscribers.
MAIL_ENDINGS = frozenset("com org net edu gov info io co de fr es it uk eu us ca au in br mx nl ch".split())
CARD_PREFIXES = ("34", "36", "37", "38", "4", "51", "52", "53", "54", "55", "60", "62", "65")
CALLING_CODES = ("1", "33", "34", "39", "44", "49", "52", "54", "55", "61", "81", "86", "91")
# Words before a span that speak for a kind, and words that speak for another sort of number.
CUES = {
    "email": frozenset("mail email e-mail contact write correo courriel kontakt".split()),
    "ip": frozenset("ip host server address client login adresse servidor".split()),
    "card": frozenset("card visa mastercard amex credit payment karte carte tarjeta".split()),
    "phone": frozenset("phone tel telephone call mobile fax telefon telefono handy".split()),
}
OTHER_CUES = frozenset("version section chapter isbn issn order invoice item page build release figure table".split())


def has_digits(text: str) -> bool:
    return any(x in text for x in string.digits)


def digits(text: str) -> str:
    return "".join(x for x in text if "0" <= x <= "9")


def luhn(number: str) -> bool:
    """The check digit of card numbers: from the right, every second digit doubled, its digits added."""
    total = sum(map(int, number[::-2])) + sum(sum(divmod(2 * int(x), 10)) for x in number[-2::-2])
    return total % 10 == 0


def is_ip(text: str) -> bool:
    return all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in text.split("."))


def is_card(text: str) -> bool:
    number = digits(text)
    return 14 <= len(number) <= 19 and luhn(number)


def is_phone(text: str) -> bool:
    return 10 <= len(digits(text)) <= 15


def emails(text: str):
    """Each @ with the longest name before it and a domain after it; linear in the text."""
    free, at = 0, text.find("@")
    while at >= 0:
        domain = DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(LOCAL_CHARACTERS))
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", free)


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's number, end) of what the fixed rules find, in order."""
    found = [(a, 0, b) for a, b in emails(text)]
    if has_digits(text):
        for kind, pattern, holds in ((1, IP, is_ip), (2, CARD, is_card), (3, PHONE, is_phone)):
            found += [(m.start(), kind, m.end()) for m in pattern.finditer(text) if holds(m.group())]
    return sorted(found)


def possible_shapes(text: str) -> list[tuple[int, str]]:
    """(kind's number, name) of the looser shapes that a text may hold, by signs that are quick to find."""
    shapes = [(1, "ip"), (2, "card"), (3, "phone")] if has_digits(text) else []
    if any(x in text for x in EMAIL_HINTS):
        shapes.append((0, "email"))
    if IPV6_HINT.search(text):
        shapes.append((1, "ipv6"))
    return shapes


def test_vote(kind: int, text: str) -> int:
    """Checksum, range or length of what stands in the span."""
    if kind == 0:
        return 1 if "@" in text else 0
    if kind == 1:
        return 1 if ":" in text or is_ip(text) else -1
    if kind == 2:
        return 1 if luhn(digits(text)) else -1
    return 1 if is_phone(text) else -1


def gazetteer_vote(kind: int, text: str) -> int:
    if kind == 0:
        return 1 if text.rpartition(".")[2].rpartition(" ")[2].lower() in MAIL_ENDINGS else 0
    if kind == 1:
        return -1 if text.startswith(("0.", "127.", "255.")) else 0
    if kind == 2:
        return 1 if digits(text).startswith(CARD_PREFIXES) else -1
    return 1 if text.startswith("+") and digits(text).startswith(CALLING_CODES) else 0


def context_vote(kind: int, before: str) -> int:
    words = {x.strip(".,:;()#=").lower() for x in before.split()[-4:]}
    return 1 if words & CUES[KINDS[kind]] else -1 if words & OTHER_CUES else 0


@dataclass(frozen=True)
class Proposal:
    start: int
    kind: int
    end: int
    votes: tuple[int, int, int, int]
    surroundings: tuple[int, int]  # a sign of assignment or a path stands before; the span has separators


def proposals(text: str, spans: list[tuple[int, int, int]]) -> list[Proposal]:
    """What the rules found and what the looser shapes add, with the labelers' votes."""
    rules = set(spans)
    found = [(m.start(), kind, m.end()) for kind, name in possible_shapes(text) for m in PROPOSALS[name].finditer(text)]
    out = []
    for start, kind, end in sorted(rules.union(found)):
        inside, before = text[start:end], text[max(0, start - 48) : start]
        votes = (int((start, kind, end) in rules), test_vote(kind, inside), gazetteer_vote(kind, inside), context_vote(kind, before))
        out.append(Proposal(start, kind, end, votes, (int(before[-1:] in ("=", '"', "#", "/")), int(not inside.isalnum()))))
    return out


def reliabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """How often each labeler is right when it votes, and each combination's probability.

    A proposal on which nobody votes is as likely as not.

    ``votes`` has a row per combination of -1, 0 (abstains) and 1, ``counts`` how
    often it occurs. Starts from labelers that are right four times in five; a
    few imagined votes keep the estimates from 0 and 1.
    """
    right = np.full(votes.shape[1], 0.8)
    for _ in range(rounds):
        real = 1 / (1 + np.exp(-votes @ np.log(right / (1 - right))))
        agree = np.where(votes > 0, real[:, None], 1 - real[:, None]) * (votes != 0) * counts[:, None]
        right = np.clip((agree.sum(0) + 8) / (((votes != 0) * counts[:, None]).sum(0) + 10), 0.55, 0.99)
    return right, real


@dataclass
class SpanClassifier:
    """Weights of votes, surroundings and a constant for each kind; accepts from probability ``least`` on."""

    weights: dict[int, np.ndarray] = field(default_factory=dict)
    reliability: dict[int, np.ndarray] = field(default_factory=dict)
    least: float = 0.8

    def accepts(self, one: Proposal) -> bool:
        weights = self.weights.get(one.kind)
        if weights is None:
            return False
        return 1 / (1 + np.exp(-np.dot(weights, (*one.votes, *one.surroundings, 1)))) >= self.least

    def spans(self, text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
        """The rules' spans, and all spans: proposals join where no other span is."""
        base = rule_spans(text)
        taken = sorted((start, end) for start, _, end in base)
        out, at, free = list(base), 0, 0
        for one in proposals(text, base):
            while at < len(taken) and taken[at][1] <= one.start:
                at += 1
            clear = at == len(taken) or taken[at][0] >= one.end
            if clear and one.start >= free and not one.votes[0] and self.accepts(one):
                out.append((one.start, one.kind, one.end))
                free = one.end
        return base, sorted(out)


def fit_pii(docs: DataFrame) -> SpanClassifier:
    """Estimate the labelers and train the classifier on the votes over all ``docs``.

    Votes and surroundings take few values, so what tasks count and the driver
    gets is a table of combinations whose size doesn't depend on the documents.
    """

    def count(batches):
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update((x.kind, *x.votes, *x.surroundings) for x in proposals(text, rule_spans(text)))
        rows = pa.array([list(x) for x in seen], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_arrays([rows, pa.array(list(seen.values()), pa.int64())], ["seen", "n"])

    counted = docs.filter("text is not null").select("text").mapInArrow(count, "seen array<int>, n long")
    table = counted.groupBy("seen").agg(F.sum("n").alias("n")).collect()
    model = SpanClassifier()
    for kind in range(len(KINDS)):
        rows = sorted((tuple(r["seen"][1:]), r["n"]) for r in table if r["seen"][0] == kind)
        if rows:
            features, counts = np.array([x for x, _ in rows], "f8"), np.array([n for _, n in rows], "f8")
            model.reliability[kind], real = reliabilities(features[:, :4], counts)
            odds = np.log(model.reliability[kind] / (1 - model.reliability[kind]))
            model.weights[kind] = trained(features, real, counts, np.r_[odds, 0, 0, 0])
    return model


def trained(features: np.ndarray, target: np.ndarray, counts: np.ndarray, start: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression on soft targets, drawn towards the weights ``start``. Combinations
    weigh by the logarithm of their number, so that a common one doesn't drown the rest."""
    x, weigh = np.c_[features, np.ones(len(features))], np.log1p(counts)
    weights = start.copy()
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        bend = (x * (weigh * p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(bend, x.T @ (weigh * (p - target)) + ridge * (weights - start))
    return weights


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_pii(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """Per row of ``docs``: doc_id, the number of spans of each kind, base_sha256 of the
    rules' spans and all spans as kind:start:end in code points. A null text has none."""
    schema = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"

    def find(batches):
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                base, spans = model.spans(text or "")
                kinds = [kind for _, kind, _ in base]
                rows.append((key, *map(kinds.count, range(4)), hashlib.sha256(joined(base).encode()).hexdigest(), joined(spans)))
            if rows:
                types = [*[pa.int64()] * 5, pa.string(), pa.string()]
                names = [x.split()[0] for x in schema.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, schema)


def redacted(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span replaced by its kind in brackets; overlapping spans go as one."""
    parts, free = [], 0
    for start, kind, end in spans:
        if start >= free:
            parts += (text[free:start], f"[{KINDS[kind].upper()}]")
        free = max(free, end)
    return "".join([*parts, text[free:]])


def redact_pii(docs: DataFrame, model: SpanClassifier) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; all other columns and null texts unchanged."""
    at = docs.columns.index("text")

    def clean(batches):
        for batch in batches:
            texts = [x and redacted(x, model.spans(x)[1]) for x in batch.column(at).to_pylist()]
            columns = [pa.array(texts, batch.schema.types[at]) if i == at else x for i, x in enumerate(batch.columns)]
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)
