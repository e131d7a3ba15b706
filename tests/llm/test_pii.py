"""Personal data: the rules against plain patterns, and what weak supervision adds.

All addresses and numbers are made up for the tests.
"""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from runlens.llm import pii
from runlens.llm.pii import find_pii, fit_pii, is_card, is_ip, is_phone, proposals, redact_pii, rule_spans
from tests.llm.rows import documents

PATTERNS = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
    (r"[0-9]([\x20-]?[0-9])+", is_card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", is_phone),
]
PARTS = ["a", "b1", "@", "@x.com", ".", "+", "1", "22", "255", "4111 1111 1111 1111", " ", "-", "(", "é", "300", "+1 (988) 555-2485", "%", "\n"]
# The looser shapes, each written with what may not stand before it in front.
SHAPES = [
    r"(?<![\w.@+-])[A-Za-z0-9][\w.+-]{0,63}(?: ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z]{2,10}){1,3}"
    r"| at [A-Za-z0-9-]{1,63}(?: dot [A-Za-z]{2,10}){1,3})(?![\w@-])",
    r"(?<![\w.:])(?:[0-9]{1,3}(?:\.[0-9]{1,3}){3}|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7})(?![\w:]|\.[0-9])",
    r"(?<![\w+.-])(?:[0-9]{13,19}|[0-9]{4}(?:([ -])[0-9]{4})(?:\1[0-9]{4}){2}|[0-9]{4}([ -])[0-9]{6}\2[0-9]{5})(?![\w-]|\.[0-9])",
    r"(?<![\w+.-])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}(?![\w-]|\.[0-9])",
]
SHAPE_PARTS = [*PARTS, "10.0.0.1", ":80", "1:2:3:4:5:6:7:8", "fe80:0:0:0", ":a:b:c:d", "ann at mail dot com", "(at)", "mail.org", "(030) 123", "-4567", "555 123 4567", "3400 123456 12345", "(", ")", "_", "٣"]
TEXTS = [
    *[f"call +1 (988) 555-{i} or mail ann{i}@mail.example.com from 10.1.2.{i % 100}, card 4111111111111111" for i in range(1000, 1040)],
    "order +1 (988) 555-2485 4111111111111111 done",
    "version 4.0 of 2001",
    None,
    "",
    "9" * 100_000 + "a" * 100_000,
]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(PARTS), max_size=14))
def test_rules_match_the_plain_patterns(parts):
    text = "".join(parts)
    expected = [(m.start(), kind, m.end()) for kind, (p, holds) in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(m.group())]
    assert rule_spans(text) == sorted(expected)


@settings(deadline=None, max_examples=800)
@given(st.lists(st.sampled_from(SHAPE_PARTS), max_size=8))
def test_proposals_match_the_plain_shapes(parts):
    text = "".join(parts)
    expected = {(m.start(), kind, m.end()) for kind, p in enumerate(SHAPES) for m in re.finditer(p, text, re.ASCII)}
    rules = rule_spans(text)
    assert [(x.start, x.kind, x.end) for x in proposals(text, rules)] == sorted(expected.union(rules))


@pytest.mark.parametrize("pattern", [pii.IP, pii.CARD, pii.PHONE, *(pii.PROPOSALS[x] for x in ("ip", "card", "phone"))])
def test_number_patterns_begin_with_a_character(pattern):
    """A search skips letters only if the pattern begins with a character or a set of them, not with a look behind."""
    assert re.match(r"\[|\\\+", pattern.pattern)


def test_spans_and_redaction(spark):
    docs = documents(spark, TEXTS)
    model = fit_pii(docs)
    found = {r.doc_id: r for r in find_pii(docs, model).collect()}
    assert tuple(found[0])[1:5] == (1, 1, 1, 1)
    # the rules read both numbers as one and drop it; the labelers tell them apart
    assert tuple(found[40])[1:5] == (0, 0, 0, 0)
    assert found[40].spans == "phone:6:23,card:24:40"
    assert all(found[i].spans == "" for i in range(41, 45))
    cleaned = {r.doc_id: r.text for r in redact_pii(docs, model).collect()}
    assert cleaned[0] == "call [PHONE] or mail [EMAIL] from [IP], card [CARD]"
    assert cleaned[40] == "order [PHONE] [CARD] done"
    assert [cleaned[i] for i in range(41, 45)] == TEXTS[41:]
    assert redact_pii(docs, model).columns == docs.columns


def test_empty_table(spark):
    docs = documents(spark, [])
    assert find_pii(docs, fit_pii(docs)).count() == 0
