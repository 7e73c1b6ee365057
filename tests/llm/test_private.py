"""Personal data: spans against plain patterns, and label probabilities against all labellings."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest

from reelstat.llm.private import Field, base_spans, find_spans, label_tokens, links, luhn, shape, train_field

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            right = (True, kind == 1 and all(int(p) <= 255 for p in m[0].split(".")), 12 <= len(digits) <= 19 and luhn(digits), 9 <= len(digits) <= 15)
            if right[kind]:
                out.append((m.start(), m.end(), kind))
    return sorted(out, key=lambda s: (s[0], s[2]))


@pytest.mark.parametrize("letters", ["a@.-", "12.+ ", "0123456789 -", "+19 ().-", "a1@.+- \n"])
def test_spans_equal_plain_patterns(letters):
    rng = np.random.default_rng(len(letters))
    for size in (0, 3, 12, 20, 40) * 300:
        text = "".join(rng.choice(list(letters), size))
        assert base_spans(text) == plain_spans(text), text


def test_messages_give_exact_odds_without_loops():
    rng = np.random.default_rng(2)
    field = Field(rng.normal(size=(len(shape("")), 5)) / 3, rng.normal(size=(5, 5)), np.array([2.0]))
    tokens, known = ["12", "x@1", "7.7", "12345"], np.array([0, 2, 0, 0])
    own = np.array([shape(t) for t in tokens]) @ field.shapes
    want = np.zeros((4, 5))
    for labels in product(range(5), repeat=4):
        if labels[1] == 2:
            weight = np.exp(sum(own[i, k] for i, k in enumerate(labels) if i != 1) + sum(field.chain[a, b] for a, b in zip(labels, labels[1:])))
            want[range(4), labels] += weight
    assert label_tokens(tokens, known, field) == pytest.approx(want / want.sum(axis=1, keepdims=True), abs=1e-4)


def test_far_tokens_share_labels():
    assert [tuple(e) for e in links(["a1", "b2", "A-1"])] == [(0, 1, 0), (0, 2, 1), (1, 2, 0)]
    # Made-up numbers: the same one is written with and without its country code.
    texts = [f"call +1 555 01{i:02}{i:02}9 or 12 or {i}4 times, again +1 555 01{i:02}{i:02}9 on day {i}" for i in range(60)]
    field = train_field(texts)
    assert field.agree > 0
    text = "call +15550123456 " + "some words " * 500 + "or 5550123456 by day 12"
    base, spans = find_spans(text, field)
    assert [text[a:b] for a, b, _ in base] == ["+15550123456"]
    assert [text[a:b] for a, b, _ in spans] == ["+15550123456", "5550123456"]


def test_no_examples():
    field = train_field(["", "no data"])
    assert find_spans("order 12", field) == ([], [])
    assert np.array_equal(Field.of(field.numbers()).shapes, field.shapes)
