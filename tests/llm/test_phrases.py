"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

SCHEMA = "doc_id long, text string, lang string, word string"


def brute_force(rows, limit, least, percent=50):
    out = []
    for lang in {r[2] or "und" for r in rows}:
        f, n = Counter(), 0
        for _, text, own, _ in rows:
            if (own or "und") != lang:
                continue
            lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
                words = re.findall(r"[^\x20\x09]+", piece)
                n += len(words)
                for size in (1, 2, 3):
                    f.update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
        some = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longest = Counter()
        for p, a in some.items():
            if len(p) == 3:
                for part in (p[:2], p[1:]):
                    longest[part] = max(longest[part], a)
        rated = []
        for p, a in some.items():
            if longest[p] and 100 * longest[p] >= percent * a:
                continue
            score, _, left, right = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rated.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rated)[:limit], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"{'Wé' if k % 3 else 'x'}{k}" for k in range(60)]
    fixed = [rng.sample(vocabulary, 3) for _ in range(12)]
    made = []
    for i in range(300):
        words = []
        for _ in range(rng.randint(1, 40)):
            words += rng.choice(fixed)[: rng.choice((2, 3, 3))] if rng.random() < 0.4 else [rng.choice(vocabulary)]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", ".", "\n", " "]) for w in words)
        made.append((i, text, rng.choice(["en", "de", None]), "clash"))
    return [*made, made[0], (None, "a a a a " * 30, "en", None), (901, None, "en", None), (902, "", "fr", None), (903, "only once", "es", None)]


@pytest.mark.parametrize(("limit", "least"), [(2000, 10), (8, 3), (3, 5)])
def test_collocations(spark, rows, limit, least):
    from reelstat.llm.phrases import collocations

    got = collocations(spark.createDataFrame(rows, SCHEMA), limit, least)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, limit, least)


def test_small_chunks_and_filters(spark, rows, monkeypatch):
    from reelstat.llm import phrases, sieve

    monkeypatch.setattr(phrases, "CHUNK", 50)
    monkeypatch.setattr(sieve, "BITS", 64)  # nearly every phrase passes
    got = phrases.collocations(spark.createDataFrame(rows, SCHEMA), 5, 4)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 5, 4)


def test_no_phrases(spark):
    from reelstat.llm.phrases import collocations

    assert collocations(spark.createDataFrame([], SCHEMA)).count() == 0
