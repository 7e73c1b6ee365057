"""Fill-in-the-middle texts against a plain version on whole strings, with frames of all sizes."""

from __future__ import annotations

import hashlib
import random
import re

import pytest


def plain_version(doc_id, text, rate=100):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(lines)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= rate:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if h4 % 100 < 50:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize(("size", "rate"), [(1, 100), (7, 60), (1 << 16, 100)])
def test_infill(spark, size, rate):
    from reelstat.llm.infill import infill, output_digests, store_texts, unpack

    rng = random.Random(size)
    texts = ["".join(rng.choice("ab <>é\n\n\r😀") for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += [None, "", "\n", "\n\n\n", "one line", "a<P>b\nc", "<S", "a\n<M>", "no end\n" * 20_000 * (size > 9)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), ((1 << 62) + 1, "large\nid\n", "clash")]
    filled = infill(store_texts(spark.createDataFrame(rows, "doc_id long, text string, form string"), size), rate)
    want = {i: plain_version(i, t, rate) for i, t, _ in rows}
    got = filled.collect()
    assert len(got) == len(rows)
    for r in got:
        assert (*r[:5], "".join(unpack(bytes(f)) for f in r.output)) == want[r.doc_id]
    for r in output_digests(filled).collect():
        assert r.output_sha256 == hashlib.sha256(want[r.doc_id][5].encode()).hexdigest()
        assert r.restored_sha256 == hashlib.sha256((dict(x[:2] for x in rows)[r.doc_id] or "").encode()).hexdigest()


def test_infill_without_id(spark):
    from reelstat.llm.infill import infill, output_digests, store_texts

    docs = spark.createDataFrame([(None, "a\nb\n"), (None, "a\nb\n"), ((1 << 62) + 1, "")], "doc_id long, text string")
    rows = output_digests(infill(store_texts(docs))).collect()
    assert sorted(str(r.doc_id) for r in rows) == [str((1 << 62) + 1), "None", "None"] and len(set(rows)) == 2
    assert output_digests(infill(store_texts(docs.limit(0)))).count() == 0
