"""Corpus operators against brute-force versions, round trips and held-out labels, on small rows made up here."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string, n_chars string"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Random words with copies, near copies, shared passages, repeated lines and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    made = [[rng.choice(words) for _ in range(rng.randint(20, 300))] for _ in range(40)]
    passage = [rng.choice(words) for _ in range(60)]
    made += [made[0], made[1], [*made[2][:-1], "other"], [*made[3], "more"], *(m + passage for m in made[4:9])]
    out: dict[int, str | None] = {i: "".join(w + rng.choice([" ", " ", " ", "\n", "\t"]) for w in m) for i, m in enumerate(made)}
    return out | {100: None, 101: "", 102: " \n\t ", 103: "One two", 104: "one TWO", 105: "x " * 3000, 106: "é\u0085b  ü"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "clash") for i, t in texts.items()], DOCS)


def test_passages(docs, texts):
    from reelstat.llm.passages import remove_repeats

    for length in (5, 13, 30):
        first: dict[tuple, int] = {}
        split = {i: WORD.findall(t or "") for i, t in texts.items()}
        for i in sorted(split):
            for k in range(len(split[i]) - length + 1):
                first.setdefault(tuple(split[i][k : k + length]), i)
        for row in remove_repeats(docs, length).collect():
            words = split[row.doc_id]
            gone = {j for k in range(len(words) - length + 1) if first[tuple(words[k : k + length])] < row.doc_id for j in range(k, k + length)}
            assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


@pytest.mark.parametrize("node", [1024, 2])
def test_near_duplicates(docs, texts, node, monkeypatch):
    from reelstat.llm import jaccard

    monkeypatch.setattr(jaccard, "NODE", node)  # 2: blocks span several trees
    sets = {}
    for i, t in texts.items():
        words = WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in jaccard.near_duplicates(docs).collect()} == {(i, len(s), label[i]) for i, s in sets.items()}


def test_mixing(docs, texts):
    from reelstat.llm.mixing import min_cost_flow, mix_sources, repeated_documents, share_by_weight

    # Source 0 can only use the shared pattern 1; source 1 then leaves it alone.
    assert min_cost_flow([10, 10], [[1], [0, 1]], [10, 10], 2) == [{0: 10, 1: 10}, {}]
    mixed = mix_sources(docs, share_by_weight((5, 2, 1), 1.5, 2))
    rows = mixed.collect()
    assert {r.doc_id: r.size for r in rows} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert all(0 <= r.taken <= 2 * r.size for r in rows)
    by_target: dict[tuple, int] = {}
    for r in rows:
        by_target[r.source_size, r.target] = by_target.get((r.source_size, r.target), 0) + r.taken
    assert all(abs(taken - target) <= 1 for (_, target), taken in by_target.items())
    written = sum(len(WORD.findall(r.text)) for r in repeated_documents(docs, mixed).collect())
    assert written == sum(r.taken for r in rows)


def test_mixing_without_id(spark):
    from reelstat.llm.mixing import mix_sources, repeated_documents

    docs = spark.createDataFrame([(None, "one two three", "a", "x"), (None, "four five", "a", "x"), (1, "six", "a", "x")], DOCS)
    mixed = mix_sources(docs, lambda sizes: {s: 2 * n for s, n in sizes.items()})
    assert sorted(r.text for r in repeated_documents(docs, mixed).collect()) == ["four five"] * 2 + ["one two three"] * 2 + ["six"] * 2


def test_packing(docs, texts):
    from tokenizers import Tokenizer

    from reelstat.llm.packing import pack_documents, padded_sequences, read_vocabulary

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = pack_documents(docs, read_vocabulary(folder), window=256, group_docs=20, keep_ids=True)
    found: dict[int, list] = {}
    places: dict[int, list] = {}
    for r in pieces.collect():
        found.setdefault(r.doc_id, []).append((r.start, r.ids))
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, t in texts.items():
        assert [x for _, ids in sorted(found[i]) for x in ids] == [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
    for own in places.values():
        own.sort()
        assert own[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:], strict=False)) and sum(own[-1]) <= 256
    assert {len(r.ids) for r in padded_sequences(pieces, 256).collect()} == {256}


def test_packing_long_white_space(spark):
    from tokenizers import Tokenizer

    from reelstat.llm.packing import pack_documents, read_vocabulary, token_ids

    vocabulary = read_vocabulary(os.environ["TOKENIZER_DIR"])
    tokenizer = Tokenizer.from_str(vocabulary)
    for size in (300_000, 1_000_000):
        for space in (" ", "\n"):
            text = f"a{space * size}b"
            assert token_ids(vocabulary, text).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
    large = (1 << 62) + 1
    docs = spark.createDataFrame([(None, "without id"), (large, "large id")], "doc_id long, text string").coalesce(1)
    assert {r.doc_id for r in pack_documents(docs, vocabulary).collect()} == {None, large}


def test_rules(spark, docs, texts):
    from reelstat.llm.rules import judge_documents

    rows = [(i, ("good plain words about rivers and towns " if i % 4 else "buy## now## cheap## pills## ") * 1 + " ".join(f"w{i}x{k}" for k in range(20))) for i in range(400)]
    judged = judge_documents(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(300)], "doc_id long, quality int"))
    assert {r.doc_id for r in judged.filter("not kept").collect()} == {i for i in range(400) if i % 4 == 0}
    unlabelled = judge_documents(docs, spark.createDataFrame([], "doc_id long, quality int")).collect()
    assert all(r.kept != r.base_failed for r in unlabelled) and {r.doc_id: r.n_words for r in unlabelled}[105] == 3000


def test_classifier(spark):
    from reelstat.llm.quality import fit, held_out, score_documents

    rng = random.Random(2)
    good, bad = ([c.join(p) for p in zip("abcdef", "ghijkl", strict=True)] for c in ("ou", "zz"))
    rows = [(i, " ".join(rng.choice(good if i % 2 else bad) for _ in range(30))) for i in range(300)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id long, label int")
    model = fit(docs, labels.filter(~held_out()))
    scores = {r.doc_id: r.score for r in score_documents(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(300)) and scores[900] == scores[901]
    assert fit(docs, labels.limit(0)) is None


def test_vectors(spark):
    from pyspark.sql import functions as F

    from reelstat.llm.vectors import top_k

    x = np.random.default_rng(1).integers(-99, 99, (400, 8))
    x[50:150] = x[50]  # ties
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, v array<long>")
    wanted = set()
    for q in range(0, 400, 50):
        best = [i for i in np.lexsort((np.arange(400), -(x @ x[q]))) if i != q][:5]
        wanted |= {(q, k + 1, int(i), int(x[i] @ x[q])) for k, i in enumerate(best)}
    assert {tuple(r) for r in top_k(rows, F.col("vec_id") % 50 == 0).collect()} == wanted


def test_reply_trees(spark):
    from reelstat.llm.chat import format_trees, read_turns

    control = "\\### a </turn>\n\\\\###"  # made up: control strings inside a text
    rows = [(1, 1, None, "user", control, 0.0), (1, 2, 1, "assistant", "low", 0.1), (1, 3, 1, "assistant", "high", 0.9), (1, 4, 3, "us\ner", None, 0.5), (2, 9, None, None, "alone", None)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    done = {(r.tree_id, r.branch): r for r in format_trees(messages, branches=2).collect()}
    assert read_turns(done[1, 1].formatted) == [("user", control), ("assistant", "high"), ("us\ner", "")]
    assert read_turns(done[1, 2].formatted) == [("user", control), ("assistant", "low")]
    assert read_turns(done[2, 1].formatted) == [("", "alone")]
    assert [done[1, 1].formatted[s.start : s.end] for s in done[1, 1].loss] == ["high"]


def test_replies_in_loops(spark):
    from reelstat.llm.chat import reply_paths

    # 1-2-3 is a thread; 4 and 5 answer each other, and 6 and 7 follow them; 8 answers itself.
    parents = {1: None, 2: 1, 3: 2, 4: 5, 5: 4, 6: 5, 7: 6, 8: 8}
    rows = [(1, i, p, "user", f"made up {i}", 0.0) for i, p in parents.items()]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    assert sorted((r.depth, r.text) for r in reply_paths(messages, 9).collect()) == [(k, f"made up {k + 1}") for k in range(3)]
    assert reply_paths(messages.limit(0)).count() == 0


def test_conversation_without_id(spark):
    from reelstat.llm.chat import format_trees, read_back, read_turns, threads

    large = (1 << 62) + 1
    rows = [(None, 0, "user", "made up"), (None, 1, "assistant", "for this test"), (large, 0, "user", "alone")]
    done = format_trees(threads(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).coalesce(1))
    assert {r.tree_id: read_turns(r.formatted) for r in done.collect()} == {None: [("user", "made up"), ("assistant", "for this test")], large: [("user", "alone")]}
    assert {(r.tree_id, r.n_turns) for r in read_back(done).collect()} == {(None, 2), (large, 1)}


def test_private_data(spark):
    from reelstat.llm.private import base_spans, find_private

    # Made-up addresses and numbers.
    text = "mail a.b@c.de or +1 (555) 555-0100, 10.0.0.256 and 10.0.0.25; card 4111 1111 1111 1111"
    assert [(text[a:b], k) for a, b, k in base_spans(text)] == [("a.b@c.de", 0), ("+1 (555) 555-0100", 3), ("10.0.0.25", 1), ("4111 1111 1111 1111", 2)]
    rows = {r.doc_id: r for r in find_private(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()}
    assert set(rows[1].base.split(",")) <= set(rows[1].spans.split(",")) and rows[2].spans == rows[3].base == ""
    assert hashlib.sha256(rows[2].base.encode()).hexdigest().startswith("e3b0c442")
