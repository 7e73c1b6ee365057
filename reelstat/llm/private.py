"""Find personal data: fixed patterns, and a skip-chain conditional random field that carries labels to similar tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import documents

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A match that fails at the first digit of a run fails at the others too, so only first digits are tried.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: Tokens that can be personal data at all: the nodes of the field.
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")
DATA = re.compile(r"[0-9@]")
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def base_spans(text: str) -> list[Span]:
    """``(start, end, kind)`` of every pattern match that passes its check, by start, then kind."""
    out: list[Span] = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        last = domain.end() if domain else at + 1
        if domain:
            out.append((start, last, 0))
        at = text.find("@", last)
    if DATA.search(text):
        out += [(m.start(), m.end(), 1) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
        out += [(m.start(), m.end(), 2) for m in CARD.finditer(text) if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
        out += [(m.start(), m.end(), 3) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(out, key=lambda s: (s[0], s[2]))


def shape(token: str) -> np.ndarray:
    """What a token looks like: the features of a node."""
    n = len(_digits(token))
    letters = sum(c.isalpha() for c in token)
    return np.array([1, "@" in token, token.count(".") == 3, "." in token, "+" in token, "(" in token, "-" in token, n >= 3, n >= 7, n >= 12, n >= 16, n > 19, letters > 0, letters > n, "=" in token, ":" in token], float)


def nodes(text: str, spans: list[Span]) -> tuple[list[Span], np.ndarray]:
    """Tokens with a digit or an at sign, as spans without outer punctuation, and their label: 0 none, else kind + 1."""
    found, labels, k = [], [], 0
    for m in TOKEN.finditer(text) if DATA.search(text) else ():
        if DATA.search(m[0]):
            core = m[0].strip(".,;:!?\"'<>[]{}")
            start = m.start() + m[0].find(core)
            while k < len(spans) and spans[k][1] <= start:
                k += 1
            hit = k < len(spans) and spans[k][0] < start + len(core)
            found.append((start, start + len(core), 0))
            labels.append(spans[k][2] + 1 if hit else 0)
    return found, np.array(labels, int)


def links(tokens: list[str]) -> np.ndarray:
    """Rows ``from, to, far`` of tokens that share a potential: neighbours (0) and similar tokens (1).

    Tokens are similar with equal letters and digits, or with the same seven
    last digits, however far apart they stand; each links to the next such
    token, so links grow with the tokens.
    """
    edges = {(i, i + 1, 0) for i in range(len(tokens) - 1)}
    last: dict[str, int] = {}
    for i, token in enumerate(tokens):
        digits = _digits(token)
        for key in {"=" + "".join(c for c in token.lower() if c.isalnum()), *(["#" + digits[-7:]] if len(digits) >= 7 else [])}:
            if key in last and last[key] != i:
                edges.add((last[key], i, 1))
            last[key] = i
    return np.array(sorted(edges), int).reshape(-1, 3)


class Field(NamedTuple):
    """Weights of the shapes per label, of the labels of neighbours, and of equal labels of similar tokens."""

    shapes: np.ndarray
    chain: np.ndarray
    agree: np.ndarray

    def numbers(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self])

    @classmethod
    def of(cls, numbers: np.ndarray) -> Field:
        return cls(numbers[:-26].reshape(-1, 5), numbers[-26:-1].reshape(5, 5), numbers[-1:])


def train_field(texts: list[str], epochs: int = 300) -> Field:
    """All weights of the field together, from tokens that the patterns label.

    Maximises the likelihood of each token's label given its shape and the
    labels of all tokens linked to it. A token that the patterns leave open
    though it is similar to personal data teaches nothing.
    """
    xs, ys, near, same = [], [], [], []
    for text in texts:
        found, labels = nodes(text, base_spans(text))
        if not found:
            continue
        tokens = [text[a:b] for a, b, _ in found]
        one = np.eye(5)[labels]
        beside, alike = np.zeros((len(found), 2, 5)), np.zeros((len(found), 5))
        beside[1:, 0], beside[:-1, 1] = one[:-1], one[1:]
        edges = links(tokens)
        a, b, _ = edges[edges[:, 2] == 1].T
        np.add.at(alike, a, one[b])
        np.add.at(alike, b, one[a])
        sure = (labels > 0) | (alike[:, 1:].sum(axis=1) == 0)
        for rows, new in ((xs, np.array([shape(t) for t in tokens])), (ys, one), (near, beside), (same, alike)):
            rows.append(new[sure])
    weights = Field(np.zeros((len(shape("")), 5)), np.zeros((5, 5)), np.zeros(1))
    if not xs:
        weights.shapes[0, 0] = 5.0
        return weights
    x, y, near, same = map(np.concatenate, (xs, ys, near, same))
    for _ in range(epochs):
        logits = x @ weights.shapes + near[:, 0] @ weights.chain + near[:, 1] @ weights.chain.T + weights.agree * same
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        off = (odds / odds.sum(axis=1, keepdims=True) - y) / len(x)
        slopes = x.T @ off, near[:, 0].T @ off + off.T @ near[:, 1], np.array([(off * same).sum()])
        for weight, slope in zip(weights, slopes, strict=True):
            weight -= slope + 1e-4 * weight
    return weights


def label_tokens(tokens: list[str], known: np.ndarray, field: Field) -> np.ndarray:
    """Label probabilities of a document's tokens by loopy message passing; known labels are held.

    Messages are exchanged until none changes any more. They move by half of
    each change at first, and by less and less where they keep swinging.
    """
    own = np.array([shape(t) for t in tokens]) @ field.shapes
    own[known > 0] = -30.0
    own[known > 0, known[known > 0]] = 0.0
    edges = links(tokens)
    if len(edges):
        a, b, far = edges.T
        pair = np.exp(np.stack([field.chain, field.agree * np.eye(5)]))[far]
        to, start = np.concatenate([b, a]), np.concatenate([a, b])
        pair = np.concatenate([pair, pair.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(len(a)) + len(a), np.arange(len(a))])
        sent, step, moved = np.zeros((len(to), 5)), 0.5, 1.0
        while moved > 1e-5:
            belief = own.copy()
            np.add.at(belief, to, sent)
            out = belief[start] - sent[back]
            out = np.exp(out - out.max(axis=1, keepdims=True))
            new = np.log(np.einsum("ei,eij->ej", out, pair))
            change = step * (new - new.max(axis=1, keepdims=True) - sent)
            sent, step, moved = sent + change, step * 0.99, np.abs(change).max()
        np.add.at(own, to, sent)
    odds = np.exp(own - own.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def find_spans(text: str, field: Field, sure: float = 0.9) -> tuple[list[Span], list[Span]]:
    """Base spans, and all spans: tokens that the field labels with certainty join where no base span lies."""
    base = base_spans(text)
    found, known = nodes(text, base)
    if not len(known) or known.all():
        return base, base
    odds = label_tokens([text[a:b] for a, b, _ in found], known, field)
    more = [(a, b, int(k) - 1) for (a, b, _), k, p, old in zip(found, odds.argmax(axis=1), odds.max(axis=1), known, strict=True) if k and not old and p >= sure]
    return base, sorted(base + more, key=lambda s: (s[0], s[2], s[1]))


def written_spans(spans: list[Span]) -> str:
    """``kind:start:end`` of all spans, joined by commas."""
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, b, k in spans)


def find_private(docs: DataFrame, sample: int = 4000) -> DataFrame:
    """``doc_id``, counts of the base matches, ``base`` and ``spans`` of every whole text.

    The field is trained on at most ``sample`` documents with a digit or an at
    sign, chosen by a hash of their id, which the patterns label. Offsets count
    code points, ends are exclusive. Null and empty texts have no spans;
    repeated rows are read alike; other columns are ignored.
    """
    chosen = docs.filter(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("doc_id").alias("order"))
    chosen = chosen.orderBy("order", "doc_id").limit(sample).select("doc_id").distinct()

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"field": [train_field(rows.sort_values("doc_id")["text"].tolist()).numbers()]})

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            out = []
            for text in part["text"]:
                base, spans = find_spans(text or "", field)
                counts = [sum(s[2] == k for s in base) for k in range(4)]
                out.append((*counts, written_spans(base), written_spans(spans)))
            rows = pd.DataFrame(out, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"])
            yield pd.concat([part[["doc_id"]].reset_index(drop=True), rows], axis=1)

    ship_package()
    learned = docs.join(chosen, "doc_id").filter("text is not null").select("doc_id", "text").groupBy().applyInPandas(learn, "field array<double>").first()
    field = Field.of(np.array(learned["field"])) if learned else train_field([])
    # As text, since pandas rounds large ids in a column with nulls.
    schema = "doc_id string, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"
    found = docs.select(F.col("doc_id").cast("long").cast("string"), "text").mapInPandas(run, schema)
    return found.withColumn("doc_id", F.col("doc_id").cast("long"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the pattern matches, and all spans."""
    found = find_private(documents(spark, data_dir))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
