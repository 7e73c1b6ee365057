"""Quality classifier on supervised subword embeddings: hashed word and character n-gram vectors, averaged per document."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.tables import documents

SPACE = re.compile(rb"[\x20\x09-\x0D]")
BUCKETS, SIZE = 1 << 16, 16
#: Buckets that stand for a word that repeats the one before it, whichever it is, and for a text without words.
AGAIN, EMPTY = 0, 1
#: Bytes read at a time; longer texts are cut between words.
SLICE = 1 << 18
#: Factors of a word's bytes by their place; all places from the last one on share a factor.
PLACES = np.random.default_rng(7).integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words(NamedTuple):
    """The words of some texts and the buckets of their features.

    A word has one feature for itself, one for every three bytes and one for
    every four, where a space on either side marks its ends: twice its length.
    """

    text: np.ndarray  # number of the text that holds the word
    start: np.ndarray
    length: np.ndarray
    whole: np.ndarray  # bucket of the word itself
    again: np.ndarray  # whether the word repeats the one before
    three: np.ndarray  # bucket of the three bytes around each byte
    four: np.ndarray  # bucket of each byte, the one before and the two after
    inside: np.ndarray  # whether a byte and the next lie in one word; only there does ``four`` count


def read_words(parts: list[bytes]) -> Words:
    """Split texts into words and hash their features."""
    data = np.frombuffer(b" " + b" ".join(parts) + b"   ", np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    start, end = (np.flatnonzero(edge) + 1 for edge in (space[:-1] & ~space[1:], ~space[:-1] & space[1:]))
    text = np.searchsorted(np.cumsum([1, *(len(p) + 1 for p in parts)]), start, side="right") - 1
    length = end - start
    wide = np.where(space, 32, data).astype(np.uint32)
    three = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16)
    four = three | wide[3:] << np.uint32(24)
    three, four = ((grams * np.uint32(factor)) >> np.uint32(16) for grams, factor in ((three, 2654435761), (four, 2246822519)))
    whole = again = np.zeros(0, np.uint64)
    if len(start):
        hashes = np.add.reduceat(np.where(space, 0, data.astype(np.uint64) * PLACES[_places(start, len(data))]), start)
        whole = hashes >> np.uint64(48)
        again = np.append(False, (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1]))
    # Shifted by one, so that each byte of a word is the second of its grams.
    return Words(text, start - 1, length, whole.astype(np.int64), again.astype(bool), three, four, ~space[1:-2] & ~space[2:-1])


def _places(start: np.ndarray, size: int) -> np.ndarray:
    """Place of every byte in its word, at most the last of ``PLACES``."""
    begins = np.zeros(size, np.int64)
    begins[start] = np.diff(start, prepend=0)
    return np.minimum(np.arange(size) - np.cumsum(begins), len(PLACES) - 1)


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of a text's features and their weights: words weigh the same, and so do the features of a word."""
    words = read_words([(text or "").encode("utf-8", "replace")])
    if not len(words.start):
        return np.array([EMPTY]), np.ones(1, np.float32)
    new = ~words.again
    weight = 1 / (2 * words.length * len(words.start))
    at = np.repeat(words.start - np.cumsum(words.length) + words.length, words.length) + np.arange(words.length.sum())
    own, known = np.repeat(weight, words.length), np.repeat(new, words.length)
    inside = known & words.inside[at]
    ids = np.concatenate([words.whole[new], words.three[at[known]], words.four[at[inside]], [AGAIN]])
    weights = np.concatenate([weight[new], own[known], own[inside], [words.again.mean()]])
    ids, place = np.unique(ids.astype(np.int64), return_inverse=True)
    return ids, np.bincount(place, weights).astype(np.float32)


def train(texts: list[str], labels: np.ndarray, rate: float = 5.0, batch: int = 8, visits: int = 6000) -> np.ndarray:
    """Fit embeddings and a two-class softmax by stochastic gradient descent.

    A word's vector is the mean of its features' vectors, a document's the mean
    of its words' vectors. Training visits every document at least twice, and
    ``visits`` documents in all if there are fewer. Both layers are linear, so the result is one score
    per feature and, last, the bias: the difference of the two classes' logits.
    """
    rng = np.random.default_rng(3)
    docs = [features(text) for text in texts]
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (BUCKETS, SIZE)).astype(np.float32)
    output, bias = rng.uniform(-1, 1, (SIZE, 2)).astype(np.float32), np.zeros(2, np.float32)
    epochs = max(2, -(-visits // len(docs)))
    steps, done = epochs * -(-len(docs) // batch), 0
    for _ in range(epochs):
        order = rng.permutation(len(docs))
        for a in range(0, len(docs), batch):
            chosen = order[a : a + batch]
            ids, weights = (np.concatenate([docs[i][k] for i in chosen]) for k in (0, 1))
            sizes = np.array([len(docs[i][0]) for i in chosen])
            hidden = np.add.reduceat(vectors[ids] * weights[:, None], np.cumsum(sizes) - sizes)
            logits = hidden @ output + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(chosen)), labels[chosen]] -= 1
            step = rate * (1 - done / steps)
            back = np.repeat(error @ output.T, sizes, axis=0) * weights[:, None]
            output -= step * hidden.T @ error / len(chosen)
            bias -= step * error.mean(axis=0)
            used, at = np.unique(ids, return_inverse=True)
            for k in range(SIZE):
                vectors[used, k] -= step * np.bincount(at, back[:, k])
            done += 1
    apart = output[:, 1] - output[:, 0]
    return np.append(vectors @ apart, bias[1] - bias[0]).astype(np.float32)


def _slices(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    """Numbers of texts and their bytes, about ``SLICE`` bytes at a time."""
    rows, parts, size = [], [], 0
    for row, text in enumerate(texts):
        data, at = (text or "").encode("utf-8", "replace"), 0
        while at < len(data):
            gap = SPACE.search(data, at + SLICE)
            end = gap.start() if gap else len(data)
            rows.append(row)
            parts.append(data[at:end])
            size, at = size + end - at, end
            if size >= SLICE:
                yield np.array(rows), parts
                rows, parts, size = [], [], 0
    if parts:
        yield np.array(rows), parts


def score_texts(texts: pd.Series, model: np.ndarray) -> np.ndarray:
    """Likelihood of label 1 for every text."""
    sums, counts = np.zeros(len(texts)), np.zeros(len(texts))
    for rows, parts in _slices(texts):
        words = read_words(parts)
        if len(words.start):
            grams = model[words.three] + np.where(words.inside, model[words.four], 0)
            # The spaces between words are left out of their sums.
            edges = np.stack([words.start, words.start + words.length], axis=1).ravel()
            own = np.add.reduceat(np.append(grams, 0), edges)[::2] + model[words.whole]
            own = np.where(words.again, model[AGAIN], own / (2 * words.length))
            sums += np.bincount(rows[words.text], own, len(texts))
            counts += np.bincount(rows[words.text], minlength=len(texts))
    logits = model[-1] + np.where(counts > 0, sums / np.maximum(counts, 1), model[EMPTY])
    return 1 / (1 + np.exp(-np.clip(logits, -50, 50)))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 3000) -> np.ndarray | None:
    """Train on ``labels`` (``doc_id, label`` 0 or 1), at most ``sample`` rows of them, chosen by a hash of the id.

    One task trains; the driver receives a quarter of a megabyte. ``None`` if
    no labelled document exists.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("doc_id")
        return pd.DataFrame({"model": [train(rows["text"].tolist(), rows["label"].to_numpy()).tobytes()]})

    ship_package()
    chosen = labels.filter("doc_id is not null and label in (0, 1)").orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample)
    rows = docs.join(chosen, "doc_id").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int"))
    model = rows.groupBy().applyInPandas(run, "model binary").first()
    return np.frombuffer(model["model"], np.float32) if model else None


def score_documents(docs: DataFrame, model: np.ndarray | None) -> DataFrame:
    """``doc_id, score``: the likelihood of label 1 for every whole text.

    Null texts and texts without words share one score; without a model every
    score is 0.5. Repeated rows score alike; other columns are ignored.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(score_texts(texts, shared.value))

    ship_package()
    return docs.select("doc_id", F.pandas_udf(run, "double")("text").alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in three, by its id, that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labels."""
    docs = documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out()).select("doc_id", F.col("quality").alias("label"))
    scores = score_documents(docs, fit(docs, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
