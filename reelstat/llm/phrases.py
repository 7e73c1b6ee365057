"""Find word pairs and triples that belong together: best-first growth of phrases, bounded by the counts of their beginnings."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.sieve import bitmap, holds
from reelstat.llm.tables import documents, written
from reelstat.llm.words import PieceWords, piece_words, window_hashes

SPACES, BREAKS = b" \t", b".,;:!?\n\v\f\r"
#: Different runs of words that a task holds before it sends their counts on, and rows in one batch of these.
CHUNK, BATCH = 1 << 20, 1 << 16
#: Groups that find their own best phrases first; width of the score ranges in which a floor is sought.
GROUPS, RANGE = 64, 1000


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[PieceWords, np.ndarray, np.ndarray, list[str]]]:
    """The words of a batch with ids that tell languages apart, and the language of each (an index into a list)."""
    lang = batch.column("lang").dictionary_encode()
    names = lang.dictionary.to_pylist()
    salts = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest(), "little") for n in names], np.uint64)
    code = lang.indices.to_numpy()
    for words in piece_words(batch.column("text"), SPACES, BREAKS):
        own = code[words.row]
        yield words, window_hashes(words.hashes ^ salts[own], 1), own, names


def word_counts(docs: DataFrame) -> DataFrame:
    """``lang, word, id, n`` of every distinct word of every language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, ids, own, names in _pieces(batch):
                ids, first, n = np.unique(ids, return_index=True, return_counts=True)
                columns = [[names[k] for k in own[first]], [words.text(i) for i in first.tolist()], ids.view(np.int64), n]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(),) * 2 + (pa.int64(),) * 2, strict=True)], ["lang", "word", "id", "n"])

    return docs.mapInArrow(run, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, width: int, least: int, wanted: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """``w1, w2, ..., a``: runs of ``width`` word ids within a piece that occur ``least`` times or more.

    ``wanted`` gets the hash of every pair of neighbours and says which runs to
    count; it must decide alike wherever a run occurs.
    """
    names = [f"w{k + 1}" for k in range(width)]

    def summed(runs: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = window_hashes(runs.ravel(), width)[::width] if len(runs) else runs[:, 0]
        order = np.argsort(key)
        first = np.flatnonzero(np.append(True, np.diff(key[order]) != 0)[: len(key)])
        return runs[order[first]], np.add.reduceat(n[order], first) if len(first) else n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def sent() -> Iterator[pa.RecordBatch]:
            runs, n = summed(np.concatenate([r for r, _ in held]), np.concatenate([n for _, n in held]))
            for k in range(0, len(n), BATCH):
                columns = (*runs[k : k + BATCH].view(np.int64).T, n[k : k + BATCH])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [*names, "a"])

        for batch in batches:
            for words, ids, _, _ in _pieces(batch):
                last = len(ids) - width + 1
                if last < 1:
                    continue
                keep = words.piece[:last] == words.piece[width - 1 :]
                if wanted:
                    keep &= wanted(window_hashes(ids, 2))
                at = np.flatnonzero(keep)
                held.append(summed(ids[at[:, None] + np.arange(width)], np.ones(len(at), np.int64)))
                size += len(held[-1][1])
                if size >= CHUNK:
                    yield from sent()
                    held, size = [], 0
        if held:
            yield from sent()

    counted = docs.mapInArrow(run, ", ".join(f"{c} long" for c in [*names, "a"]))
    return counted.groupBy(*names).agg(F.sum("a").alias("a")).filter(F.col("a") >= least)


def _filter(pairs: DataFrame) -> np.ndarray:
    """A bitmap of the hashes that ``wanted`` of :func:`phrase_counts` gets for these pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.stack([batch.column(c).to_numpy().view(np.uint64) for c in ("w1", "w2")], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(window_hashes(ids.ravel(), 2)[::2].view(np.int64))], ["hash"])

    return bitmap(pairs.select("w1", "w2").mapInArrow(run, "hash long"), "hash")


def _score(a: str, left: str, right: str) -> Column:
    """``floor(1000000 * a * a / (left * right))``, exact to 38 digits."""
    return F.expr(f"(cast(1000000 as decimal(38, 0)) * {a} * {a}) div (cast({left} as decimal(38, 0)) * {right})")


def _floors(pairs: DataFrame, reach: int) -> DataFrame:
    """A score that at least ``reach`` pairs of a language have, as high as its range allows; 0 if there are fewer."""
    ranges = pairs.groupBy("lang", F.expr(f"score div {RANGE}").alias("i")).agg(F.count("*").alias("n"))
    above = F.sum("n").over(W.partitionBy("lang").orderBy(F.desc("i")))
    high = F.when(F.col("above") >= reach, F.col("i") * RANGE)
    return ranges.withColumn("above", above).groupBy("lang").agg(F.coalesce(F.max(high), F.lit(0)).alias("floor"))


def _survivors(docs: DataFrame, words: DataFrame, pairs: DataFrame, floors: DataFrame, least: int, percent: int) -> DataFrame:
    """All phrases with their language's ``floor`` score or more that no longer phrase replaces."""
    pairs = pairs.join(F.broadcast(floors), "lang")
    # A triple is at most as frequent as its first pair, so it scores at most as much as that pair's share of its first word.
    grown = pairs.filter("greatest(growth, score) >= floor")
    best = pairs.filter("score >= floor")
    heads, tails = _filter(grown), _filter(best)
    triples = written(phrase_counts(docs, 3, least, lambda hashes: holds(heads, hashes[:-1]) | holds(tails, hashes[1:])), "triples")

    longer = triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    longer = longer.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    kept = best.join(longer, ["w1", "w2"], "left").filter(f"longer is null or 100 * longer < {percent} * a")

    ends = [words.select(F.col("id").alias(w), F.col("n").alias(n)) for w, n in (("w1", "l1"), ("w3", "r2"))]
    inner = [pairs.select(F.col("w1").alias(v), F.col("w2").alias(w), F.col("a").alias(n)) for v, w, n in (("w1", "w2", "l2"), ("w2", "w3", "r1"))]
    lang = words.select(F.col("id").alias("w1"), "lang").join(F.broadcast(floors), "lang")
    cut = triples.join(ends[0], "w1").join(ends[1], "w3").join(inner[0], ["w1", "w2"]).join(inner[1], ["w2", "w3"])
    cut = cut.withColumn("s1", _score("a", "l1", "r1")).withColumn("s2", _score("a", "l2", "r2"))
    first = F.col("s1") <= F.col("s2")
    sides = {n: F.when(first, F.col(f"{n[0]}1")).otherwise(F.col(f"{n[0]}2")).alias(n) for n in ("l", "r")}
    scored = cut.select("w1", "w2", "w3", "a", *sides.values(), F.least("s1", "s2").alias("score")).join(lang, "w1").filter("score >= floor")
    columns = ["lang", "w1", "w2", "w3", "a", "l", "r", "score"]
    return kept.withColumn("w3", F.lit(None).cast("long")).select(columns).unionByName(scored.select(columns))


def collocations(docs: DataFrame, limit: int = 2000, least: int = 10, percent: int = 50) -> DataFrame:
    """Each language's ``limit`` best phrases of two or three words: ``lang, rank, phrase, a, l, r, n, score``.

    Words lie between spaces and tabs, phrases between punctuation marks and
    line ends; A-Z count as a-z. A phrase that occurs ``a >= least`` times is cut
    where it holds together worst: its parts occur ``l`` and ``r`` times, and its
    score is ``floor(1000000 * a * a / (l * r))``. A pair goes if a triple around it
    is at least ``percent`` percent as frequent. Equal scores rank by ``a``, then by
    phrase in byte order; ``n`` counts the language's words.

    All words and pairs are counted. Triples are counted where their first
    pair's count leaves room for a score above a floor, and around the pairs
    above it. If too few phrases above the floor stay, it is lowered, until
    ``limit`` of them are settled or nothing is left to grow. No phrase above
    the floor is missed, ties included. Words are told apart by hashes of 64 bits.

    A null ``lang`` counts as ``und``; null and empty texts have no words. Repeated
    rows count as often as they occur; ids and other columns are ignored. A
    language without frequent phrases has no rows.
    """
    ship_package()
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    every = written(word_counts(docs), "words")
    words = every.filter(F.col("n") >= least)
    # Written before the joins, so that these see its size and can split frequent words.
    counted = written(phrase_counts(docs, 2, least), "pair-counts")
    pairs = counted.join(words.select(F.col("id").alias("w1"), F.col("n").alias("l"), "lang"), "w1").join(words.select(F.col("id").alias("w2"), F.col("n").alias("r")), "w2")
    pairs = written(pairs.withColumn("score", _score("a", "l", "r")).withColumn("growth", F.expr("(cast(1000000 as decimal(38, 0)) * a) div l")), "pairs")
    reach = 2 * limit
    while True:
        floors = written(_floors(pairs, reach), "floors")
        found = written(_survivors(docs, words, pairs, floors, least, percent), "phrases")
        counts = floors.join(found.groupBy("lang").agg(F.count("*").alias("found")), "lang", "left")
        if counts.filter(f"floor > 0 and coalesce(found, 0) < {limit}").isEmpty():
            break
        reach *= 4
    for k in (1, 2, 3):
        found = found.join(words.select(F.col("id").alias(f"w{k}"), F.col("word").alias(f"t{k}")), f"w{k}", "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "t1", "t2", "t3"))
    # First within groups, so that no task ranks all phrases of a language.
    for own in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS))], ["lang"]):
        rank = F.row_number().over(W.partitionBy(*own).orderBy(F.desc("score"), F.desc("a"), "phrase"))
        found = found.withColumn("rank", rank).filter(F.col("rank") <= limit)
    best = found.join(every.groupBy("lang").agg(F.sum("n").alias("n")), "lang")
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language of the ``documents`` table."""
    return collocations(documents(spark, data_dir))
