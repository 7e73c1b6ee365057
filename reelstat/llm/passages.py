"""Remove passages that an earlier document already holds, found by level-wise doubling of repeated windows."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.packed import gather, scatter, schema
from reelstat.llm.tables import documents, own_id
from reelstat.llm.words import window_hashes, word_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Text that one group of documents holds; as many buckets take the windows.
PART_BYTES = 4 << 20


def levels(length: int) -> list[int]:
    """Window lengths from about seven words up, each at most twice the one before, ending at ``length``."""
    out = [length]
    while out[0] > 12:
        out.insert(0, math.ceil(out[0] / 2))
    return out


def _leaders(windows: np.ndarray, row: np.ndarray, span: int) -> np.ndarray:
    """Windows that are the least of some ``span`` neighbours in their document: equal passages have equal leaders."""
    n = max(0, len(windows) - span + 1)
    least = windows[:n].copy()
    for k in range(1, span):
        np.minimum(least, windows[k : k + n], out=least)
    whole = row[:n] == row[span - 1 : span - 1 + n]
    out = np.zeros(len(windows), bool)
    for k in range(span):
        out[k : k + n] |= whole & (windows[k : k + n] == least)
    return out


def _windows(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Row, first word and hash of every window, by slices of the column."""
    for first, words, bounds in word_hashes(texts):
        rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        hashes = window_hashes(words, width)
        start = np.arange(len(hashes))
        whole = start + width <= bounds[rows[: len(hashes)] + 1]
        yield first + rows[: len(hashes)][whole], (start - bounds[rows[: len(hashes)]])[whole], hashes[whole]


def _marks(found: pa.Table) -> dict[int, np.ndarray]:
    """Marked window starts by document."""
    doc, at = gather(found, ["<i8", "<i4"])
    order = np.argsort(doc, kind="stable")
    ids, first = np.unique(doc[order], return_index=True)
    return dict(zip(ids.tolist(), np.split(at[order], first[1:]), strict=True)) if len(ids) else {}


def _part(doc_id: Column, parts: int) -> Column:
    return F.pmod(doc_id.bitwiseXOR(F.shiftright(doc_id, 15)), F.lit(parts)).cast("int")


def _part_of(doc_id: np.ndarray, parts: int) -> np.ndarray:
    """The part that :func:`_part` gives a document."""
    return ((doc_id ^ (doc_id >> 15)) % parts).astype(np.int32)


def _sent(doc: np.ndarray, at: np.ndarray, hashes: np.ndarray, parts: int, exact: bool) -> pa.RecordBatch:
    bucket = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
    return scatter(bucket, [hashes if exact else hashes.astype("<u4"), doc, at.astype("<i4")])


def _meet(parts: int, exact: bool, last: bool) -> Callable[[pa.Table], pa.Table]:
    """Bring equal windows together and send those that repeat back to their documents' parts."""

    def run(rows: pa.Table) -> pa.Table:
        key, doc, at = gather(rows, ["<u8" if exact else "<u4", "<i8", "<i4"])
        order = np.lexsort((doc, key))
        key, doc, at = key[order], doc[order], at[order]
        first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])[: len(key)])
        sizes = np.diff(np.append(first, len(key)))
        least = np.repeat(doc[first], sizes)
        hit = doc > least if last else least != np.repeat(doc[first + sizes - 1], sizes)
        return pa.Table.from_batches([scatter(_part_of(doc[hit], parts), [doc[hit], at[hit]])])

    return run


def _extend(width: int, before: int, sifted: bool, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Windows of ``width`` words whose shorter windows, of ``before`` words, repeated."""
    span = width - before

    def run(texts: pa.Table, found: pa.Table) -> pa.Table:
        marks = _marks(found)
        texts = texts.filter(pa.array([i in marks for i in texts.column("doc_id").to_pylist()], pa.bool_()))
        ids, out = texts.column("doc_id").to_numpy(), [_sent(*(np.zeros(0, t) for t in ("<i8", "<i4", "<u8")), parts, True)]
        for row, at, hashes in _windows(texts.column("text"), width):
            keep = np.zeros(len(row), bool)
            first = np.flatnonzero(np.diff(row, prepend=-1))
            for a, b in zip(first, np.append(first, len(row))[1:], strict=True):
                own, n = np.zeros(b - a + span, bool), b - a
                mark = marks[int(ids[row[a]])]
                own[mark[mark < len(own)]] = True
                if sifted:  # only leaders were looked up: one of them lies in every longer window
                    count = np.concatenate([[0], np.cumsum(own)])
                    keep[a:b] = count[np.arange(n) + span + 1] > count[:n] if span else own
                else:
                    keep[a:b] = own[:n] & own[span : span + n]
            out.append(_sent(ids[row[keep]], at[keep], hashes[keep], parts, True))
        return pa.Table.from_batches(out)

    return run


def remove_repeats(docs: DataFrame, length: int = 13) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that also starts in a document with a smaller id.

    Work starts with short windows. Only where these occur in several
    documents are they extended, to at most twice their length, level by level
    up to ``length``; levels without candidates have nothing to do. The first
    level sends just the windows that lead their neighbourhood, since equal
    long windows have equal leaders. Hashes of 64 bits stand for windows; the
    first level, which only sifts, gets by with fewer.

    Returns ``doc_id, n_words, n_removed`` and the kept words, joined by one
    space, as ``text``. Null and empty texts have no words. Windows are judged
    on the input, so the order of removal doesn't matter. Rows that repeat a
    ``doc_id`` must repeat its text, and keep or lose the same words. Documents
    without an id count as greater than others, each text as a document of its
    own, in the order of a hash. Other columns are ignored.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / PART_BYTES)) | 1
    dealt = docs.select(_part(own_id(), parts).alias("bucket"), own_id().alias("doc_id"), "text", F.col("doc_id").cast("long").alias("own"))
    steps = levels(length)
    sifted = len(steps) > 1

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, at, hashes in _windows(batch.column("text"), steps[0]):
                if sifted:
                    lead = _leaders(hashes, row, steps[1] - steps[0] + 1)
                    row, at, hashes = row[lead], at[lead], hashes[lead]
                yield _sent(ids[row], at, hashes, parts, not sifted)

    def keep(texts: pa.Table, found: pa.Table) -> pa.Table:
        marks, rows = _marks(found), []
        for doc, own, text in zip(texts.column("doc_id").to_pylist(), texts.column("own").to_pylist(), texts.column("text"), strict=True):
            words = WORD.findall(text.as_py() or "")
            edges = np.zeros(len(words) + 1, np.int32)
            at = marks.get(doc, np.zeros(0, np.int32))
            at = at[at + length <= len(words)]
            np.add.at(edges, at, 1)
            np.add.at(edges, at + length, -1)
            kept = [w for w, c in zip(words, np.cumsum(edges).tolist(), strict=False) if not c]
            rows.append((own, len(words), len(words) - len(kept), " ".join(kept)))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.string(),), strict=True)], ["doc_id", "n_words", "n_removed", "text"])

    ship_package()
    found = dealt.select("doc_id", "text").mapInArrow(short, schema(3)).groupBy("bucket").applyInArrow(_meet(parts, not sifted, not sifted), schema(2))
    for i in range(1, len(steps)):
        sent = dealt.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(_extend(steps[i], steps[i - 1], i == 1, parts), schema(3))
        found = sent.groupBy("bucket").applyInArrow(_meet(parts, True, i == len(steps) - 1), schema(2))
    return dealt.groupBy("bucket").cogroup(found.groupBy("bucket")).applyInArrow(keep, "doc_id long, n_words long, n_removed long, text string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words left in each document without the 13-word windows that an earlier document holds, as a digest."""
    kept = remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
