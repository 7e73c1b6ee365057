"""Join near-duplicate documents by the Jaccard similarity of their word shingles, with signature trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.shipping import ship_package
from reelstat.llm.components import components
from reelstat.llm.tables import documents, written
from reelstat.llm.words import mix, window_hashes, word_hashes

WIDTH = 5
BANDS, ROWS = 100, 8
SKETCH = 128
#: Documents in one tree, and in a leaf of it.
NODE, LEAF = 1024, 32


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text: runs of five words, or all words if there are fewer."""
    for _, words, bounds in word_hashes(texts, lower=True):
        windows = window_hashes(words, WIDTH)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            n = b - a
            yield np.unique(windows[a : b - WIDTH + 1]) if n >= WIDTH else window_hashes(words[a:b], n) if n else words[:0]


def minima(shingles: np.ndarray) -> np.ndarray:
    """Least hash of a set in each of ``BANDS * ROWS`` random orders."""
    factors = np.random.default_rng(4).integers(0, 1 << 31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    out = np.full(BANDS * ROWS, 0xFFFFFFFF, np.uint32)
    for k in range(0, len(short), 256):
        np.minimum(out, (factors * short[k : k + 256]).min(axis=1), out=out)
    return out


def _signed(docs: DataFrame) -> DataFrame:
    """``doc_id``, set size, set hash, band keys and a short sketch of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, whole, bands, sketch = [], [], [], []
            for shingles in shingle_sets(batch.column("text")):
                size.append(len(shingles))
                whole.append(np.array([np.bitwise_xor.reduce(shingles), mix(shingles).sum(dtype=np.uint64)], np.uint64).tobytes())
                least = minima(shingles)
                key = window_hashes(np.append(least.astype(np.uint64), np.uint64(0)), ROWS)[: BANDS * ROWS : ROWS]
                bands.append(mix(key + np.arange(BANDS, dtype=np.uint64)).astype(np.int64) if len(shingles) else [])
                sketch.append(least[:SKETCH].astype(np.uint8).tobytes())
            arrays = [batch.column("doc_id"), pa.array(size, pa.int64()), pa.array(whole, pa.binary()), pa.array(bands, pa.list_(pa.int64())), pa.array(sketch, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_shingles", "whole", "bands", "sketch"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, whole binary, bands array<long>, sketch binary")


@dataclass
class _Node:
    """Documents ``a`` to ``b``: their tokens as one OR-combined bitmap, their range of sizes, and how far bits fall short of tokens."""

    a: int
    b: int
    bits: np.ndarray
    least: int
    most: int
    short: int
    parts: tuple["_Node", ...] = ()


def _tree(bits: np.ndarray, sizes: np.ndarray, short: np.ndarray, a: int, b: int) -> _Node:
    if b - a <= LEAF:
        return _Node(a, b, np.bitwise_or.reduce(bits[a:b]), int(sizes[a:b].min()), int(sizes[a:b].max()), int(short[a:b].max()))
    parts = tuple(_tree(bits, sizes, short, x, y) for x, y in ((a, (a + b) // 2), ((a + b) // 2, b)))
    x, y = parts
    return _Node(a, b, x.bits | y.bits, min(x.least, y.least), max(x.most, y.most), max(x.short, y.short), parts)


def spanning_links(sets: list[np.ndarray], groups: np.ndarray, percent: int, left: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that join all similar documents, skipping those between documents that are joined already.

    ``groups`` numbers the documents joined so far. Two trees are walked
    together; a pair of nodes is left out when even the largest overlap that
    its bitmaps and sizes allow is too small, or when all its documents are in
    one group. What remains is compared exactly. With ``left`` (a mask), only
    pairs with one document on the left are looked at.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort(([int(s[0]) if len(s) else 0 for s in sets], sizes))
    sets, sizes, groups = [sets[i] for i in order], sizes[order], groups[order].copy()
    side = np.ones(len(sets), bool) if left is None else left[order]
    width = 1 << max(9, min(15, int(4 * np.median(sizes)).bit_length()))
    bits = np.zeros((len(sets), width // 64), np.uint64)
    for row, shingles in zip(bits, sets, strict=True):
        at = shingles & np.uint64(width - 1)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    short = sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    links: list[tuple[int, int]] = []
    root = _tree(bits, sizes, short, 0, len(sets))
    todo = [(root, root)]
    while todo:
        x, y = todo.pop()
        # Overlap needed: percent of the union, which is the sum of sizes less the overlap.
        if 100 * x.most < percent * y.least or 100 * y.most < percent * x.least:
            continue
        overlap = int(np.bitwise_count(x.bits & y.bits).sum()) + min(x.short, y.short)
        if overlap * (100 + percent) < percent * (x.least + y.least):
            continue
        if (groups[x.a : x.b] == groups[x.a]).all() and (groups[y.a : y.b] == groups[x.a]).all():
            continue
        if x.parts or y.parts:
            if x is y:
                p, q = x.parts
                todo += [(p, q), (q, q), (p, p)]
            elif x.parts and (not y.parts or x.b - x.a >= y.b - y.a):
                todo += [(p, y) for p in x.parts]
            else:
                todo += [(x, p) for p in y.parts]
            continue
        for i in range(x.a, x.b):
            js = np.arange(max(y.a, i + 1) if x is y else y.a, y.b)
            js = js[(groups[js] != groups[i]) & (side[js] | side[i])]
            if not len(js):
                continue
            top = np.bitwise_count(bits[js] & bits[i]).sum(axis=1, dtype=np.int64) + np.minimum(short[js], short[i])
            for j in js[top * (100 + percent) >= percent * (sizes[js] + sizes[i])].tolist():
                if groups[j] == groups[i]:
                    continue
                both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                    links.append((int(order[i]), int(order[j])))
                    groups[groups == groups[j]] = groups[i]
    return links


def _link(rows: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``a, b`` inside each group of ``rows`` (``doc_id, set, label, open``)."""

    def run(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["open", "doc_id"], ascending=[False, True]).drop_duplicates("doc_id")
        ids = part["doc_id"].to_numpy()
        links = spanning_links([np.frombuffer(s, np.uint64) for s in part["set"]], part["label"].to_numpy(), percent, part["open"].to_numpy())
        return pd.DataFrame([(ids[i], ids[j]) for i, j in links], columns=["a", "b"], dtype="int64")

    return rows.groupBy(*keys).applyInPandas(run, "a long, b long")


def block_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that join all similar sets of each block, found exactly.

    ``members`` holds ``doc_id, block, n, trees, set``: ``n`` sets of a block are
    dealt to ``trees`` trees, each with the same few pivots. Sets that stay apart
    from their block's main group then meet all its trees.
    """
    tree = F.pmod(F.xxhash64("doc_id"), F.col("trees")).cast("int")
    pivot = (F.col("trees") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.lit(1), F.floor(F.col("n") / LEAF))) == 0)
    own = members.withColumn("tree", F.explode(F.when(pivot, F.sequence(F.lit(0), F.col("trees") - 1)).otherwise(F.array(tree))))
    links = written(_link(own.select("block", "tree", "doc_id", "set", F.col("doc_id").alias("label"), F.lit(True).alias("open")), ["block", "tree"], percent), "links")
    large = members.filter("trees > 1")
    if not large.isEmpty():
        joined = components(links).withColumnRenamed("node", "doc_id")
        label = F.coalesce("component", "doc_id")
        large = written(large.join(joined, "doc_id", "left").withColumn("label", label).withColumn("tree", tree).drop("component"), "large")
        main = large.groupBy("block", "label").agg(F.count("*").alias("c")).groupBy("block").agg(F.max_by("label", F.struct("c", "label")).alias("main"))
        large = large.join(main, "block").withColumn("open", F.col("label") != F.col("main"))
        apart = large.filter("open").groupBy("block").agg(F.count("*").alias("c")).select("block", F.ceil(F.col("c") / NODE).cast("int").alias("parts"))
        large = large.join(apart, "block")
        rest = large.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")).withColumn("open", F.lit(False))
        part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts")).cast("int")
        opened = large.filter("open").withColumn("part", part).drop("tree").select("*", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))
        meet = rest.unionByName(opened).select("block", "tree", "part", "doc_id", "set", "label", "open")
        links = links.unionByName(written(_link(meet, ["block", "tree", "part"], percent), "links"))
    return links


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id``: documents linked by near-equal sets of five-word shingles.

    Documents link when 100 times the intersection is at least ``percent``
    times the union; ``component_id`` is the smallest id that links reach, the
    document's own included. Texts without words link with nothing.

    Equal sets are merged first. MinHash bands then route documents to blocks:
    a pair right at 80% misses all 100 bands once in 100 million, and only
    pairs that a sketch puts far below the limit are kept apart. Within a
    block, signature trees find the links, exactly. A block larger than a tree
    is dealt to several, each with the same few pivots; documents that stay
    apart from their block's main group then meet all its trees. Rows that
    repeat a ``doc_id`` are one document and must have one text; rows with a null id
    are returned unlinked. Other columns are ignored.
    """
    ship_package()
    spark = docs.sparkSession
    signed = written(_signed(docs), "signatures")
    some = signed.filter("n_shingles > 0 and doc_id is not null")
    classes = written(some.groupBy("whole", "n_shingles").agg(F.min("doc_id").alias("first")), "classes")
    single = written(some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "singles")
    bands = single.select("doc_id", F.explode("bands").alias("key"))
    hubs = written(bands.groupBy("key").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).filter("lo < hi"), "hubs")
    met = bands.join(hubs, "key").select("doc_id", F.explode(F.array("lo", "hi")).alias("hub")).filter("doc_id != hub")
    pairs = met.select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()
    sketches = [single.select(F.col("doc_id").alias(k), F.col("sketch").alias(f"s{k}")) for k in "ab"]

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SKETCH) for c in ("sa", "sb"))
            # Half of the minima agree at a similarity of a half; 80% is eight deviations away.
            yield batch.select(["a", "b"]).filter(pa.array((x == y).mean(axis=1) >= percent / 200 + 0.05))

    routes = pairs.join(sketches[0], "a").join(sketches[1], "b").select("a", "b", "sa", "sb").mapInArrow(alike, "a long, b long")
    blocks = components(routes).select(F.col("node").alias("doc_id"), F.col("component").alias("block"))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n")).withColumn("trees", F.ceil(F.col("n") / NODE).cast("int"))
    blocks = written(blocks.join(sizes, "block"), "blocks")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s.tobytes() for s in shingle_sets(batch.column("text"))]
            yield batch.drop_columns(["text"]).append_column("set", pa.array(own, pa.binary()))

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(blocks, "doc_id").select("doc_id", "block", "n", "trees", "text")
    members = written(texts.mapInArrow(sets, "doc_id long, block long, n long, trees int, set binary"), "members")
    links = block_links(members, percent)
    found = components(links)
    named = classes.join(found.withColumnRenamed("node", "first"), "first", "left").select("whole", "n_shingles", F.coalesce("component", "first").alias("component_id"))
    rows = signed.select("doc_id", "n_shingles", "whole").join(named, ["whole", "n_shingles"], "left")
    linked = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    return rows.select("doc_id", "n_shingles", F.when(linked, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents at a similarity of 80% of their five-word shingles."""
    return near_duplicates(documents(spark, data_dir))
