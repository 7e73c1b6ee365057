"""Mix overlapping sources to target weights by min-cost flow over membership patterns."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from reelstat.llm.tables import documents, written

WORDS = r"[^\x20\x09-\x0D]+"
BINS = 4096


def min_cost_flow(sizes: Sequence[int], members: Sequence[Sequence[int]], quotas: Sequence[int], repeats: int) -> list[dict[int, int]]:
    """Route words of each pattern to the sources it belongs to, repeating as little as possible.

    Pattern ``p`` holds ``sizes[p]`` words and may serve the sources
    ``members[p]``. Its first pass costs 0 a word, the second 1, the third 3:
    costs are convex, so no pattern repeats while another can serve unread
    words. Returns, for each pass, the words that the flow takes of each
    pattern. Cheapest augmenting paths are sent one after another.
    """
    n, m = len(sizes), len(quotas)
    start, end = n + m, n + m + 1
    graph: list[list[int]] = [[] for _ in range(n + m + 2)]
    arcs: list[list[int]] = []  # [to, room, cost]; arc i ^ 1 is the way back

    def arc(a: int, b: int, room: int, cost: int) -> int:
        graph[a].append(len(arcs))
        arcs.append([b, room, cost])
        graph[b].append(len(arcs))
        arcs.append([a, 0, -cost])
        return len(arcs) - 2

    passes = [[arc(start, p, size, k * (k + 1) // 2) for p, size in enumerate(sizes)] for k in range(repeats)]
    for p, own in enumerate(members):
        for s in own:
            arc(p, n + s, sizes[p] * repeats, 0)
    for s, quota in enumerate(quotas):
        arc(n + s, end, quota, 0)
    height = [0] * len(graph)
    while True:
        far, via, queue = {start: 0}, {}, [(0, start)]
        while queue:
            d, a = heapq.heappop(queue)
            if d > far[a]:
                continue
            for i in graph[a]:
                b, room, cost = arcs[i]
                new = d + cost + height[a] - height[b]
                if room and new < far.get(b, new + 1):
                    far[b], via[b] = new, i
                    heapq.heappush(queue, (new, b))
        if end not in far:
            return [{p: arcs[i ^ 1][1] for p, i in enumerate(own) if arcs[i ^ 1][1]} for own in passes]
        top = max(far.values())
        height = [h + far.get(a, top) for a, h in enumerate(height)]
        path, a = [], end
        while a != start:
            path.append(via[a])
            a = arcs[via[a] ^ 1][0]
        sent = min(arcs[i][1] for i in path)
        for i in path:
            arcs[i][1] -= sent
            arcs[i ^ 1][1] += sent


def level_targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], total: float, limit: float) -> dict[str | None, float]:
    """Share ``total`` by weight; a source stops at ``limit`` times its size and leaves the excess to the others."""
    targets: dict[str | None, float] = {}
    open_ = set(sizes)
    while open_:
        left = max(0.0, total - sum(targets.values()))
        weight = sum(weights[s] for s in sorted(open_, key=repr))
        over = {s for s in open_ if left * weights[s] / weight > limit * sizes[s]}
        for s in over or open_:
            targets[s] = float(limit * sizes[s]) if over else left * weights[s] / weight
        if not over:
            break
        open_ -= over
    return targets


def mix_sources(
    docs: DataFrame,
    targets: Callable[[dict[str | None, int]], Mapping[str | None, float]],
    sources: Column | None = None,
    repeats: int = 2,
    seed: int = 7,
) -> DataFrame:
    """Choose how many words of each document a mix takes so that every source meets its target.

    ``sources`` is the array of sources that a document belongs to (by default
    its ``source`` alone; a null source counts as one). ``targets`` gets the
    words of every source and returns the words wanted of each. Documents with
    equal membership form a pattern; only patterns and sources, of which there
    are few, reach the driver. A pattern's documents are read in a seeded
    order, pass by pass; the document at the end of the last pass may be taken
    in part, so targets that the documents can serve are met to the word.

    Adds ``size`` (words; null text: 0), ``source_size`` and ``target`` (of
    the document's first source) and ``taken`` (words, repeats counted, at
    most ``repeats`` times the size). Rows that repeat a ``doc_id`` are taken
    alike. Ties in the seeded order go to the smaller ``doc_id``.
    """
    sources = F.array("source") if sources is None else sources
    order = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.withColumns({
        "_members": F.array_distinct(sources),
        "_bin": F.pmod(order, F.lit(BINS)),
        "size": F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long"),
    })
    slim = written(sized.select("doc_id", "_members", "_bin", "size"), "mix-sizes")
    spark = docs.sparkSession
    bins = written(slim.groupBy("_members", "_bin").agg(F.sum("size").alias("words")), "mix-bins")
    patterns = [(tuple(r["_members"]), r["words"]) for r in bins.groupBy("_members").agg(F.sum("words").alias("words")).collect()]
    patterns.sort(key=lambda p: [(s is None, s or "") for s in p[0]])
    names = sorted({s for own, _ in patterns for s in own}, key=lambda s: (s is None, s or ""))
    sizes = {s: sum(words for own, words in patterns if s in own) for s in names}
    wanted = targets(sizes)
    at = {s: i for i, s in enumerate(names)}
    flow = min_cost_flow([w for _, w in patterns], [[at[s] for s in own] for own, _ in patterns], [round(wanted[s]) for s in names], repeats)
    plan = spark.createDataFrame(
        [(list(own), [passed.get(p, 0) for passed in flow], sizes[own[0]] if own else 0, float(wanted[own[0]]) if own else 0.0) for p, (own, _) in enumerate(patterns)],
        "_members array<string>, _ends array<long>, source_size long, target double",
    )
    key = F.to_json(F.struct("_members"), {"ignoreNullFields": "false"})
    # Where each bin starts in its pattern: a running sum over at most BINS rows of a pattern.
    before = F.sum("words").over(W.partitionBy("_members").orderBy("_bin").rowsBetween(W.unboundedPreceding, -1))
    starts = bins.withColumn("_start", F.coalesce(before, F.lit(0))).withColumn("_key", key).drop("_members")
    starts = starts.join(plan.withColumn("_key", key).drop("_members"), "_key")
    cut = F.exists("_ends", lambda e: (e > F.col("_start")) & (e < F.col("_start") + F.col("words")))
    starts = starts.select("_key", "_bin", "_start", "_ends", "source_size", "target", cut.alias("_cut"))
    placed = slim.withColumn("_key", key).drop("_members").join(starts, ["_key", "_bin"])
    # Only bins in which a pass ends need the order of their documents.
    inside = F.sum("size").over(W.partitionBy("_key", "_bin").orderBy("doc_id").rowsBetween(W.unboundedPreceding, -1))
    ordered = placed.filter("_cut").withColumn("_start", F.col("_start") + F.coalesce(inside, F.lit(0)))
    rest = placed.filter(~F.col("_cut"))
    taken = F.aggregate("_ends", F.lit(0).cast("long"), lambda t, e: t + F.greatest(F.lit(0), F.least(F.col("size"), e - F.col("_start"))))
    whole = F.aggregate("_ends", F.lit(0).cast("long"), lambda t, e: t + F.when(e > F.col("_start"), F.col("size")).otherwise(0))
    columns = ["doc_id", "size", "source_size", "target"]
    return ordered.select(*columns, taken.alias("taken")).unionByName(rest.select(*columns, whole.alias("taken")))


def share_by_weight(weights: Sequence[float], share: float, limit: float) -> Callable[[dict[str | None, int]], dict[str | None, float]]:
    """Targets for :func:`mix_sources`: ``share`` of all words, split by ``weights`` dealt to the sources in turn."""

    def targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
        return level_targets(sizes, {s: weights[i % len(weights)] for i, s in enumerate(sizes)}, share * sum(sizes.values()), limit)

    return targets


def repeated_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as the mix takes them: one row per pass, the last one cut after the words taken of it.

    Documents with a null ``doc_id`` are told apart by their number of words;
    those with equal numbers are taken alike.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long")
    chosen = mixed.filter("taken > 0").groupBy(F.col("doc_id").alias("_id"), F.when(F.col("doc_id").isNull(), F.col("size")).alias("_words")).agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"), F.when(F.col("doc_id").isNull(), words).alias("own"))
    rows = rows.join(chosen, F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("own").eqNullSafe(F.col("_words")))
    rows = rows.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    left = F.col("taken") - F.col("pass") * F.col("size")
    head = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(WORDS + r"[\x20\x09-\x0D]*"), F.lit(0)), F.lit(1), left.cast("int")), "")
    text = F.when(left >= F.col("size"), F.col("text")).otherwise(head)
    new = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents mixed to 150% of their words, sources weighing 5, 2, 1 in turn, none above twice its size."""
    return mix_sources(documents(spark, data_dir), share_by_weight((5, 2, 1), 1.5, 2))
