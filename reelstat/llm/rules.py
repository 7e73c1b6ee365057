"""Quality rules: fixed base checks and a decision list learned from labelled statistics, all in Spark expressions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.tables import documents, written

SPACE = r"[\x20\x09-\x0D]"
WINDOW = 5
#: Shares that the learned conditions compare with thresholds.
SHARES = {
    "symbols_per_char": "n_symbols / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_char": "n_capitals / greatest(word_chars, 1)",
    "duplicate_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "distinct_words": "n_distinct_words / greatest(n_words, 1)",
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "words": "double(n_words)",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Condition:
    """``feature > threshold`` if ``above``, else ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def expression(self) -> Column:
        value = F.col(self.feature)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def measured(docs: DataFrame) -> DataFrame:
    """``doc_id``, the base counts and the shares of every whole text (null: empty), as a written table.

    A lazy result would invite Spark to copy these expressions into every
    filter on the counts, and to evaluate arrays again for each of their items.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"))
    rows = rows.select(
        "doc_id",
        "text",
        F.filter(F.split("text", SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"[!?]")).alias("n_marks"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).alias("n_capitals"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("words")).alias("n_distinct_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    window = F.transform(
        F.sequence(F.lit(0), F.size("hashes") - WINDOW),
        lambda i: F.xxhash64(*(F.get("hashes", i + k) for k in range(WINDOW))),
    )
    rows = rows.withColumn("windows", F.when(F.size("hashes") >= WINDOW, window).otherwise(F.array().cast("array<long>")))
    # Equal windows become neighbours when sorted; most texts have none and skip the sort.
    pairs = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    rows = rows.withColumn("sorted", F.when(repeats, pairs)).drop("hashes", "windows")
    equal = F.transform(
        "sorted",
        lambda s, k: F.when((s["h"] == F.get("sorted", k - 1)["h"]) | (s["h"] == F.get("sorted", k + 1)["h"]), s["i"]),
    )
    rows = rows.withColumn("starts", F.sort_array(F.filter(equal, lambda i: i.isNotNull()))).drop("sorted")
    # Each window covers its words up to the start of the next one.
    covers = F.transform("starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("starts", k + 1) - p, F.lit(WINDOW))))
    total = F.aggregate(covers, F.lit(0).cast("long"), lambda a, x: a + x)
    rows = rows.withColumn("n_repeat_words", F.coalesce(total, F.lit(0).cast("long"))).drop("starts")
    rows = rows.select("doc_id", *COUNTS, *(F.expr(e).cast("double").alias(name) for name, e in SHARES.items()))
    return written(rows, "measured")


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of them in repeated five-word windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _bin(feature: str, edges: list[float]) -> Column:
    """How many of the edges lie below the feature."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < F.col(feature)))


def learn_rules(
    labelled: DataFrame, bad: Column, features: tuple[str, ...] = tuple(SHARES), precision: float = 0.97, max_rules: int = 12, max_conditions: int = 3
) -> list[Rule]:
    """Learn an ordered list of threshold conjunctions that each pick out bad rows.

    Sequential covering: a rule grows by the condition with the highest
    information gain on two thirds of the rows, is cut back to the prefix that
    does best on the other third, and takes the rows it covers out of the
    table. It stays only if at least ``precision`` of all rows it covers are
    bad. Learning ends with the first rule that doesn't, or with ``max_rules`` rules
    of up to ``max_conditions`` conditions. Every step is one Spark aggregation over all remaining rows; a few
    hundred counts, by feature and quantile, reach the driver. Rows with a
    null label are ignored; without labels of both kinds there are no rules.
    """
    labelled = written(labelled.select(bad.alias("bad"), (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held"), *features).filter("bad is not null"), "labelled")
    steps = [k / 50 for k in range(1, 50)]
    quantiles = labelled.agg(*(F.percentile_approx(f, steps, 10_000).alias(f) for f in features)).first()
    edges = {f: sorted(set(quantiles[f] or [])) for f in features}
    if not any(edges.values()):
        return []
    bins = F.array(*(_bin(f, edges[f]) for f in features))
    rows = written(labelled.select("bad", "held", *features, bins.alias("bins")), "labelled-bins")

    def grown(left: DataFrame) -> list[tuple[Condition, dict[bool, list[int]]]]:
        """The conditions of a new rule with the bad and good rows that each prefix covers, by part."""
        rule: list[tuple[Condition, dict[bool, list[int]]]] = []
        while len(rule) < max_conditions:
            counts = left.select("bad", "held", F.posexplode("bins").alias("f", "bin")).groupBy("f", "bin", "held").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect()
            table = {(r["f"], r["bin"], r["held"]): (r["bad"], r["good"]) for r in counts}
            best, score = None, (1e-9, math.inf)
            for f, name in enumerate(features):
                sums = {held: [[sum(table.get((f, b, held), (0, 0))[k] for b in range(to)) for to in range(len(edges[name]) + 2)] for k in (0, 1)] for held in (False, True)}
                for e, edge in enumerate(edges[name]):
                    for above in (True, False):
                        covered = {h: [s[-1] - s[e + 1] if above else s[e + 1] for s in own] for h, own in sums.items()}
                        p, n = covered[False]
                        p0, n0 = (s[-1] for s in sums[False])
                        gain = p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0))) if p else 0
                        # Of equally good thresholds the one nearest to the rows picked out: it spares the most others.
                        if (gain, edge if above else -edge) > score:
                            best, score = (Condition(name, above, edge), covered), (gain, edge if above else -edge)
            if best is None:
                break
            rule.append(best)
            left = left.filter(best[0].expression())
            if not best[1][False][1]:
                break
        return rule

    rules: list[Rule] = []
    while len(rules) < max_rules:
        rule = grown(rows)
        if not rule:
            break
        # Laplace's estimate on the held part; of equal prefixes the shortest.
        worth = [(held[0] + 1) / (sum(held) + 2) for held in (covered[True] for _, covered in rule)]
        rule = rule[: worth.index(max(worth)) + 1]
        hit, miss = (sum(part[k] for part in rule[-1][1].values()) for k in (0, 1))
        if hit < precision * (hit + miss):
            break
        rules.append(tuple(c for c, _ in rule))
        rows = rows.filter(~matches(rules[-1]))
    return rules


def matches(rule: Rule) -> Column:
    """All conditions of one rule."""
    out = F.lit(True)
    for condition in rule:
        out = out & condition.expression()
    return out


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the number of the first rule that matches, from 1, or 0."""
    out = F.lit(0)
    for i in range(len(rules), 0, -1):
        out = F.when(matches(rules[i - 1]), i).otherwise(out)
    return out


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base check and learned verdict of every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). The decision
    list is learned from labelled documents that pass the base checks, which
    already cover the rest. ``rule`` is the number of the learned rule that
    rejects the document, 0 if none does. A null or empty text fails the base
    check; repeated rows are judged alike; other columns are ignored.
    """
    counted = measured(docs)
    labels = labels.select("doc_id", "quality").filter("doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    rules = learn_rules(counted.filter(~base_failed()).join(labels, "doc_id"), F.col("quality") == 0)
    judged = counted.withColumn("base_failed", base_failed()).withColumn("rule", verdict(rules))
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("rule") == 0)).alias("kept"), "rule", *SHARES)


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of all documents, with rules learned from the ``labels`` table."""
    return judge_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")).drop("rule", *SHARES)
