"""A quality classifier made of short rules over text statistics.

Random trees on a sample of labelled documents suggest rules: each path from a root to a node is a conjunction of conditions on
statistics. A logistic regression with an L1 penalty gives most rules the weight zero. The rest is compiled into one Spark
column expression, so scoring a corpus is a projection: no shuffle, no Python.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.context import settle

MOST_LABELS = 20_000
TREES, DEPTH, BINS = 20, 3, 256
PENALTY = 0.0003
SEED = 23


def counts(text: Column) -> dict[str, Column]:
    """What is counted in a text, each with one pass over it; 0 for a text that is NULL or empty."""
    text = F.coalesce(text, F.lit(""))
    patterns = {
        "words": r"\S+",
        "upper": r"\p{Lu}",
        "digits": r"\p{Nd}",
        "signs": r"[^\p{L}\p{M}\p{Nd}\s]",
        "doubled_signs": r"([^\p{L}\p{M}\p{Nd}\s])\1",
        "lone_signs": r"(?<!\S)[^\p{L}\p{M}\p{Nd}\s]+(?!\S)",
        "repeated_words": r"(?<!\S)(\S++)(?=\s+\1(?!\S))",
        "stops": r"[.?!:](?!\S)",
        "lines": r"\n",
    }
    return {"length": F.char_length(text)} | {name: F.regexp_count(text, F.lit(pattern)) for name, pattern in patterns.items()}


def ratios(counted: dict[str, Column]) -> dict[str, Column]:
    """What the rules may ask about a text, from its counts."""
    length, words = (F.greatest(counted[n], F.lit(1)) for n in ("length", "words"))
    by_length = {name: counted[name] / length for name in ("upper", "digits", "signs")}
    by_words = {name: counted[name] / words for name in ("doubled_signs", "lone_signs", "repeated_words", "stops", "lines")}
    return {"log_length": F.log1p(counted["length"].cast("double")), "word_length": counted["length"] / words} | by_length | by_words


def statistics(text: Column) -> dict[str, Column]:
    """What the rules may ask about a text; 0 for a text that is NULL, empty or has nothing to count."""
    return ratios(counts(text))


@dataclass(frozen=True)
class Rule:
    """``conditions``: (statistic, whether it must exceed the bound, the bound)."""

    conditions: tuple[tuple[str, bool, float], ...]
    weight: float = 0.0

    def holds(self, stats: dict[str, Column]) -> Column:
        met = F.lit(True)
        for name, above, bound in self.conditions:
            met = met & (stats[name] > bound if above else stats[name] <= bound)
        return met


@dataclass(frozen=True)
class Rules:
    """``score`` is the probability of label 1."""

    rules: tuple[Rule, ...]
    intercept: float

    def score(self, stats: dict[str, Column]) -> Column:
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.holds(stats), rule.weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_paths(described: str, names: list[str]) -> list[Rule]:
    """Every path from a root to a node, from the text in which Spark describes its trees."""
    path: list[tuple[int, tuple[str, bool, float]]] = []  # with each condition's indentation
    found: dict[Rule, None] = {}
    for line in described.splitlines():
        if m := re.match(r"( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            while path and path[-1][0] >= len(m[1]):
                path.pop()
            path.append((len(m[1]), (names[int(m[2])], m[3] == ">", float(m[4]))))
            found[Rule(tuple(condition for _, condition in path))] = None
        elif "Tree " in line:
            path.clear()
    return list(found)


def learn_rules(labelled: DataFrame, text: str = "text", label: str = "label", key: str = "doc_id", most_labels: int = MOST_LABELS) -> Rules:
    """Rules that tell label 1 from label 0 by ``text``, fitted on about ``most_labels`` rows, chosen by the hash of ``key``.

    Rows without a label are left out. If only one label occurs, the score is always that label.
    """
    labelled = labelled.where(F.col(label).isNotNull()).withColumn("_order", F.xxhash64(F.lit(SEED), key))
    chosen = labelled.where(F.pmod("_order", F.lit(1_000_000)) < 1_000_000 * most_labels / max(1, labelled.count()))
    stats = [c.cast("double").alias(name) for name, c in statistics(F.col(text)).items()]
    names = list(statistics(F.col(text)))
    counted = chosen.select(F.col(label).cast("double").alias("label"), "_order", *stats)
    rows = settle(counted.repartition(1).sortWithinPartitions("_order", *names))  # the same rows in the same order give the same trees
    n, positive = rows.agg(F.count("label"), F.sum("label")).first()
    if not n or positive in (0, n):
        return Rules((), 30.0 if positive else -30.0)
    trees = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=BINS, seed=SEED, featuresCol="stats").fit(VectorAssembler(inputCols=names, outputCol="stats").transform(rows))
    rules = tree_paths(trees.toDebugString, names)
    if not rules:
        return Rules((), 0.0)
    met = rows.select("label", *[r.holds({n: F.col(n) for n in names}).cast("double").alias(f"r{i}") for i, r in enumerate(rules)])
    fitted = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, featuresCol="met").fit(
        VectorAssembler(inputCols=met.columns[1:], outputCol="met").transform(met))
    weighted = tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, fitted.coefficients) if w)
    return Rules(weighted, float(fitted.intercept))


def with_quality(docs: DataFrame, rules: Rules, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with the probability that a whole text is of label 1; a NULL text is scored like an empty one."""
    counted = counts(F.col(text))
    # As the variable of a function, the counts are taken once, however often the rules ask for them and wherever a filter moves.
    once = F.array(F.struct(*[c.alias(name) for name, c in counted.items()]))
    return docs.withColumn(column, F.transform(once, lambda s: rules.score(ratios({name: s[name] for name in counted})))[0])
