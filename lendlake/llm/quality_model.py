"""Quality classifier made of rules: conjunctions over text statistics with lasso logistic weights.

Boosted trees are fitted to labelled documents; every path from a root to a
node is a candidate rule such as "few distinct words and many symbols". A
logistic regression with lasso penalty weighs the rules and drops most of them.
The rest compile into one column expression, so scoring runs inside Spark and
shows why a document got its score.

Only text statistics go into a score. Odd input: a null or empty text has
statistics of zero and gets a score like any other; without labels of both
kinds every document gets the share of good labels (0.5 if there is none);
labels other than 0 and 1 are passed over; an empty table gives an empty
result; extra columns are fine.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.boosted_trees import fit_trees
from lendlake.llm.components import written
from lendlake.llm.quality_rules import duplicate_line_count, shout_count, symbol_count, words_of, written_lines
from lendlake.llm.samples import hashed_sample
from lendlake.session import run_dir

#: Labelled documents that the model is fitted on, at most; they are drawn from the whole table.
SAMPLE_ROWS = 20_000
PENALTY = 0.002
GOOD = 0.7


class Rule(NamedTuple):
    """Conditions ``(statistic, is above, threshold)`` that must all hold, and the weight added then."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float


class RuleModel(NamedTuple):
    """An intercept and weighted rules over :data:`STATISTICS`."""

    intercept: float
    rules: list[Rule]

    def score(self) -> Column:
        """Chance that a document is good, from its statistics columns."""
        total = F.lit(float(self.intercept))
        for rule in self.rules:
            holds = F.lit(True)
            for at, above, threshold in rule.conditions:
                value = F.col(STATISTICS[at])
                holds &= value > threshold if above else value <= threshold
            total += F.when(holds, F.lit(float(rule.weight))).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-total))


STATISTICS = ("words", "word_length", "distinct_words", "symbols", "shouts", "capitals", "digits", "stops", "repeated_lines")


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the :data:`STATISTICS` of every text; most are shares of its words."""
    text = F.coalesce(F.col("text"), F.lit(""))

    def count(others: str) -> Column:
        return F.length(F.regexp_replace(text, others, ""))

    words = F.greatest(F.size("words"), F.lit(1))
    lines = F.greatest(F.size(written_lines(text)), F.lit(1))
    values = (
        F.size("words"),
        F.length(F.array_join("words", "")) / words,
        F.size(F.array_distinct("words")) / words,
        symbol_count(text) / words,
        shout_count(text) / words,
        count(r"\P{Lu}+") / words,
        count(r"[^0-9]+") / words,
        count(r"[^.,;?]+") / words,
        duplicate_line_count(text) / lines,
    )
    source = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).withColumn("words", words_of(text))
    return source.select("doc_id", *(value.cast("double").alias(name) for name, value in zip(STATISTICS, values, strict=True)))


def tree_rules(x: np.ndarray, y: np.ndarray) -> list[tuple[tuple[int, bool, float], ...]]:
    """The distinct paths to the nodes of trees fitted to the sample."""
    paths = set()
    for tree in fit_trees(x, y):
        at_node = {0: ()}
        for node, (feature, threshold) in enumerate(zip(tree.features.tolist(), tree.thresholds.tolist(), strict=True)):
            if np.isfinite(threshold) and node in at_node:
                for child, above in ((2 * node + 1, False), (2 * node + 2, True)):
                    at_node[child] = (*at_node[node], (feature, above, threshold))
        paths |= set(at_node.values()) - {()}
    return sorted(paths)


def lasso_weights(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, steps: int = 500) -> tuple[float, np.ndarray]:
    """Intercept and weights of a logistic regression whose weights pay a lasso penalty; accelerated proximal steps."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = 4 * len(x) / max(np.linalg.norm(x, 2) ** 2, 1e-9)
    weights = ahead = np.zeros(x.shape[1])
    for step in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-(x @ ahead))) - y) / len(x)
        moved = ahead - rate * slope
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        weights, ahead = moved, moved + step / (step + 3) * (moved - weights)
    return float(weights[0]), weights[1:]


def fit_rules(x: np.ndarray, y: np.ndarray) -> RuleModel:
    """The rule model of a sample of statistics and labels (0 or 1)."""
    if len(set(y.tolist())) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        return RuleModel(float(np.log(share / (1 - share))), [])
    paths = tree_rules(x, y)
    holds = np.ones((len(x), len(paths)))
    for at, path in enumerate(paths):
        for feature, above, threshold in path:
            holds[:, at] *= (x[:, feature] > threshold) == above
    intercept, weights = lasso_weights(holds, y)
    return RuleModel(intercept, [Rule(path, weight) for path, weight in zip(paths, weights.tolist(), strict=True) if weight])


def scored_documents(docs: DataFrame, labels: DataFrame, label_col: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score, predicted)``; held-out documents, a quarter by hash of the id, teach nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    folder = run_dir(docs.sparkSession, "quality-model")
    statistics = written(text_statistics(docs), folder, "statistics")
    known = labels.select("doc_id", F.col(label_col).alias("label")).where(F.col("label").isin(0, 1) & ~held_out)
    labelled = written(statistics.join(known, "doc_id"), folder, "labelled")
    sample = hashed_sample(labelled, ["doc_id"], SAMPLE_ROWS).select("label", *STATISTICS).toPandas()
    model = fit_rules(sample[list(STATISTICS)].to_numpy(float), sample["label"].to_numpy(float))
    score = model.score()
    return statistics.select("doc_id", held_out.alias("held_out"), score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
