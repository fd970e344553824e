"""Text quality by a sparse ensemble of rules over text statistics.

A forest of shallow trees proposes rules: each path from a root is a conjunction of bounds on
statistics.  A logistic regression with a lasso penalty keeps the few that matter.  The result
is one Spark column expression.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.storage import stored
from meterline.llm.words import column_bytes, slices, word_hashes, windows

STATISTICS = ("n_words", "word_length", "distinct_words", "top_word", "repeated_runs", "upper",
              "lower", "digits", "marks", "bars", "stops", "lines")
#: Labelled documents that trees and weights are fitted on; more are sampled down to this.
TRAINING_DOCUMENTS = 20_000
_RUN = 5


def _classes() -> np.ndarray:
    kinds = np.full(256, 7)
    for k, chars in enumerate((range(65, 91), range(97, 123), range(48, 58), b"!#$%&*+<=>@^~",
                               b"|", b".,;:?", b"\n")):
        kinds[list(chars)] = k
    return kinds


_CLASS = _classes()


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the text but with its ``STATISTICS`` as doubles, over the whole text.

    Shares are of bytes or words; null and blank texts have zeros.  Columns that already have
    the name of a statistic are replaced.
    """
    docs = docs.drop(*STATISTICS)
    others = [c for c in docs.columns if c != text_column]
    schema = docs.select(*others, *[F.lit(0.0).alias(c) for c in STATISTICS]).schema

    def of(text: bytes, words: np.ndarray) -> list[float]:
        n = len(words)
        if not n:
            return [0.0] * len(STATISTICS)
        counts = np.bincount(_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256), 8)
        _, times = np.unique(words, return_counts=True)
        runs = windows(words, _RUN)
        repeated = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0.0
        return [float(n), (len(text) - n + 1) / n, len(times) / n, times.max() / n, repeated,
                *(counts[:7] / len(text)).tolist()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            texts = column_bytes(batch.column(text_column))
            words, bounds = word_hashes(texts)
            rows = [of(t, words[a:b]) for t, a, b in zip(texts, bounds, bounds[1:], strict=False)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in others), *map(pa.array, np.array(rows).T)],
                [*others, *STATISTICS])

    return docs.mapInArrow(run, schema)


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether it may not exceed the bound, bound)."""
    bounds: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        return reduce(lambda a, b: a & b, [
            F.col(c) <= v if below else F.col(c) > v for c, below, v in self.bounds])


@dataclass
class RuleEnsemble:
    weights: list[tuple[Rule, float]]
    bias: float

    def score(self) -> Column:
        """The chance of label 1 as an expression over the ``STATISTICS``."""
        total = reduce(lambda a, b: a + b, [
            F.when(rule.column(), w).otherwise(0.0) for rule, w in self.weights], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def _paths(description: str) -> set[Rule]:
    """All paths of the trees that ``toDebugString`` prints."""
    found, path = set(), []
    for line in description.splitlines():
        m = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line)
        if "Tree" in line:
            path = []
        elif m:
            depth = len(m[1])
            path = [p for p in path if p[0] < depth]
            path.append((depth, STATISTICS[int(m[2])], m[3] == "<=", float(m[4])))
            found.add(Rule(tuple(p[1:] for p in path)))
    return found


def fit_rule_ensemble(statistics: DataFrame, label_column: str = "label",
                      seed_column: str = "doc_id", trees: int = 20, depth: int = 3,
                      penalty: float = 0.001) -> RuleEnsemble:
    """Fit rules to rows of ``STATISTICS`` with labels 0 and 1; null labels are left out.

    With one label alone the score is that label for all rows; without any it is 0.5.
    """
    rows = stored(statistics.where(F.col(label_column).isNotNull())
                  .select(F.col(label_column).cast("double").alias("label"), *STATISTICS,
                          F.xxhash64(seed_column).alias("seed"))
                  .orderBy("seed").limit(TRAINING_DOCUMENTS), "quality-sample")
    n, mean = rows.agg(F.count(F.lit(1)), F.avg("label")).first()
    if not n or mean in (0.0, 1.0):
        return RuleEnsemble([], 0.0 if not n else 30.0 * (2 * mean - 1))
    features = VectorAssembler(inputCols=list(STATISTICS), outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=1, labelCol="label") \
        .fit(features.transform(rows))
    rules = sorted(_paths(forest.toDebugString), key=lambda r: r.bounds)
    if not rules:
        return RuleEnsemble([], float(np.log(mean / (1 - mean))))
    flags = rows.select("label", F.array(*[r.column().cast("double") for r in rules]).alias("on"))
    model = LogisticRegression(elasticNetParam=1.0, regParam=penalty, labelCol="label") \
        .fit(flags.select("label", array_to_vector("on").alias("features")))
    return RuleEnsemble([(r, float(w)) for r, w in zip(rules, model.coefficients, strict=True) if w],
                        float(model.intercept))
