"""Toxic sentences, learnt from labels of whole documents.

A document is a bag of sentences and is toxic if one of them is: the chance of the document is
the noisy-or of the chances of its sentences.  A sentence is scored by its words and
their stems, so that inflected forms help each other.  So document labels train a model that
also says which sentences offend.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.llm.words import slices

#: Words that tell labels apart best, over all labelled documents.
VOCABULARY = 1000
#: Least chi-squared statistic of such a word.
EVIDENCE = 20
#: Labelled documents that the weights are fitted on; more are sampled down to this.
TRAINING_DOCUMENTS = 20_000
#: Letters in a stem, and the mark that tells it from a word.
STEMS = (4, 5, 6)
_MARK = "*"
_WORD = re.compile(r"[^\W\d_]+")
_TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]+")
_MEMO = 200_000


def _features(word: str) -> list[str]:
    word = word.lower()
    return [word, *[word[:n] + _MARK for n in STEMS if len(word) > n]]


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float
    seen: dict[str, float | None] = field(default_factory=dict)

    def weight(self, word: str) -> float | None:
        """The sum over a word's known features; null if it has none."""
        if word not in self.seen:
            if len(self.seen) > _MEMO:
                self.seen.clear()
            known = [self.weights[f] for f in _features(word) if f in self.weights]
            self.seen[word] = sum(known) if known else None
        return self.seen[word]

    def sentences(self, text: str) -> list[tuple[int, int, float]]:
        """(start, end, log-odds) of each sentence with a known word."""
        known = {}
        for word in set(_WORD.findall(text)):
            if (w := self.weight(word)) is not None:
                known[word] = w
        if not known:
            return []
        out, begin, found, total = [], 0, False, self.bias
        for m in _TOKEN.finditer(text):
            token = m[0]
            if token[0] in ".!?\n":
                end = m.end()
                if found:
                    out.append((begin, end, total))
                begin, found, total = end, False, self.bias
            elif token in known:
                found, total = True, total + known[token]
        if found:
            out.append((begin, len(text), total))
        return out


def _associated_words(docs: DataFrame) -> list[str]:
    """Words and stems whose presence speaks most for label 1, by the chi-squared statistic."""
    every = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    stems = [F.transform(F.filter(every, lambda w, n=n: F.length(w) > n),
                         lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit(_MARK)))
             for n in STEMS]
    words = docs.select("label", F.explode(F.array_distinct(F.concat(every, *stems)))
                        .alias("word")).where("word != ''")
    n, positive = docs.agg(F.count(F.lit(1)), F.sum("label")).first()
    if not n or not positive or positive == n:
        return []
    seen = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("k"))
    expected = F.col("n") * positive / n
    ranked = seen.where((F.col("n") > 2) & (F.col("k") > expected)).select("word", (
        (F.col("k") - expected) ** 2 / expected).alias("strength")) \
        .where(F.col("strength") > EVIDENCE)
    return [r[0] for r in ranked.orderBy(F.desc("strength"), "word").limit(VOCABULARY).collect()]


def fit_sentence_model(docs: DataFrame, text_column: str = "text", label_column: str = "label",
                       seed_column: str = "doc_id") -> SentenceModel:
    """Fit the noisy-or model to documents with labels 0 and 1.

    Null labels are left out and null texts are empty.  Without both labels every weight is
    missing and all scores are 0.
    """
    docs = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                       F.col(label_column).cast("int").alias("label"),
                       F.xxhash64(seed_column).alias("seed")).where("label is not null")
    words = _associated_words(docs)
    if not words:
        return SentenceModel({}, 0.0)
    index = {w: i for i, w in enumerate(words)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, list[int]] = {}

        def known(word: str) -> list[int]:
            if word not in seen:
                if len(seen) > _MEMO:
                    seen.clear()
                seen[word] = [index[f] for f in _features(word) if f in index]
            return seen[word]

        for batch in slices(batches, "text"):
            bags = []
            for text in batch.column("text").to_pylist():
                bag, sentence = [], 0
                for m in _TOKEN.finditer(text):
                    if m[0][0] in ".!?\n":
                        sentence += 1
                    else:
                        bag += [sentence * VOCABULARY + i for i in known(m[0])]
                bags.append(bag)
            yield pa.RecordBatch.from_arrays(
                [batch.column("seed"), batch.column("label"), pa.array(bags, pa.list_(pa.int64()))],
                ["seed", "label", "bag"])

    # A limit ends in one task, so it is set on seeds and on bags, never on texts.
    last = docs.select("seed").orderBy("seed").limit(TRAINING_DOCUMENTS).agg(F.max("seed")).first()
    rows = (docs.where(F.col("seed") <= last[0])
            .mapInArrow(run, "seed long, label int, bag array<long>")
            .orderBy("seed").limit(TRAINING_DOCUMENTS).toArrow())
    label = rows.column("label").to_numpy()
    bags = rows.column("bag").combine_chunks()
    sizes = np.diff(bags.offsets.to_numpy())
    document = np.repeat(np.arange(len(label)), sizes)
    code = bags.flatten().to_numpy()
    _, first, sentence = np.unique(document * (int(code.max(initial=0)) // VOCABULARY + 1)
                                   + code // VOCABULARY, return_index=True, return_inverse=True)
    weights, bias = _fit(code % VOCABULARY, sentence, document[first], label, len(words))
    return SentenceModel(dict(zip(words, weights.tolist(), strict=True)), float(bias))


def _fit(word: np.ndarray, sentence: np.ndarray, document: np.ndarray, label: np.ndarray,
         n_words: int, steps: int = 400, rate: float = 0.1,
         penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the log loss of the noisy-or by Adam."""
    theta = np.zeros(n_words + 1)
    theta[-1] = -2.0
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[word], len(document))
        total = np.bincount(document, np.logaddexp(0, z), len(label))
        slope = np.where(label > 0, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0)
        pull = slope[document] / (1 + np.exp(-np.clip(z, -500, 500)))
        grad = np.append(np.bincount(word, pull[sentence], n_words), pull.sum()) / len(label)
        grad[:-1] += penalty * theta[:-1]
        mean = 0.9 * mean + 0.1 * grad
        square = 0.999 * square + 0.001 * grad**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], theta[-1]


def score_toxicity(docs: DataFrame, model: SentenceModel, text_column: str = "text",
                   score_column: str = "score", sentences_column: str = "sentences") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``sentences``: start, end and score, in code points,
    of those more likely toxic than not.  Null and empty texts score 0.  Columns that already
    have these names are replaced; give other names to keep them."""
    docs = docs.drop(score_column, sentences_column)
    schema = docs.withColumns({
        score_column: F.lit(0.0), sentences_column: F.lit(None).cast(
            "array<struct<start:int,end:int,score:double>>")}).schema
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            scores, located = [], []
            for text in batch.column(text_column).to_pylist():
                found = model.sentences(text or "")
                chances = 1 / (1 + np.exp(-np.clip([z for _, _, z in found], -500, 500)))
                scores.append(float(1 - np.prod(1 - chances)))
                located.append([{"start": a, "end": b, "score": float(p)} for (a, b, _), p
                                in zip(found, chances, strict=True) if p >= 0.5])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64()), pa.array(located, kind)],
                [*batch.schema.names, score_column, sentences_column])

    return docs.mapInArrow(run, schema)
