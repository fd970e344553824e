"""Token ids of documents in compressed binary files.

The files are Parquet tables in ascending order of document ids.  A row holds some whole
documents: their ids and numbers of tokens, and the tokens as independent coded blocks (see
``id_coder``).  Spark's writer commits them, so a lost executor leaves no half file.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterline.llm.id_coder import decode_ids, encode_ids
from meterline.llm.words import slices

END_ID = 0
#: Tokens in a row; a longer document has a row of its own.
ROW_IDS = 1 << 22
_LONG = 1 << 18
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_CHUNKS = "doc_ids array<long>, lengths array<long>, blocks array<binary>, part int, start long"


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file; names of special tokens are ordinary text.

    If the file is plain byte-level BPE whose ids follow the order of the merges, ``tiktoken``
    gives the same ids several times faster.  Its search gives up in very long white space, so
    ``tokenizers`` encodes long texts, and all texts if the file is of another kind.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            text = file.read()
        self.tokenizer = Tokenizer.from_str(text)
        self.tokenizer.encode_special_tokens = True
        ranks = _byte_ranks(json.loads(text))
        self.fast = ranks and tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks,
                                                special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self.fast and len(text) <= _LONG:
            return self.fast.encode_ordinary(text)
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.ids(text), "<u4")


def _byte_ranks(parts: dict) -> dict[bytes, int] | None:
    """The ids by their bytes, if lowest id first merges texts just as the file's merges do."""
    model, split = parts["model"], parts.get("pre_tokenizer") or {}
    if (model.get("type") != "BPE" or split.get("type") != "ByteLevel"
            or split.get("add_prefix_space") or not split.get("use_regex", True)
            or any(parts.get(k) for k in ("normalizer", "truncation", "padding"))
            or any(model.get(k) for k in ("dropout", "continuing_subword_prefix",
                                          "end_of_word_suffix", "ignore_merges"))
            or not all(t["special"] for t in parts.get("added_tokens", []))):
        return None
    vocab = model["vocab"]
    merged = [vocab["".join(m).replace(" ", "")] for m in model["merges"]]
    # Bytes that do not print are written as the characters from 256 on.
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    values = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    if merged != list(range(256, len(vocab))) or {vocab.get(c) for c in values} != set(range(256)):
        return None
    return {bytes(values[c] for c in token): i for token, i in vocab.items()}


@lru_cache(maxsize=1)
def _encoder(path: str) -> TextEncoder:
    """One encoder for all tasks of a process."""
    return TextEncoder(path)


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``n_tokens``: the ids that token files hold for each row, with the end id."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in slices(batches, "text"):
            counts = [len(encoder.ids(t or "")) + 1 for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64())], ["doc_id", "n_tokens"])

    return texts.mapInArrow(run, f"doc_id {texts.dtypes[0][1]}, n_tokens long")


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID) -> None:
    """Encode every whole text, add ``end_id`` and write the ids to a new folder.

    Null texts are empty, so they have the end id alone.  Rows without an id come first; rows
    with one id follow each other in the order of their texts.  ``tokenizer_file`` must be
    readable wherever tasks run.
    """
    ordered = docs.select(F.col(id_column).cast("long").alias("id"),
                          F.coalesce(F.col(text_column), F.lit("")).alias("text")) \
        .repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text") \
        .withColumn("part", F.spark_partition_id())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        names = [c.split()[0] for c in _CHUNKS.split(", ")]
        kinds = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary()), pa.int32(),
                 pa.int64()]
        ids, held, size, start, part = [], [], 0, 0, 0

        def row() -> pa.RecordBatch:
            values = (ids, [len(h) for h in held], encode_ids(np.concatenate(held)), part, start)
            return pa.RecordBatch.from_arrays(
                [pa.array([v], k) for v, k in zip(values, kinds, strict=True)], names)

        for batch in slices(batches, "text"):
            part = batch.column("part")[0].as_py()
            for doc_id, text in zip(batch.column("id").to_pylist(),
                                    batch.column("text").to_pylist(), strict=True):
                found = np.append(encoder.encode(text), np.uint32(end_id))
                if held and size + len(found) > ROW_IDS:
                    yield row()
                    start += size
                    ids, held, size = [], [], 0
                ids.append(doc_id)
                held.append(found)
                size += len(found)
        if held:
            yield row()

    ordered.mapInArrow(run, _CHUNKS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: ``doc_id``, ``start`` (number of ids before it), ``n_tokens``
    and ``ids`` as little-endian unsigned 32-bit integers."""
    rows = spark.read.schema(_CHUNKS).parquet(path)
    last = rows.groupBy("part").agg(F.sum(F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n")).orderBy("part").collect()
    before, total = {}, 0
    for part, n in last:
        before[part] = total
        total += n

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                raw = decode_ids(row["blocks"]).astype("<u4", copy=False)
                bounds = np.concatenate(([0], np.cumsum(row["lengths"])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()),
                     pa.array(bounds[:-1] + row["start"] + before[row["part"]]),
                     pa.array(row["lengths"], pa.int64()),
                     pa.array([raw[a:b].tobytes() for a, b in
                               zip(bounds, bounds[1:], strict=False)], pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def default_tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

