"""The operators of this package applied to a folder of Parquet tables.

Each function takes the session and the folder and returns one row for each document or page,
unless it says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.llm import (
    decontaminate,
    exact_dedup,
    fill_in_middle,
    near_dedup,
    near_vectors,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
    vector_codes,
)
from meterline.llm.storage import stored
from meterline.session import read_table, run_dir

#: Which addresses may enter the corpus.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/"))
REJECT = 0.7


def fold(parts: int) -> Column:
    """The part that a document belongs to when labels are split for testing."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copies of whole texts, and which row of each group stays."""
    return exact_dedup.mark_exact_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their pairs of words."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), width=2)


def token_files_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written to compressed files and read from them: where each
    document starts, its number of tokens and their checksum."""
    path = run_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path,
                                  token_files.default_tokenizer_file())
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def labelled_texts(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """Texts of at most ``rows`` labelled documents, picked by a hash of their ids.

    Labels (``doc_id`` and ``label``) are picked before they meet the texts, so that the few
    ids go to all tasks and no text is shuffled.
    """
    picked = labels.where("label is not null").orderBy(F.xxhash64("doc_id")).limit(rows)
    return stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"),
                  "labelled-texts")


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> toxicity.SentenceModel:
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_sentence_model(
        labelled_texts(docs, labels.where(fold(3) != 1), toxicity.TRAINING_DOCUMENTS))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document and the sentences that cause it; a third of the labels is held
    out."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity_model(spark, docs, data_dir)
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "score",
        (F.col("score") >= REJECT).cast("int").alias("predicted"), "sentences")


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, with their places and how widely they are copied."""
    found = secret_scan.scan_secrets(read_table(spark, data_dir, "documents"))
    return found.withColumn("base", F.sha2("base", 256)).withColumnRenamed("base", "base_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 35 words that repeat anywhere."""
    return substring_dedup.remove_repeated_passages(
        read_table(spark, data_dir, "documents"), size=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each document and benchmark item that share a passage."""
    return decontaminate.find_passages(read_table(spark, data_dir, "documents"),
                                       read_table(spark, data_dir, "benchmark"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may enter the corpus, by rules on all of its addresses."""
    return url_filter.judge_pages(read_table(spark, data_dir, "pages"), URL_RULES)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of each document by rules over text statistics; a quarter of the labels is held
    out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    known = labelled_texts(docs, labels.where(fold(4) != 2), quality.TRAINING_DOCUMENTS)
    model = quality.fit_rule_ensemble(quality.text_statistics(known))
    return quality.text_statistics(docs).select(
        "doc_id", (fold(4) == 2).alias("held_out"), model.score().alias("score")) \
        .withColumn("predicted", (F.col("score") >= REJECT).cast("int"))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Documents dealt out to training sequences by the token ids that token files hold."""
    counts = token_files.count_tokens(docs, token_files.default_tokenizer_file())
    return packing.pack_documents(stored(counts, "token-counts"), F.col("n_tokens"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each piece of a document: its place in a training sequence."""
    return pack_tokens(read_table(spark, data_dir, "documents"))


def vector_codes_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as eight code digits, its error, and the error of all vectors of its label."""
    codes, books = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    codes = stored(codes, "vector-codes")
    numbers = ",".join(map(str, books.ravel().tolist()))
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_vectors.near_vectors(read_table(spark, data_dir, "embeddings"))


def middle_last_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document as a training text whose middle part comes last, and the document made
    from it again, as checksums."""
    texts = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    return texts.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.original_text(), 256).alias("restored_sha256"))
