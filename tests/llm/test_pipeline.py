"""The corpus pipeline from end to end over small tables made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline

WORDS = [f"{a}{b}" for a in ("ba", "ke", "lo", "mi", "nu", "ta", "ve") for b in
         ("dor", "fen", "gal", "hin", "jup", "kas", "lem", "mot")]


def test_pipeline_drops_what_its_stages_reject(spark, scratch):
    rng = random.Random(8)

    def text(n: int = 60) -> str:
        words = rng.choices(WORDS, k=n)
        return ". ".join(" ".join(words[k:k + 10]) for k in range(0, n, 10))

    passage = text(20)
    texts = {i: text() for i in range(300)}
    toxic = {i for i in texts if i % 5 == 0}
    for i in toxic:
        texts[i] += ". you vile thing"
    clean = sorted(set(texts) - toxic)
    texts |= {300: texts[clean[0]].upper(), 301: texts[clean[1]].rsplit(" ", 2)[0],
              302: f"{text()} {passage} {text()}", 303: None, 304: ""}
    docs = [(i, t, "en", "made-up", float(i), "digits") for i, t in texts.items()]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, "
                                "score double, digits string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(300)],
                          "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).select("doc_id").collect()}
    gone = toxic | {clean[0], 301, 302}
    assert packed - {303, 304} == set(texts) - gone - {303, 304}
