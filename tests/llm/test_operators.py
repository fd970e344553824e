"""The corpus operators against brute force on small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from meterline.llm import (
    decontaminate,
    exact_dedup,
    near_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    token_files,
    toxicity,
    url_filter,
)
from meterline.llm.components import connected_components
from meterline.llm.id_coder import decode_ids, encode_ids
from meterline.llm.words import word_hashes

SCHEMA = "doc_id long, text string, source string, rep long, label int"


def _texts() -> list[str | None]:
    """Texts with copies, near copies, runs, blanks and one of many words."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    out = [" ".join(rng.choices(words, k=rng.choice([1, 3, 8, 40, 90]))) for _ in range(60)]
    for text in out[:20]:
        parts = text.split()
        parts[rng.randrange(len(parts))] = "changed"
        out += [text.upper(), " ".join(parts)]
    return [*out, None, "", " \n ", "a " * 100, "b", "é ß " * 20, "x" * 3_000_000, out[5]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 7, i % 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "only here", None, None, None)],
                                 SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _lower(text: str | None) -> bytes:
    return (text or "").encode().lower()


def test_trie_spills_and_keeps_every_text():
    rng = random.Random(1)
    texts = [bytes(rng.choices(b"ab", k=rng.randrange(9))) * 30 for _ in range(2000)]
    trie = exact_dedup.PatriciaTrie(most_bytes=2000)
    for i, text in enumerate(texts):
        trie.insert(text, i)
        if trie.full():
            trie.spill()
    expected = {t: (i, texts.count(t)) for i, t in enumerate(texts)}
    found = list(trie.drain())
    assert len(found) == len(expected)
    assert {t: (owner, n) for t, owner, n in found} == expected


def test_exact_duplicates(docs, empty):
    rows = docs.collect()
    groups = Counter(_lower(r.text) for r in rows)
    largest = {}
    for r in rows:
        key = _lower(r.text)
        largest[key] = max(largest.get(key, -1), -1 if r.doc_id is None else r.doc_id)
    text = {r.doc_id: _lower(r.text) for r in rows}
    found = exact_dedup.mark_exact_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        key = text[r.doc_id]
        assert r.group_size == groups[key]
        assert (-1 if r.keep_id is None else r.keep_id) == largest[key]
        assert r.kept == (r.doc_id == r.keep_id)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(_lower(r.text) for r in kept.collect()) == sorted(groups)
    assert exact_dedup.mark_exact_duplicates(empty).count() == 0


def test_near_duplicates(docs, empty):
    rows = [(r.doc_id, _lower(r.text).split()) for r in docs.collect()]
    sets = [(i, {tuple(w[k:k + 2]) for k in range(max(1, len(w) - 1))} if w else set())
            for i, w in rows]
    root = {i: i for i, _ in sets}

    def top(i):
        return i if root[i] == i else top(root[i])

    for a, x in sets:
        for b, y in sets:
            if a is not None and b is not None and x and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    found = near_dedup.near_duplicates(docs, width=2).collect()
    assert len(found) == len(rows)
    for r in found:
        assert r.component_id == top(r.doc_id)
        assert r.n_shingles == len(dict(sets)[r.doc_id])
    assert near_dedup.near_duplicates(empty).count() == 0


@pytest.mark.parametrize(("members", "width", "block"), [(150, 2, 1024), (3000, 5, 200)])
def test_large_group_of_near_copies(spark, monkeypatch, members, width, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng = random.Random(3)
    base = [f"v{i}" for i in range(120)]
    texts = []
    for _ in range(members):
        words = list(base)
        for _ in range(rng.randrange(12 if width == 2 else 7)):
            words[rng.randrange(120)] = f"n{rng.randrange(40)}"
        texts.append(" ".join(words))
    sets = [set(zip(*(t.split()[k:] for k in range(width)), strict=False)) for t in texts]
    number = {x: i for i, x in enumerate(sorted(set().union(*sets)))}
    has = np.zeros((members, len(number)), np.float32)
    for row, found in zip(has, sets, strict=True):
        row[[number[x] for x in found]] = 1
    both, size = has @ has.T, has.sum(axis=1)
    linked = 100 * both >= 80 * (size[:, None] + size - both)
    root = np.arange(members)
    while (lower := np.where(linked, root, members).min(axis=1)).tolist() != root.tolist():
        root = lower
    found = near_dedup.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), width=width)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(root.tolist()))


def test_components(spark):
    edges = [(i, i + 1) for i in range(30)] + [(50, 60), (60, 50), (70, 70), (None, 1)]
    found = connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.vertex: r.root for r in found} == {**{i: 0 for i in range(1, 31)}, 60: 50}


def test_repeated_passages(docs, empty):
    rows = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = Counter(tuple(w[k:k + 7]) for _, w in rows for k in range(len(w) - 6))
    expected = Counter()
    for i, w in rows:
        gone = {k + j for k in range(len(w) - 6) if seen[tuple(w[k:k + 7])] > 1 for j in range(7)}
        expected[i, len(w), len(gone),
                 b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    found = substring_dedup.remove_repeated_passages(docs, size=7).collect()
    assert Counter(map(tuple, found)) == expected
    assert substring_dedup.remove_repeated_passages(empty).count() == 0


def test_equal_windows_have_equal_symbols_wherever_they_stand():
    rng = np.random.default_rng(6)
    for size in (7, 20, 35):
        seen = {}
        for _ in range(150):
            passage = np.repeat(rng.integers(1, 9, size), rng.integers(1, 4, size))[:size]
            for _ in range(4):
                # The passage begins and ends inside runs of different lengths.
                text = np.concatenate((
                    rng.integers(1, 9, 5), np.repeat(passage[0], rng.integers(0, 4)), passage,
                    np.repeat(passage[-1], rng.integers(0, 4)), rng.integers(1, 9, 5)))
                found, _ = substring_dedup.window_symbols(text.astype(np.uint64), size)
                for k, symbol in enumerate(found.tolist()):
                    assert seen.setdefault(tuple(text[k:k + size].tolist()), symbol) == symbol


def test_benchmark_passages(spark, docs, empty):
    rng = random.Random(2)
    items = [" ".join(f"q{rng.randrange(500)}" for _ in range(20)) for _ in range(10)]
    leaks = []
    for i, item in enumerate(items):
        words = item.split()
        for k in rng.sample(range(20), 2):
            words[k] = "other"
        leaks.append((1000 + i, "before " * 30 + " ".join(words) + " after", None, None, None))
    benchmark = spark.createDataFrame([*enumerate(items), (99, None), (98, "")],
                                      "item_id long, text string")
    found = decontaminate.find_passages(docs.union(spark.createDataFrame(leaks, SCHEMA)), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1000 + i, i) for i in range(10)}
    kept = decontaminate.drop_contaminated(
        docs.union(spark.createDataFrame(leaks, SCHEMA)), benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count()
    assert decontaminate.find_passages(empty, benchmark).count() == 0
    assert decontaminate.find_passages(docs, benchmark.limit(0)).count() == 0


def test_benchmark_items_of_any_length_are_found():
    for size in range(1, 15):
        item = [f"q{k}" for k in range(size)]
        span = min(size, 13)
        texts = []
        for changed in combinations(range(span), span - -(-80 * span // 100)):
            words = ["other" if k in changed else w for k, w in enumerate(item[:span])]
            texts.append(" ".join(["before", *words, "after"]).encode())
        finder = decontaminate.PassageFinder([(1, " ".join(item))], 13, 80)
        found = {text for text, *_ in finder.find(*word_hashes(texts))}
        assert found == set(range(len(texts))), size


def test_coded_ids_round_trip():
    rng = np.random.default_rng(0)
    for ids in (np.zeros(0, int), np.zeros(5000, int), rng.integers(0, 2**24 - 1, 3000),
                np.arange(4097), rng.integers(0, 50_000, 2048)):
        blocks = encode_ids(ids)
        assert (decode_ids(blocks) == ids).all()
    damaged = bytearray(blocks[0])
    damaged[40] ^= 1
    with pytest.raises(ValueError):
        decode_ids([bytes(damaged)])


def test_token_files_hold_the_ids_of_all_texts_in_order(spark, docs, scratch):
    file = token_files.default_tokenizer_file()
    tokenizer = Tokenizer.from_file(file)
    path = f"{scratch}/token-files"
    token_files.write_token_files(docs.where("doc_id is not null"), path, file)
    expected, start = [], 0
    rows = [(r.doc_id, r.text or "") for r in docs.where("doc_id is not null").collect()]
    for doc_id, text in sorted(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.read_token_files(spark, path).collect()
    assert sorted((r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found) == expected


def test_secrets(spark, empty):
    # Made-up credentials.
    key, opaque = "AKIA" + "A1" * 8, "Zz9" * 9
    rows = [(1, f"é password = '{'a' * 9}' {key}", "a", None, None),
            (2, f"token: short {'0f' * 16} {opaque}", "b", None, None), (3, None, None, None, None)]
    rows += [(10 + i, f"Secret:{'b' * 8} {opaque[::-1]}", f"o{i}", None, None) for i in range(4)]
    found = {r.doc_id: r for r in secret_scan.scan_secrets(
        spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].base == "assign:2:23,access:25:45" and found[1].n_live == 2
    assert found[2].base == "hex:13:45" and found[2].spans == "hex:13:45,opaque:46:73"
    assert found[3].spans == "" and found[3].n_assign == 0
    assert found[10].spans == "assign:0:15" and found[10].n_copied == 1
    assert secret_scan.scan_secrets(empty).count() == 0


def test_url_rules_reach_other_addresses(spark):
    rows = [(1, "http://A.example/x?q#f", None), (2, "https://b.org/", None), (3, None, None),
            (4, "http://c.org/r", '<link rel="canonical" href="http://bad.net/p">'),
            (5, "http://bad.net/p", ""), (6, "no address", "x"), (7, "http://www.bad.net/p", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: r for r in url_filter.judge_pages(
        pages, [("block", "bad.net/"), ("allow", "www.bad.net/q")]).collect()}
    assert (found[1].host, found[1].path, found[1].rule) == ("a.example", "/x", None)
    assert [found[i].verdict for i in range(1, 8)] == \
        ["allow", "allow", "allow", "block", "block", "allow", "block"]


def test_packing(docs, empty):
    found = packing.pack_documents(docs, F.length("text"), capacities=(64, 256)).toPandas()
    bins = found.groupby("sequence")
    assert (bins.n_tokens.sum() <= bins.capacity.first()).all()
    assert found.n_tokens.sum() == sum(len(r.text or "") for r in docs.collect())
    assert all((g.sort_values("offset").n_tokens.cumsum().shift(fill_value=0)
                == g.sort_values("offset").offset).all() for _, g in bins if (g.n_tokens > 0).all())
    assert packing.pack_documents(empty, F.length("text")).count() == 0


def test_new_sequences_get_the_length_that_pieces_can_fill():
    bins, offsets, sizes = packing.pack_lengths([4000, 2100, 2100, 2100])
    assert (bins, offsets, sizes) == ([0, 1, 1, 1], [0, 0, 2100, 4200], [4096, 8192])
    assert packing.pack_lengths([0, 0, 500])[2] == [512]


def test_packed_lengths_are_those_of_the_token_files(spark, docs, scratch):
    path = token_files.default_tokenizer_file()
    token_files.write_token_files(docs, f"{scratch}/ids", path)
    written = token_files.read_token_files(spark, f"{scratch}/ids").collect()
    packed = corpus_pipeline.pack(spark, docs, "").groupBy("doc_id").agg(F.sum("n_tokens").alias("n"))
    expected = Counter()
    for r in written:
        expected[r.doc_id] += r.n_tokens
    assert {r.doc_id: r.n for r in packed.collect()} == expected


def test_encoder_gives_the_ids_of_its_file():
    path = token_files.default_tokenizer_file()
    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    encoder = token_files.TextEncoder(path)
    for text in (*_texts(), "a  b \n c\n\n d ", "it's 12345 <|endoftext|>!",
                 "\u4e2d\u6587 \U0001f600\0 x", " " * (1 << 18), " " * 2_000_000 + "x"):
        assert encoder.encode(text or "").tolist() == \
            plain.encode(text or "", add_special_tokens=False).ids


def test_toxic_sentences(spark, docs, empty):
    rng = random.Random(4)
    rows = []
    for i in range(400):
        sentences = [" ".join(rng.choices(["one", "two", "three", "four"], k=5)) for _ in range(4)]
        if i % 4 == 0:
            sentences[2] += " vile"
        rows.append((i, ". ".join(sentences), None, None, int(i % 4 == 0)))
    train = spark.createDataFrame(rows, SCHEMA)
    model = toxicity.fit_sentence_model(train)
    for r in toxicity.score_toxicity(train, model).collect():
        assert (r.score >= 0.7) == (r.label == 1)
        assert all("vile" in r.text[s.start:s.end] for s in r.sentences)
    assert toxicity.score_toxicity(docs, model).count() == docs.count()
    clashing = docs.withColumn("score", F.lit("x")).withColumn("sentences", F.lit(1))
    assert toxicity.score_toxicity(clashing, model).agg(F.max("score")).first()[0] < 0.7
    assert toxicity.fit_sentence_model(empty).weights == {}


def test_quality_rules(spark, docs, empty):
    rows = [(i, ("good plain words here " if i % 2 else "BAD $$$ || ") * (3 + i % 7), None, None,
             i % 2) for i in range(200)]
    statistics = quality.text_statistics(spark.createDataFrame(rows, SCHEMA))
    model = quality.fit_rule_ensemble(statistics)
    for r in statistics.withColumn("score", model.score()).collect():
        assert (r.score >= 0.7) == (r.label == 1)
    assert quality.text_statistics(docs).where(model.score().between(0, 1)).count() == docs.count()
    assert quality.fit_rule_ensemble(quality.text_statistics(empty)).weights == []
    clashing = quality.text_statistics(docs.withColumn("digits", F.lit("x")))
    assert sorted(clashing.columns) == sorted(quality.text_statistics(docs).columns)


def test_long_words_are_hashed_whole():
    texts = [b"a" * 2_000_000 + b" b c", b"", b"c " * 700_000, b"b"]
    hashes, bounds = word_hashes(texts)
    assert np.diff(bounds).tolist() == [len(t.split()) for t in texts]
    assert hashes[1] == hashes[-1] and hashes[2] == hashes[3]
