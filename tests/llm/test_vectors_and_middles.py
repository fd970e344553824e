"""Vector codes, near-duplicate vectors and fill-in-the-middle texts against brute force."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterline.llm import fill_in_middle, near_vectors, queries, vector_codes
from meterline.session import read_table

VECTORS = "vec_id long, embedding array<float>, label int, code string, rep long, error long"


def _vectors() -> list[tuple]:
    """Made-up vectors: clusters of near copies, exact copies, ties and unusable ones."""
    rng = np.random.default_rng(3)
    rows = []
    for _ in range(12):
        centre = rng.normal(size=16)
        for _ in range(rng.integers(1, 30)):
            rows.append((centre + rng.normal(size=16) * rng.choice([0, 0.02, 0.05, 0.2])).tolist())
    rows += [rows[5], rows[5], [0.0] * 16, [-0.0] * 16, None, [None] * 16, [float("nan")] * 16,
             [float("inf")] + [1.0] * 15, [], [1.0] * 16, [2.0] * 16, [1.0] * 8, [3e38] * 16]
    return [(i, v, None if i % 11 == 0 else i % 3, "x", 1, 2) for i, v in enumerate(rows)]


@pytest.fixture(scope="module")
def vectors(spark):
    rows = _vectors()
    return spark.createDataFrame([*rows, rows[7]], VECTORS).repartition(3)


def _usable(vector) -> bool:
    return bool(vector) and all(x is not None and math.isfinite(x) for x in vector)


def _padded(vector) -> list[float]:
    return [*vector, *[0.0] * (16 - len(vector))]


def _lloyd(rows: list, parts: int = 8, entries: int = 16, rounds: int = 6) -> tuple:
    """Codes by measuring every part against every entry in Python integers."""
    limit = vector_codes.LIMIT
    kept = [(r.vec_id, [min(limit, max(-limit, math.floor(4096 * x)))
                        for x in _padded(r.embedding)], r.label)
            for r in sorted(rows, key=lambda r: r.vec_id) if _usable(r.embedding)]
    width = 16 // parts
    cut = [[v[p * width:(p + 1) * width] for _, v, _ in kept] for p in range(parts)]
    books = [part[:entries] for part in cut]

    def nearest(part, book):
        far = [sum((a - b) ** 2 for a, b in zip(part, e, strict=True)) for e in book]
        return far.index(min(far)), min(far)

    for _ in range(rounds):
        for p in range(parts):
            codes = [nearest(x, books[p])[0] for x in cut[p]]
            for e in range(len(books[p])):
                own = [x for x, c in zip(cut[p], codes, strict=True) if c == e]
                if own:
                    books[p][e] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    out = []
    for k, (vec_id, _, label) in enumerate(kept):
        found = [nearest(cut[p][k], books[p]) for p in range(parts)]
        out.append((vec_id, label, "".join(f"{c:02x}" for c, _ in found), sum(d for _, d in found)))
    return sorted(out, key=str), books


def test_vector_codes(vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "LEAF", 4)
    want, books = _lloyd(vectors.collect())
    table, found = vector_codes.compress_vectors(vectors)
    assert found.tolist() == books
    assert sorted((tuple(r) for r in table.collect()), key=str) == want


def test_vector_codes_of_few_vectors(spark, vectors):
    table, books = vector_codes.compress_vectors(vectors.where("vec_id in (1, 2, 3)"))
    assert books.shape == (8, 3, 2) and table.agg(F.sum("error")).first()[0] == 0
    table, books = vector_codes.compress_vectors(spark.createDataFrame([], VECTORS))
    assert table.count() == 0 and books.size == 0


def test_trees_assign_like_distances():
    rng = np.random.default_rng(1)
    for size, entries, width, spread in ((1, 1, 2, 5), (40, 10, 3, 4), (999, 16, 2, 3000),
                                         (999, 16, 8, 2), (333, 7, 1, 100)):
        points = rng.integers(-spread, spread, (size, width))
        book = rng.integers(-spread, spread, (entries, width))
        cuts = vector_codes._cuts(size, vector_codes._levels(size, 8))
        points = points[vector_codes.tree_order(points, cuts)]
        tree = vector_codes.Tree.over(points, cuts)
        code, count, total = vector_codes.nearest_entries(points, tree, book)
        want = np.square(points[:, None] - book).sum(axis=2).argmin(axis=1)
        assert code.tolist() == want.tolist()
        assert count.tolist() == np.bincount(want, minlength=entries).tolist()
        assert all((total[e] == points[want == e].sum(axis=0)).all() for e in range(entries))


def _components(rows: list, least: float) -> list[tuple]:
    ids = [r.vec_id for r in rows]
    reach = [{k} for k in range(len(rows))]
    links = [0] * len(rows)
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            if a.label is None or a.label != b.label or not (_usable(a.embedding)
                                                             and _usable(b.embedding)):
                continue
            x, y = np.array(_padded(a.embedding)), np.array(_padded(b.embedding))
            if x.any() and y.any() and x @ y / np.sqrt(x @ x) / np.sqrt(y @ y) >= least:
                links[i] += 1
                links[j] += 1
                both = reach[i] | reach[j]
                for k in both:
                    reach[k] = both
    return sorted((ids[k], links[k], low := min(ids[m] for m in reach[k]), ids[k] == low)
                  for k in range(len(rows)))


@pytest.mark.parametrize("tile", [7, 4096])
def test_near_vectors(spark, vectors, monkeypatch, tile):
    monkeypatch.setattr(near_vectors, "TILE", tile)
    monkeypatch.setattr(near_vectors, "STRIP", 3)
    found = near_vectors.near_vectors(vectors)
    assert sorted(tuple(r) for r in found.collect()) == _components(vectors.collect(), 0.98)
    assert near_vectors.near_vectors(vectors.limit(0)).count() == 0
    assert near_vectors.near_vectors(vectors.where("vec_id = 1")).count() == 1


def test_pairs_are_dropped_only_below_the_threshold():
    rng = np.random.default_rng(2)
    rows = near_vectors.unit_rows(np.repeat(rng.normal(size=(20, 40)), 10, axis=0)
                                  + rng.normal(size=(200, 40)) * 0.15)
    axes = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for least in (0.5, 0.97, 0.98):
        i, j = near_vectors.linked_pairs(rows, rows, axes, least)
        a, b = np.nonzero(rows @ rows.T >= least)
        assert set(zip(i.tolist(), j.tolist(), strict=True)) == set(
            zip(a.tolist(), b.tolist(), strict=True))


TEXTS = [None, "", " ", " \n ", "a", "a ", " a", "one two  three\tfour\n", "é ß 漢字 🙂 x " * 40,
         "has <S> inside", "a " * 100_000, "x" * 200_000, "word " * 3 + " " * 70_000 + "end",
         "b\x0bc\x1fd\xa0e f", "<P <P> <"[:5] + " P> <", "same text", "same text"]


def _middle_last(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    n, digest = len(units), hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()
    h = [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    spm = h[3] % 100 < 80
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), output


def test_middles_come_last_and_go_back(spark):
    rows = [(i, t, "clash", 5) for i, t in enumerate(TEXTS * 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, n int")
    found = fill_in_middle.fill_in_middle(docs)
    got = found.withColumn("again", fill_in_middle.original_text()).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=str) == sorted(
        (_middle_last(i, t) for i, t, _, _ in rows), key=str)
    texts = {i: t or "" for i, t, _, _ in rows}
    assert all(r.again == texts[r.doc_id] for r in got)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("numbers", [
    np.arange(0, 200_000, 37), np.arange(5, 150_000), np.arange(1, 300_000, 2),
    np.array([0, 65_535, 65_536, 1_000_000])])
def test_boundaries_are_selected_from_all_kinds_of_containers(numbers):
    found = fill_in_middle.BoundarySet()
    for high in range(int(numbers[-1]) // fill_in_middle.CONTAINER + 1):
        found.add(high, numbers[numbers // fill_in_middle.CONTAINER == high]
                  % fill_in_middle.CONTAINER)
    assert len(found) == len(numbers)
    picks = [*range(0, len(numbers), 97), len(numbers) - 1]
    assert [found.select(k) for k in picks] == numbers[picks].tolist()


def test_label_errors_add_up(spark, odd):
    rows = queries.vector_codes_of(spark, odd).collect()
    labels = {r.vec_id: r.label for r in read_table(spark, odd, "embeddings").collect()}
    sums: dict = {}
    for r in rows:
        sums[labels[r.vec_id]] = sums.get(labels[r.vec_id], 0) + r.error
    assert None in sums and all(r.label_error == sums[labels[r.vec_id]] for r in rows)
