"""Close vectors, whitening and spelling variants against brute force, on rows made up here."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from platewise.llm import close_vectors, spelling, whitening

SCHEMA = "vec_id long, embedding array<float>, links string, node int"


def _links_by_brute_force(rows, width, similarity):
    """Links and smallest reachable id per row, by its place."""
    usable = [v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v) and any(v) for _, v in rows]
    units = [np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) if ok else None for (_, v), ok in zip(rows, usable)]
    near = [[j for j in range(len(rows)) if usable[i] and usable[j] and i != j and units[i] @ units[j] >= similarity] for i in range(len(rows))]
    smallest = [key for key, _ in rows]
    changed = True
    while changed:
        changed = False
        for i, others in enumerate(near):
            least = min([smallest[i], *(smallest[j] for j in others)])
            changed |= least < smallest[i]
            smallest[i] = least
    return sorted((key, len(others), least) for (key, _), others, least in zip(rows, near, smallest))


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    spread = rng.standard_normal((150, 12))
    middle = rng.standard_normal(12)
    crowd = middle + rng.standard_normal((120, 12)) * 0.22
    rows = [(i, v.tolist()) for i, v in enumerate(np.vstack([spread, crowd, crowd[:1].repeat(60, axis=0), crowd[:5] * 3]), 10)]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0] * 3]
    return rows + [(900 + i, v) for i, v in enumerate(odd)] + [(10, rows[0][1]), (11, rows[140][1])]


@pytest.mark.parametrize("block_bytes", [close_vectors.BLOCK_BYTES, 900])
def test_links_and_groups_equal_brute_force(spark, vectors, block_bytes):
    table = spark.createDataFrame([(*row, "x", 1) for row in vectors], SCHEMA).repartition(5)
    found = close_vectors.find_close_vectors(table, block_bytes=block_bytes)
    assert sorted(map(tuple, found.collect())) == _links_by_brute_force(vectors, 12, 0.95)


def test_early_stop_loses_no_pair_in_small_tiles():
    rng = np.random.default_rng(6)
    values = rng.standard_normal((300, 16)) * np.linspace(2, 0.1, 16)
    values /= np.linalg.norm(values, axis=1, keepdims=True)
    side = close_vectors.Side(values)
    found = {frozenset((int(a), int(b))) for i, j in close_vectors.close_pairs(side, side, 0.9, tile=32) for a, b in zip(i, j)}
    i, j = np.nonzero(np.triu(values @ values.T >= 0.9, 1))
    assert found == {frozenset(pair) for pair in zip(i.tolist(), j.tolist())} and found


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.0, 0.0]), (2, [0.0, 0.0])]])
def test_vectors_without_direction_stand_alone(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, close_vectors.find_close_vectors(table).collect())) == [(key, 0, key) for key, _ in rows]


def test_whitened_whole_numbers_with_large_means(spark):
    rng = np.random.default_rng(7)
    values = (rng.standard_normal((400, 9)) * np.arange(5, 14) * 10 + 1_000_000).astype(np.int64)
    rows = [(i, v.tolist(), "old") for i, v in enumerate(values)]
    odd = [(1000, None, "old"), (1001, [None] + [1] * 8, "old"), (1002, [1, 2], "old")]
    table = spark.createDataFrame(rows + odd, "vec_id long, x array<long>, whitened string").repartition(4)
    model = whitening.fit_whitening(table, "x", 4)
    assert model.n == 400 and model.sums.tolist() == values.sum(axis=0).tolist()
    centred = values - values.mean(axis=0)
    found, axes = np.linalg.eigh(centred.T @ centred / len(values))
    assert np.allclose(model.explained, found[::-1][:4] / found.sum(), rtol=1e-12)
    got = {r.vec_id: r.whitened for r in whitening.whiten(table, model, "x").collect()}
    assert [got.pop(k) for k in (1000, 1001, 1002)] == [None] * 3
    want = centred @ axes[:, ::-1][:, :4] / np.sqrt(found[::-1][:4])
    got = np.array([got[i] for i in range(400)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-9)
    assert whitening.identity_error(table, model, "x") < 1e-12


def test_eigenpairs_in_a_space_much_wider_than_searched():
    rng = np.random.default_rng(8)
    axes = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.concatenate([[50, 20, 20, 19.99, 10], rng.uniform(0, 9, 295)])
    matrix = (axes * values) @ axes.T
    calls = []
    found, vectors = whitening.leading_eigenpairs(lambda t: calls.append(1) or matrix @ t, 300, 5)
    assert np.allclose(found, values[:5], rtol=1e-13)
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-12 * 50
    assert np.allclose(vectors.T @ vectors, np.eye(5), atol=1e-13) and len(calls) < 200


@pytest.mark.parametrize("rows, left", [([], 0), ([(1, None)], 0), ([(1, [1.0, 2.0])] * 3, 0), ([(1, [1.0, 2.0]), (2, [1.0, 4.0])], 1)])
def test_components_without_variance_are_left_out(spark, rows, left):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    model = whitening.fit_whitening(table)
    assert model.axes.shape[1] == left and whitening.identity_error(table, model) < 1e-12
    sizes = [None if r.whitened is None else len(r.whitened) for r in whitening.whiten(table, model).collect()]
    assert sizes == [None if v is None else left for _, v in rows]


def _edits(word, letters):
    places = range(len(word) + 1)
    out = {word[:k] + word[k + 1 :] for k in places} | {word[:k] + c + word[k + more :] for k in places for c in letters for more in (0, 1)}
    return out - {word}


def test_near_words_equal_brute_force_whatever_the_groups(spark):
    draw = random.Random(9)
    words = {"".join(draw.choices("abé", k=draw.randint(6, 9))) for _ in range(500)} | {"a" * 3000, "a" * 3001, "zzzzzz"}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    want = {(w, v) for w in words if len(w) < 100 for v in _edits(w, "abéz") & words}
    want |= {("a" * 3000, "a" * 3001), ("a" * 3001, "a" * 3000)}
    for group_words in (20, 20_000):
        found = spelling.find_near_words(table, group_words=group_words).collect()
        assert {(r.word, r.near) for r in found} == want and len(found) == len(want)


def test_rare_words_follow_frequent_forms_to_their_root(spark):
    counts = {"yoghurt": 500, "yogurt": 100, "yogurd": 10, "yogurz": 20, "yogurx": 20, "butter": 9, "better": 9, "alone": 3, "single": 7}
    rows = spark.createDataFrame(list(counts.items()), "word string, n long").where("length(word) >= 6")
    found = {r.word: tuple(r)[1:] for r in spelling.group_variants(rows).collect()}
    assert found == {
        "yoghurt": (None, "yoghurt", 500, 1, None), "yogurt": ("yoghurt", "yoghurt", 100, 4, 500),
        "yogurd": ("yogurt", "yoghurt", 10, 3, 100), "yogurz": ("yogurt", "yoghurt", 20, 3, 100),
        "yogurx": ("yogurt", "yoghurt", 20, 3, 100), "butter": (None, "butter", 9, 1, None),
        "better": (None, "better", 9, 1, None), "single": (None, "single", 7, 0, None),
    }
    assert spelling.group_variants(rows.limit(0)).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Crème-CRÈME crème1crème", None, "", "Łcrèmeł \U0001f600crème퟿", "crè\nme × x×crème"]
    table = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    found = spelling.count_words(table, min_length=2, min_count=1)
    assert {r.word: r.n for r in found.collect()} == {"crème": 5, "crÈme": 1, "crè": 1, "me": 1, "x×crème": 1}
