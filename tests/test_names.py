"""Misspelt diet names against a search over all pairs; the names are made up."""

import random
from platewise.operators.names import closest_names, edit_distance


def _edits(word, letters):
    """All words one edit away, straight from the definition."""
    places = range(len(word) + 1)
    out = {word[:i] + word[i + 1 :] for i in places} | {word[:i] + c + word[i + n :] for i in places for c in letters for n in (0, 1)}
    return out | {word[:i] + word[i + 1] + word[i] + word[i + 2 :] for i in range(len(word) - 1)}


def test_distance_counts_edits_and_swaps():
    assert [edit_distance(*p) for p in (("", ""), ("abc", "acb"), ("ca", "abc"), ("abcd", "badc"), ("x", ""))] == [0, 1, 3, 2, 1]
    assert {w for w in _edits("abba", "ab") if edit_distance("abba", w) > 1} == set()


def test_closest_names_equal_a_search_over_all_pairs(spark):
    draw = random.Random(2)
    word = lambda: "".join(draw.choices("abé", k=draw.randint(0, 6)))
    typed, known = {word() for _ in range(150)}, [(word(), f"Diet {i}") for i in range(12)] + [("abba", "One"), ("abba", "Other")]
    for k in (1, 2):
        got = {r.key: (r.n_edits, r.names) for r in closest_names(
            spark.createDataFrame([(t,) for t in typed], "key string"), spark.createDataFrame(known, "key string, name string"), k).collect()}
        want = {}
        for t in typed:
            least = min(edit_distance(t, key) for key, _ in known)
            if least <= k:
                want[t] = (least, sorted(name for key, name in known if edit_distance(t, key) == least))
        assert got == want
