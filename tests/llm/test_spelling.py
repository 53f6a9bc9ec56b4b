"""Spelling variants against a comparison of all pairs, on words made up for these tests."""

from __future__ import annotations

from collections import Counter

import numpy as np

from seasonscope.llm.spelling import near_words, spelling_variants


def one_letter_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in counts if one_letter_apart(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: b for w, b in best.items() if counts[b] >= 5 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_all_variants_are_found(spark):
    random = np.random.default_rng(3)
    stems = ["".join(random.choice(list("aenrstéß"), random.integers(6, 9))) for _ in range(60)]
    words = Counter({stem: int(random.integers(1, 200)) for stem in stems})
    for stem in stems * 6:
        at, letter = int(random.integers(len(stem))), str(random.choice(list("aenrstzü")))
        edited = [stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]][int(random.integers(3))]
        words[edited] += int(random.integers(1, 40))
    rows = [(k, f" {w} 1" * n) for k, (w, n) in enumerate(words.items())]
    found = spelling_variants(spark.createDataFrame(rows, "id long, text string").repartition(4)).collect()
    counts = {w: n for w, n in words.items() if len(w) >= 6 and n >= 5}
    assert {tuple(r) for r in found} == expected(counts) and len(found) == len(counts)
    assert sum(r.n_near > 1 for r in found) > 50


def test_chains_of_forms_end_at_their_root(spark):
    rows = [("kilometer " * 625,), ("kilometre " * 5,), ("Kilometr " * 25 + "KILOMETERS " * 125,), ("kilometerss " * 25 + "kilometersss " * 5,)]
    found = {r.word: r for r in spelling_variants(spark.createDataFrame(rows, "text string")).collect()}
    assert found["kilometersss"].form == "kilometerss" and found["kilometersss"].root == "kilometer"
    assert found["kilometer"].form is None and found["kilometer"].root == "kilometer"


def test_odd_texts(spark):
    rows = [(None, 1), ("", 2), ("short words only", 3), ("x" * 100_000, 4), ("ÀÉÎ×÷ÿ " * 5, 5), ("ÀÉÎ×÷ÿ", 5)]
    docs = spark.createDataFrame(rows, "text string, word int")
    assert [tuple(r) for r in spelling_variants(docs).collect()] == [("ÀÉÎ×÷ÿ", None, "ÀÉÎ×÷ÿ", 6, 0, None)]
    assert spelling_variants(docs.limit(0)).collect() == []


def test_keys_of_words_are_never_broadcast(spark):
    words = spark.createDataFrame([("kilometer", 9), ("kilometre", 5)], "word string, n long")
    assert "Broadcast" not in near_words(words, 6)._jdf.queryExecution().executedPlan().toString()
