"""Near duplicates, nearest vectors and benchmark items against brute force."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
from pyspark.sql import functions as F

from seasonscope.llm.components import connected_components
from seasonscope.llm.decontamination import leaked_items, without_leaks
from seasonscope.llm.near_duplicates import (
    BANDS, MARGIN, ROWS, SAMPLES, SKETCH_BITS, most_different_bits, near_duplicates, parities, shingles,
    without_near_duplicates, words_of,
)
from seasonscope.llm.nearest_vectors import block_pairs, in_blocks, nearest_vectors, search_groups
from seasonscope.sources.workspace import scratch_folder

DOCS = "doc_id long, text string, id string"


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), scratch_folder(spark, "components-test"))
    assert {r.id: r.component for r in found.collect()} == {
        **{k: 0 for k in range(41)}, **{k: 100 for k in range(100, 130)}
    }


def edited_copies() -> list[tuple]:
    pick, word = random.Random(3), lambda: "".join(pick.choices("abcdefgh", k=5))
    base = [word() for _ in range(120)]
    rows = []
    for k in range(150):  # copies near the original, but often not near each other
        copy = list(base)
        for at in pick.sample(range(120), pick.randint(0, 14)):
            copy[at] = word()
        rows.append((1000 + k, " ".join(copy), "x"))
    rows += [(k, " ".join(word() for _ in range(60)), "x") for k in range(20)]
    return rows + [(50, None, "x"), (51, " \n", "x"), (52, "One", "x"), (53, "one ", "x"), (54, "one two", "x"),
                   (5, rows[-15][1], "x"), (None, "One", "x")]


def test_parities_never_differ_in_more_bits_than_the_sets_in_values():
    pick = np.random.default_rng(6)
    for size in (0, 1, 30, 900, 20_000):
        left = pick.integers(0, 2**63, size, dtype=np.uint64)
        right = np.concatenate([left[size // 7 :], pick.integers(0, 2**63, size // 9, dtype=np.uint64)])
        bits = np.unpackbits((parities(left) ^ parities(right)).view(np.uint8)).sum()
        assert bits <= len(np.setxor1d(left, right))


def test_chance_of_missing_a_link():
    """Exact, for sketches of two sets of similarity 0.8: each sample that differs flips two random bits."""
    limit, bits = most_different_bits(0.8 - MARGIN), np.arange(SKETCH_BITS + 1)
    differ, missed = np.eye(1, SKETCH_BITS + 1)[0], 0.0
    for samples in range(SAMPLES + 1):
        missed += math.comb(SAMPLES, samples) * 0.2**samples * 0.8 ** (SAMPLES - samples) * differ[limit + 1 :].sum()
        for _ in range(2):
            up, down = differ * (1 - bits / SKETCH_BITS), differ * bits / SKETCH_BITS
            differ = np.append(0, up[:-1]) + np.append(down[1:], 0)
    assert missed + (1 - 0.8**ROWS) ** BANDS < 1e-5


def test_near_duplicate_groups_equal_all_pairs(spark):
    rows = edited_copies()
    sets = [(i, shingles(words_of(t), 2)) for i, t, _ in rows if i is not None]
    group = {i: i for i, _ in sets}
    for (i, a), (j, b) in itertools.combinations(sets, 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted((group[i], group[j]))
            group = {k: low if g == high else g for k, g in group.items()}
    docs = spark.createDataFrame(rows, DOCS).repartition(4)
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert sorted(r.n_shingles for r in found) == sorted(len(shingles(words_of(t), 2)) for _, t, _ in rows)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found)
    assert {r.doc_id: r.component_id for r in found} == group | {None: 52}
    kept = without_near_duplicates(docs, size=2)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(group.values()))
    assert near_duplicates(docs.limit(0)).count() == 0


def test_nearest_vectors_recall_and_odd_rows(spark):
    values = np.random.default_rng(4).normal(size=(3000, 32))
    values[100:400] = values[0]  # a frequent vector: ties go to the smaller id
    odd = [(9001, None), (9002, [0.0] * 32), (9003, [None] * 32), (9004, [float("nan")] * 32), (None, [1.0] * 32)]
    rows = [(k, v.tolist()) for k, v in enumerate(values)] + odd
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    found = nearest_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()
    unit = values / np.linalg.norm(values, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 3000, 50):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        cosine = unit @ unit[query]
        cosine[query] = -2
        assert [rank for rank, *_ in own] == [1, 2, 3, 4, 5]
        assert np.allclose([s for *_, s in own], [cosine[v] for _, v, _ in own])
        hits += len({v for _, v, _ in own} & set(np.argsort(-cosine, kind="stable")[:5].tolist()))
        if query == 0:
            assert [v for _, v, _ in own] == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 60 * 5
    few = vectors.where("vec_id in (50, 51, 52)")
    assert nearest_vectors(few, few.where("vec_id = 50")).count() == 2


def test_blocks_of_vectors_are_never_broadcast(spark):
    rows = spark.createDataFrame([(k, 2, [1.0, float(k)]) for k in range(9)], "id long, dimensions int, vector array<double>")
    pairs = block_pairs(in_blocks(rows).withColumn("group", F.lit(3).cast("long")), in_blocks(rows), 64)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.count() == in_blocks(rows).count() ** 2


def test_search_groups_grow_with_the_index_and_hold_like_numbers_of_blocks():
    assert search_groups(3) == 64 and search_groups(160_000) == 10_000
    for partitions, each in ((8, 8), (100, 100), (3000, 10), (2, 5000)):
        groups = search_groups(partitions * each)
        numbers = np.add.outer(np.arange(partitions), 7919 * np.arange(1, each + 1)).ravel()
        assert np.bincount(numbers % groups).max() <= 2.5 * max(1, partitions * each / groups)


def test_leaked_items_are_found_and_clean_documents_stay(spark):
    pick = random.Random(5)
    vocabulary = ["the", "of", "and"] * 40 + ["".join(pick.choices("abcdefghij", k=4)) for _ in range(400)]
    text = lambda n: " ".join(pick.choices(vocabulary, k=n))
    items = [(k, f"{text(30)}\n{text(3)}") for k in range(40)] + [(90, text(200)), (91, None), (92, " ")]
    docs, expected = [], set()
    for k in range(120):
        body = text(300)
        if k % 4 == 0:
            item = items[k % 41]
            body = f"{text(pick.randint(0, 200))} {item[1].upper().replace(' ', '  ')}! {text(50)}"
            expected.add((k, item[0]))
        docs.append((k, body, "x"))
    docs += [(500, None, "x"), (501, "", "x")]
    table = spark.createDataFrame(docs, DOCS).repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in leaked_items(table, benchmark).collect()} == expected
    clean = without_leaks(table, benchmark)
    assert clean.columns == table.columns and clean.count() == len(docs) - len(expected)
    assert leaked_items(table, benchmark.limit(0)).count() == 0


def test_the_end_of_a_long_item_is_found(spark):
    words = [f"w{k}" for k in range(96)]
    item = " ".join(words[:90]) + "\n" + " ".join(words[90:])
    docs = spark.createDataFrame([(1, "before it " + " ".join(words[26:]) + " after it"), (2, "w1 w2")], "doc_id long, text string")
    found = leaked_items(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 7)]


def test_leaks_between_symbols_and_without_ids(spark):
    random = np.random.default_rng(6)
    item = " ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(50))
    copies = [f"{'intro ' * k} {item.replace(' ', ' | | | ')} outro" for k in range(0, 64, 4)]
    docs = spark.createDataFrame([(None, text) for text in copies] + [(None, "clean"), (None, None)], "doc_id long, text string")
    left = without_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.text for r in left.collect()} == {"clean", None}
