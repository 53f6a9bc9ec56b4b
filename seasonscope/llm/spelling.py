"""Spelling variants: words one letter apart, found by PartEnum signatures over their letters.

A word's letters, without their order, form a binary vector: one dimension for the first a, one for the second a, and so on.
One inserted, deleted or replaced letter changes two dimensions at most. The alphabet is partitioned into two halves of four
parts each. Of two changes, one half holds one at most, and that half is equal once the right part is left out. So each word
gets eight signatures, a half without one of its parts, and every pair of variants agrees in one of them.

Unrelated words often share some letters too. Variants also have their first or their last half in common, letter by
letter, so that half is part of the join key: the groups stay small however large the vocabulary is. Joined pairs are verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.sources.workspace import scratch_folder

#: a-z from frequent to rare, so that dealing them out in turn gives parts of similar weight.
_BY_FREQUENCY = "etaoinshrdlucmfwypvbgkjqxz"
_ACCENTED = "".join(map(chr, range(0xC0, 0x100)))
HALVES, PARTS = 2, 4
#: Different words a task counts before it hands them on.
COUNTED_WORDS = 500_000


def word_counts(docs: DataFrame, letters: int) -> DataFrame:
    """``word, n``: uses of every run of at least ``letters`` letters (A-Z, a-z, U+00C0 to U+00FF), with A-Z in lower case."""
    run = re.compile(f"[a-zÀ-ÿ]{{{letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                lowered = (text.as_py() or "").encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
                counts.update(run.findall(lowered))
                if len(counts) > COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    def rows(counts: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], names=["word", "n"]
        )

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letters_outside(half: int, left_out: int) -> str:
    """All letters that the signature of one half without one of its parts ignores."""
    places = [*enumerate(_BY_FREQUENCY), *((ord(letter), letter) for letter in _ACCENTED)]
    return "".join(
        letter for place, letter in places if place % HALVES != half or place // HALVES % PARTS == left_out
    )


def near_words(words: DataFrame, letters: int) -> DataFrame:
    """``word, near, near_n`` of all words in ``words`` (``word, n``) that differ by exactly one letter, from both sides."""
    size = F.length("word")
    ordered = F.array_join(F.array_sort(F.split("word", "")), "")
    signatures = F.array(*[
        F.concat(F.lit(f"{half}{part}"), F.translate(ordered, letters_outside(half, part), ""))
        for half in range(HALVES) for part in range(PARTS)
    ])
    # ``least`` is the length of the shorter word of a pair: this word's own, or one less.
    keyed = words.select("word", "n", size.alias("size"), signatures.alias("signatures"), F.explode(
        F.filter(F.array(size, size - 1), lambda least: least >= letters)
    ).alias("least")).select("word", "n", "size", "least", "signatures", F.explode(F.array(
        F.concat(F.lit("<"), F.substring("word", F.lit(1), F.floor(F.col("least") / 2).cast("int"))),
        F.concat(F.lit(">"), F.expr("right(word, least - least div 2)")),
    )).alias("end")).select(
        "word", "n", "size", "least", F.explode("signatures").alias("signature"), "end"
    ).select("word", "n", "size", "least", F.xxhash64("least", "end", "signature").alias("key"))
    shorter = keyed.where("size = least").select("key", F.col("word").alias("a"), F.col("n").alias("a_n"), F.col("size").alias("a_size"))
    longer = keyed.select("key", F.col("word").alias("b"), F.col("n").alias("b_n"), F.col("size").alias("b_size"))
    # Size estimates ignore that each word has many keys, and would have them all broadcast.
    pairs = shorter.join(longer.hint("merge"), "key").where(
        ((F.col("b_size") > F.col("a_size")) | (F.col("a") < F.col("b"))) & (F.levenshtein("a", "b", 1) == 1)
    ).select("a", "a_n", "b", "b_n").distinct()
    return pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")),
    )).alias("pair")).select("pair.*")


def spelling_variants(docs: DataFrame, letters: int = 6, uses: int = 5, times: int = 5) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of every word with at least ``letters`` letters and ``uses`` uses in ``docs``.

    ``n_near`` counts the words one letter apart. The most frequent of them (of equals, the first by code points) is the
    word's ``form`` if it is used at least ``times`` as often, with ``form_n`` uses; else both are null. ``root`` is where the
    forms of forms end, the word itself if it has none. Only ``text`` is read: null and empty texts hold no words, repeated rows
    count each, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "spelling")
    word_counts(docs, letters).where(F.col("n") >= uses).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = near_words(words, letters).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    )
    is_form = -F.col("best.less") >= times * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Every pass doubles the steps taken; counts grow with each step, so chains are short and never closed.
    roots, step = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).write.parquet(f"{folder}/roots-{step}")
        reached = spark.read.parquet(f"{folder}/roots-{step}")
        roots, step = reached.select("word", "root"), step + 1
        if reached.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
