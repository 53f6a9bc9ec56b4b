"""Near-duplicate documents: banded MinHash candidates, odd-sketch estimates, exact confirmation on full sets.

A document's set holds its distinct shingles of consecutive words. Equal sets form one class, so exact copies cost one
entry. Classes that agree in a whole band of MinHash values share a bucket. Their MinHash samples are also folded into
parity bitmaps (odd sketches): the population count of the XOR of two bitmaps estimates a high similarity
closely, and pairs that can't reach the threshold are dropped before any text is read. A second bitmap holds the parities of
the whole set. Two such bitmaps never differ in more bits than the sets in shingles, which bounds the similarity from above:
for all but very long texts, hardly a pair below the threshold is left to compare.

Buckets may hold a large share of the corpus, so pairs are not listed within them. First every member is compared with
the bucket's hub, the member that meets most others over all its bands: among edited copies that is the original. Once those
links have merged most documents, only members still apart from the hub are compared with those of other components, each pair in
the first bucket that both share. Chance of missing a link at similarity 0.8: about 1 in 100,000.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.components import connected_components
from seasonscope.sources.workspace import scratch_folder

BANDS, ROWS = 32, 5
#: MinHash values per document: the first fill the bands, all of them the sketch.
SAMPLES = 320
SKETCH_BITS = 1024
#: An estimate this far below the wanted similarity rules a pair out: more than four standard errors.
MARGIN = 0.12

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.random.default_rng(1).integers(0, 2**63, SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
REMEMBERED_WORDS = 250_000


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Distinct runs of ``size`` words; the whole sequence if there are fewer; none without words."""
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[k:] for k in range(size))))


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _PRIME
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: list[bytes], size: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the shingles."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    each = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    size = min(size, len(words))
    joined = each[: len(each) - size + 1].copy()
    for k in range(1, size):
        joined = mixed(joined) + each[k : len(each) - size + 1 + k]
    return np.unique(mixed(joined))


def minhash(hashes: np.ndarray) -> np.ndarray:
    least = np.full(SAMPLES, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(hashes), 512):
        np.minimum(least, (hashes[at : at + 512, None] * _MULTIPLIERS).min(axis=0), out=least)
    return least


def band_keys(samples: np.ndarray) -> np.ndarray:
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in samples[: BANDS * ROWS].reshape(BANDS, ROWS).T:
        keys = mixed(keys) + column
    return mixed(keys).view(np.int64)


def parities(values: np.ndarray) -> np.ndarray:
    """Parity of how many values fall on each of 1,024 bits, as 16 integers."""
    bits = (values % np.uint64(SKETCH_BITS)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=SKETCH_BITS) & 1).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    return parities(mixed(samples + np.arange(SAMPLES, dtype=np.uint64) * _PRIME))


def most_different_bits(similarity: float) -> int:
    """Bits in which the sketches of two sets of this similarity differ on average."""
    return math.ceil(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def different_bits(left: str, right: str) -> Column:
    return sum(
        (F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k])) for k in range(SKETCH_BITS // 64)), F.lit(0)
    )


def may_be_linked(left: str, right: str, percent: int) -> Column:
    """Whether the bitmaps of two classes (structs ``sketch, parity, n_shingles``) leave room for the similarity."""
    total = F.col(f"{left}.n_shingles") + F.col(f"{right}.n_shingles")
    differ = different_bits(f"{left}.parity", f"{right}.parity")
    return (100 * (total - differ) >= percent * (total + differ)) & (
        different_bits(f"{left}.sketch", f"{right}.sketch") <= most_different_bits(percent / 100 - MARGIN)
    )


def signatures(docs: DataFrame, size: int) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_hashes(words_of(t), size, hashes) for t in batch.column("text").to_pylist()]
            samples = [minhash(s) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([None if s is None else band_keys(s) for s in samples], pa.list_(pa.int64())),
                "sketch": pa.array([None if s is None else odd_sketch(s) for s in samples], pa.list_(pa.int64())),
                "parity": pa.array([parities(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            })

    return docs.select("doc_id", "text").mapInArrow(
        sign,
        "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch array<long>, parity array<long>",
    )


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a, b``) whose full shingle sets reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, set()
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column("text_a").to_pylist(), batch.column("text_b").to_pylist()):
                if text_b != last:
                    last, right = text_b, shingles(words_of(text_b), size)
                left = shingles(words_of(text_a), size)
                both = len(left & right)
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 2, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row of ``docs`` (``doc_id, text``).

    Documents are linked if 100 * shared shingles >= ``percent`` * all shingles of both. ``component_id`` is the
    smallest ``doc_id`` reachable over links, itself included; ``kept`` marks that document. A null or blank text has no
    shingles and no links. Rows that repeat a ``doc_id`` count as one document with several texts. A row without
    ``doc_id`` takes the component of its copies, if any. An empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    folder = scratch_folder(spark, "near-duplicates")

    def kept_at(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = kept_at("signatures", signatures(docs, size))
    classes = kept_at("classes", signed.where("set_key is not null and doc_id is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("id"), F.first("bands").alias("bands"),
        F.first(F.struct("sketch", "parity", "n_shingles")).alias("bitmaps"),
    ))
    members = classes.select("id", F.explode("bands").alias("key"))
    shared = members.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    met = kept_at("met", members.join(shared, "key"))
    meetings = met.groupBy("id").agg(F.sum("n").alias("meetings"))
    hubs = met.join(meetings, "id").groupBy("key").agg(
        F.max(F.struct("meetings", (-F.col("id")).alias("id"))).alias("most")
    ).select("key", (-F.col("most.id")).alias("hub"))
    crowded = kept_at("crowded", met.select("id", "key").join(hubs, "key"))
    texts = kept_at("texts", docs.select("doc_id", "text").join(
        crowded.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_semi"
    ))

    bitmaps = classes.select("id", "bitmaps")
    hub_bitmaps = classes.select(F.col("id").alias("hub"), F.col("bitmaps").alias("hub_bitmaps"))
    stars = crowded.where("id != hub").select("id", "hub").distinct().join(bitmaps, "id").join(hub_bitmaps, "hub").where(
        may_be_linked("bitmaps", "hub_bitmaps", percent)
    ).select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct()
    links = kept_at("links", confirmed(stars, texts, size, percent))
    found = connected_components(links, f"{folder}/components")

    hub_labels = found.select(F.col("id").alias("hub"), F.col("component").alias("hub_component"))
    labelled = kept_at("labelled", crowded.join(found, "id", "left").join(hub_labels, "hub", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"), (F.col("id") == F.col("hub")).alias("is_hub"),
        (F.coalesce("component", "id") != F.coalesce("hub_component", "hub")).alias("is_apart"),
    ))
    unsettled = labelled.where("is_apart").select("key").distinct()
    open_members = kept_at("open", labelled.where("not is_hub").join(unsettled, "key", "left_semi").join(
        classes.select("id", "bitmaps", "bands"), "id"
    ))
    side = lambda name: open_members.select([F.col(c).alias(f"{c}_{name}") for c in open_members.columns])
    rest = side("a").where("is_apart_a").join(
        side("b"),
        (F.col("key_a") == F.col("key_b")) & (F.col("component_a") != F.col("component_b"))
        # Two members that are both apart meet from either side; one of the two meetings is enough.
        & (~F.col("is_apart_b") | (F.col("id_a") < F.col("id_b")))
        & may_be_linked("bitmaps_a", "bitmaps_b", percent)
        # They may share many buckets, and are compared in one of them.
        & (F.array_min(F.array_intersect("bands_a", "bands_b")) == F.col("key_a")),
    ).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
    more = kept_at("more", confirmed(rest, texts, size, percent))
    if not more.isEmpty():
        found = connected_components(links.union(more), f"{folder}/all-components")

    return (
        signed.select("doc_id", "n_shingles", "set_key")
        .join(classes.select("set_key", "id"), "set_key", "left")
        .join(found, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id", "doc_id").alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def without_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``; all columns stay.

    Of rows that repeat a kept ``doc_id``, one stays. Rows without text or shingles stay, and so do all rows without ``doc_id``.
    """
    kept = near_duplicates(docs, size, percent).where("kept").select("doc_id").distinct()
    named = docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.select(*[F.col(f"`{c}`") for c in docs.columns]).union(docs.where("doc_id is null"))
