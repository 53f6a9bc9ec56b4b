"""Document quality without hand-made labels: heuristic labellers, a model of their accuracies, and a linear scorer.

Each labeller votes for good, bad or nothing. Labellers overlap and err, so expectation-maximisation estimates how often
each is right and gives every combination of votes a probability of being good. It needs only the number of documents
per combination, which Spark counts over the whole corpus. These probabilities are the training labels of a linear
model over hashed words and word shapes, which then scores every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GOOD, BAD, NO_VOTE = 1, 0, 2
BUCKETS = 1024
#: About so many documents, drawn at random, train the scorer.
TRAINING_DOCUMENTS = 5000
#: Added to a document's number of words, so that a few words alone say little.
PRIOR_WORDS = 5
_REMEMBERED_WORDS = 250_000
_ENDING = re.compile(r"[^\w\s]+\Z")


class WordCodes(dict):
    """What is known of a word, packed into one integer; remembers a fixed number of words.

    From the lowest bit: length (10 bits), characters that are no letters or digits (10), whether it is in upper case, has no
    letter or digit, ends unlike prose (1 each), bucket of its shape (10), hash of the word (30).
    """

    def __missing__(self, word: str) -> int:
        symbols = len(word) - sum(map(str.isalnum, word))
        ending = _ENDING.search(word)
        shape = "".join(
            "A" if c.isupper() else "a" if c.isalpha() else "0" if c.isdigit() else c for c in word[:2] + word[-2:]
        )
        flags = (
            (len(word) > 1 and word.isupper())
            | (symbols == len(word)) << 1
            | bool(ending and (len(ending[0]) > 1 or ending[0] not in ".,;:!?)\"'”»…")) << 2
        )
        known = lambda text: zlib.crc32(text.encode("utf-8", "surrogatepass"))
        code = (
            min(len(word), 1023) | min(symbols, 1023) << 10 | flags << 20
            | known(shape) % BUCKETS << 23 | known(word) % (1 << 30) << 33
        )
        if len(self) < _REMEMBERED_WORDS:
            self[word] = code
        return code

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), dtype=np.int64, count=len(words))


@dataclass(frozen=True)
class Shares:
    """What the labellers look at, mostly as shares of a document's words."""

    words: int
    upper: float
    symbols: float
    repeated: float
    distinct: float
    letterless: float
    odd_endings: float
    length: float

    @classmethod
    def of(cls, codes: np.ndarray) -> Shares:
        n, size = len(codes), int((codes & 1023).sum())
        flag = lambda bit: np.count_nonzero(codes & (1 << bit)) / n
        return cls(
            n, flag(20), int((codes >> 10 & 1023).sum()) / size, np.count_nonzero(codes[1:] == codes[:-1]) / n,
            len(np.unique(codes)) / n, flag(21), flag(22), size / n,
        )


def between(value: float, good: float, bad: float) -> int:
    """Good up to one limit, bad from the other, no vote between them."""
    return GOOD if value <= good else BAD if value >= bad else NO_VOTE


LABELLERS: tuple[Callable[[Shares], int], ...] = (
    lambda s: between(s.upper, 0.1, 0.3),
    lambda s: between(s.symbols, 0.1, 0.2) if s.words >= 10 else NO_VOTE,
    lambda s: between(s.repeated, 0.05, 0.2),
    lambda s: between(1 - s.distinct, 0.7, 0.9) if s.words >= 50 else NO_VOTE,
    lambda s: between(s.letterless, 0.05, 0.2),
    lambda s: between(s.odd_endings, 0.05, 0.25) if s.words >= 10 else NO_VOTE,
    lambda s: BAD if not 2 <= s.length <= 15 else NO_VOTE,
)


def votes(codes: np.ndarray) -> str:
    """One digit per labeller; a document without words gets a bad vote from each."""
    return "".join(str(f(s)) for s in [Shares.of(codes)] for f in LABELLERS) if len(codes) else str(BAD) * len(LABELLERS)


def probabilities_of_good(counts: dict[str, int], passes: int = 100) -> dict[str, float]:
    """Probability of being good for each combination of votes, by expectation-maximisation.

    Texts are good or of one of several bad kinds, as many as there are labellers, because each labeller knows some kinds
    only. The model has the share of each kind and how often each labeller's votes on it are bad; a labeller without a vote
    says nothing. It starts with every bad vote halving the chance of being good and pointing to that labeller's kind.
    """
    patterns = sorted(counts)
    n = np.array([counts[p] for p in patterns], dtype=float)
    cast = np.array([[int(v) for v in p] for p in patterns])
    one_hot = (cast[:, :, None] == [BAD, GOOD]).astype(float)
    bad = (cast == BAD) + 1e-3
    good = np.where((cast == BAD).any(axis=1), 0.5 ** (1 + (cast == BAD).sum(axis=1)), 0.95)
    kinds = np.column_stack([good, (1 - good)[:, None] * bad / bad.sum(axis=1, keepdims=True)])
    for _ in range(passes):
        weights = n[:, None] * kinds
        rates = np.einsum("pk,plv->klv", weights, one_hot) + 0.1
        rates /= rates.sum(axis=2, keepdims=True)
        share = (weights.sum(axis=0) + 0.1) / (n.sum() + 0.1 * kinds.shape[1])
        likelihood = np.log(share) + np.einsum("plv,klv->pk", one_hot, np.log(rates))
        kinds = np.exp(likelihood - likelihood.max(axis=1, keepdims=True))
        kinds /= kinds.sum(axis=1, keepdims=True)
    return dict(zip(patterns, kinds[:, 0].tolist(), strict=True))


def hashed(codes: np.ndarray) -> np.ndarray:
    """Feature vector of a document: shares of hashed words and of shapes, and of words that repeat the one before."""
    vector = np.zeros(2 * BUCKETS + 1, dtype=np.float32)
    vector[:BUCKETS] = np.bincount((codes >> 33) % BUCKETS, minlength=BUCKETS)
    vector[BUCKETS:-1] = np.bincount((codes >> 23) % BUCKETS, minlength=BUCKETS)
    vector[-1] = 4 * np.count_nonzero(codes[1:] == codes[:-1])
    return vector / (len(codes) + PRIOR_WORDS)


def trained_weights(vectors: np.ndarray, labels: np.ndarray, steps: int = 120, penalty: float = 1e-4) -> np.ndarray:
    """Logistic regression on soft labels (Adam, all rows per step); the last weight is the intercept."""
    weights, mean, square = (np.zeros(vectors.shape[1] + 1, dtype=np.float32) for _ in range(3))
    labels = labels.astype(np.float32)
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(vectors @ weights[:-1] + weights[-1], -30, 30))) - labels
        gradient = np.append(error @ vectors / len(labels) + penalty * weights[:-1], error.mean())
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        weights -= 0.3 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def quality_weights(docs: DataFrame, sample: int = TRAINING_DOCUMENTS, seed: int = 11) -> np.ndarray:
    """Weights of the scorer for the texts of ``docs``; votes are counted over all of them."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            cast = [votes(codes.of(t)) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(cast, pa.string())], names=["votes"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            words = [codes.of(t) for t in batch.column("text").to_pylist()]
            vectors = [hashed(w) for w in words]
            used = [np.flatnonzero(v) for v in vectors]
            yield pa.RecordBatch.from_arrays([
                pa.array(map(votes, words), pa.string()), pa.array(used, pa.list_(pa.int32())),
                pa.array([v[u] for v, u in zip(vectors, used, strict=True)], pa.list_(pa.float32())),
            ], names=["votes", "buckets", "values"])

    texts = docs.select("text")
    counts = {r["votes"]: r["n"] for r in texts.mapInArrow(vote, "votes string").groupBy("votes").agg(
        F.count("*").alias("n")
    ).collect()}  # at most 3 to the power of the number of labellers
    if not counts:
        return np.zeros(2 * BUCKETS + 2)
    good = probabilities_of_good(counts)
    chosen = texts.sample(min(1.0, sample / sum(counts.values())), seed) if sum(counts.values()) > sample else texts
    rows = chosen.mapInArrow(describe, "votes string, buckets array<int>, values array<float>").toArrow()
    vectors = np.zeros((rows.num_rows, 2 * BUCKETS + 1), dtype=np.float32)
    for vector, buckets, values in zip(vectors, rows["buckets"], rows["values"], strict=True):
        vector[buckets.values.to_numpy()] = values.values.to_numpy()
    return trained_weights(vectors, np.array([good.get(v, 0.5) for v in rows["votes"].to_pylist()]))


def scores_of(texts: list[str | None], weights: np.ndarray, codes: WordCodes) -> np.ndarray:
    """Probability of good quality of each text; 0 for a text without words."""
    words = [codes.of(t) for t in texts]
    raw = np.array([hashed(w) @ weights[:-1] + weights[-1] if len(w) else -np.inf for w in words], dtype=float)
    return 1 / (1 + np.exp(-np.clip(raw, -700, 700))) * np.isfinite(raw)


def quality_scores(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, score, kept`` of every row of ``docs`` (``doc_id, text``): quality from 0 to 1, and whether it suffices.

    A null or blank text scores 0. Repeated rows are scored each; a null ``doc_id`` stays null; an empty table gives no
    rows; other columns are ignored.
    """
    weights = quality_weights(docs)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            found = scores_of(batch.column("text").to_pylist(), weights, codes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(found), pa.array(found >= threshold)],
                names=["doc_id", "score", "kept"],
            )

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double, kept boolean")


def of_good_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    weights = quality_weights(docs)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            yield batch.filter(pa.array(scores_of(batch.column("text").to_pylist(), weights, codes) >= threshold))

    return docs.mapInArrow(choose, docs.schema)
