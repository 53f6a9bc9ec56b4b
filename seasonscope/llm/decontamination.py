"""Benchmark items in training documents: BM25 retrieval of test items with block-max pruning, then overlap checks.

Every passage of every document (128 words, each starting 64 words after the last) is a query against an inverted index
of the test items. An item's scores are divided by what its own text would score, so 1 means that all its words are
there. Frequent terms that can't lift any item to half of the threshold by themselves are not looked up at first.
Postings are grouped in blocks of items with the highest impact of each term: blocks that can't reach the threshold
are skipped, then items, and only the rest is scored in full. A retrieved item counts as leaked if its question
and its answer both occur in the document, by their share of common three-word runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.batches import by_length

#: A passage starts every STEP words and is twice as long, so any STEP words lie together in one of them.
STEP = 64
#: Test items indexed at a time; a larger benchmark takes several passes over the documents.
ITEMS_PER_INDEX = 20_000
ITEMS_PER_BLOCK = 8
_EDGES = ".,;:!?\"'()[]{}<>*#$%&|-_=+~`/\\“”„«»…"
_REMEMBERED_WORDS = 250_000
NO_WORD = -2


def words_of(text: str | None) -> list[str]:
    return [w for w in (raw.strip(_EDGES) for raw in (text or "").lower().split()) if w]


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[k:] for k in range(size))))


def question_and_answer(text: str) -> tuple[int, set, set]:
    """Length of the runs compared (three words, or all of a shorter item), and those that end in question and answer.

    The answer is the last line, or the last quarter of a single line.
    """
    lines = [words for words in map(words_of, text.splitlines()) if words]
    words = [w for line in lines for w in line]
    answer = len(lines[-1]) if len(lines) > 1 else max(1, len(words) // 4)
    size = min(3, len(words))
    own = runs(words, size)
    cut = max(0, len(own) - answer)
    return size, set(own[:cut]), set(own[cut:])


class TermIds(dict):
    """Term number of each word as it stands in a text, -1 if no item has it; remembers a fixed number of words.

    Symbols alone are no words and don't count as positions.
    """

    def __init__(self, terms: dict[str, int]):
        self.terms = terms

    def __missing__(self, raw: str) -> int:
        word = raw.strip(_EDGES)
        found = self.terms.get(word, -1) if word else NO_WORD
        if len(self) < _REMEMBERED_WORDS:
            self[raw] = found
        return found


@dataclass
class Postings:
    """For each term the groups (items, or blocks of items) that have it, with the term's highest impact there."""

    ends: np.ndarray
    groups: np.ndarray
    impacts: np.ndarray
    n_groups: int

    @classmethod
    def of(cls, term: np.ndarray, group: np.ndarray, impact: np.ndarray, n_terms: int) -> Postings:
        n_groups = int(group.max()) + 1
        keys, where = np.unique(term * n_groups + group, return_inverse=True)
        highest = np.zeros(len(keys))
        np.maximum.at(highest, where, impact)
        return cls(np.searchsorted(keys // n_groups, np.arange(n_terms + 1)), keys % n_groups, highest, n_groups)

    def scores(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sums of impacts by passage and group, for pairs of passage and term: ``passage, group, sum``."""
        counts = self.ends[term + 1] - self.ends[term]
        pair = np.repeat(np.arange(len(term)), counts)
        at = np.arange(len(pair)) - np.repeat(np.cumsum(counts) - counts, counts) + self.ends[term][pair]
        keys, where = np.unique(passage[pair] * self.n_groups + self.groups[at], return_inverse=True)
        return keys // self.n_groups, keys % self.n_groups, np.bincount(where, self.impacts[at], len(keys))


@dataclass
class ItemIndex:
    """Inverted index of test items; those of more than 64 words are indexed in parts, the last 64 words among them."""

    items: list[tuple[int, str]]
    threshold: float
    k1: float = 1.2
    b: float = 0.75
    terms: dict[str, int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        parts = [
            (k, words[at : at + STEP])
            for k, (_, text) in enumerate(self.items)
            for words in [words_of(text)]
            for at in sorted({*range(0, max(1, len(words) - STEP // 2), STEP), max(0, len(words) - STEP)})
            if words
        ]
        self.owner = np.array([k for k, _ in parts], dtype=np.int64)
        rows = [(p, self.terms.setdefault(w, len(self.terms))) for p, (_, words) in enumerate(parts) for w in words]
        if not rows:
            return
        keys, tf = np.unique(np.array(rows) @ np.array([len(self.terms), 1]), return_counts=True)
        part, term = keys // len(self.terms), keys % len(self.terms)
        df, lengths = np.bincount(term), np.array([len(words) for _, words in parts])
        impact = np.log(1 + (len(parts) - df + 0.5) / (df + 0.5))[term] * tf * (self.k1 + 1) / (
            tf + self.k1 * (1 - self.b + self.b * lengths[part] / lengths.mean())
        )
        impact /= np.bincount(part, impact)[part]
        # the most frequent terms, while no item gets half of the threshold from them alone
        rank = np.empty(len(df), dtype=np.int64)
        rank[np.argsort(-df, kind="stable")] = np.arange(len(df))
        order = np.lexsort((rank[term], part))
        sums = np.cumsum(impact[order])
        first = np.searchsorted(part[order], part[order])
        sums -= np.where(first > 0, sums[first - 1], 0)
        over = rank[term][order][sums >= self.threshold / 2]
        self.frequent = rank < (over.min() if len(over) else len(df))
        self.by_item = Postings.of(term, part, impact, len(df))
        self.by_block = Postings.of(term, part // ITEMS_PER_BLOCK, impact, len(df))
        self.from_frequent = np.bincount(part, impact * self.frequent[term], len(parts))
        blocks = np.zeros(self.by_block.n_groups)
        np.maximum.at(blocks, np.arange(len(parts)) // ITEMS_PER_BLOCK, self.from_frequent)
        self.block_from_frequent = blocks

    def retrieve(self, passage: np.ndarray, term: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``passage, part, score`` of all that reach the threshold, from distinct pairs of passage and term."""
        rare = ~self.frequent[term]
        p, block, bound = self.by_block.scores(passage[rare], term[rare])
        reach = bound + self.block_from_frequent[block] >= self.threshold
        open_blocks = np.unique(p[reach] * self.by_block.n_groups + block[reach])
        some = rare & np.isin(passage, p[reach])
        p, part, bound = self.by_item.scores(passage[some], term[some])
        reach = (bound + self.from_frequent[part] >= self.threshold) & np.isin(
            p * self.by_block.n_groups + part // ITEMS_PER_BLOCK, open_blocks
        )
        wanted = np.unique(p[reach] * self.by_item.n_groups + part[reach])
        some = np.isin(passage, p[reach])
        p, part, score = self.by_item.scores(passage[some], term[some])
        hit = (score >= self.threshold) & np.isin(p * self.by_item.n_groups + part, wanted)
        return p[hit], part[hit], score[hit]


def leaked_items(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, question: float = 0.6,
                 answer: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, question_overlap, answer_overlap`` of every test item found in a document.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other columns are ignored. ``threshold`` is the
    least share of an item's own BM25 score that a passage must reach, the others are the least shares of common runs.
    Null or blank texts and items match nothing. Repeated rows on either side give repeated results; null ids stay null.
    Without documents, items or leaks the result is empty.
    """
    spark = docs.sparkSession
    benchmark = benchmark.select("item_id", "text").where("trim(text) != ''")
    passes = -(-benchmark.count() // ITEMS_PER_INDEX)
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def found_with(items: list[tuple[int, str]]) -> DataFrame:
        shared = spark.sparkContext.broadcast(items)

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value, threshold)
            parts = [question_and_answer(text) for _, text in index.items]
            ids = TermIds(index.terms)
            for batch in by_length(batches):
                texts = batch.column("text").to_pylist()
                passages, terms, doc_of, base = [], [], [], 0
                for k, text in enumerate(texts):
                    words = (text or "").lower().split()
                    known = np.fromiter(map(ids.__getitem__, words), dtype=np.int64, count=len(words))
                    known = known[known != NO_WORD]
                    at = np.flatnonzero(known >= 0)
                    passages.append(at // STEP + base + 1)
                    terms.append(known[at])
                    doc_of += [k] * (len(known) // STEP + 2)
                    base = len(doc_of)
                passage, term = np.concatenate(passages or [[]]), np.concatenate(terms or [[]])
                # a word lies in the passage that starts in its own stretch and in the one before
                keys = np.unique(np.concatenate([passage, passage - 1]) * len(index.terms) + np.tile(term, 2))
                rows = {}
                if len(keys) and index.terms:
                    hits = index.retrieve(keys // len(index.terms), keys % len(index.terms))
                    for p, part, score in zip(*(h.tolist() for h in hits), strict=True):
                        pair = doc_of[p], int(index.owner[part])
                        rows[pair] = max(score, rows.get(pair, 0.0))
                result, own, last = [], {}, None
                for (k, item), score in sorted(rows.items()):
                    size, *both = parts[item]
                    if k != last:
                        last, own = k, {}
                    if size not in own:
                        own[size] = set(runs(words_of(texts[k]), size))
                    shares = [len(part & own[size]) / len(part) if part else 1.0 for part in both]
                    if shares[0] >= question and shares[1] >= answer:
                        result.append((batch.column("doc_id")[k].as_py(), index.items[item][0], score, *shares))
                columns = list(zip(*result, strict=True)) or [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 2 + [pa.float64()] * 3, strict=True)],
                    names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"],
                )

        return docs.select("doc_id", "text").mapInArrow(search, schema)

    found = spark.createDataFrame([], schema)
    for number in range(passes):
        chosen = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        found = found.union(found_with([tuple(row) for row in chosen.collect()])) if number else found_with(
            [tuple(row) for row in chosen.collect()]
        )
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a test item; all columns and all other rows stay.

    Texts decide, so copies of a leaked document go as well, whatever their ``doc_id``. Null and empty texts stay.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    leaked = leaked_items(texts, benchmark).select("doc_id").distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["doc_id"], "left_anti")
