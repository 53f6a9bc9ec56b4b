"""Personal data in texts: fixed patterns, and identifiers that bootstrapped contexts reveal.

E-mail addresses, IP addresses, payment cards and phone numbers have patterns of their own. They also serve as seeds: the
two words before a seed are a lexical pattern, and an identifier in another notation after the same words may be personal
too. Patterns and the values they surround form a graph. Spark scores it in a few passes: a pattern is as good as the
values it surrounds, a value as good as its best pattern. A pattern is trusted if it also keeps a high confidence among all
words that follow it anywhere, most of which no identifier. Values after trusted patterns are reported.

Identifiers with four digits or more are part of the graph from the start. Any other word, such as a user name, is looked at
once it follows a trusted pattern. It is reported if it hardly occurs elsewhere, as ordinary words do.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonscope.llm.batches import by_length
from seasonscope.llm.near_duplicates import REMEMBERED_WORDS, WordHashes, mixed
from seasonscope.sources.workspace import scratch_folder

KINDS = ("email", "ip", "card", "phone", "context")

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NUMBER = re.compile(r"[0-9](?:[./-]?[0-9]){3,}")
_LETTERS = "A-Za-zÀ-ɏ_"
#: Letters and digits in one word, and further groups of digits after a space, a bracket, a dot, a slash or a hyphen.
_IDENTIFIER = re.compile(
    rf"(?<![0-9{_LETTERS}])(?:\((?=[0-9]+\)[\x20/-]?[0-9]))?(?:[A-Z]{{1,4}}-){{0,2}}[{_LETTERS}]*+[0-9][0-9{_LETTERS}]*+"
    rf"(?:[./-][A-Z]{{0,4}}[0-9][0-9{_LETTERS}]*+"
    rf"|(?:\x20?\(|\)?[\x20/-]|\)|\x20[/-]\x20)[0-9]{{2,}}+(?![{_LETTERS}])"
    rf"|\x20[A-Z]{{1,4}}(?=\x20[0-9]{{2}}))*+(?:-[A-Z](?![0-9{_LETTERS}]))?"
)
_WORD = re.compile(r"\S+")
_EDGES = ".,;:!?\"'()[]{}<>"
_NOT_DIGIT = re.compile(r"[^0-9]+")
#: How far before an identifier the two words of its pattern may begin.
CONTEXT = 200
#: Bits in the bitmaps that tasks get instead of whole sets of patterns or words (4 MB).
MARKS = 1 << 25

Span = tuple[str, int, int]


def emails(text: str) -> Iterator[Span]:
    """Addresses from left to right: the longest run of local-part characters before each @, then a dotted domain."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield "email", start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def pattern_entities(text: str) -> list[Span]:
    """``(kind, start, end)`` by kind, then start; leftmost and non-overlapping within a kind."""
    found = list(emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_at_most_255(p) for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return found


def _at_most_255(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or len(part) == 3 and part <= "255"


def certain_cards(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Card numbers that the patterns miss because other digits follow them."""
    found, at = [], 0
    for m in _NUMBER.finditer(text):
        start, end = m.span()
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if end - start >= 13 and not any(s < end and e > start for s, e in taken[at : at + len(KINDS)]):
            digits = _NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((start, end))
    return found


def identifiers(text: str, taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Whole identifiers with at least four digits, between the spans already taken."""
    at = 0
    for start, end in [*taken, (len(text), len(text))]:
        for m in _IDENTIFIER.finditer(text, at, start):
            if m.end() - m.start() >= 4 and len(_NOT_DIGIT.sub("", m[0])) >= 4:
                yield m.span()
        at = max(at, end)


def words_before(text: str, start: int) -> tuple[str, str] | None:
    """The last two whole words before ``start``, in lower case; none if they begin over ``CONTEXT`` characters before it."""
    begin = max(0, start - CONTEXT)
    parts = text[begin:start].lower().rsplit(None, 2)
    return (parts[-2], parts[-1]) if len(parts) == 3 or len(parts) == 2 and not begin else None


def pattern_keys(first: list[int] | np.ndarray, second: list[int] | np.ndarray) -> np.ndarray:
    """One number for each pair of word hashes."""
    return (mixed(np.asarray(first, np.uint64)) + np.asarray(second, np.uint64)).view(np.int64)


def mentions(text: str, entities: list[Span], hashes: WordHashes) -> list[dict]:
    """Seeds and other identifiers, each with the two words before it as its pattern; some cards are certain without one."""
    seeds = sorted((s, e) for _, s, e in entities)
    cards = certain_cards(text, seeds)
    found = [(*span, True, False) for span in seeds] + [(*span, False, True) for span in cards]
    found += [(*span, False, False) for span in identifiers(text, sorted(seeds + cards))]
    rows, pairs = [], []
    for start, end, seed, certain in found:
        words = words_before(text, start)
        if words or certain:
            pairs.append([hashes[word] for word in words or ("", "")])
            rows.append({
                "start": start, "end": end, "value": xxhash.xxh3_64_intdigest(text[start:end]) >> 1, "pattern": words and 0,
                "seed": seed, "certain": certain,
            })
    if rows:
        for row, key in zip(rows, pattern_keys(*zip(*pairs)).tolist()):
            row["pattern"] = None if row["pattern"] is None else key
    return rows


class Marks:
    """A bitmap of ``MARKS`` bits that says which 64-bit keys may belong to a set; its size doesn't depend on the set."""

    def __init__(self, keys: DataFrame, column: str):
        place = F.pmod(F.col(column), F.lit(MARKS)) + 1
        parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
        )
        self.bits = np.zeros(MARKS // 8, np.uint8)
        for row in parts.toLocalIterator():
            part = np.frombuffer(row.bits, np.uint8)
            self.bits[(row.part - 1) * len(part) : row.part * len(part)] = part

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        places = keys % MARKS
        return (self.bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def occurrences(docs: DataFrame, wanted: DataFrame, column: str, keys_of: Callable[[str], np.ndarray]) -> DataFrame:
    """``column, n``: how often each key in ``wanted`` occurs in all texts, where ``keys_of`` gives the keys of a text.

    Tasks add up what they see; a few other keys that fall on the same marks are counted too.
    """
    marks = docs.sparkSession.sparkContext.broadcast(Marks(wanted, column))

    def rows(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=[column, "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in by_length(batches):
            found = np.concatenate([keys_of(text or "") for text in batch.column("text").to_pylist()])
            found = found[marks.value.may_hold(found)]
            keys, at = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, np.ones(len(found), np.int64)])).astype(np.int64)
            if len(keys) > 1_000_000:
                yield rows(keys, counts)
                keys, counts = keys[:0], counts[:0]
        yield rows(keys, counts)

    return docs.select("text").mapInArrow(count, f"{column} long, n long").groupBy(column).agg(F.sum("n").alias("n"))


def word_keys(text: str, hashes: WordHashes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def followed_patterns(text: str, hashes: WordHashes) -> np.ndarray:
    """The patterns of a text that another word follows, by position."""
    each = word_keys(text, hashes)
    return pattern_keys(each[:-2], each[1:-1])


class BareWordHashes(WordHashes):
    """Hashes of words without the punctuation around them."""

    def __missing__(self, word: str) -> int:
        value = super().__missing__(word.strip(_EDGES))
        if len(self) < REMEMBERED_WORDS:
            self[word] = value
        return value


def words_after(text: str, marks: Marks, hashes: WordHashes) -> Iterator[tuple[int, int, int, int]]:
    """``start, end, word, pattern`` of the words right after a marked pattern that are no part of a mention."""
    patterns = followed_patterns(text, hashes)
    places = np.flatnonzero(marks.may_hold(patterns))
    if not len(places):
        return
    seeds = sorted((s, e) for _, s, e in pattern_entities(text))
    taken = sorted(seeds + certain_cards(text, seeds))
    taken, at, words = sorted([*taken, *identifiers(text, taken)]), 0, [m.span() for m in _WORD.finditer(text)]
    for place in places.tolist():
        start, end = words[place + 2]
        word = text[start:end]
        start, end = end - len(word.lstrip(_EDGES)), start + len(word.rstrip(_EDGES))
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if start < end and not any(s < end and e > start for s, e in taken[at : at + len(KINDS)]):
            key = xxhash.xxh64_intdigest(text[start:end].lower())
            yield start, end, int(np.uint64(key).view(np.int64)), int(patterns[place])


def promising_patterns(found: DataFrame, confidence: float, support: int, passes: int) -> DataFrame:
    """``pattern, confidence, n_mentions`` of patterns in ``found`` (``pattern, value, seed``) that surround mostly personal
    values, ``support`` known ones at least.

    Each pass scores a pattern by the mean score of its distinct values, then a value by its best pattern. Seeds are known, and
    so are values that reached ``confidence`` in an earlier pass: what one pattern reveals leads to the next pattern.
    """
    edges = found.where("pattern is not null").groupBy("pattern", "value").agg(
        F.max(F.col("seed").cast("double")).alias("seed"), F.count("*").alias("n")
    )
    scored = edges.withColumn("score", F.col("seed"))
    for step in range(passes):
        patterns = scored.groupBy("pattern").agg(
            F.avg("score").alias("confidence"), F.count_if(F.col("score") >= confidence).alias("known"), F.sum("n").alias("n_mentions")
        ).where(F.col("known") >= support)
        if step < passes - 1:
            values = edges.join(patterns, "pattern").groupBy("value").agg(F.max("confidence").alias("best"))
            scored = edges.join(values, "value", "left").select(
                "pattern", "value", "seed", "n", F.greatest("seed", F.coalesce("best", F.lit(0.0))).alias("score")
            )
    return patterns.where(F.col("confidence") >= confidence).select("pattern", "confidence", "n_mentions")


def trusted_patterns(docs: DataFrame, promising: DataFrame, confidence: float) -> DataFrame:
    """Those of the ``promising`` patterns that also keep ``confidence`` among all words that follow them anywhere.

    Ordinary words count as harmless: after "the of" there may be a few addresses, but thousands of other words.
    """
    hashes = WordHashes()
    everywhere = occurrences(docs, promising, "pattern", lambda text: followed_patterns(text, hashes))
    return promising.join(everywhere, "pattern", "left").where(
        F.col("confidence") * F.col("n_mentions") >= confidence * F.greatest("n_mentions", F.coalesce("n", F.lit(0)))
    ).select("pattern")


def revealed_words(docs: DataFrame, trusted: DataFrame, confidence: float, folder: str) -> DataFrame:
    """``text_hash, start, end`` of words after ``trusted`` patterns that hardly occur elsewhere."""
    spark = docs.sparkSession
    marks = spark.sparkContext.broadcast(Marks(trusted, "pattern"))

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [
                (text_hash.as_py(), *found)
                for text_hash, text in zip(batch.column("text_hash"), batch.column("text"))
                for found in words_after(text.as_py() or "", marks.value, hashes)
            ]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                names=["text_hash", "start", "end", "word", "pattern"],
            )

    docs.select("text", F.xxhash64("text").alias("text_hash")).mapInArrow(
        follow, "text_hash long, start int, end int, word long, pattern long"
    ).join(trusted, "pattern", "left_semi").write.parquet(folder)
    after, bare = spark.read.parquet(folder), BareWordHashes()
    uses = after.groupBy("word").agg(F.count("*").alias("n_after"))
    everywhere = occurrences(docs, uses, "word", lambda text: word_keys(text, bare).view(np.int64))
    personal = uses.join(everywhere, "word").where(F.col("n_after") >= confidence * F.col("n"))
    return after.join(personal, "word", "left_semi").select("text_hash", "start", "end").distinct()


def find_personal_data(docs: DataFrame, confidence: float = 0.6, support: int = 3, passes: int = 3) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans, text_hash`` of every row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, end excluded, by kind and then start; ``base_sha256`` is the
    digest of that list without the kind ``context``; ``text_hash`` is Spark's xxhash64 of the text. Only the columns
    ``doc_id`` and ``text`` are read. A null or empty text holds nothing. Repeated rows are searched each; a null
    ``doc_id`` stays null; an empty table gives no rows.
    """
    schema = (
        "doc_id long, text_hash long, n_email long, n_ip long, n_card long, n_phone long, base string, "
        "base_sha256 string, mentions array<struct<start:int,end:int,value:long,pattern:long,seed:boolean,certain:boolean>>"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in by_length(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            found = [pattern_entities(t) for t in texts]
            listed = [",".join(f"{kind}:{s}:{e}" for kind, s, e in entities) for entities in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").cast(pa.int64()),
                "text_hash": batch.column("text_hash"),
                **{
                    f"n_{wanted}": pa.array([sum(k == wanted for k, _, _ in f) for f in found], pa.int64())
                    for wanted in KINDS[:4]
                },
                "base": pa.array(listed, pa.string()),
                "base_sha256": pa.array([hashlib.sha256(x.encode()).hexdigest() for x in listed], pa.string()),
                "mentions": pa.array([mentions(t, f, hashes) for t, f in zip(texts, found)], pa.list_(pa.struct([
                    ("start", pa.int32()), ("end", pa.int32()), ("value", pa.int64()), ("pattern", pa.int64()),
                    ("seed", pa.bool_()), ("certain", pa.bool_()),
                ]))),
            })

    spark = docs.sparkSession
    folder = scratch_folder(spark, "personal-data")
    docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(search, schema).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.parquet(f"{folder}/mentions")
    rows = spark.read.parquet(f"{folder}/mentions")
    found = rows.select("row", F.inline("mentions"))
    promising_patterns(found.select("pattern", "value", "seed"), confidence, support, passes).write.parquet(f"{folder}/promising")
    promising = spark.read.parquet(f"{folder}/promising")
    trusted_patterns(docs, promising, confidence).write.parquet(f"{folder}/trusted")
    trusted = spark.read.parquet(f"{folder}/trusted")
    words = revealed_words(docs, trusted, confidence, f"{folder}/words")
    others = found.where(~F.col("seed"))
    revealed = others.where(~F.col("certain")).join(trusted, "pattern").select("row", "start", "end").union(
        others.where("certain").select("row", "start", "end")
    ).union(
        rows.select("row", "text_hash").join(words, "text_hash").select("row", "start", "end")
    ).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("revealed")
    )
    more = F.transform("revealed", lambda s: F.concat_ws(":", F.lit("context"), s["start"], s["end"]))
    return rows.join(revealed, "row", "left").select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256",
        F.concat_ws(",", F.when(F.col("base") != "", F.col("base")), more).alias("spans"), "text_hash",
    )


def redact(text: str | None, spans: str | None) -> str | None:
    """Replace each listed span by its kind in brackets; of overlapping spans, the one that starts first wins.

    Digits that a replaced span leaves behind may form a new match with their neighbours, which is replaced as well.
    """
    if not text or not spans:
        return text
    parts, done = [], 0
    for start, end, kind in sorted((int(s), int(e), kind) for kind, s, e in (x.split(":") for x in spans.split(","))):
        if end <= done:
            continue
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = end
    text = "".join(parts) + text[done:]
    return redact(text, ",".join(f"{kind}:{start}:{end}" for kind, start, end in pattern_entities(text)))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with all personal data in ``text`` replaced; ``n_chars``, if present, counts the new text.

    Every row stays, with its other columns as they are. Null texts stay null.
    """
    spans = find_personal_data(docs).where(F.col("spans") != "").select("doc_id", "text_hash", "spans").distinct()
    left, right = docs.alias("docs"), spans.alias("found")
    joined = left.join(
        right,
        F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
        & (F.xxhash64("docs.text") == F.col("found.text_hash")),
        "left",
    )

    @F.pandas_udf("string")
    def redacted(text, found):
        return text.combine(found, redact)

    new = joined.select(
        *[F.col(f"docs.`{c}`") for c in docs.columns if c not in ("text", "n_chars")],
        F.when(F.col("found.spans").isNull(), F.col("docs.text"))
        .otherwise(redacted(F.col("docs.text"), F.col("found.spans"))).alias("text"),
    )
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(*[F.col(f"`{c}`") for c in docs.columns])
