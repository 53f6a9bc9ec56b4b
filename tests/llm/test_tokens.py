"""Token counts, the token store and packing against the tokenizers library itself."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from seasonscope.llm.packing import Costs, balance, pack_documents
from seasonscope.llm.token_counts import count_spliced, token_counts
from seasonscope.llm.token_store import pack, read_token_store, unpack, write_token_store
from seasonscope.llm.tokens import encoder, tokenizer_path
from seasonscope.sources.workspace import scratch_folder

LONG = " ".join(random.Random(1).choices(["The", "cat,", "naïve", "x\ny", "42", "<|endoftext|>", "it's", "日本語"], k=9000))
TEXTS = ["", None, " ", "one", "two words", "  edges  and\n\n gaps \n", "tail ", "<|endoftext|> a", "a" * 3000, LONG, LONG, "one"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if k == 3 else k, text, k) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)


def expected_ids(text):
    return encoder(tokenizer_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_counts_equal_the_library(docs):
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts(docs, chunk=500, overlap=20).collect()}
    assert got == {
        None if k == 3 else k: (len((t or "").encode()), len(expected_ids(t))) for k, t in enumerate(TEXTS)
    }
    assert token_counts(docs.limit(0)).count() == 0


def test_splicing_widens_until_it_finds_a_stable_boundary():
    starts = encoder(tokenizer_path()).starts
    for text in ["b" * 700 + " and so on " + "c" * 900, "d" * 2000, LONG[:5000]]:
        assert count_spliced(text, starts, chunk=200, overlap=4) == len(expected_ids(text))


def test_every_stretch_without_spaces_is_encoded_once():
    encoded = []

    def starts(text):
        encoded.append(len(text))
        return encoder(tokenizer_path()).starts(text)

    text = "日本語" * 3000 + " and " + "x1" * 4000 + " so on" * 300
    assert count_spliced(text, starts, chunk=500, overlap=20) == len(expected_ids(text))
    assert sum(encoded) < 1.2 * len(text)


@pytest.mark.parametrize("bits", [False, True])
def test_planes_round_trip(bits):
    ids = np.random.default_rng(2).integers(0, 2**32, 150_001, dtype=np.uint64).astype("<u4")
    ends, data = pack(ids, bits)
    assert (unpack(data, ends, len(ids)) == ids).all()
    assert (unpack(data, ends, len(ids), 65_530, 131_080) == ids[65_530:131_080]).all()


def test_store_reads_back_every_document(spark, docs):
    folder = scratch_folder(spark, "store-test")
    write_token_store(docs, folder)
    start = 0
    for row in read_token_store(spark, folder).orderBy("start").collect():
        ids = expected_ids(TEXTS[3 if row.doc_id is None else row.doc_id]) + [2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    assert start == sum(len(expected_ids(t)) + 1 for t in TEXTS)


def test_packing_places_every_token_once(docs):
    pieces, sequences = {}, {}
    for r in pack_documents(docs, capacity=64).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, r.length, np.frombuffer(r.ids, "<u4").tolist(), r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for doc_id, own in pieces.items():
        ids, at = expected_ids(TEXTS[3 if doc_id is None else doc_id]) + [0], 0
        for start, length, found, total in sorted(own):
            assert (start, found, total) == (at, ids[start : start + length], len(ids))
            at += length
        assert at == len(ids)
    assert len(pieces) == len(TEXTS)
    for placed in sequences.values():
        at = 0
        for offset, length in sorted(placed):
            assert offset == at
            at += length
        assert at <= 64


def test_sequences_are_full_and_cost_about_the_same():
    lengths = np.random.default_rng(3).geometric(1 / 150, 3000).clip(1, 1023).tolist()
    costs, tokens = {}, {}
    for _, _, length, sequence, _ in balance(lengths, 1024):
        costs[sequence] = costs.get(sequence, 0) + Costs().of(length)
        tokens[sequence] = tokens.get(sequence, 0) + length
    assert sum(1024 - n for n in tokens.values()) < 1024
    in_order = np.zeros(len(costs) + 1)  # the same documents cut in the order they come, without regard to cost
    for end, length in zip(np.cumsum(lengths), lengths):
        in_order[(end - 1) // 1024] += Costs().of(length)
    assert np.std(list(costs.values())) < 0.7 * np.std(in_order[:-1])
