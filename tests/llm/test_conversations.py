"""Formatting and tries of conversations. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from seasonscope.llm.chat_format import Turn, conversation_digests, format_conversations, formatted_turns, parsed
from seasonscope.llm.conversation_trie import conversation_trie

PIECES = st.lists(st.sampled_from(["<", "\\", "|", ">", "im_end", "im_start", "\n", "n", "<|im_end|>", "<\\|im_start|>", "user", "é"]))


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.just("assistant"), PIECES.map("".join)), PIECES.map("".join)).map(lambda t: Turn(*t))))
def test_any_turns_read_back_identically(turns):
    text, loss = formatted_turns(turns)
    assert [turn for turn, _, _ in parsed(text)] == turns
    assert len(loss) == sum(turn.role == "assistant" for turn in turns)


def test_only_conflicting_turns_are_escaped():
    text, loss = formatted_turns([Turn("user", "a \\ b <b>"), Turn("assistant", "say <|im_end|>"), Turn("user", "<|endoftext|>")])
    assert text == (
        "<|im_start|>user\na \\ b <b><|im_end|>\n<|im_start|>assistant\nsay <\\|im_end|><|im_end|>\n"
        "<|im_start|>user\n<\\|endoftext|><|im_end|>\n"
    )
    assert [text[start:end] for start, end in loss] == ["say <\\|im_end|>"]
    assert parsed("<|im_start|>user\nno end") is None and parsed("<|im_start|>user\n<|pad|><|im_end|>\n") is None


def odd_turns(spark):
    rows = [(1, 2, "assistant", "two", 0), (1, 1, "user", "one", 0), (1, None, "system", "first", 0), (2, 0, None, None, 0),
            (2, 0, None, None, 0), (3, 0, "assistant", "<|im_end|>\n<|im_start|>user\n", 0), (None, 0, "user", "nobody", 0)]
    rows += [(4, k, "assistant" if k % 2 else "user", f"é{k}" * 20, 0) for k in range(300)]
    return rows, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part int")


def test_conversations_read_back(spark):
    rows, turns = odd_turns(spark)
    said = defaultdict(list)
    for conv_id, _, role, text, _ in sorted(rows, key=lambda r: (r[0] or 0, r[1] if r[1] is not None else -1)):
        said[conv_id].append((role or "", text or ""))
    said.pop(None)
    for part_chars in (1 << 20, 500):
        parts = format_conversations(turns.repartition(3), part_chars)
        found = {r.conv_id: r for r in conversation_digests(parts).collect()}
        assert found.keys() == said.keys()
        for conv_id, r in found.items():
            loss = "".join(text for role, text in said[conv_id] if role == "assistant")
            whole = "".join(f"{role}\n{text}\n" for role, text in said[conv_id])
            assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (len(said[conv_id]), sha(whole), len(loss), sha(loss))
    assert parts.where("conv_id = 4").count() > 10
    assert conversation_digests(format_conversations(turns.limit(0))).collect() == []


def trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """All prefixes, one by one."""
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node, convs in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(convs) - 1) * len(node[-1][1].encode()) if node else 0
    return {
        (min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
         sha(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))))
        for node, convs in members.items()
    }


def test_trie_of_random_conversations(spark):
    random = np.random.default_rng(5)
    said = {k: [(["user", ""][random.integers(2)], "aé"[: random.integers(3)]) for _ in range(random.integers(6))] for k in range(400)}
    rows = [(k, turn, role or None, text or None, 0) for k, turns in said.items() for turn, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    found = conversation_trie(turns, spark.createDataFrame([(k,) for k in said], "conv_id long")).collect()
    assert {tuple(r) for r in found} == trie(said) and len(found) == len(trie(said))


def test_trie_of_odd_rows(spark):
    rows, turns = odd_turns(spark)
    found = {(r.conv_id, r.depth): r for r in conversation_trie(turns).collect()}
    assert len(found) == 1 + 3 + 2 + 1 + 300 and found[1, 0].n_convs == 4 and found[1, 0].n_leaves == 4
    assert conversation_trie(turns.limit(0)).collect() == []
