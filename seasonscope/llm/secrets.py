"""Secrets in texts: three fixed patterns, and a small convolutional network for what they miss.

The patterns (assigned credentials, access key ids, long hexadecimal strings) always count. The network reads the
characters of every other long string that mixes letters and digits, with the text around it, and reports those that look
like credentials. It is trained on labelled findings that ``labelled_findings`` makes up, its scores are calibrated
on findings held out from training, and the
threshold is the lowest that rejects as many harmless strings as the strictest one with a given recall.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seasonscope.llm.batches import by_length

KINDS = ("assign", "access", "hex", "learned")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{16,}")
_LONG = re.compile(r"[A-Za-z0-9+/_=-]{16,}")

CONTEXT = 16
_WIDTH, _FILTERS, _DIMENSIONS = 5, 24, 8
#: Characters that the network reads at once.
STRETCH = 16_384

Span = tuple[str, int, int]


def pattern_findings(text: str) -> list[Span]:
    """``(kind, start, end)`` of the fixed patterns, leftmost and non-overlapping within a kind."""
    found: list[Span] = []
    if "=" in text or ":" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return in_order(found)


def in_order(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def other_candidates(text: str, known: list[Span]) -> list[tuple[int, int]]:
    """Long strings with letters and digits that no known finding touches."""
    free, at = [], 0
    for start, end in [m.span() for m in _LONG.finditer(text)]:
        while at < len(known) and known[at][2] <= start:
            at += 1
        word = text[start:end]
        if not any(s < end and e > start for _, s, e in known[at : at + 3]) and (
            any(c.isdigit() for c in word) and any(c.isalpha() for c in word)
        ):
            free.append((start, end))
    return free


@dataclass
class CharacterNetwork:
    """Embedding, convolution over 5 characters, maximum and mean over the string, logistic output."""

    embedding: np.ndarray
    filters: np.ndarray
    output: np.ndarray
    scale: float = 1.0
    shift: float = 0.0
    threshold: float = 0.5

    @staticmethod
    def window(text: str, start: int, end: int) -> np.ndarray:
        """Character codes of a candidate and its surroundings; those of the candidate are moved up by 128."""
        before = max(0, start - CONTEXT)
        codes = np.minimum(
            np.frombuffer(text[before : end + CONTEXT].encode("utf-32-le", "surrogatepass"), dtype="<u4"), 127
        ).astype(np.uint8)
        codes[start - before : end - before] += 128
        return np.pad(codes, _WIDTH // 2)

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        seen = np.lib.stride_tricks.sliding_window_view(codes, _WIDTH, axis=1)
        columns = self.embedding[seen].reshape(*seen.shape[:2], -1)
        hidden = np.maximum(columns @ self.filters, 0) * (codes[:, _WIDTH // 2 : -(_WIDTH // 2)] > 0)[..., None]
        lengths = (codes > 0).sum(1)[:, None]
        pooled = np.concatenate([hidden.max(1), hidden.sum(1) / lengths, np.ones((len(codes), 1))], axis=1)
        return seen, columns, hidden, lengths, pooled

    def _pooled(self, codes: np.ndarray) -> np.ndarray:
        """What `_forward` pools from one long window, from stretches of it that overlap by the width of a filter."""
        highest, total = np.zeros(_FILTERS), np.zeros(_FILTERS)
        for at in range(0, len(codes) - _WIDTH + 1, STRETCH):
            hidden = self._forward(codes[None, at : at + STRETCH + _WIDTH - 1].astype(np.int64))[2][0]
            highest, total = np.maximum(highest, hidden.max(0)), total + hidden.sum(0)
        return np.concatenate([highest, total / np.count_nonzero(codes), [1]])[None]

    def scores(self, windows: list[np.ndarray]) -> np.ndarray:
        """Calibrated probability of each window; similar lengths are computed together."""
        result, order, at = np.zeros(len(windows)), sorted(range(len(windows)), key=lambda k: len(windows[k])), 0
        while at < len(order):
            group = order[at : at + max(1, STRETCH // len(windows[order[at]]))]
            group = [k for k in group if len(windows[k]) <= 2 * len(windows[group[0]])]
            long = len(windows[group[0]]) > STRETCH
            pooled = self._pooled(windows[group[0]]) if long else self._forward(_padded([windows[k] for k in group]))[-1]
            result[group] = 1 / (1 + np.exp(-np.clip(pooled @ self.output * self.scale + self.shift, -30, 30)))
            at += len(group)
        return result

    def train(self, windows: list[np.ndarray], labels: np.ndarray, rounds: int, random: np.random.Generator) -> None:
        """Logistic loss, minimised with Adam over batches of 64."""
        weights = [self.embedding, self.filters, self.output]
        mean, square, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(rounds):
            for batch in np.array_split(random.permutation(len(windows)), max(1, len(windows) // 64)):
                seen, columns, hidden, lengths, pooled = self._forward(_padded([windows[k] for k in batch]))
                error = (1 / (1 + np.exp(-np.clip(pooled @ self.output, -30, 30))) - labels[batch]) / len(batch)
                back = error[:, None] * self.output[None, :]
                d_hidden = np.repeat((back[:, _FILTERS : 2 * _FILTERS] / lengths)[:, None, :], hidden.shape[1], axis=1)
                rows, filters = np.indices((len(batch), _FILTERS))
                d_hidden[rows, hidden.argmax(1), filters] += back[:, :_FILTERS]
                d_hidden *= hidden > 0
                d_embedding = np.zeros_like(self.embedding)
                np.add.at(d_embedding, seen, (d_hidden @ self.filters.T).reshape(*seen.shape, _DIMENSIONS))
                gradients = [d_embedding, np.einsum("blc,blf->cf", columns, d_hidden), pooled.T @ error]
                step += 1
                for w, g, m, s in zip(weights, gradients, mean, square, strict=True):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    w -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)


def _padded(windows: list[np.ndarray]) -> np.ndarray:
    codes = np.zeros((len(windows), max(map(len, windows))), dtype=np.int64)
    for row, window in zip(codes, windows, strict=True):
        row[: len(window)] = window
    return codes


def labelled_findings(n: int, random: np.random.Generator) -> tuple[list[tuple[str, int, int]], np.ndarray]:
    """``n`` made-up candidates in context, half of them credentials (label 1), half harmless strings (label 0)."""
    lower, digits = "abcdefghijklmnopqrstuvwxyz", "0123456789"
    mixed = lower + lower.upper() + digits
    pick = lambda letters, size: "".join(random.choice(list(letters), size))
    word = lambda: pick(lower, random.integers(2, 9))
    number = lambda size: pick(digits, size)
    secret = [
        lambda: pick(mixed, random.integers(20, 48)),
        lambda: pick(mixed + "+/", random.integers(24, 64)) + "=" * random.integers(0, 3),
        lambda: pick(lower, 2) + "_" + pick(["live", "test", "prod"], 1) + "_" + pick(mixed, random.integers(20, 32)),
        lambda: pick(lower.upper() + digits, random.integers(20, 40)),
    ]
    harmless = [
        lambda: "-".join([word(), word(), word(), number(4)]) + word(),
        lambda: "_".join([word(), word(), word(), word(), number(2)]) + word(),
        lambda: "/".join([word(), number(4), number(2), word(), word(), word()]),
        lambda: word() + word() + word() + word() + number(2),
        lambda: (word() + number(1) + "-") * 3 + word() + word(),
        lambda: number(4) + "-" + number(2) + "-" + number(2) + "T" + number(6) + "-" + word(),
    ]
    lead = ["", "key ", "Authorization Bearer ", "credential ", "auth ", "use ", "see ", "file ", "the "]
    findings, labels = [], np.arange(n) % 2
    for label in labels:
        kinds = secret if label else harmless
        value = kinds[random.integers(len(kinds))]()
        value = value + pick(digits, 1) if value.isalpha() else value
        value += pick(lower, max(0, 16 - len(value)))
        before = " ".join(word() for _ in range(3)) + " " + lead[random.integers(len(lead))]
        findings.append((f"{before}{value} {word()} {word()}", len(before), len(before) + len(value)))
    return findings, labels


def lowest_threshold(scores: np.ndarray, truth: np.ndarray, recall: float) -> float:
    """The lowest threshold, from 0.5 on, that rejects as much as the strictest one with this recall; never above that one."""
    strictest = np.sort(scores[truth == 1])[int((1 - recall) * truth.sum())]
    rejected = scores[(truth == 0) & (scores < strictest)]
    return min(float(strictest), max(0.5, float(rejected.max(initial=0)) + 1e-9))


@lru_cache(maxsize=2)
def trained_network(recall: float = 0.95, findings: int = 2400, rounds: int = 6, seed: int = 7) -> CharacterNetwork:
    """Train on three quarters of the labelled findings; calibrate and set the threshold on the rest."""
    random = np.random.default_rng(seed)
    made, labels = labelled_findings(findings, random)
    windows = [CharacterNetwork.window(*f) for f in made]
    network = CharacterNetwork(
        random.normal(0, 0.5, (256, _DIMENSIONS)), random.normal(0, 0.15, (_WIDTH * _DIMENSIONS, _FILTERS)),
        random.normal(0, 0.1, 2 * _FILTERS + 1),
    )
    split = findings * 3 // 4
    network.train(windows[:split], labels[:split], rounds, random)
    held, truth = network.scores(windows[split:]), labels[split:]
    logit = np.log(np.clip(held, 1e-9, 1 - 1e-9) / np.clip(1 - held, 1e-9, 1))
    scale, shift = 1.0, 0.0
    for _ in range(300):  # Platt scaling
        error = 1 / (1 + np.exp(-np.clip(scale * logit + shift, -30, 30))) - truth
        scale, shift = scale - 0.02 * (error * logit).mean(), shift - 0.1 * error.mean()
    network.scale, network.shift = float(scale), float(shift)
    network.threshold = lowest_threshold(network.scores(windows[split:]), truth, recall)
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None = None) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` of every row of ``docs`` (``doc_id, text``).

    ``spans`` lists ``kind:start:end`` in code points, end excluded, by start and then kind; ``base_sha256`` is the digest
    of that list without the kind ``learned``. A null or empty text has no findings. Repeated rows are searched each;
    a null ``doc_id`` stays null; an empty table gives no rows; other columns are ignored.
    """
    network = network or trained_network()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_length(batches):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            base = [pattern_findings(t) for t in texts]
            others = [(k, s, e) for k, t in enumerate(texts) for s, e in other_candidates(t, base[k])]
            spans = [list(found) for found in base]
            if others:
                scores = network.scores([network.window(texts[k], s, e) for k, s, e in others])
                for (k, s, e), score in zip(others, scores, strict=True):
                    if score >= network.threshold:
                        spans[k].append(("learned", s, e))
            listed = lambda found: ",".join(f"{kind}:{s}:{e}" for kind, s, e in in_order(found))
            counts = [
                pa.array([sum(kind == wanted for kind, _, _ in found) for found in base], pa.int64())
                for wanted in KINDS[:3]
            ]
            digests = [hashlib.sha256(listed(found).encode()).hexdigest() for found in base]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), *counts, pa.array(digests), pa.array(map(listed, spans))],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    return docs.select("doc_id", "text").mapInArrow(
        search, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )
