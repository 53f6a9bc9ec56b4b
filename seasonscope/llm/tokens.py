"""Token ids of texts from a tokenizer file of the ``tokenizers`` library, with bounded memory.

In a byte-level tokenizer a single space between two other characters always begins a new token: nothing
before it changes the ids after it. Texts are therefore cut there, and a word that was seen before is looked up
instead of encoded again. Other tokenizers encode each text in one call.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np

#: A lone space between two characters that are not white space.
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
#: Words remembered by a worker (about 100 MB); later words are encoded each time.
REMEMBERED_WORDS = 600_000
#: Longer texts are split into stretches of about this many characters.
STRETCH = 1 << 20


def tokenizer_path(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with one tokenizer file; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        kind = self.tokenizer.pre_tokenizer
        self.by_word = (
            type(kind).__name__ == "ByteLevel" and kind.use_regex and not kind.add_prefix_space
            and self.tokenizer.normalizer is None
        )
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins_with_space = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.begins_with_space[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        self.words: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def starts(self, text: str) -> np.ndarray:
        """Character offset at which each token of the text starts."""
        offsets = self.tokenizer.encode(text, add_special_tokens=False).offsets
        return np.array(offsets, dtype=np.int64).reshape(-1, 2)[:, 0]

    def ids(self, text: str | None) -> bytes:
        """The ids of a whole text; a null text is empty."""
        if not text:
            return b""
        if not self.by_word:
            return self.whole(text)
        if len(text) <= STRETCH:
            return self._stretch(text)
        parts, start = [], 0
        while start < len(text):
            cut = LONE_SPACE.search(text, start + STRETCH)
            end = cut.start() if cut else len(text)
            parts.append(self._stretch(text[start:end]))
            start = end
        return b"".join(parts)

    def _stretch(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not words:
            return self.whole(text)
        last = words.pop()
        found = list(map(self.words.get, words))
        if first[-1:].isspace() or not last or last[0].isspace() or (
            None in found and not self._learn(words, found)
        ):
            first, *words = LONE_SPACE.split(text)
            if not words:
                return self.whole(text)
            last = words.pop()
            found = list(map(self.words.get, words))
            found = [self.whole(" " + w) if ids is None else ids for w, ids in zip(words, found)]
        return b"".join([self.whole(first), *found, self.words.get(last) or self.whole(" " + last)])

    def _learn(self, words: list[str], found: list[bytes | None]) -> bool:
        """Fill the gaps in ``found``. False if some word touches white space and can't stand alone."""
        new = list({w for w, ids in zip(words, found) if ids is None})
        if any(not w or w[0].isspace() or w[-1].isspace() for w in new):
            return False
        ids = np.frombuffer(self.whole(" " + " ".join(new)), dtype="<u4")
        starts = (np.flatnonzero(self.begins_with_space[ids]) * 4).tolist()
        data = ids.tobytes()
        learned = dict(zip(new, [data[a:b] for a, b in zip(starts, [*starts[1:], len(data)])], strict=True))
        if len(self.words) < REMEMBERED_WORDS:
            self.words.update(learned)
        found[:] = [learned[w] if ids is None else ids for w, ids in zip(words, found)]
        return True


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a file, kept by each Python worker."""
    return Encoder(path)
