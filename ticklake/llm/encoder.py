"""Token ids of texts under a byte-level BPE vocabulary, encoded word by word."""

from __future__ import annotations

import os
import re
from itertools import chain

import numpy as np

#: A space between two visible characters always starts a new pre-token, whatever
#: stands before or after it, so the ids on its two sides don't depend on each other.
STABLE_SPACE = re.compile("(?<![\\s\u180e]) (?=[^\\s\u180e])")
NEXT_TO_SPACE = re.compile("[\\s\u180e] | [\\s\u180e]")
MAX_CACHED_CHARS = 4_000_000


def read_vocabulary(path: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's text; by default ``name`` in the folder ``TOKENIZER_DIR``.

    The driver reads it once and sends it along, so executors need no such file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def load_tokenizer(vocabulary: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


class WordEncoder:
    """Encodes whole texts, running the tokenizer once for each distinct word.

    Texts are cut at stable spaces only, so the ids equal those of the whole text.
    """

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer
        self.words: dict[str, bytes] = {}  # ids of " " + word
        self.cached_chars = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ends = np.cumsum([len(x) for x in found], dtype=np.int64) * 4
        ids = np.fromiter(chain.from_iterable(found), "<u4").tobytes()
        return [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def encode(self, texts: list[str]) -> list[list[bytes]]:
        """For each text its words' ids, each as little-endian unsigned 32-bit integers."""
        split = [STABLE_SPACE.split(t) if NEXT_TO_SPACE.search(t) else t.split(" ") for t in texts]
        if self.cached_chars > MAX_CACHED_CHARS:
            self.words.clear()
            self.cached_chars = 0
        words = self.words
        new = list({w for s in split for w in s[1:] if w not in words})
        words.update(zip(new, self._encode([" " + w for w in new])))
        self.cached_chars += sum(map(len, new))
        heads = self._encode([s[0] for s in split])
        return [[head, *map(words.__getitem__, s[1:])] for head, s in zip(heads, split)]
