"""Byte-level BPE vocabularies: ids of texts, and the bytes of each token.

A vocabulary is read from the JSON file that the ``tokenizers`` library writes.
Its ids follow the order of its merges, so they serve as merge ranks, and the ids
of a text are those that this library gives.  ``tiktoken`` computes them, which
takes about a fifth of the time on texts with many rare words.
"""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

VOCABULARY_FILE = "byte_bpe_50k.json"

# The usual split of byte-level BPE: English contractions, then runs of letters, digits, other signs and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_loaded: dict[int, "BytePairs"] = {}


def read_vocabulary(path: str | None = None) -> str:
    """A vocabulary file's content; without a path, that of ``VOCABULARY_FILE`` in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves, the others for the characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


class BytePairs:
    """A vocabulary ready for use in a task."""

    def __init__(self, content: str):
        stored, byte_of = json.loads(content), _byte_of()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ids, merges = stored["model"]["vocab"], stored["model"]["merges"]
        joined = ["".join(m if isinstance(m, list) else m.split(" ")) for m in merges]
        if any(ids[a] >= ids[b] for a, b in zip(joined, joined[1:])):
            raise ValueError("the vocabulary's ids don't follow the order of its merges")
        ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in ids.items() if token not in special}
        self.encoding = tiktoken.Encoding("byte pairs", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        self.tokens = [b""] * self.encoding.n_vocab
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            self.tokens[i] = token

    @classmethod
    def load(cls, content: str) -> "BytePairs":
        """The vocabulary of a file's content, kept between calls in a task."""
        if hash(content) not in _loaded:
            _loaded[hash(content)] = cls(content)
        return _loaded[hash(content)]

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """The ids of ``text``; with ``special``, names of special tokens in it become these tokens."""
        return self.encoding.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
