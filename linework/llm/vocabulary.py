"""Byte-level BPE vocabularies read from a tokenizer's JSON file."""

from __future__ import annotations

import json
import re
from pathlib import Path

# The split pattern of byte-level BPE tokenizers: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_json(path: str) -> str:
    """The file's text; it is read on the driver and sent to the tasks, which need no such file."""
    return Path(path).read_text(encoding="utf-8")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary, and the byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteVocabulary:
    """Token bytes and ids, merges, and special strings of a byte-level BPE tokenizer."""

    def __init__(self, text: str) -> None:
        file = json.loads(text)
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self.letters = {b: c for c, b in letters.items()}
        self.vocab = file["model"]["vocab"]
        self.merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in file["model"]["merges"]]
        self.ids = {bytes(letters[c] for c in token): i for token, i in self.vocab.items() if token not in self.special}

    def split_special(self, text: str) -> list[str]:
        """Parts of ``text`` between special strings, with those strings at the odd places."""
        if not any(s in text for s in self.special):
            return [text]
        return re.split("(" + "|".join(map(re.escape, self.special)) + ")", text)
