"""Token ids of whole texts by a ``tokenizers`` file, each distinct word merged once.

Byte-pair encoding never merges across the words that the tokenizer's split
pattern gives, so the ids of a text are the ids of its words in order. Texts
repeat their words, and a dictionary lookup is many times faster than merging.
New words are merged by ``tiktoken``, which runs the same merges on the same
vocabulary about ten times faster; texts with anything that the two libraries
could treat differently go to ``tokenizers`` whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
from functools import lru_cache

import regex
import tiktoken
from tokenizers import Tokenizer

# The split that byte-level tokenizers apply when their file names no pattern of its own.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Words kept per worker process (about 150 MB); a full dictionary starts anew.
WORDS_KEPT = 600_000

# Marks the end of a word for vocabularies that tell word ends from other places.
END = "\0"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

BEYOND_FIRST_PLANE = re.compile("[\U00010000-\U0010FFFF]")


class WordIds(dict):
    """Little-endian unsigned 32-bit ids of each part of a text between white space, merged when first asked for."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])[0]
        normalizers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        self.marks_end = spec["model"]["end_of_word_suffix"] == "</w>"
        if (split["type"], normalizers) not in (("Split", ["NFC", "Replace", "Lowercase"]), ("ByteLevel", [])):
            raise ValueError(f"{path}: only lower-casing word tokenizers and plain byte-level ones are known")
        self.words = regex.compile(split["pattern"]["Regex"] if self.marks_end else BYTE_LEVEL_WORDS)
        self.merges = tiktoken.Encoding(
            "words",
            pat_str=f"[^{END}]+{END}" if self.marks_end else BYTE_LEVEL_WORDS,
            mergeable_ranks=_ranks(spec["model"]["vocab"]),
            special_tokens={},
        )
        # White space and letters that Python and the tokenizer may treat differently.
        self.rare = re.compile(r"[\0\x1c-\x1f\x85Σİ]")
        # Characters newer than Python's tables; the tokenizer may know them. All beyond the first plane are looked up apart.
        self.unassigned = re.compile(f"[{''.join(c for c in map(chr, range(0x10000)) if unicodedata.category(c) == 'Cn')}]")
        self.special = [t["content"] for t in spec["added_tokens"]]

    def __missing__(self, word: str) -> bytes:
        marked = word + END if word.isalpha() else "".join(w + END for w in self.words.findall(word))
        ids = _packed(self.merges.encode_ordinary(marked))
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids

    def _unknown(self, text: str) -> bool:
        """Whether Python does not know some character of the text."""
        if text.isascii():
            return False
        return bool(self.unassigned.search(text)) or any(unicodedata.category(c) == "Cn" for c in set(BEYOND_FIRST_PLANE.findall(text)))

    def ids(self, text: str | None) -> bytes:
        """The ids of the whole text (null: none); special strings in it get their special id."""
        if not text:
            return b""
        if any(s in text for s in self.special) or self.marks_end and (self.rare.search(text) or self._unknown(text)):
            return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if not self.marks_end:
            return _packed(self.merges.encode_ordinary(text))
        text = (text if text.isascii() else unicodedata.normalize("NFC", text)).lower()
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _ranks(vocab: dict[str, int]) -> dict[bytes, int]:
    """The vocabulary by its tokens' bytes. Byte-level files write each byte as one printable character."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    return {
        bytes(byte[c] for c in token.removesuffix("</w>")) + END.encode() * token.endswith("</w>"): i
        for token, i in vocab.items() if not token.startswith("<|")
    }


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """One dictionary per worker process and tokenizer file, shared by its tasks."""
    return WordIds(path)
