"""A byte-level BPE vocabulary that Spark's Python workers load and cache.

The vocabulary file of the ``tokenizers`` library defines the ids. Pieces of
text are merged with ``tiktoken`` over the same vocabulary, which gives the
same ids several times faster, because in these files a token's id is its
merge rank. Texts with characters whose class differs between Unicode versions
go through the ``tokenizers`` library itself.
"""

from __future__ import annotations

import functools
import json
import os
import re

import regex
import tiktoken
from tokenizers import Tokenizer

# The split pattern of byte-level BPE vocabularies of this kind.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
             r"|\s+(?!\S)|\s+")

# Blocks that gained letters or numbers in recent Unicode versions: libraries
# may disagree about where such a text is split.
UNSETTLED = re.compile(
    r"[\u0530-\u058f\u0880-\u08ff\u0c00-\u0cff\u2070-\u209f\ua7ce-\uabff"
    r"\U00010000-\U0001efff\U00020000-\U0010ffff]")

# The fast merger fails on white space of about a million characters in a row.
LONG_RUN = 100_000
LONG_SPACE = re.compile(rf"\s{{{LONG_RUN}}}")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def default_vocabulary_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return ({chr(byte): byte for byte in printable}
            | {chr(256 + place): byte for place, byte in enumerate(others)})


class Vocabulary:
    """Encodes text to the ids that the ``tokenizers`` library gives for a vocabulary file."""

    def __init__(self, text: str):
        definition = json.loads(text)
        self.library = Tokenizer.from_str(text)
        self.special = {t["content"]: t["id"] for t in definition["added_tokens"]}
        byte_of = _byte_of_character()
        self.ranks = {bytes(byte_of[c] for c in token): rank
                      for token, rank in definition["model"]["vocab"].items()
                      if token not in self.special}
        self.merger = tiktoken.Encoding("vocabulary", pat_str=PRE_TOKEN,
                                        mergeable_ranks=self.ranks, special_tokens={})
        self.special_pattern = regex.compile(
            "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) or r"(?!)")

    def encode(self, text: str) -> list[int]:
        """The ids of a whole text, without added begin or end tokens."""
        if (UNSETTLED.search(text) or self.special_pattern.search(text)
                or len(text) >= LONG_RUN and LONG_SPACE.search(text)):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.merger.encode_ordinary(text)

    def whole_tokens(self) -> set[str]:
        """The vocabulary's strings that, encoded alone, are exactly one token."""
        found = set()
        for token in self.ranks:
            try:
                text = token.decode("utf-8")
            except UnicodeDecodeError:
                continue
            if len(self.merger.encode_ordinary(text)) == 1:
                found.add(text)
        return found


@functools.lru_cache(maxsize=2)
def vocabulary(text: str) -> Vocabulary:
    """One vocabulary per Python worker, whatever the number of tasks it runs."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Vocabulary(text)
