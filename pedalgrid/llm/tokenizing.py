"""Encoding text with a tokenizer file."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import cache

import tiktoken
from tokenizers import Tokenizer

# Characters with the Unicode property White_Space.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# A worker forgets its remembered words beyond this number, and never keeps long ones.
REMEMBERED_WORDS = 400_000
LONGEST_REMEMBERED = 64


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


# How byte-level tokenizers split a text before merging bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others as characters from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_byte_encoder(path: str) -> tiktoken.Encoding:
    """A fast encoder with the vocabulary of a byte-level BPE tokenizer file.

    It gives the ids that the file's own library gives, special tokens
    included, in about a third of the time.  The file must number its tokens in the
    order of their merges and use the usual byte-level split.
    """
    tokenizer, byte_of = load_tokenizer(path), _byte_of_character()
    special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
    ranks = {bytes(byte_of[c] for c in t): i for t, i in tokenizer.get_vocab().items() if t not in special}
    return tiktoken.Encoding(path, pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def encode_bytes(path: str, text: str) -> list[int]:
    """The ids of ``text`` without begin or end tokens, by ``load_byte_encoder``."""
    try:
        return load_byte_encoder(path).encode(text, allowed_special="all")
    except ValueError:  # millions of blanks in a row are too much for its pattern search
        return load_tokenizer(path).encode(text, add_special_tokens=False).ids


class Remembered(dict):
    """What ``encode`` gives for a word, computed once per worker."""

    def __init__(self, encode: Callable[[str], object]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> object:
        value = self.encode(word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = value
        return value


find_words = re.compile(f"[^{WHITE_SPACE}]+").findall
