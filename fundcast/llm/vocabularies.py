"""Public tokenizers read from their files: byte-level BPE and SentencePiece.

A tokenizer is named by the path of its file.  Without one, its usual file name
in the folder that ``TOKENIZER_DIR`` names is taken, as each executor sees it.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the fast encoder's pattern search.
LONG_SPACE = re.compile(r"\s{100000}")


def in_folder(path: str | None, name: str) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: itself if it prints, else one from 256 on."""
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printed]
    return {chr(b): b for b in printed} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBPE:
    """A byte-level BPE tokenizer, from the JSON file of the ``tokenizers`` library.

    Texts are encoded by ``tiktoken`` with the same vocabulary, which gives the
    same ids several times faster.
    """

    def __init__(self, path: str | None = None) -> None:
        self.path = in_folder(path, "byte_bpe_50k.json")
        with open(self.path, encoding="utf-8") as file:
            held = json.load(file)
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        byte = byte_characters()
        self.entries = {i: bytes(byte[c] for c in entry) for entry, i in held["model"]["vocab"].items() if entry not in special}
        self.fast = tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks={e: i for i, e in self.entries.items()},
                                      special_tokens=special)

    def encode(self, text: str, plain: bool = False) -> list[int]:
        """The ids of ``text``, none added; the names of special tokens in it are ordinary text if ``plain``."""
        if len(text) >= 100000 and LONG_SPACE.search(text):
            return self._exact(plain).encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text) if plain else self.fast.encode(text, allowed_special="all")

    @lru_cache
    def _exact(self, plain: bool) -> Tokenizer:
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = plain
        return tokenizer


class PieceBPE:
    """A SentencePiece tokenizer and the bytes that each of its pieces stands for."""

    def __init__(self, path: str | None = None) -> None:
        self.model = SentencePieceProcessor(model_file=in_folder(path, "piece_bpe_32k.model"))
        pieces = [(self.model.id_to_piece(i), self.model.is_byte(i)) for i in range(self.model.get_piece_size())]
        self.entries = {i: bytes([int(p[3:5], 16)]) if is_byte else p.replace("▁", " ").encode() for i, (p, is_byte) in enumerate(pieces)}

    def encode(self, text: str) -> list[int]:
        return self.model.encode(text)


@lru_cache
def byte_bpe(path: str | None = None) -> ByteBPE:
    """The tokenizer of ``path``, loaded once a worker."""
    return ByteBPE(path)


@lru_cache
def piece_bpe(path: str | None = None) -> PieceBPE:
    """The tokenizer of ``path``, loaded once a worker."""
    return PieceBPE(path)
