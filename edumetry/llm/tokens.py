"""Fast whole-text encoding to token ids.

Merging runs in tiktoken, which takes its ranks from a tokenizers file. Texts that
its rules do not cover go to the tokenizers library, piece by piece: no merge
crosses the start of a run of spaces, so each distinct piece is encoded once and
the ids of a bounded number of pieces are remembered.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np

#: White space as the pre-tokenisers' ``\s`` has it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPACED_PIECES = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")


#: How byte-level vocabularies divide a text before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class PieceEncoder:
    """Encodes texts by joining the ids of their pieces.

    ``encode_pieces`` maps a list of distinct pieces to their ids as
    little-endian unsigned 32-bit bytes.
    """

    limit = 1_000_000

    def __init__(self, split: Callable[[str], list[str]], encode_pieces: Callable[[list[str]], list[bytes]]):
        self.split, self.encode_pieces, self.known = split, encode_pieces, {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        pieces = [self.split(text) for text in texts]
        wanted = set().union(*pieces)
        unseen = [piece for piece in wanted if piece not in self.known]
        if len(self.known) + len(unseen) > self.limit:
            self.known.clear()
            unseen = list(wanted)
        if unseen:
            self.known.update(zip(unseen, self.encode_pieces(unseen), strict=True))
        return [b"".join(map(self.known.__getitem__, row)) for row in pieces]


def split_at_space_runs(text: str) -> list[str]:
    """Pieces that start with their white space: byte-level vocabularies attach a space to the next word."""
    return SPACED_PIECES.findall(text)


def split_words(text: str) -> list[str]:
    """Words without spaces and line ends, for vocabularies that drop white space."""
    return text.replace("\n", " ").split(" ")


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file, and its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def library_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """The tokenizers library itself."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@cache
def byte_level_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encoder for a byte-level vocabulary whose ids follow the merge order, built once for each Python worker."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = byte_letters(), {token["content"]: token["id"] for token in content["added_tokens"]}
    ranks = {bytes(letters[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    pairs = tiktoken.Encoding(path, pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens=special)
    others = library_encoder(path)

    def encode(text: str) -> bytes:
        try:
            return pairs.encode_to_numpy(text, allowed_special="all").tobytes()
        except ValueError:  # hundreds of thousands of spaces in a row
            return others([text])[0]

    return lambda texts: list(map(encode, texts))


#: Texts of these characters have one composed form, and a lower case of single characters.
LATIN = [chr(c) for c in range(1, 0x180) if chr(c) != "\u0130"]
NOT_LATIN = re.compile(f"[^{re.escape(''.join(LATIN))}]")


def _latin(kind: str) -> str:
    return re.escape("".join(c for c in LATIN if unicodedata.category(c)[0] == kind))


@cache
def word_encoder(path: str) -> Callable[[list[str]], list[bytes]]:
    """Encoder for a lower-case vocabulary that marks the ends of words, built once for each Python worker.

    A zero byte stands for the mark. Its merges with single bytes come first, as
    the vocabulary has these pairs as letters of their own.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    mark, letters = model["end_of_word_suffix"], byte_letters()
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
    tokens = [*letters, *(letter + mark for letter in letters), *(a + b for a, b in merges)]
    spelled = [bytes(letters[c] for c in token.removesuffix(mark)) + b"\0" * token.endswith(mark) for token in tokens]
    pairs = tiktoken.Encoding(path, pat_str=r"[^\x00]+\x00", mergeable_ranks={word: k for k, word in enumerate(spelled)}, special_tokens={})
    ids = np.array([model["vocab"][token] for token in tokens], "<u4")
    letter, number = _latin("L"), _latin("N")
    words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letter}]+|[{number}]|[^{SPACE}{letter}{number}]+")
    others = PieceEncoder(split_words, library_encoder(path))

    def encode(text: str) -> bytes:
        if "<|" in text or NOT_LATIN.search(text):  # the library looks for special tokens itself
            return others([text])[0]
        return ids[pairs.encode_to_numpy("\0".join([*words.findall(text.lower()), ""]))].tobytes()

    return lambda texts: list(map(encode, texts))
