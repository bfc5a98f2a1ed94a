"""Byte-level BPE encoding and decoding with an index of pair positions."""

from __future__ import annotations

import heapq
import json
from array import array
from collections import defaultdict
from functools import cache
from itertools import chain

import numpy as np
import regex

from edumetry.llm.tokens import BYTE_LEVEL_WORDS, PieceEncoder, byte_letters, split_at_space_runs

WORDS = regex.compile(BYTE_LEVEL_WORDS)

#: Words that share one index of pairs.
MERGED_WORDS = 100_000

#: From so many places on, numpy merges a pair at all of them in less time than a loop does.
MANY_PLACES = 12

#: Ids that are decoded together.
DECODED_IDS = 100_000

#: A byte that UTF-8 never has.
WORD_END = 0xFF

#: Two ids of at most this many bits make the key of a pair.
ID_BITS = 20


class BytePairs:
    """A vocabulary with its merge ranks, as a tokenizers file has them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        self.special = {token["content"]: token["id"] for token in content["added_tokens"]}
        self.of_byte = np.full(256, -1, np.int32)
        for letter, byte in letters.items():
            self.of_byte[byte] = -1 if byte == WORD_END else ids[letter]
        merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in content["model"]["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.ranks = {left << ID_BITS | right: rank for rank, (left, right, _) in enumerate(self.merges)}
        self.sorted_pairs = np.array(sorted(self.ranks), np.int64)
        self.sorted_ranks = np.array([self.ranks[pair] for pair in self.sorted_pairs.tolist()])
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items() if token not in self.special}
        spelled |= {i: token.encode() for token, i in self.special.items()}
        in_order = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
        self.spelled, self.sizes = np.frombuffer(b"".join(in_order), np.uint8), np.array(list(map(len, in_order)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def by_rank(self, left: np.ndarray, right: np.ndarray, places: np.ndarray):
        """Ranks of the pairs that can merge, each with its places."""
        pairs = left.astype(np.int64) << ID_BITS | right
        at = np.minimum(np.searchsorted(self.sorted_pairs, pairs), len(self.sorted_pairs) - 1)
        found = self.sorted_pairs[at] == pairs
        ranks, places = self.sorted_ranks[at[found]], places[found]
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        bounds = [*starts.tolist(), len(ranks)]
        return [(rank, places[a:b]) for rank, a, b in zip(ranks[starts].tolist(), bounds, bounds[1:], strict=False)]

    def merge(self, words: list[str]) -> list[bytes]:
        """Ids of distinct words, merged together.

        All words lie in one sequence. An index has the positions of each pair that
        can merge, by the pair's rank, and a heap the ranks. The lowest rank is applied
        at all its positions at once; the pairs that this breaks are skipped when their
        turn comes, and the new ones enter the index.
        """
        text = np.frombuffer(b"".join([word.encode() + bytes([WORD_END]) for word in words]), np.uint8)
        count = np.arange(len(text), dtype=np.int32)
        ids, after, before = (array("i", values.tobytes()) for values in (self.of_byte[text], count + 1, count - 1))
        all_ids, all_after, all_before = (np.frombuffer(values, np.int32) for values in (ids, after, before))
        rank_of, index, active = self.ranks.get, defaultdict(list), []
        groups = defaultdict(list)  # places that were found together, as arrays

        def enter(ranked) -> None:
            for new, places in ranked:
                if new not in groups and new not in index:
                    heapq.heappush(active, new)
                groups[new].append(places)

        enter(self.by_rank(all_ids[:-1], all_ids[1:], count[:-1]))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            places, found = index.pop(rank, []), groups.pop(rank, [])
            if len(places) + sum(map(len, found)) >= MANY_PLACES and left != right:
                at = np.concatenate([*found, np.array(places, np.int32)])
                next_ = all_after[at]
                whole = (all_ids[at] == left) & (all_ids[next_] == right)
                at, next_ = at[whole], next_[whole]
                last = all_after[next_]
                all_ids[at], all_ids[next_], all_after[at], all_before[last] = merged, -2, last, at
                first, new = all_before[at], np.full(len(at), merged, np.int32)
                enter(self.by_rank(np.concatenate((all_ids[first], new)), np.concatenate((new, all_ids[last])), np.concatenate((first, at))))
                continue
            for group in found:
                places += group.tolist()
            for at in sorted(places) if left == right else places:  # a run of one id merges from its start
                next_ = after[at]
                if ids[at] != left or ids[next_] != right:
                    continue
                ids[at], ids[next_] = merged, -2
                last = after[at] = after[next_]
                first = before[at]
                before[last] = at
                for place, new in ((first, rank_of(ids[first] << ID_BITS | merged)), (at, rank_of(merged << ID_BITS | ids[last]))):
                    if new is not None:
                        if new not in index and new not in groups:
                            heapq.heappush(active, new)
                        index[new].append(place)
        left_over = all_ids[all_ids != -2]
        ends, data = np.flatnonzero(left_over == -1).tolist(), left_over.astype("<u4").tobytes()
        return [data[4 * start : 4 * end] for start, end in zip([0, *(end + 1 for end in ends)], ends, strict=False)]

    def words_of(self, pieces: list[str]) -> list[list[str]]:
        """The words and special tokens of each piece."""
        together = "".join(pieces)
        if not any(token in together for token in self.special):
            return list(map(WORDS.findall, pieces))
        parts = map(self.at_special.split, pieces)
        return [[word for text in texts for word in ([text] if text in self.special else WORDS.findall(text))] for texts in parts]

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        parts = self.words_of(pieces)
        words = list(set(chain.from_iterable(parts)) - self.special.keys())
        found = {token: array("I", [i]).tobytes() for token, i in self.special.items()}
        for k in range(0, len(words), MERGED_WORDS):
            block = words[k : k + MERGED_WORDS]
            found.update(zip(block, self.merge(block), strict=True))
        return [found[row[0]] if len(row) == 1 else b"".join(map(found.__getitem__, row)) for row in parts]

    def decode(self, ids: bytes) -> str:
        """The text of unsigned 32-bit ids; bytes that are no UTF-8 become replacement characters."""
        ids, parts = np.frombuffer(ids, "<u4"), []
        for k in range(0, len(ids), DECODED_IDS):
            sizes, starts = self.sizes[ids[k : k + DECODED_IDS]], self.starts[ids[k : k + DECODED_IDS]]
            ends = np.cumsum(sizes)
            parts.append(self.spelled[np.arange(ends[-1]) + np.repeat(starts - ends + sizes, sizes)].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


@cache
def byte_pairs(path: str) -> tuple[PieceEncoder, BytePairs]:
    """Encoder and vocabulary of a file, built once for each Python worker."""
    pairs = BytePairs(path)
    return PieceEncoder(split_at_space_runs, pairs.encode_pieces), pairs
