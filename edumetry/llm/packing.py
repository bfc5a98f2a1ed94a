"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Pieces of one length that a single task numbers.
RANKED_ROWS = 100_000

Pattern = tuple[tuple[int, int], ...]  # lengths and how often each occurs, in order


def _longest(present: list[int], counts: Counter, room: int, used: tuple[int, ...]) -> int:
    """The longest piece of at most ``room`` besides those in ``used``, or 0."""
    at = bisect_right(present, room) - 1
    while at >= 0 and counts[present[at]] <= used.count(present[at]):
        at -= 1
    return present[at] if at >= 0 else 0


def _beside(length: int, present: list[int], counts: Counter, room: int) -> tuple[int, ...]:
    """The best company of a piece beside which two others fit but never three; empty if it is not certain.

    The longest partner and the longest piece that fits beside both are best if no
    two pieces longer than the latter fit. The longest partner alone is best if it
    is at least as long as any two pieces that fit.
    """
    partner = _longest(present, counts, room, (length,))
    second = _longest(present, counts, room - partner, (length, partner))
    at = bisect_right(present, second)
    longer = [k for k in present[at : at + 3] for _ in range(min(2, counts[k] - (k == length)))][:2]
    if second and (len(longer) < 2 or sum(longer) > room):
        return partner, second
    firsts = [k for k in present[: bisect_right(present, room)] if counts[k] > (k == length)]
    pairs = [(k, _longest(present, counts, room - k, (length, k))) for k in firsts]
    return (partner,) if all(sum(pair) <= partner for pair in pairs if pair[1]) else ()


def dominant_sets(counts: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Fixes the sets of at most three pieces that are at least as good as any other use of their pieces.

    A piece that nothing fits beside stands alone. A partner that fills the
    sequence exactly is best; so is the longest partner if no two pieces fit beside
    the first one. If two fit but never three, ``_beside`` decides. All pieces of one
    length are fixed together, again and again until nothing changes. Fixed pieces
    leave ``counts``.
    """
    fixed, present, changed = [], sorted(k for k, n in counts.items() if n), True
    while changed:
        changed = False
        for length in present[::-1]:
            if not counts[length]:
                continue
            room = capacity - length
            least = [k for k in present[:4] for _ in range(min(3, counts[k] - (k == length)))][:3]
            if not least or least[0] > room:
                others = ()
            elif counts[room] > (room == length) or sum(least[:2]) > room or len(least) == 1:
                others = (_longest(present, counts, room, (length,)),)
            elif len(least) == 2 or sum(least) > room:
                others = _beside(length, present, counts, room)
                if not others:
                    continue
            else:
                continue
            pattern = tuple(Counter((length, *others)).items())
            times = min(counts[part] // each for part, each in pattern)
            for part, each in pattern:
                counts[part] -= each * times
                if not counts[part]:
                    present.remove(part)
            fixed.append((pattern, times))
            changed = True
    return fixed


def best_fit(counts: Counter, capacity: int) -> list[tuple[Pattern, int]]:
    """Longest pieces first, each into the fullest sequence that still takes it.

    Sequences with equal contents are handled as one group with a number.
    """
    groups: dict[int, list[tuple[Pattern, int]]] = defaultdict(list)
    rooms: list[int] = []
    done = []

    def put(pattern: Pattern, room: int, times: int) -> None:
        if times and not room:
            done.append((pattern, times))
        elif times:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append((pattern, times))

    for length in sorted((k for k, n in counts.items() if n), reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, times = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            else:
                room, pattern, times = capacity, (), -(-left // (capacity // length))
            each = room // length
            whole = min(times, left // each)
            put((*pattern, (length, each)), room - each * length, whole)
            left -= whole * each
            times -= whole
            if times and left:
                put((*pattern, (length, left)), room - left * length, 1)
                left, times = 0, times - 1
            if pattern:
                put(pattern, room, times)
    return done + [group for rows in groups.values() for group in rows]


def pack_pieces(pieces: DataFrame, capacity: int, keys: list[str], length_col: str = "length") -> DataFrame:
    """Puts pieces of at most ``capacity`` tokens into as few sequences as it can.

    The plan is made from the number of pieces of each length, so the driver holds
    ``capacity`` counts whatever the corpus size. First the dominance rules fix
    sequences that some best packing has; best fit packs what is left. Then each
    piece gets the place that the plan has for its number among the pieces of its
    length. Pieces are numbered in groups of bounded size by a hash of ``keys``.

    ``pieces`` has to be a stored table; its rows come back with ``sequence_id``
    and ``offset`` (tokens before the piece in its sequence). An empty table gives
    an empty result.
    """
    counts = Counter({row[0]: row[1] for row in pieces.groupBy(length_col).count().collect()})
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    groups = max(1, -(-max(counts.values(), default=1) // RANKED_ROWS))
    left = Counter(counts)
    plan = dominant_sets(left, capacity)
    plan += best_fit(left, capacity)

    places, used, sequence = [], Counter(), 0
    for pattern, times in plan:
        offset = 0
        for length, each in pattern:
            places.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    places.sort()
    table = np.array(places, np.int64).reshape(-1, 5)
    scale = max(counts.values(), default=1) + 1
    starts = table[:, 0] * scale + table[:, 1]

    pieces = pieces.withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    before = Window.partitionBy(length_col).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    sizes = pieces.groupBy(length_col, "_group").count().withColumn("_before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    number = F.row_number().over(Window.partitionBy(length_col, "_group").orderBy(*keys)) - 1
    numbered = pieces.withColumn("_number", number).join(sizes, [length_col, "_group"]).withColumn("_number", F.col("_number") + F.col("_before"))

    def place(batches):
        for rows in batches:
            lengths, numbers = rows[length_col].to_numpy(np.int64), rows.pop("_number").to_numpy(np.int64)
            _, first, each, sequence, offset = table[np.searchsorted(starts, lengths * scale + numbers, side="right") - 1].T
            yield rows.assign(sequence_id=sequence + (numbers - first) // each, offset=offset + (numbers - first) % each * lengths)

    kept = numbered.select(*[c for c in pieces.columns if c != "_group"], "_number")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "_number")
    return kept.mapInPandas(place, f"{columns}, sequence_id long, offset long")
