"""Find words that repeat in a loop, and cut each loop to its first round.

A run is a stretch of words in which each word equals the one ``period`` words before it.  The words
are compressed to a grammar by Re-Pair, which replaces the commonest pair of neighbours by a new
symbol until no pair is left twice.  A run lies across the middle of some symbol, so it is looked
for once for each symbol and holds wherever the symbol stands.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The shortest run in words, and in periods.
MIN_WORDS = 24
MIN_ROUNDS = 3
# Any such run repeats a sequence of 8 words, and one of 4 words from or up to each place inside it.
_SEED = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = pa.struct([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])
_RESULT_SQL = "struct<n_words:long, runs:array<struct<start:long,length:long,period:long>>, collapsed:string>"


def split(text: str | None) -> list[str]:
    """Words between blanks, tabs and line ends; other white space is part of a word."""
    return [word.decode() for word in (text or "").encode().split()]


def number(items: list) -> np.ndarray:
    """A number for each item, equal for equal items."""
    seen: dict = {}
    return np.array([seen.setdefault(item, len(seen)) for item in items], np.int64)


def longer(numbers: np.ndarray, by: int) -> np.ndarray:
    """Numbers of sequences twice as long, given those of sequences of ``by`` words."""
    pairs = numbers[:-by] * (len(numbers) + 1) + numbers[by:]
    return np.unique(pairs, return_inverse=True)[1]


def grammar(words: list[int]) -> tuple[list[tuple[int, int, list[int]]], list[int]]:
    """Re-Pair over word numbers below ``len(words)``.  Each new symbol as the words in its left
    half, its words, and all places where it stands; and where the remaining symbols start."""
    n = len(words)
    symbols, size = [*words, None], {}
    after, before = [*range(1, n + 1), n], [*range(-1, n)]
    places = defaultdict(list)
    for i in range(n - 1):
        places[words[i], words[i + 1]].append(i)
    queue = [(-len(found), pair) for pair, found in places.items() if len(found) > 1]
    heapify(queue)
    rules, new = [], n
    while queue:
        count, pair = heappop(queue)
        left, right = pair
        found, free = [], 0
        for i in sorted(places.pop(pair, ())):
            if i >= free and symbols[i] == left and symbols[after[i]] == right:
                found.append(i)
                free = after[i] + 1
        if len(found) < 2:
            continue
        if queue and len(found) < -queue[0][0]:  # other symbols took some of them
            places[pair] = found
            heappush(queue, (-len(found), pair))
            continue
        size[new] = size.get(left, 1) + size.get(right, 1)
        rules.append((size.get(left, 1), size[new], found))
        made = set()
        for i in found:
            gone = after[i]
            after[i] = follower = after[gone]
            before[follower] = i
            symbols[i], symbols[gone] = new, None
            if i:
                made.add((symbols[before[i]], new))
                places[symbols[before[i]], new].append(before[i])
            if follower < n:
                made.add((new, symbols[follower]))
                places[new, symbols[follower]].append(i)
        for pair in made:
            if len(places[pair]) > 1:
                heappush(queue, (-len(places[pair]), pair))
        new += 1
    return rules, [i for i in range(n) if symbols[i] is not None]


def _agreed(words: list[int], x: int, y: int, most: int, way: int) -> int:
    """How many words from ``x`` and from ``y`` on agree, going forwards or backwards (``way``)."""

    def same(n: int, more: int) -> bool:
        a, b = (x + n, y + n) if way > 0 else (x - n - more + 1, y - n - more + 1)
        return words[a : a + more] == words[b : b + more]

    n, step = 0, 8
    while n < most and same(n, step := min(step, most - n)):
        n, step = n + step, step * 2
    while n < most and step > 1:  # the next ``step`` words hold a difference
        half = step // 2
        if same(n, half):
            n, step = n + half, step - half
        else:
            step = half
    return n


class _Seeds:
    """Where each sequence of _SEED words stands."""

    def __init__(self, words: list[int], numbers: np.ndarray):
        self._words, self._numbers = words, numbers.tolist()
        self._places = np.argsort(numbers, kind="stable").tolist()
        self._bounds = np.concatenate([[0], np.cumsum(np.bincount(numbers))]).tolist()

    def runs_across(self, start: int, middle: int, stop: int) -> dict[tuple[int, int], int]:
        """Runs between ``start`` and ``stop`` that cross ``middle``, with their smallest period."""
        found: dict[tuple[int, int], int] = {}
        most = (stop - start) // MIN_ROUNDS
        for way, seed in ((1, middle), (-1, middle - _SEED)):
            if not start <= seed <= stop - _SEED:
                continue
            low, high = self._bounds[self._numbers[seed]], self._bounds[self._numbers[seed] + 1]
            at = bisect_right(self._places, seed, low, high) if way > 0 else bisect_left(self._places, seed, low, high) - 1
            while low <= at < high and (period := abs(self._places[at] - seed)) <= most:
                x, y = sorted((seed, self._places[at]))
                if x < start or y >= stop:
                    break
                first = x - _agreed(self._words, x - 1, y - 1, x - start, -1)
                last = y + _agreed(self._words, x, y, stop - y, 1)
                at += way
                if last - first >= max(MIN_WORDS, MIN_ROUNDS * period):
                    found[first, last] = min(period, found.get((first, last), period))
                    # Other repeats inside this run only have multiples of its period.
                    reach = (last - seed if way > 0 else seed - first) - period
                    if reach > 2 * period:
                        past = seed + way * reach
                        at = max(at, bisect_left(self._places, past, low, high)) if way > 0 else min(
                            at, bisect_right(self._places, past, low, high) - 1)
        return found


def runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs of at least MIN_WORDS words and MIN_ROUNDS periods, in
    order.  Runs are as long as their period allows, and periods as small as possible."""
    if len(words) < MIN_WORDS:
        return []
    numbers = number(words)
    fours = longer(longer(numbers, 1), 2)
    eights = longer(fours, 4)
    if eights.max() + 1 == len(eights):  # no 8 words are repeated
        return []
    ids = numbers.tolist()
    seeds, found = _Seeds(ids, fours), defaultdict(set)
    rules, starts = grammar(ids)
    for left, size, places in rules:
        if size >= MIN_WORDS:
            first = places[0]
            for (start, stop), period in seeds.runs_across(first, first + left, first + size).items():
                found[period].update((start - first + i, stop - first + i) for i in places)
    starts.append(len(ids))
    while len(starts) > 2:  # halve the remaining sequence: neighbours form a larger symbol
        for first, middle, last in zip(starts[:-2:2], starts[1:-1:2], starts[2::2]):
            if last - first >= MIN_WORDS:
                for span, period in seeds.runs_across(first, middle, last).items():
                    found[period].add(span)
        starts = starts[::2] if len(starts) % 2 else [*starts[::2], starts[-1]]
    merged = []
    for period, spans in found.items():
        start = stop = None
        for a, b in sorted(spans):
            if start is not None and a <= stop - period:  # parts of one run
                stop = max(stop, b)
                continue
            if start is not None:
                merged.append((start, stop - start, period))
            start, stop = a, b
        merged.append((start, stop - start, period))
    return sorted(merged, key=lambda run: (run[0], run[2]))


def collapse(words: list[str], found: list[tuple[int, int, int]]) -> list[str]:
    """``words`` with only the first round of each run."""
    kept, at = [], 0
    for a, b in sorted((start + period, start + length) for start, length, period in found):
        kept += words[at:a]
        at = max(at, b)
    return kept + words[at:]


def word_runs(text: str | Column) -> Column:
    """A struct for each text: ``n_words``, ``runs`` (``start``, ``length``, ``period`` in words) and
    ``collapsed``, the words that stay with one space between them.  Null and empty texts have no
    words."""

    @F.arrow_udf(_RESULT_SQL)
    def find(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            words = split(text.as_py())
            found = runs(words)
            named = [dict(zip(("start", "length", "period"), run)) for run in found]
            rows.append({"n_words": len(words), "runs": named, "collapsed": " ".join(collapse(words, found))})
        return pa.array(rows, _RESULT)

    return find(text)


def run_report(docs: DataFrame) -> DataFrame:
    """Each document's runs: their number, the one with most rounds, and digests of all runs and of
    the text without repeats.  One row for each row of ``docs``."""
    found = docs.select("doc_id", word_runs("text").alias("found")).select("doc_id", "found.*")
    rounds = F.transform("runs", lambda run: F.struct(
        (run["length"] / run["period"]).alias("rounds"), (-run["start"]).alias("s"), (-run["period"]).alias("p"), run.alias("run")))
    top = F.array_max(rounds)["run"]
    listed = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[top[name].alias(name) for name in ("start", "length", "period")],
        F.floor(1000 * top["length"] / top["period"]).alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
