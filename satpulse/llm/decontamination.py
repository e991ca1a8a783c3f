"""Find test questions and answers inside training documents.

All test items go into one Aho-Corasick automaton over word numbers.  Each document is normalised
the same way and scanned once; matches are mapped back to character offsets of the original text.

The automaton holds every item cut into pieces of about half a window, so it has one node for a
word of the benchmark, however many windows the word lies in.  Any window in a document contains a
whole piece, and a piece that is found counts if the words around it complete a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are runs of ASCII letters and digits and of all characters outside ASCII.
_SPELLING = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)
#: Bytes of a long text that are split into words at a time.
_SPLIT_BYTES = 1 << 20

RESULT = "struct<n_words:long, n_hit:long, items:array<string>, spans:array<struct<start:int,stop:int>>>"


def _words(text: str | None) -> Iterator[bytes]:
    spelled = (text or "").encode().translate(_SPELLING)
    at = 0
    while at < len(spelled):
        to = spelled.find(b" ", at + _SPLIT_BYTES)
        to = len(spelled) if to < 0 else to
        yield from spelled[at:to].split()
        at = to


class _Finder:
    """Finds windows of test items in documents."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        import ahocorasick

        self.window, self.piece = window, (window + 1) // 2
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            words = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in _words(text))
            if words:
                owners.setdefault(words, set()).update([] if item_id is None else [item_id])
        self.texts = [np.array(words, np.uint32) for words in owners]
        self.owners = list(owners.values())
        places: dict[tuple[int, ...], list[tuple[int, int]]] = {}
        for k, words in enumerate(owners):
            size = self.piece if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                places.setdefault(words[at : at + size], []).append((k, at))
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def search(self, text: str | None) -> tuple[int, list[tuple[int, int]], set[str]]:
        """The number of words, the spans of words found and the ids of their items."""
        words = tuple(map(self.numbers.get, _words(text), repeat(0)))
        spans, items = set(), set()
        for last, (size, found) in self.automaton.iter(words) if self.texts and words else ():
            for k, at in found:
                start, stop = self._grown(words, last + 1 - size, last + 1, self.texts[k], at)
                if stop - start >= min(self.window, len(self.texts[k])):
                    spans.add((start, stop))
                    items |= self.owners[k]
        return len(words), _merged(spans), items

    def _grown(self, words: tuple[int, ...], start: int, stop: int, item: np.ndarray, at: int) -> tuple[int, int]:
        """The match with all equal words around it that a window with this piece can reach."""
        shift, most = at - start, self.window - (stop - start)
        first, last = max(0, -shift, start - most), min(len(words), len(item) - shift, stop + most)
        while start > first and words[start - 1] == item[start - 1 + shift]:
            start -= 1
        while stop < last and words[stop] == item[stop + shift]:
            stop += 1
        return start, stop


@lru_cache(maxsize=1)
def _finder(items: Broadcast, window: int) -> _Finder:
    return _Finder(items.value, window)


def _merged(spans: set[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans that overlap or touch as one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _original(text: str, spans: list[tuple[int, int]]) -> list[dict]:
    """Character offsets in ``text`` of spans of its words."""
    raw = np.frombuffer(text.encode(), np.uint8)
    word = np.frombuffer(raw.tobytes().translate(_SPELLING), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], word, [False]]).astype(np.int8)))
    characters = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return [{"start": int(characters[edges[2 * a]]), "stop": int(characters[edges[2 * b - 1]])} for a, b in spans]


def benchmark_hits(text: str | Column, benchmark: DataFrame, window: int = 13) -> Column:
    """A struct for each text: ``n_words``, ``n_hit`` (words inside any occurrence of a window of
    ``window`` words), ``items`` (sorted ids of the items found) and ``spans`` (their places in
    the original text, in characters).

    ``benchmark`` has ``item_id`` and ``text``.  An item with fewer words is one window; an item
    without words is never found.  Null and empty texts have no words.  Repeated items count
    once, and an item without an id marks words but isn't listed.

    The whole benchmark is collected, and every Python worker holds it: 184 MB for 10 MB of
    benchmark text, in proportion to it.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    shared = benchmark.sparkSession.sparkContext.broadcast(
        [tuple(row) for row in items.where(F.col("text").isNotNull()).collect()]
    )

    @F.arrow_udf(RESULT)
    def hits(texts: pa.Array) -> pa.Array:
        finder = _finder(shared, window)
        rows = []
        for value in texts:
            n_words, spans, items = finder.search(value.as_py())
            places = _original(value.as_py(), spans) if spans else []
            rows.append({"n_words": n_words, "n_hit": sum(b - a for a, b in spans), "items": sorted(items), "spans": places})
        span = pa.struct([("start", pa.int32()), ("stop", pa.int32())])
        kind = [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(span))]
        return pa.array(rows, pa.struct(kind))

    return hits(text)


def is_contaminated(hits: Column, percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and one at least, were found."""
    return (hits["n_hit"] > 0) & (100 * hits["n_hit"] >= percent * hits["n_words"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: its words, the words found in test items, the items'
    number and digest, and whether the document is contaminated."""
    hits = docs.select("doc_id", benchmark_hits("text", benchmark).alias("hits"))
    return hits.select(
        "doc_id",
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("hits")).alias("contaminated"),
        "hits.spans",
    )
