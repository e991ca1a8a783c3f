"""Token counts that follow edits without encoding documents again.

A document is cut into leaves at places where the tokenizer always splits, and a segment tree
holds the leaves' token counts and their sums.  An edit re-encodes the leaves that it touches,
and a neighbour where the edit removes the split between them; sums change along one path to
the root.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from satpulse.llm.token_encoding import encoder

LEAF_CHARS = 400
#: A single space between other characters starts a new token, whatever stands around it.
_SPLIT = re.compile(r"(?<=\S) (?=\S)")

_TREE = pa.struct([("chars", pa.list_(pa.int32())), ("sums", pa.list_(pa.int64()))])
_TREE_SQL = "struct<chars:array<int>,sums:array<long>>"


def cut(text: str) -> list[str]:
    """The leaves of a text, each of LEAF_CHARS characters or a few more."""
    leaves, at = [], 0
    while found := _SPLIT.search(text, at + LEAF_CHARS):
        leaves.append(text[at : found.start()])
        at = found.start()
    return [*leaves, text[at:]]


def grow(counts: list[int]) -> list[int]:
    """A segment tree in one list: the total at 1, children of i at 2i and 2i + 1, leaves last."""
    sums = [0] * len(counts) + counts
    for i in range(len(counts) - 1, 0, -1):
        sums[i] = sums[2 * i] + sums[2 * i + 1]
    return sums


def total(tree: Column) -> Column:
    """The token count of a document."""
    return F.get(tree["sums"], F.lit(1))


def token_tree(text: str | Column, tokenizer_path: str) -> Column:
    """The tree of each text: characters of its leaves, and sums of their tokens.  Null is empty."""

    @F.arrow_udf(_TREE_SQL)
    def plant(texts: pa.Array) -> pa.Array:
        encode, trees = encoder(tokenizer_path).encode, []
        for text in texts:
            leaves = cut(text.as_py() or "")
            trees.append({"chars": [len(x) for x in leaves], "sums": grow([len(encode(x)) // 4 for x in leaves])})
        return pa.array(trees, _TREE)

    return plant(text)


def _joined(left: str, right: str) -> bool:
    """Whether the tokenizer may see across the border of two texts."""
    return not _SPLIT.match(left[-1:] + right[:2], 1)


def edit(text: str, chars: list[int], sums: list[int], edits: list[dict], encode) -> tuple[str, int]:
    """Apply ``edits`` to a document and its tree in place.

    Returns the new text and the number of characters encoded.  Edits give ``start``, ``stop``
    (characters of the old text) and ``replacement``; one that starts inside an earlier one is
    left out, and places beyond the end mean the end.  Insertions at one place follow one another
    as given, before what replaces the text there.
    """
    starts = [0, *accumulate(chars)]
    leaves = [text[a:b] for a, b in zip(starts, starts[1:])]
    touched, n = {}, len(chars)
    wanted, ranges, reached = [], [], 0
    for e in edits:
        start, stop = (min(max(0, x), len(text)) for x in (e["start"], max(e["start"], e["stop"])))
        wanted.append((start, stop, e["replacement"] or ""))
    for start, stop, new in sorted(wanted, key=lambda e: e[:2]):
        if start >= reached:
            ranges.append((start, stop, new))
            reached = stop
    for start, stop, new in reversed(ranges):  # from the end, so that earlier places stay right
        a = min(bisect_right(starts, start), n) - 1
        b = max(a, min(bisect_right(starts, stop - 1), n) - 1)
        region = "".join(leaves[a : b + 1])
        leaves[a : b + 1] = [region[: start - starts[a]] + new + region[stop - starts[a] :], *[""] * (b - a)]
        touched[a] = max(b, touched.get(a, b))
    encoded = at = 0
    while at < n:
        if at not in touched:
            at += 1
            continue
        a, b = at, touched[at]
        own = "".join(leaves[a : b + 1])
        while a and _joined(before := leaves[a - 1], own):
            a, own = a - 1, before + own
        while b + 1 < n and (b + 1 in touched or _joined(own, leaves[b + 1])):
            b = max(b + 1, touched.get(b + 1, 0))
            own = "".join(leaves[a : b + 1])
        leaves[a : b + 1] = [own, *[""] * (b - a)]
        for i in range(a, b + 1):
            _set(sums, n + i, len(encode(leaves[i])) // 4 if leaves[i] else 0)
            chars[i] = len(leaves[i])
        encoded, at = encoded + len(own), b + 1
    return "".join(leaves), encoded


def _set(sums: list[int], at: int, count: int) -> None:
    change = count - sums[at]
    while at and change:
        sums[at] += change
        at //= 2


def recount(text: str | Column, tree: str | Column, edits: str | Column, tokenizer_path: str) -> Column:
    """The tree after ``edits`` (an array of ``start``, ``stop``, ``replacement``) to ``text``.

    A struct with the new ``text``, its ``tree`` and ``chars_encoded``.  Null edits are none.
    """

    @F.arrow_udf(f"struct<text:string,tree:{_TREE_SQL},chars_encoded:long>")
    def update(texts: pa.Array, trees: pa.Array, lists: pa.Array) -> pa.Array:
        encode, rows = encoder(tokenizer_path).encode, []
        for text, tree, edits in zip(texts, trees, lists):
            tree = tree.as_py()
            new, encoded = edit(text.as_py() or "", tree["chars"], tree["sums"], edits.as_py() or [], encode)
            rows.append({"text": new, "tree": tree, "chars_encoded": encoded})
        return pa.array(rows, pa.struct([("text", pa.string()), ("tree", _TREE), ("chars_encoded", pa.int64())]))

    return update(text, tree, edits)
