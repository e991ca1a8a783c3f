"""Align the tokens of two tokenizers by the bytes that they cover.

Both tokenizers cut the same bytes.  The ends of the shorter token list are looked up in the longer
one by galloping search.  Ends that both lists hold cut the text into groups, and the ranks of
neighbouring ends tell which tokens overlap.  Counting the overlaps of a whole corpus shows which
ids of the two vocabularies stand for each other.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satpulse.llm import arrow_text
from satpulse.llm.hot_keys import join_counted
from satpulse.sources import tables

#: How a byte-level BPE splits text before it merges bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that a byte-level vocabulary writes as themselves; the others follow from U+0100 on.
_PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("n", pa.int32())])
_ALIGNED = "`{}` {}, n_a long, n_b long, n_groups long, n_links long, groups string, links array<struct<a:int,b:int,n:int>>"


class ByteTokens:
    """A byte-level BPE vocabulary file of the tokenizers library; strings of special tokens are text."""

    def __init__(self, path: str):
        import tiktoken

        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        others = [b for b in range(256) if b not in _PRINTED]
        spelt = {chr(b): b for b in _PRINTED} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {token["content"] for token in found["added_tokens"]}
        ranks = {
            bytes([spelt[c] for c in token]): i for token, i in found["model"]["vocab"].items() if token not in special
        }
        self.bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.bytes[i] = token
        self._encoding = tiktoken.Encoding("bytes", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self._encoding.encode_ordinary(" " + text) for text in texts]


class PieceTokens:
    """A sentencepiece model that puts a space before the text."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self._model = model = SentencePieceProcessor(model_file=path)
        self.bytes = [
            bytes([int(piece[3:5], 16)]) if model.IsByte(i) else piece.replace("▁", " ").encode()
            for i in range(model.GetPieceSize())
            for piece in [model.IdToPiece(i)]
        ]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self._model.encode(texts, num_threads=1)


def gallop(ends: list[int], others: list[int]) -> list[int]:
    """For each of ``ends``, how many of ``others`` are smaller.  Both ascend to the same last value."""
    ranks, at, last = [], 0, len(others) - 1
    for end in ends:
        if others[at] < end:
            low, step = at, 1
            at += 1
            while others[at] < end:
                low, step = at, step * 2
                at = min(at + step, last)
            if step > 1:
                at = bisect_left(others, end, low + 1, at)
        ranks.append(at)
    return ranks


def overlaps(ends: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which tokens of two lists overlap, given where each token ends: their indices in the first
    and in the second list, and the ends that both lists hold."""
    if len(ends) > len(others):
        second, first, common = overlaps(others, ends)
        return first, second, common
    if not len(ends):
        return ends, others, ends
    upto = np.array(gallop(ends.tolist(), others.tolist()))
    common = others[upto] == ends
    since = np.concatenate([[0], (upto + common)[:-1]])
    n = upto - since + 1
    first = np.repeat(np.arange(len(ends)), n)
    return first, np.arange(len(first)) + np.repeat(since - np.cumsum(n) + n, n), ends[common]


class Aligner:
    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = ByteTokens(a_path), PieceTokens(b_path)
        self._sizes = [np.array([len(x) for x in tokens.bytes]) for tokens in (self.a, self.b)]
        # What is written for a token inside a group and at its end.
        self._names = [f"{i}{mark}" for tokens, end in ((self.a, "|"), (self.b, ";"))
                       for i in range(len(tokens.bytes)) for mark in (",", end)]

    def _ids(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids of each text under both tokenizers; none where either doesn't keep its bytes."""
        pairs = []
        for text, a, b in zip(texts, self.a.encode(texts), self.b.encode(texts)):
            whole = b" " + text.encode()
            same = text and all(
                b"".join([tokens.bytes[i] for i in ids]) == whole for tokens, ids in ((self.a, a), (self.b, b))
            )
            pairs.append((a, b) if same else ([], []))
        return pairs

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns for a batch of texts; all its tokens are aligned in one go."""
        ids = self._ids(texts)
        n_a, n_b = (np.array([len(pair[i]) for pair in ids], np.int64) for i in (0, 1))
        a, b = (np.array([x for pair in ids for x in pair[i]], np.int64) for i in (0, 1))
        ends_a, ends_b = np.cumsum(self._sizes[0][a]), np.cumsum(self._sizes[1][b])
        in_a, in_b, common = overlaps(ends_a, ends_b)
        text_of_a = np.repeat(np.arange(len(texts)), n_a)
        last_a, last_b = np.searchsorted(ends_a, common), np.searchsorted(ends_b, common)
        n_groups = np.bincount(text_of_a[last_a], minlength=len(texts))
        n_links = np.bincount(text_of_a[in_a], minlength=len(texts))

        names = np.empty(len(a) + len(b), np.int64)  # group by group, first a's tokens, then b's
        group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
        names[np.arange(len(a)) + np.concatenate([[0], last_b + 1])[group_a]] = 2 * a + (common[group_a] == ends_a)
        names[np.arange(len(b)) + last_a[group_b] + 1] = (
            2 * len(self.a.bytes) + 2 * b + (common[group_b] == ends_b)
        )
        to = np.cumsum(n_a + n_b)
        groups = ["".join([self._names[i] for i in names[x:y].tolist()])[:-1] for x, y in zip(to - n_a - n_b, to)]

        size = len(self.b.bytes)
        pairs, n = np.unique((text_of_a[in_a] * len(self.a.bytes) + a[in_a]) * size + b[in_b], return_counts=True)
        text, pairs = np.divmod(pairs, len(self.a.bytes) * size)
        links = pa.StructArray.from_arrays(
            [pa.array(x, pa.int32()) for x in (pairs // size, pairs % size, n)], fields=list(_LINK)
        )
        offsets = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
        return [*map(pa.array, (n_a, n_b, n_groups, n_links, groups)), pa.ListArray.from_arrays(offsets, links)]


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """Both vocabularies, loaded once in each worker."""
    return Aligner(a_path, b_path)


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, key: str = "doc_id") -> DataFrame:
    """Each text's tokens under both tokenizers, one row for each row of ``docs``.

    ``a_path`` is a byte-level BPE file of the tokenizers library, ``b_path`` a sentencepiece model.
    Columns: the key, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of tokens that
    overlap), ``groups`` (``a1,a2|b1;a3|b2,b3``: ids of each group) and ``links`` (how often each
    pair of ids overlaps).  A text that is null or empty, or whose bytes a tokenizer changes, has no
    tokens.  Repeated rows and null keys stay, other columns are left out.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [key, "n_a", "n_b", "n_groups", "n_links", "groups", "links"]
        for batch in arrow_text.slices(batches, "text", 2 << 20):
            texts = [text or "" for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *aligner(a_path, b_path).align(texts)], names=names)

    kept = docs.select(F.col(key), F.col("text").cast("string").alias("text"))
    return kept.mapInArrow(align, _ALIGNED.format(key, docs.schema[key].dataType.simpleString()))


def link_counts(rows: DataFrame) -> DataFrame:
    """How often each pair of ids overlaps in the whole corpus (``count``), whether that is the most
    for its b id (``best``), and in how many of ``rows`` (``a``, ``b``, ``n``) the pair stands."""
    counts = rows.groupBy("a", "b").agg(F.sum("n").alias("count"), F.count(F.lit(1)).alias("held"))
    # No more rows for a b id than the other vocabulary has ids.
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def alignment_report(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well two tokenizers agree in each document.

    Besides the counts and a digest of the groups: ``n_best``, the links between ids that overlap
    most often in the corpus as seen from the b id, and ``count_sum``, the corpus counts of all links.
    """
    aligned = aligned_tokens(docs, a_path, b_path)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    stored = tables.materialize(
        aligned.select(F.monotonically_increasing_id().alias("row"), "*", digest).drop("groups"), "aligned"
    )
    rows = stored.select("row", F.inline("links"))
    counts = tables.materialize(link_counts(rows), "link-counts")
    scores = join_counted(rows, counts, ["a", "b"], "held").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"),
    )
    scored = stored.join(scores, "row", "left")
    return scored.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        *[F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("n_best", "count_sum")], "groups_sha256",
    )
