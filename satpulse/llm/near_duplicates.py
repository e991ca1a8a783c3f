"""Groups of documents whose sets of word shingles are nearly equal.

1. Each text becomes its set of shingle hashes, a few band keys (MinHash values that near copies
   share with near certainty) and an odd sketch: MinHash samples folded into a bitmap by parity.
2. Documents with equal sets count as one from here on.
3. Documents that share a band key are compared with a few hubs of their bucket, more in each
   round, but only while they still belong to different groups.  The number of bits in which two
   odd sketches differ estimates high similarities well, so few pairs are left to confirm.
4. Those pairs are confirmed on the whole sets, and confirmed links join groups.

No step lists all pairs of a bucket, and the last round of a bucket has every member as a hub,
so no link between different groups is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.llm import arrow_text
from satpulse.llm.components import connected
from satpulse.sources import tables

SHINGLE_WORDS = 5
#: Documents are near copies if their sets share this part of their union, unless callers ask for another.
SIMILAR = 0.8
#: MinHash values in a band, and how often pairs that are just similar enough may share no band.
ROWS, MISSED = 4, 4e-7
#: MinHash samples in an odd sketch, and its bits.
SAMPLES, BITS = 2048, 2048
#: Pairs are confirmed on their sets unless the sketches show them this many standard errors, and
#: one sample, below the similarity asked for.
STANDARD_ERRORS = 5
#: A bucket's hubs in a round, as a multiple of those in the round before.
HUB_GROWTH = 64

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=4)
def _all_powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


def _powers(base: int, n: int) -> np.ndarray:
    """The first n powers of base, modulo 2 ** 64."""
    return _all_powers(base, 1 << max(20, n.bit_length()))[:n]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted, distinct shingle hashes of each text: all runs of SHINGLE_WORDS words, or the
    whole text if it has fewer.  Null and texts without words have none."""
    raw, offsets = arrow_text.utf8(texts)
    # Word hashes are differences of one running polynomial over the bytes, moved to a common start.
    word = np.zeros(len(raw) + 1, np.int8)
    word[:-1] = ~_SPACE[raw]
    change = np.diff(word, prepend=0)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    cuts = offsets[1:-1]
    cuts = np.unique(cuts[(cuts > 0) & (cuts < len(raw))])
    cuts = cuts[(word[cuts] == 1) & (word[cuts - 1] == 1)]  # two texts that touch without space
    starts, ends = np.sort(np.concatenate([starts, cuts])), np.sort(np.concatenate([ends, cuts]))
    running = np.concatenate([[np.uint64(0)], np.cumsum((_LOWER[raw] + np.uint64(1)) * _powers(_BASE, len(raw)))])
    words = _mix((running[ends] - running[starts]) * _powers(_INVERSE, len(raw) + 1)[starts])
    bounds = np.searchsorted(starts, offsets)
    whole = words.copy()
    runs = words[: max(0, len(words) - SHINGLE_WORDS + 1)].copy()
    for i in range(1, SHINGLE_WORDS):
        runs = _mix(runs) + whole[i : i + len(runs)]
    runs = _mix(runs)
    sets = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= SHINGLE_WORDS:
            own = np.sort(runs[a : b - SHINGLE_WORDS + 1])
            sets.append(own[np.concatenate([[True], own[1:] != own[:-1]])])
        elif b > a:
            one = words[a : a + 1]
            for i in range(a + 1, b):
                one = _mix(one) + words[i : i + 1]
            sets.append(_mix(one + np.uint64(b - a)))
        else:
            sets.append(words[:0])
    return sets


def n_bands(similar: float) -> int:
    """Bands that sets need so that pairs of this similarity share none only once in 1 / MISSED times."""
    return math.ceil(math.log(MISSED) / math.log1p(-(similar**ROWS))) if similar < 1 else 1


@lru_cache(maxsize=4)
def _odd_factors(bands: int) -> np.ndarray:
    return np.random.default_rng(5).integers(1, 1 << 63, (2, bands * ROWS), np.uint64) * np.uint64(2) + np.uint64(1)


def _band_keys(own: np.ndarray, bands: int) -> np.ndarray:
    odd = _odd_factors(bands)
    least = np.full(bands * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(own), 4096):
        values = own[at : at + 4096, None] * odd[0]
        least = np.minimum(least, values.min(0))
    rows = _mix(least * odd[1]).reshape(bands, ROWS)
    return _mix(rows.sum(1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def _odd_sketch(own: np.ndarray) -> np.ndarray:
    """The least hash of each of SAMPLES ranges toggles one of BITS bits.  The numbers of samples
    and of shingles follow the bits."""
    ranges = own >> np.uint64(64 - SAMPLES.bit_length() + 1)
    samples = own[np.concatenate([[True], ranges[1:] != ranges[:-1]])]
    bits = np.bincount((_mix(samples) & np.uint64(BITS - 1)).astype(np.int64), minlength=BITS) & 1
    return np.append(np.packbits(bits.astype(np.uint8)).view(np.int64), [len(samples), len(own)])


def signatures(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` (equal for equal sets), ``bands`` and ``sketch``."""
    bands = n_bands(similar)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches, "text", 1 << 20):
            sets = shingle_sets(batch.column(1))
            full = [s for s in sets if len(s)]
            digest = [f"{int(s.sum(dtype=np.uint64)):x}.{int(np.bitwise_xor.reduce(_mix(s))):x}.{len(s)}" for s in sets]
            lists = [
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], np.cumsum([width * bool(len(s)) for s in sets])]), pa.int32()),
                    pa.array(np.concatenate([make(s) for s in full]) if full else np.zeros(0, np.int64)),
                )
                for make, width in ((lambda s: _band_keys(s, bands), bands), (_odd_sketch, BITS // 64 + 2))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digest), *lists],
                names=["doc_id", "n_shingles", "digest", "bands", "sketch"],
            )

    schema = "doc_id long, n_shingles long, digest string, bands array<long>, sketch array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).mapInArrow(sign, schema)


def sketches_allow(a: Column, b: Column, similar: float = SIMILAR) -> Column:
    """Whether two sets may be ``similar`` by their odd sketches."""
    size = BITS // 64
    # Written out for each word, this would be a method too long for the JVM to compile.
    counts = F.zip_with(F.slice(a, 1, size), F.slice(b, 1, size), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(counts, F.lit(0), lambda total, x: total + x)
    apart = -BITS / 2 * F.log(F.greatest(1 - 2 * differing / BITS, F.lit(1 / BITS)))
    samples = a[size] + b[size]
    shared = (samples - apart) / 2

    def filled(n: Column) -> Column:
        """Ranges that n hashes are expected to fill."""
        return SAMPLES * (1 - F.exp(-n / SAMPLES))

    # Sets just similar enough have a union of this size; both shared samples and bits vary by chance.
    union = (a[size + 1] + b[size + 1]) / (1 + similar)
    ranges = filled(union)
    unlike = 2 * (1 - similar) * ranges
    by_samples = similar * (1 - similar) * ranges * (1 - ranges / union)
    by_bits = (BITS / 4 * (F.exp(4 * unlike / BITS) - 1) - unlike) / 4
    # Hashes that fell into one range are missing from the samples and from what they should share.
    expected = similar * ranges * samples / (filled(a[size + 1]) + filled(b[size + 1]))
    return shared >= expected - 1 - STANDARD_ERRORS * F.sqrt(by_samples + by_bits)


def confirmed(pairs: DataFrame, texts: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets are ``similar``; ``texts`` has ``id`` and ``text``."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrow_text.slices(batches, "text_a", 1 << 20):
            sets = zip(shingle_sets(batch.column(2)), shingle_sets(batch.column(3)))
            keep = []
            for x, y in sets:
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(shared / (len(x) + len(y) - shared) >= similar)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Two documents are linked if their sets of shingles share at least ``similar`` of their union.
    ``component_id`` is the smallest ``doc_id`` that links lead to, and the document with that id
    is kept.  Null and wordless texts are linked with nothing, and a null ``doc_id`` is a
    component of its own.  Rows with one ``doc_id`` should hold one text; repeated rows share
    their component.
    """
    signed = tables.materialize(signatures(docs, similar), "signatures")
    classes = tables.materialize(
        signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("id")), "equal-sets"
    )
    distinct = signed.join(classes.select(F.col("id").alias("doc_id")).distinct(), "doc_id").dropDuplicates(["doc_id"])
    keys = distinct.select(F.explode("bands").alias("bucket"), F.col("doc_id").alias("id"))
    shared = keys.groupBy("bucket").agg(F.count("*").alias("size"), F.min("id").alias("hub")).where("size > 1")
    members = tables.materialize(keys.join(tables.materialize(shared, "buckets"), "bucket"), "bucket-members")
    wanted = tables.materialize(members.select("id").distinct(), "candidates")
    sketches = tables.materialize(
        signed.select(F.col("doc_id").alias("id"), "sketch", "bands").join(wanted, "id").dropDuplicates(["id"]), "sketches"
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("string").alias("text"))
    texts = tables.materialize(texts.join(wanted, "id").dropDuplicates(["id"]), "candidate-texts")
    groups = _groups(members.join(sketches, "id"), wanted, texts, similar)
    named = classes.join(groups, "id", "left").select("digest", F.coalesce("group", "id").alias("component"))
    return signed.join(tables.materialize(named, "components"), "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce(F.when(F.col("doc_id").isNotNull(), F.col("component")), "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _groups(members: DataFrame, ids: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """``id`` and ``group`` (the smallest id it is linked with) of all ``ids``."""
    groups = ids.withColumn("group", F.col("id"))
    members = tables.materialize(members.withColumn("group", F.col("id")), "round")
    chance = F.shiftrightunsigned(F.xxhash64("id"), 11) / F.lit(float(1 << 53))
    hubs, reach = F.col("id") == F.col("hub"), 2
    while not members.isEmpty():
        chosen = members.where(hubs).select("bucket", *[F.col(x).alias(f"hub_{x}") for x in ("id", "group", "sketch", "bands")])
        # Similar texts share several buckets, but their sketches are compared in one of them only.
        near = (F.col("group") != F.col("hub_group")) & (F.array_min(F.array_intersect("bands", "hub_bands")) == F.col("bucket"))
        near &= sketches_allow(F.col("sketch"), F.col("hub_sketch"), similar)
        met = members.join(tables.materialize(chosen, "hubs"), "bucket").where(near)
        pairs = met.select(F.least("id", "hub_id").alias("a"), F.greatest("id", "hub_id").alias("b")).distinct()
        links = tables.materialize(confirmed(tables.materialize(pairs, "pairs"), texts, similar), "links")
        joined = links.join(groups.toDF("a", "from"), "a").join(groups.toDF("b", "to"), "b").select("from", "to")
        groups = tables.materialize(_renamed(groups, connected(joined)), "groups")
        # Done are the buckets with one group left, and those whose members have all met.
        left = members.drop("group").where(F.col("size") > reach).join(groups, "id")
        several = left.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x < y")
        members = tables.materialize(left.join(tables.materialize(several.select("bucket"), "open-buckets"), "bucket"), "round")
        # A random part of the members not yet used; in the end all of them.
        before = reach if reach > 2 else 0
        reach = HUB_GROWTH * max(before, 1)
        hubs = (chance * F.col("size") < reach) & (chance * F.col("size") >= before)
    return groups


def _renamed(groups: DataFrame, merged: DataFrame) -> DataFrame:
    new = merged.select(F.col("id").alias("group"), F.col("component").alias("_new"))
    return groups.join(new, "group", "left").select("id", F.coalesce("_new", "group").alias("group"))


def drop_near_duplicates(docs: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """``docs`` with one document of each group of near copies."""
    found = near_duplicates(docs.select("doc_id", "text"), similar).where(~F.col("kept"))
    copies = found.select("doc_id").distinct()
    return docs.join(copies, docs["doc_id"] == copies["doc_id"], "left_anti")
