import math
import random
import re
from itertools import combinations

import numpy as np
import pytest

from satpulse.llm import near_duplicates
from satpulse.llm.components import connected
from tests.llm.odd_texts import documents, lower, odd_texts, words


def shingles(text):
    own = words(lower(text))
    return {tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def smallest_linked(ids, links):
    group = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def copies(seed=4):
    """Made-up documents: originals, and copies with ever more words changed."""
    rng = random.Random(seed)
    texts = []
    for base in range(6):
        own = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([4, 30, 200]))]
        for _ in range(12):
            texts.append(" ".join(own))
            own = [f"n{rng.randrange(5000)}" if rng.random() < 0.006 * base else w for w in own]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_a_comparison_of_all_pairs(spark, percent):
    texts = [*copies(), *odd_texts()]
    sets = [shingles(text) for text in texts]
    links = [
        (a, b) for a, b in combinations(range(len(texts)), 2)
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    group = smallest_linked(range(len(texts)), links)
    rows = near_duplicates.near_duplicates(documents(spark, texts), percent / 100).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }


def test_copies_between_the_two_limits(spark):
    own = [f"w{i}" for i in range(104)]
    changed = [*own[:50], "new", *own[51:]]
    twice = [*changed[:20], "new", *changed[21:]]
    a, b, c = (shingles(" ".join(x)) for x in (own, [*own[:-10], *"abcdefghij"], twice))
    assert 0.8 < len(a & b) / len(a | b) < 0.85 and 0.8 < len(a & c) / len(a | c) < 0.85
    for other in ([*own[:-10], *"abcdefghij"], twice):
        docs = documents(spark, [" ".join(own), " ".join(other)])
        assert [r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()] == [0]
        assert near_duplicates.near_duplicates(docs, 0.85).where("kept").count() == 2


@pytest.mark.parametrize("similar", [0.8, 0.85])
def test_sketches_keep_sets_at_the_limit_and_drop_unlike_ones(spark, similar):
    rng = np.random.default_rng(6)

    def pairs(union, shared, times):
        for _ in range(times):
            own = rng.integers(0, 1 << 64, union, np.uint64)
            both = (own[:shared], own)
            yield union, *(near_duplicates._odd_sketch(np.sort(x)).tolist() for x in both)

    alike = [x for n, times in ((7, 300), (20, 1000), (100, 300), (4000, 50)) for x in pairs(n, math.ceil(round(n * similar, 6)), times)]
    unlike = [*pairs(100, round(100 * similar) - 25, 100), *pairs(4000, round(4000 * similar) - 800, 50)]
    for rows, lost in ((alike, 0), (unlike, len(unlike))):
        found = spark.createDataFrame(rows, "size int, a array<long>, b array<long>")
        assert found.where(~near_duplicates.sketches_allow(found.a, found.b, similar)).count() == lost


def test_the_jvm_can_compile_the_comparison_of_sketches(spark):
    found = spark.createDataFrame([([0] * 34, [0] * 34)], "a array<long>, b array<long>")
    found.where(near_duplicates.sketches_allow(found.a, found.b)).createOrReplaceTempView("sketch_pairs")
    code = spark.sql("EXPLAIN CODEGEN SELECT * FROM sketch_pairs").first()[0]
    assert "WholeStageCodegen subtrees" in code
    assert all(int(size) < 8000 for size in re.findall(r"maxMethodCodeSize:(\d+)", code))  # longer methods are interpreted


def test_one_document_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = documents(spark, [text, "other", text.upper(), None, None, text])
    assert sorted(r.doc_id for r in near_duplicates.drop_near_duplicates(docs).collect()) == [0, 1, 3, 4]
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 20)] + [(50, i) for i in range(51, 60)] + [(59, 30), (7, 7)]
    rows = connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.id: r.component for r in rows} == {**{i: 1 for i in range(1, 21)}, **{i: 30 for i in (30, *range(50, 60))}}
