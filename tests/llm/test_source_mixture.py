from collections import defaultdict

import pytest

from satpulse.llm import source_mixture
from tests.llm.odd_texts import documents, odd_texts, words


def expected_targets(sizes):
    order = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    total, full = sum(sizes.values()), set()
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        free = sum(weight[s] for s in order if s not in full)
        target = {s: 3 * sizes[s] if s in full else rest * weight[s] / free for s in order}
        above = {s for s in order if target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("docs_in_a_range", [3, 20_000])
def test_targets_and_budgets(spark, monkeypatch, docs_in_a_range):
    monkeypatch.setattr(source_mixture, "RANGE_DOCS", docs_in_a_range)
    texts = odd_texts(n=200)[:-1]
    docs = documents(spark, texts)
    rows = source_mixture.mixture(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = defaultdict(int), defaultdict(int)
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        assert r["size"] == len(words(texts[r.doc_id])) and 0 <= r.taken <= 3 * r["size"]
        sizes[source[r.doc_id]] += r["size"]
        taken[source[r.doc_id]] += r.taken
    want = expected_targets(sizes)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 0.5 for s in sizes)
    assert sorted(rows) == sorted(source_mixture.mixture(docs.repartition(5)).collect())


def test_documents_repeat_as_often_as_taken(spark):
    docs = documents(spark, odd_texts()[:-1])
    taken = {r.doc_id: round(r.taken / r["size"] + 1e-9) for r in source_mixture.mixture(docs).collect() if r["size"]}
    mixed = source_mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {k: n for k, n in taken.items() if n}


def test_nothing_to_mix(spark):
    assert source_mixture.mixture(documents(spark, [])).count() == 0
    assert [r.taken for r in source_mixture.mixture(documents(spark, [None, ""])).collect()] == [0, 0]
