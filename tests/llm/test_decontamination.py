import hashlib
import random
import re

import pytest

from satpulse.llm import decontamination
from tests.llm.odd_texts import documents, lower, odd_texts


def item_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def expected(text, items, window=13):
    own, hit, found = item_words(text), set(), set()
    for item_id, item in items:
        test = item_words(item)
        size = min(window, len(test))
        for i in range(len(test) - size + 1 if test else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == test[i : i + size]:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


ITEMS = [
    (1, "What IS the capital of the old kingdom, and when was it founded by whom?"),
    (2, "capital of the old kingdom, and when was it founded by whom? Nobody knows for certain today"),
    (10, "naïve"),
    (11, None),
    (12, "?!"),
    (13, "日本 well"),
]


def test_equals_a_search_of_every_window(spark):
    passage = "so what is the capital of the Old-Kingdom and\nwhen was it founded by WHOM nobody knows"
    texts = [passage, "x " * 200 + passage, *odd_texts()[:-1]]
    report = decontamination.contamination_report(documents(spark, texts), benchmark(spark, ITEMS))
    got = {row[0]: tuple(row[1:6]) for row in report.collect()}
    assert got == {i: expected(text, ITEMS) for i, text in enumerate(texts)}
    assert sum(row[2] for row in got.values()) > 0


def test_spans_are_places_in_the_original_text(spark):
    text = "Ünd — so: What is the capital of the old kingdom; and when was it founded by whom?! An end, naïve."
    row = decontamination.contamination_report(documents(spark, [text]), benchmark(spark, ITEMS)).first()
    spans = [text[s.start : s.stop] for s in row.spans]
    assert spans == ["What is the capital of the old kingdom; and when was it founded by whom", "naïve"]


@pytest.mark.parametrize("window", [1, 2, 3, 6, 13])
def test_windows_of_any_size_in_texts_that_repeat_themselves(window, monkeypatch):
    monkeypatch.setattr(decontamination, "_SPLIT_BYTES", 7)
    draw = random.Random(window)
    texts = [" ".join(draw.choices("abc", weights=[8, 2, 1], k=draw.randrange(40))) for _ in range(60)]
    items = [(str(i), text) for i, text in enumerate(texts[:12])]
    finder = decontamination._Finder(items, window)
    for text in texts:
        n_words, spans, found = finder.search(text)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert (n_words, sum(b - a for a, b in spans), len(found), digest) == expected(text, items, window)[:4]


def test_a_word_of_the_benchmark_is_one_node():
    finder = decontamination._Finder([("1", " ".join(f"word{i}" for i in range(7_000)))], 13)
    assert finder.automaton.get_stats()["nodes_count"] == 7_001


def test_empty_tables(spark):
    none = benchmark(spark, [])
    rows = decontamination.contamination_report(documents(spark, ["some words"]), none).collect()
    assert [(r.n_words, r.n_hit, r.contaminated) for r in rows] == [(2, 0, False)]
    assert decontamination.contamination_report(documents(spark, []), none).count() == 0
