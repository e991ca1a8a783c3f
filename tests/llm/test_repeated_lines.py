from hashlib import sha256

from pyspark.sql import functions as F

from satpulse.llm import hot_keys
from satpulse.llm.repeated_lines import drop_repeated_lines, line_report
from tests.llm.odd_texts import documents, lower, odd_texts


def line_key(line):
    return lower(line.strip(" \t\n\x0b\f\r"))


def expected(docs, min_docs=2, min_chars=10):
    """Lines, dropped lines and the text that stays, for pairs of id and text."""
    holders = {}
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(line_key(line), set()).add(doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if len(key := line_key(line)) < min_chars
            or len(own := holders[key] - {None}) < min_docs or doc_id == min(own)
        ]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


def made_up_pages():
    menu, notice = "Home | News | About", "All rights reserved. ÀÉß K"
    pages = [f"{menu}\nstory {i % 7} of the day\n\n{notice}\n{menu} " for i in range(40)]
    return [*pages, f"\t{menu.upper()}\r\n{notice.lower()}", "\n\n", "short\nshort", "short", f"{notice}\n" * 3000, *odd_texts()]


def test_equals_plain_python(spark):
    texts = made_up_pages()
    want = expected([*enumerate(texts, 5)])
    got = drop_repeated_lines(documents(spark, texts, 5)).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, got)) == want
    assert sum(row[2] for row in want) > 3000
    report = line_report(documents(spark, texts, 5)).collect()
    assert sorted(map(tuple, report)) == [(*row[:3], sha256(row[3].encode()).hexdigest()) for row in want]


def test_few_hot_keys_leave_the_rest_to_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(hot_keys, "MOST_HOT", 5)
    texts = made_up_pages()
    got = drop_repeated_lines(documents(spark, texts), 3, 4).select("doc_id", "n_lines", "n_dropped", "text").collect()
    assert sorted(map(tuple, got)) == expected([*enumerate(texts)], 3, 4)


def test_rows_without_id_repeated_rows_and_clashing_columns(spark):
    rows = [(3, "a line in many\nown"), (3, "a line in many\nown"), (None, "a line in many\nother"), (7, "A LINE IN MANY"),
            (None, "nobody else has this"), (None, "nobody else has this"), (4, "twice in one row"), (4, "twice in one row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    names = ["line", "key", "lines", "doc1", "row", "first", "n_lines", "a.b", "at", "dropped"]
    wide = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    out = drop_repeated_lines(wide)
    assert out.columns == [*[c for c in wide.columns if c != "n_lines"], "n_lines", "n_dropped"]
    got = sorted((r["doc_id"] or -1, r["text"], r["a.b"], r["first"]) for r in out.collect())
    want = sorted((doc_id or -1, text, 7, 5) for doc_id, _, _, text in expected(rows))
    assert got == want


def test_an_empty_table(spark):
    assert drop_repeated_lines(documents(spark, [])).collect() == []
