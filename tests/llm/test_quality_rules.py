from collections import Counter

from pyspark import TaskContext
from pyspark.sql import functions as F

from satpulse.llm import quality_rules
from tests.llm.odd_texts import documents, odd_texts, words


def expected(text):
    own, seen, dup = words(text), set(), 0
    for line in (text or "").split("\n"):
        if words(line):
            dup += line in seen
            seen.add(line)
    windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    often = Counter(windows)
    repeated = {at for i, w in enumerate(windows) if often[w] > 1 for at in (i, i + 1, i + 2)}
    base_failed = len(own) < 50 or 100 * len(repeated) > 50 * len(own)
    return len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated), base_failed


def test_counts_equal_plain_python(spark):
    texts = odd_texts()
    rows = quality_rules.quality_report(documents(spark, texts)).collect()
    assert {r[0]: tuple(r[1:7]) for r in rows} == {i: expected(text) for i, text in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in rows)


def test_the_order_of_rules_does_not_change_what_is_kept(spark):
    prose = " ".join(f"word{i} and{i * 7}" for i in range(60))
    texts = [prose, prose.replace(" ", " | "), prose.replace(" ", "! "), "too short", *odd_texts()]
    docs = documents(spark, texts)
    kept = [r.doc_id for r in quality_rules.keep_good(docs).collect()]
    backwards = dict(reversed(quality_rules.RULES.items()))
    assert kept == [r.doc_id for r in quality_rules.keep_good(docs, backwards).collect()]
    assert kept == [r.doc_id for r in quality_rules.quality_report(docs).where("kept").collect()]
    assert {0, 1, 2, 3} & set(kept) == {0}


def test_rules_are_ordered_by_rejections(spark):
    rules = {"never": lambda q: q["n_words"] < 0, "always": lambda q: q["n_words"] >= 0}
    assert list(quality_rules.cheapest_first(documents(spark, odd_texts()), rules)) == ["always", "never"]


def test_rules_are_measured_on_texts_that_many_tasks_read(spark):
    @F.udf("string")
    def text(_):
        return "word " * (1 + TaskContext.get().partitionId())

    docs = spark.range(0, 800, 1, 40).select(F.col("id").alias("doc_id"), text("id").alias("text"))
    rules = {"first_task": lambda q: q["n_words"] == 1, "other_tasks": lambda q: q["n_words"] > 1}
    assert list(quality_rules.cheapest_first(docs, rules)) == ["other_tasks", "first_task"]


def test_empty_table(spark):
    assert quality_rules.quality_report(documents(spark, [])).count() == 0


def test_kept_documents_equal_plain_python(spark):
    prose = " ".join(f"word{i} and{i * 7}" for i in range(60))
    texts = [prose, prose.replace(" ", " | "), prose.replace(" ", "! "), prose + "!" * 11, prose + "!" * 13, *odd_texts()]
    texts += [prose + "\nagain and again" * 7, prose + "x" * 3000]

    def kept(text):
        n, chars, symbols, dup, _, base_failed = expected(text)
        others = (100 * symbols > 10 * n, 100 * (text or "").count("!") > 10 * n, chars > 20 * n, 100 * dup > 5 * n)
        return not base_failed and not any(others)

    want = [i for i, text in enumerate(texts) if kept(text)]
    docs = documents(spark, texts)
    assert [r.doc_id for r in quality_rules.quality_report(docs).where("kept").collect()] == want
    assert [r.doc_id for r in quality_rules.keep_good(docs).collect()] == want
    assert 0 in want and len(want) < 10


def test_later_rules_are_not_evaluated_for_rejected_documents(spark):
    def costly(q):
        return F.when(q["n_words"] < 5, F.raise_error(F.lit("evaluated"))).otherwise(q["n_words"] > 7).cast("boolean")

    rules = {"short": lambda q: q["n_words"] < 5, "costly": costly}
    docs = documents(spark, ["a b", "a b c d e f", "a b c d e f g h", None])
    found = docs.select(quality_rules._failed(rules).alias("rule")).collect()
    assert [r.rule for r in found] == ["short", None, "costly", "short"]


def test_rules_that_cost_much_come_late(spark):
    rules = {
        "costly": lambda q: (q["n_repeat_words"] + q["n_dup_lines"] >= 0) & (q["n_words"] % 2 == 0),
        "cheap": lambda q: q["n_words"] % 2 == 0,
    }
    docs = documents(spark, [" ".join(["some", "words"] * (200 + i)) + " x" * (i % 2) for i in range(300)])
    assert list(quality_rules.cheapest_first(docs, rules)) == ["cheap", "costly"]
