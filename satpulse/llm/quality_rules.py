"""Rules that reject low-quality text, ordered so that cheap and selective ones come first.

A document is rejected by the first rule that fails, and later rules aren't evaluated for it.
What each rule costs and how much it rejects is measured on a sample of the documents at hand,
and rules run in the order of documents rejected per second.  The order changes the work, never
the verdict.  Everything runs in Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satpulse.sources import tables

_SPACE = r"[\x20\x09-\x0D]+"
_NO_SPACE = r"[^\x20\x09-\x0D]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), _SPACE), "")


def word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def n_symbols(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[#*$%&|<>]")).cast("long")


def _lines(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(_NO_SPACE))


def n_dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return _let(_lines(text), lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def n_repeat_words(words: Column) -> Column:
    """Words inside windows of three words that occur at least twice in the text."""

    def window(word: Column, i: Column) -> Column:
        return F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i"))

    def repeated(ordered: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.coalesce(x["h"] == F.get(ordered, i)["h"], F.lit(False))

        return F.filter(ordered, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(acc: Column, at: Column) -> Column:
        return F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last"))

    windows = F.slice(F.transform(words, window), F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    places = F.array_sort(F.transform(_let(F.sort_array(windows), repeated), lambda x: x["i"]))
    start = F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last"))
    return F.aggregate(places, start, covered, lambda acc: acc["n"].cast("long"))


def quantities(text: Column, words: Column) -> dict[str, Column]:
    """What rules compare, by name.  Each is computed only where a rule or query names it."""
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": word_chars(words),
        "n_symbols": n_symbols(text),
        "n_exclamations": F.regexp_count(F.coalesce(text, F.lit("")), F.lit("!")).cast("long"),
        "n_dup_lines": n_dup_lines(text),
        "n_repeat_words": n_repeat_words(words),
    }


Rule = Callable[[dict[str, Column]], Column]

#: A document needs a minimum of words, most of them outside repeated phrases.
BASE_RULES: dict[str, Rule] = {
    "few_words": lambda q: q["n_words"] < 50,
    "repeated_words": lambda q: 100 * q["n_repeat_words"] > 50 * q["n_words"],
}
#: Further signs of tables, markup and shouting in place of prose.
RULES: dict[str, Rule] = BASE_RULES | {
    "symbols": lambda q: 100 * q["n_symbols"] > 10 * q["n_words"],
    "exclamations": lambda q: 100 * q["n_exclamations"] > 10 * q["n_words"],
    "long_words": lambda q: q["word_chars"] > 20 * q["n_words"],
    "repeated_lines": lambda q: 100 * q["n_dup_lines"] > 5 * q["n_words"],
}


def cheapest_first(docs: DataFrame, rules: dict[str, Rule], sample_docs: int = 1000) -> dict[str, Rule]:
    """The rules by documents rejected per second on a sample of about ``sample_docs`` documents.

    What it takes to start a job and to split words is measured too, and isn't counted as a rule's
    cost.  Without any document the rules keep their order.
    """
    texts = docs.select(F.col("text").cast("string").alias("text"))
    n = texts.count()
    if not n:
        return rules
    # Only the sampled texts go to one task; all tasks read and sample.
    sample = tables.materialize(texts.sample(min(1.0, sample_docs / n), seed=7).repartition(1), "rule-sample")

    def measure(rule: Rule) -> tuple[float, int]:
        times, rejected = [], 0
        for _ in range(2):  # the first run also compiles
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(_failed({"": rule}).isNotNull())).first()[0]
            times.append(time.perf_counter() - began)
        return min(times), rejected

    idle, _ = measure(lambda q: q["n_words"] < 0)
    rates = {}
    for name, rule in rules.items():
        seconds, rejected = measure(rule)
        rates[name] = rejected / max(seconds - idle, idle / 100)
    return dict(sorted(rules.items(), key=lambda rule: -rates[rule[0]]))


def verdict(rules: dict[str, Rule], found: dict[str, Column]) -> Column:
    """The first rule that fails, else null.  Rules after it aren't evaluated."""
    return F.coalesce(*[F.when(rule(found), F.lit(name)) for name, rule in rules.items()])


def _failed(rules: dict[str, Rule]) -> Column:
    text = F.col("text")
    return _let(words(text), lambda w: verdict(rules, quantities(text, w)))


def keep_good(docs: DataFrame, rules: dict[str, Rule] | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule; a null text has no words."""
    return docs.where(_failed(cheapest_first(docs, rules or RULES)).isNull())


def quality_report(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``: the counts that rules compare, whether a base rule
    fails, and whether the document is kept.  A null text has no words and fails.

    Only the counts in the report are computed for every document.  What else rules compare is
    computed where the rules before them passed."""
    reported = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.col("text")

    def counts(w: Column) -> Column:
        found = quantities(text, w)
        return F.struct(*[found[name].alias(name) for name in reported])

    found = docs.select("doc_id", "text", _let(words(text), counts).alias("q"))
    values = quantities(text, words(text)) | {name: F.col("q")[name] for name in reported}
    return found.select(
        "doc_id",
        *[values[name].alias(name) for name in reported],
        verdict(BASE_RULES, values).isNotNull().alias("base_failed"),
        verdict(cheapest_first(docs, RULES), values).isNull().alias("kept"),
    )
