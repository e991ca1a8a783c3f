import random
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from satpulse.llm.word_runs import collapse, grammar, number, run_report, runs
from tests.llm.odd_texts import documents, odd_texts, words


def plain_runs(own):
    """All runs by comparing the words with themselves at every distance."""
    found = {}
    for period in range(1, len(own) // 3 + 1):
        start = None
        for i in range(len(own) - period + 1):
            same = i + period < len(own) and own[i] == own[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i + period - start >= max(24, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(own, found):
    gone = {i for start, length, period in found for i in range(start + period, start + length)}
    return [word for i, word in enumerate(own) if i not in gone]


def looped(rng):
    """Made-up words with loops inside loops, copied passages and broken rounds."""
    out = []
    for _ in range(rng.randint(1, 6)):
        piece = rng.choices("abcdefgh"[: rng.randint(1, 8)], k=rng.randint(1, 12))
        inner = piece * rng.randint(1, 12)
        if rng.random() < 0.4:
            inner = (inner + rng.choices("xyz", k=rng.randint(0, 3))) * rng.randint(2, 5)
        if inner and rng.random() < 0.3:
            inner[rng.randrange(len(inner))] = "!"
        out += inner + rng.choices("abuvw", k=rng.randint(0, 5))
    return out * rng.choice([1, 1, 2, 3])


def test_runs_equal_plain_search():
    rng, with_runs = random.Random(7), 0
    for _ in range(800):
        own = looped(rng)[:700]
        found = runs(own)
        assert found == plain_runs(own), own
        assert collapse(own, found) == plain_collapse(own, found)
        with_runs += bool(found)
    assert with_runs > 300


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from("ab"), max_size=150))
def test_runs_of_two_words(own):
    assert runs(own) == plain_runs(own)


def test_no_pair_stays_twice_and_symbols_stand_for_the_same_words():
    rng = random.Random(3)
    for _ in range(200):
        own = looped(rng)
        rules, starts = grammar(number(own).tolist())
        for left, size, places in rules:
            assert 0 < left < size and len(places) > 1
            assert len({tuple(own[i : i + size]) for i in places}) == 1
        symbols = [tuple(own[a:b]) for a, b in zip(starts, [*starts[1:], len(own)])]
        assert sum(symbols, ()) == tuple(own)
        pairs = {}
        for i, pair in enumerate(zip(symbols, symbols[1:])):
            assert i - pairs.setdefault(pair, i) < 2  # only overlapping ones, as in "a a a"


def test_long_loops_take_little_time():
    assert runs(["ha"] * 300_000) == [(0, 300_000, 1)]
    verse = [f"w{i}" for i in range(20_000)]
    assert runs(["so", *verse * 4, "end"]) == [(1, 80_000, 20_000)]


def test_report_equals_plain_python(spark):
    rng = random.Random(11)
    texts = [*[" ".join(looped(rng)[:500]) for _ in range(40)], *[t for t in odd_texts() if len(t or "") < 9000]]
    docs = documents(spark, texts)
    for row in run_report(docs.unionByName(docs)).collect():
        own = words(texts[row.doc_id])
        found = plain_runs(own)
        top = min(found, key=lambda run: (-run[1] / run[2], run[0], run[2]), default=(None,) * 3)
        listed = "".join(f"{start},{length},{period}\n" for start, length, period in found)
        kept = " ".join(plain_collapse(own, found))
        assert tuple(row[1:]) == (
            len(found), *top, 1000 * top[1] // top[2] if found else None,
            sha256(listed.encode()).hexdigest(), sha256(kept.encode()).hexdigest(),
        )
    assert run_report(documents(spark, [])).collect() == []
