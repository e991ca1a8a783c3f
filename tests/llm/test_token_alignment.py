import os
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from satpulse.llm.token_alignment import aligned_tokens, alignment_report, gallop
from tests.llm.odd_texts import documents, odd_texts


@pytest.fixture(scope="module")
def paths():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def made_up_texts():
    odd = ["▁ piece sign", "<0x41> <s> </s> <unk>", "tab\tand\r\nreturn  ", "  two", "😀👍🏽 é ﬁ", "\x00\x01", "internationalisation's"]
    return [*odd, *odd_texts(5, 25)]


def plain_tokens(paths, text):
    """Ids and byte ranges under both tokenizers, from the libraries' plain calls."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    letters = {}
    printed = [*range(33, 127), *range(161, 173), *range(174, 256)]
    for byte in range(256):
        letters[chr(byte) if byte in printed else chr(256 + len([x for x in range(byte) if x not in printed]))] = byte
    encoded = a.encode(" " + text, add_special_tokens=False)
    first = [(i, bytes(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    second = []
    for i in b.encode(text):
        piece = b.IdToPiece(i)
        second.append((i, bytes([int(piece[3:5], 16)]) if b.IsByte(i) else piece.replace("▁", " ").encode()))
    return first, second


def expected(paths, texts):
    rows, links = [], Counter()
    for text in texts:
        first, second = plain_tokens(paths, text) if text else ([], [])
        whole = f" {text}".encode()
        if any(b"".join(x for _, x in side) != whole for side in (first, second)):
            first = second = []
        spans = []
        for side in (first, second):
            at, own = 0, []
            for i, token in side:
                own.append((i, at, at := at + len(token)))
            spans.append(own)
        pairs = [(a, b) for a, x, y in spans[0] for b, v, w in spans[1] if x < w and v < y]
        common = {y for _, _, y in spans[0]} & {y for _, _, y in spans[1]}
        groups, start = [], 0
        for end in sorted(common):
            groups.append("|".join(",".join(str(i) for i, x, y in side if start <= x and y <= end) for side in spans))
            start = end
        rows.append((len(first), len(second), len(common), pairs, ";".join(groups)))
        links.update(pairs)
    return rows, links


def test_equals_plain_python(spark, paths):
    texts = [text for text in made_up_texts() if len(text or "") < 9000]
    rows, links = expected(paths, texts)
    most = Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    want = {
        i: (a, b, groups, len(pairs), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
            text and sha256(text.encode()).hexdigest())
        for i, (a, b, groups, pairs, text) in enumerate(rows)
    }
    assert sum(row[0] == 0 for row in want.values()) >= 3
    got = alignment_report(documents(spark, texts), *paths).collect()
    assert {row[0]: tuple(row[1:]) for row in got} == want
    aligned = aligned_tokens(documents(spark, texts), *paths).select("doc_id", "groups", F.inline("links")).collect()
    assert Counter({(r.doc_id, r.a, r.b): r.n for r in aligned}) == Counter(
        (i, *pair) for i, row in enumerate(rows) for pair in row[3]
    )


def test_long_texts_repeated_rows_and_empty_tables(spark, paths):
    long = "naïve words " * 60_000
    docs = documents(spark, [long, "one", ""]).withColumn("n_a", F.lit("mine"))
    rows = alignment_report(docs.unionByName(docs), *paths).orderBy("doc_id").collect()
    assert rows[0] == rows[1] and len(rows) == 6
    assert rows[0].n_links == rows[0].n_a + rows[0].n_b - rows[0].n_groups
    assert tuple(rows[4][1:]) == (0, 0, 0, 0, 0, 0, "")
    assert alignment_report(documents(spark, []), *paths).collect() == []


@given(st.sets(st.integers(1, 300)), st.sets(st.integers(1, 300)))
def test_galloping_ranks(ends, others):
    ends, others = sorted(ends | {301}), sorted(others | {301})
    assert gallop(ends, others) == [sum(x < end for x in others) for end in ends]
