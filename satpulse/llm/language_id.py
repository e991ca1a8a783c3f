"""Language of each document, from per-word scores.

A word's script narrows the languages it can belong to; character trigrams score it for those
that remain.  Viterbi decoding with a penalty for every switch then labels spans of words, and
the language with the most letters is the document's.
"""

from __future__ import annotations

import re
from bisect import bisect_right

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: First code points of blocks of scripts: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic
#: scripts, Thai and neighbours, Georgian, Hangul, other, Latin and Greek extensions, other, kana,
#: Chinese characters, Hangul, other.
_SCRIPT_STARTS = (0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x2000, 0x3040,
                  0x3400, 0xAC00, 0xD7B0)
_LETTERS = re.compile(r"[^\W\d_]+")
_FLOOR = -20.0


def words_of(text: str) -> list[str]:
    """The runs of letters in a text; fractions and numbers in circles aren't letters."""
    found = _LETTERS.findall(text)
    if "".join(found).isalpha() or not found:
        return found
    return "".join(c if c.isalpha() else " " for word in found for c in f"{word} ").split()


def script(word: str) -> int:
    """Number of the block in which the word's first letter lies."""
    return bisect_right(_SCRIPT_STARTS, ord(word[0])) - 1


def _grams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i : i + 3] for i in range(len(padded) - 2)]


class Model:
    """Trigram log-probabilities of each language, and the languages seen in each script."""

    def __init__(self, counts: dict[str, dict[str, int]], switch_penalty: float, least_share: float = 0.01):
        self.langs = sorted(counts)
        self.switch_penalty = switch_penalty
        scripts = np.zeros((len(_SCRIPT_STARTS), len(self.langs)))
        grams: dict[str, np.ndarray] = {}
        for k, lang in enumerate(self.langs):
            for word, n in counts[lang].items():
                scripts[script(word), k] += n
                for gram in _grams(word):
                    grams.setdefault(gram, np.zeros(len(self.langs)))[k] += n
        totals = sum(grams.values(), np.zeros(len(self.langs))) + 0.5 * len(grams) + 1
        narrow = np.where(scripts >= least_share * np.maximum(1, scripts.sum(0)), 0.0, _FLOOR)
        narrow[(narrow < 0).all(1)] = 0.0
        # Rows of scores: an unseen trigram, the scripts, nothing, and the trigrams.
        self._nothing = 1 + len(narrow)
        self._rows = {gram: self._nothing + 1 + i for i, gram in enumerate(grams)}
        seen = [np.log((n + 0.5) / totals) for n in grams.values()]
        self._scores = np.vstack([np.log(0.5 / totals), narrow, np.zeros(len(self.langs)), *seen])
        self.share = np.log(np.maximum(1, scripts.sum(0)) / max(1, scripts.sum()))

    def words(self, tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Scores of each token for each language, the best being 0, and its number of letters."""
        rows, starts, letters = [], [], []
        for token in tokens:
            starts.append(len(rows))
            words = words_of(token.lower())
            for word in words:
                rows.append(1 + script(word))
                rows += [self._rows.get(gram, 0) for gram in _grams(word)]
            letters.append(sum(map(len, words)))
            if not words:
                rows.append(self._nothing)
        scores = np.add.reduceat(self._scores[rows], starts) if tokens else np.zeros((0, len(self.langs)))
        return np.maximum(scores - scores.max(1, keepdims=True), _FLOOR), np.array(letters, np.int64)

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best language of each word, given every word's scores."""
        best = int(np.argmax(scores.sum(0) + self.share))
        # One language throughout is best if no stretch of words, each in the best of the other
        # languages, gains more than one switch costs.  The first word also gains by its start.
        others = scores - scores[:, best : best + 1]
        others[:, best] = _FLOOR
        gains = others.max(1)
        gains[:1] += self.share.max() - self.share[best]
        gain = np.append(0.0, np.cumsum(gains))
        if (gain - np.minimum.accumulate(gain)).max() <= self.switch_penalty:
            return np.full(len(scores), best)
        came, value = [], self.share.tolist()
        for row in scores.tolist():
            top = max(value)
            leader, switched = value.index(top), top - self.switch_penalty
            came.append([leader if v < switched else k for k, v in enumerate(value)])
            value = [(switched if v < switched else v) + s for v, s in zip(value, row)]
        at, path = value.index(max(value)), []
        for back in reversed(came):
            path.append(at)
            at = back[at]
        return np.array(path[::-1])


def train(labelled: DataFrame, sample_docs: int = 8000, switch_penalty: float = 12.0) -> Model:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``).

    About ``sample_docs`` documents are used, the same share of each language as far as it has
    them; their distinct words are what reaches the driver.  Rows without text or language are
    left out; without any labelled row the model knows no language.
    """
    known = labelled.select("doc_id", F.col("text").alias("text"), F.col("lang").cast("string").alias("lang"))
    known = known.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = dict(known.groupBy("lang").count().collect())
    most = max(1, sample_docs // max(1, len(sizes)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, most / n))]) if sizes else None
    if share is None:
        return Model({}, switch_penalty)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    words = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    counts: dict[str, dict[str, int]] = {lang: {} for lang in sizes}
    for lang, word, n in words.groupBy("lang", "word").count().toLocalIterator():
        for part in words_of(word):
            counts[lang][part] = counts[lang].get(part, 0) + n
    return Model(counts, switch_penalty)


_SPAN = pa.struct([("lang", pa.string()), ("words", pa.int32())])
_RESULT = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(_SPAN))])


def _label(model: Model, words: np.ndarray, scores: np.ndarray, letters: np.ndarray) -> dict:
    if not letters[words].sum():
        return {"lang": "und", "score": 0.0, "spans": []}
    path, weight = model.decode(scores[words]), letters[words]
    shares = np.bincount(path, weight, len(model.langs)) / weight.sum()
    starts = np.flatnonzero(np.diff(path, prepend=-1))
    spans = [
        {"lang": model.langs[path[a]], "words": int(n)} for a, n in zip(starts, np.diff(np.append(starts, len(path))))
    ]
    return {"lang": model.langs[int(shares.argmax())], "score": float(shares.max()), "spans": spans}


def languages(text: str | Column, model: Model, spark: SparkSession) -> Column:
    """A struct for each text: ``lang`` (``und`` without letters or without a learned language),
    ``score`` (share of the letters in that language's spans) and ``spans`` (languages and word
    counts of the spans, in order)."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string, score:double, spans:array<struct<lang:string,words:int>>>")
    def identify(texts: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for at in range(0, len(texts), 1000):
            if not model.langs:
                rows += [{"lang": "und", "score": 0.0, "spans": []}] * len(texts.slice(at, 1000))
                continue
            split = pc.utf8_split_whitespace(pc.fill_null(texts.slice(at, 1000), ""))
            words, offsets = split.flatten().dictionary_encode(), split.offsets.to_numpy()
            scores, letters = model.words(words.dictionary.to_pylist())
            codes, offsets = words.indices.to_numpy(), offsets - offsets[0]
            rows += [_label(model, codes[a:b], scores, letters) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(rows, _RESULT)

    return identify(text)


def language_report(docs: DataFrame) -> DataFrame:
    """Predict every document's language from its text, learning from three quarters of the
    documents by the checksum of their id; the rest is held out for measuring accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), languages("text", model, docs.sparkSession).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans")
