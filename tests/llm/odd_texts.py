"""Made-up documents with odd rows, and plain-Python word lists to compare with."""

import random
import re

from pyspark.sql import types as T

DOCS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def odd_texts(seed=3, n=60):
    rng = random.Random(seed)
    vocabulary = ["the", "Of", "thé", "naïve", "x", "42", "end.", "a,b", "***", "日本", "—", "well"]
    texts = [None, "", " \n\t ", "one", "\u00a0", "a  b\r\n\nb a", "#*$%&|<> !", "ÀÉ ß\x0bz", "'s don't <|endoftext|> x"]
    for _ in range(n):
        some = rng.choices(vocabulary, k=rng.randint(1, 90))
        texts.append("".join(w + rng.choice([" ", " ", " ", "\n", "  ", "\n\n"]) for w in some))
    return [*texts, texts[12], texts[12], " ".join(vocabulary * 3000)]


def documents(spark, texts, first=0):
    langs, sources = ["en", None, "de"], ["b", None, "a", "ä", "a"]
    rows = [
        (first + i, text, langs[i % 3], sources[i % 5], None if text is None else len(text)) for i, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS)
