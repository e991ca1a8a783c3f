"""All stages over a small made-up corpus, against what plain Python keeps."""

import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from satpulse.llm import queries
from tests.llm.odd_texts import documents

ODD_COLUMNS = ["_id", "_n", "_copy", "a.b", "row", "id", "size", "taken"]


def made_up_corpus():
    """Texts with the ids to keep: prose, junk, copies, and prose that holds a test item."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ba", "co", "di", "fu", "ga", "hel") for b in ("ra", "ton", "mi", "sel", "va", "nor", "kip")]
    prose = [" ".join(rng.choices(vocabulary, k=rng.randint(150, 260))) for _ in range(12)]
    item = " ".join(rng.choices(vocabulary, k=40))
    near = prose[0].split()
    near[100] = "changed"
    texts = [*prose, "too short", None, "", "word " * 100, prose[1].replace(" ", " | "), prose[3], " ".join(near), f"{prose[4][:600]} {item}"]
    return texts, item, [*range(len(prose))]


def test_every_stage_keeps_clean_documents_and_all_columns(spark, out_dir):
    texts, item, clean = made_up_corpus()
    docs = documents(spark, texts).withColumn("source", F.lit("one"))
    docs = docs.select("*", *[F.concat(F.lit(name), "doc_id").alias(name) for name in ODD_COLUMNS])
    docs.write.parquet(f"{out_dir}/documents.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{out_dir}/benchmark.parquet")

    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, out_dir)
        assert kept.columns == docs.columns
    rows = {row["doc_id"]: row for row in kept.collect()}
    assert sorted(rows) == clean
    assert all(row["text"] == texts[i] and row["a.b"] == f"a.b{i}" and row["_copy"] == f"_copy{i}" for i, row in rows.items())

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start = 0
    for i, row in zip(clean, corpus_pipeline.run(spark, out_dir).orderBy("start").collect(), strict=True):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, queries.END_ID]
        assert tuple(row) == (i, start, len(ids), ids)
        start += len(ids)
