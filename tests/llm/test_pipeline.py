"""The pipeline on a small corpus made up for the test."""

from __future__ import annotations

import random
from collections import defaultdict

import corpus_pipeline

ENGLISH = "the river runs under an old bridge while people walk home with bread and talk about the weather of this week".split()
FRENCH = "la rivière coule sous un vieux pont pendant que les gens rentrent avec du pain et parlent du temps de la semaine".split()


def prose(seed: int, words: list[str], n: int = 80) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(words) + "." * (r.random() < 0.1) for _ in range(n))


def test_stages_keep_clean_documents_and_one_of_each_group(spark, scratch):
    docs = [(i, prose(i, FRENCH if i % 2 else ENGLISH), "fr" if i % 2 else "en") for i in range(120)]
    good = len(docs)
    docs += [(200 + i, docs[0][1] + " again", "en") for i in range(5)]  # near copies of one text
    docs += [(300 + i, "$$ %% 1234 >>> " * (i + 5), "en") for i in range(40)] + [(400, None, "en"), (401, "", None)]
    table = spark.createDataFrame([(*d, "kept", "x") for d in docs], "doc_id long, text string, lang string, `a.b` string, score string")
    table.write.parquet(f"{scratch}/documents.parquet")
    labels = [(d[0], int(d[0] < 200)) for d in docs if d[0] % 2]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    current = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, scratch)
        assert current.columns == table.columns, name
    kept = {r["doc_id"] for r in current.collect()}
    assert {i for i in range(1, good)} <= kept and len(kept & {0, *range(200, 205)}) == 1
    assert not kept & {*range(300, 340), 400, 401}
    tokens = defaultdict(int)
    for r in corpus_pipeline.run(spark, scratch).collect():
        tokens[r["doc_id"]] += r["length"]
    assert set(tokens) == kept


def test_empty_corpus(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
