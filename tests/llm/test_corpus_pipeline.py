import random

from pyspark.sql import functions as F

import corpus_pipeline
from quire.llm.tables import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def kept_by_stage(spark, docs, tables_dir):
    """The ids that each stage returns; all but the last keep the columns."""
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        out = stored(stage(spark, docs, tables_dir), "stage")
        assert out.columns[: len(docs.columns)] == docs.columns
        ids.append(sorted((r.doc_id for r in out.select("doc_id").collect()), key=lambda i: (i is None, i or 0)))
        docs = out
    return ids


def test_each_stage_drops_its_own_cases(spark, sf001):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=6))
    text = lambda n=80: " ".join(word() for _ in range(n))
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").first().text
    base = text(200)
    rows = [(i, text(), "en", "s", 1) for i in range(10)]
    rows += [(20, "12 34 !", "en", "s", 1), (21, None, "en", "s", 1), (22, "", None, None, None)]
    rows += [(30, rows[0][1], "en", "s", 1), (30, rows[0][1], "en", "s", 1), (None, rows[1][1], "en", "s", 1)]
    rows += [(40, base, "en", "s", 1), (41, base + " " + word(), "en", "s", 1)]
    rows += [(50, text() + " " + item + " " + text(), "en", "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    language, exact, near, leaks, mix = kept_by_stage(spark, docs, sf001)
    assert language == [*range(10), 30, 30, 40, 41, 50, None]
    assert exact == [*range(1, 10), 30, 40, 41, 50]
    assert near == [*range(1, 10), 30, 40, 50]
    assert leaks == mix == [*range(1, 10), 30, 40]


def test_foreign_texts_go(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select(*SCHEMA.replace(" long", "").replace(" string", "").split(", "))
    # Made-up text in a language that no label names.
    added = spark.createDataFrame([(-1, "Это текст о погоде и о жизни в деревне. " * 4, None, "s", 1)], SCHEMA)
    kept = corpus_pipeline.keep_identified_languages(spark, docs.unionByName(added), sf01)
    assert kept.where("doc_id = -1").count() == 0
    assert kept.count() == docs.where(F.col("text").rlike(r"\p{L}")).count()


def test_texts_stay_when_no_language_is_given(spark, sf001):
    rows = [(1, "some words", None, "s", 1), (2, "12 34 !", None, "s", 1), (3, None, None, "s", 1), (4, "слова", None, "s", 1)]
    kept = corpus_pipeline.keep_identified_languages(spark, spark.createDataFrame(rows, SCHEMA), sf001)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4]


def test_columns_of_any_name_pass_through(spark, tmp_path, sf001):
    names = ["key", "copies", "copy", "lang_pred", "ambiguous", "taken_id", "score", "others", "kept", "a b.c", "row", "n"]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").limit(60)
    docs.select("*", *(F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sf001}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert out.columns == [*docs.columns, *names, "copy_of_mix"]
    rows = out.collect()
    assert rows and all(r[n] == f"{n} {r.doc_id}" for r in rows for n in names)


def test_empty_documents(spark, sf001):
    assert kept_by_stage(spark, spark.createDataFrame([], SCHEMA), sf001) == [[]] * 5


def test_run_over_odd_rows(spark, odd):
    out = corpus_pipeline.run(spark, odd)
    assert out.count() > 0 and out.where("text is null or copy > 3").count() == 0
