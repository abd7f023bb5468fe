import random

import duckdb

from quire.llm.exact_dedup import DOCUMENT_DUPLICATES_SQL, document_duplicates, exact_duplicates, text_identities

SCHEMA = "doc_id long, text string, name string, level int"


def test_equal_names_mean_equal_texts(spark):
    rng = random.Random(1)
    texts = ["", None, "a", "é", "é ", "ab" * 50] + ["".join(rng.choice("ab") for _ in range(rng.randrange(14))) for _ in range(300)]
    texts += ["aaaa" * n for n in range(1, 30)] + ["aaaa" * 20 + "b", "b" + "aaaa" * 20] * 2
    rows = text_identities(spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA), block_bytes=4).collect()
    assert len(rows) == len(texts)
    names = {r.doc_id: (r.level, r["name"]) for r in rows}
    by_text, by_name = {}, {}
    for i, t in enumerate(texts):
        by_text.setdefault(t or "", set()).add(names[i])
        by_name.setdefault(names[i], set()).add(t or "")
    assert all(len(x) == 1 for x in [*by_text.values(), *by_name.values()])


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [(1, "x"), (1, "x"), (None, "x"), (None, "y"), (2, "y "), (3, None), (4, "")]
    got = exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 1, True), (1, 3, False), (1, 3, False), (1, 3, True), (2, 1, True), (4, 2, False), (4, 2, True)
    ]
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_sql(spark, odd, sf001):
    for tables in (odd, sf001):
        con = duckdb.connect()
        con.execute(f"CREATE VIEW documents AS FROM '{tables}/documents.parquet'")
        got = document_duplicates(spark, tables)
        assert sorted(map(tuple, got.collect())) == sorted(con.sql(DOCUMENT_DUPLICATES_SQL).fetchall())
