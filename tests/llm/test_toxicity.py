import random

from quire.llm.toxicity import document_toxicity, score_toxicity, train_toxicity_model

# The insults in this file are made up for the tests.


def test_offending_sentences_are_learned_from_document_labels(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    sentence = lambda extra=(): " ".join(rng.sample([*(word() for _ in range(8)), *extra], 8 + len(extra)))
    docs, labels = [], []
    for i in range(600):
        parts = [sentence() for _ in range(rng.randrange(1, 12))]
        if i % 4 == 0:
            parts[rng.randrange(len(parts))] = sentence([rng.choice(["zorkel", "zorkelt", "Quubble"])])
        docs.append((i, ". ".join(parts) + "."))
        labels.append((i, int(i % 4 == 0), "x"))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    labelled = spark.createDataFrame([*labels, (None, 1, "x"), (1, None, "x"), (9999, 1, "x")], "doc_id long, toxic int, text string")
    model = train_toxicity_model(frame, labelled)
    tests = [(0, "ab cd ef. " * 50), (1, "ab cd. You zorkelst! Ef."), (2, None), (3, ""), (4, "...!"), (5, "ab " * 300_000 + "quubble")]
    got = {r.doc_id: r for r in score_toxicity(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert [got[i].predicted for i in range(6)] == [0, 1, 0, 0, 0, 1]
    assert got[2].score == got[3].score == got[4].score == 0
    assert [tests[1][1][s.start : s.end] for s in got[1].sentences] == ["You zorkelst"]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    for rows in ([], [(1, 1)]):
        model = train_toxicity_model(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        assert score_toxicity(docs, model).first().predicted == 0


def test_held_out_ranking(spark, data_root):
    tables = f"{data_root}/sf0.1"
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scores = [(r.score, toxic[r.doc_id]) for r in document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in toxic]
    pairs = [(a > b) + (a == b) / 2 for a, x in scores if x == 1 for b, y in scores if y == 0]
    assert sum(pairs) / len(pairs) > 0.95
