import random

from quire.llm.language import codewords, document_languages, identify_language, train_language_model

SYLLABLES = {"xx": "ba ke li mo nu", "yy": "sch ung ein ver tz", "zz": "éa ouï que eau ère", "ww": "ó ción ll rr ñe"}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n)).capitalize() + "."


def test_unseen_texts_and_odd_rows(spark):
    rng = random.Random(1)
    rows = [(text(rng, lang, 30), lang, 1) for lang in SYLLABLES for _ in range(40)] + [(None, "xx", 1), ("x", None, 1)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string, doc_id int"))
    tests = [(lang, text(rng, lang, n)) for lang in SYLLABLES for n in (3, 30, 3000)]
    tests += [("und", t) for t in (None, "", "123 !?", "\n")]
    frame = spark.createDataFrame([*tests, ("xx", text(rng, "xx", 20).upper())], "lang string, text string")
    got = identify_language(frame, model).collect()
    assert len(got) == len(tests) + 1 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    half = text(rng, "xx", 30) + text(rng, "yy", 30)
    long = text(rng, "zz", 200_000)
    mixed = identify_language(spark.createDataFrame([(half,), (long,)], "text string"), model, keep_text=True).collect()
    assert [r.text for r in mixed] == [half, long] and mixed[1].lang_pred == "zz"


def test_foreign_texts_are_flagged(spark, sf01):
    model = train_language_model(spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id % 2 = 0"))
    rng = random.Random(4)
    # Made-up texts: languages that no label names, random letters, and words too few to tell.
    foreign = ["Это текст о погоде и о жизни в деревне. " * 4, "ελληνικό κείμενο για τον καιρό " * 4, "这是一个中文文本" * 9]
    foreign += [" ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(80))]
    rows = [(t, True) for t in foreign] + [(t, False) for t in ("ok", "xqzj", "", None, "12 34")]
    got = identify_language(spark.createDataFrame(rows, "text string, want boolean"), model).collect()
    assert all(r.foreign == r.want for r in got)
    rest = spark.read.parquet(f"{sf01}/documents.parquet").where("doc_id % 2 = 1")
    assert identify_language(rest.select("text"), model).where("foreign").count() == 0


def test_few_or_no_languages(spark):
    for rows, want in (([], "und"), ([("some text", "en")], "en")):
        model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
        assert identify_language(spark.createDataFrame([("any",)], "text string"), model).first().lang_pred == want


def test_codewords_are_far_apart():
    for n in range(2, 40):
        codes = codewords(n).astype(int)
        distance = min((codes[i] != codes[j]).sum() for i in range(n) for j in range(i))
        assert distance >= max(1, codes.shape[1] // 4)


def test_held_out_accuracy(spark, sf01):
    langs = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    held_out = [r for r in document_languages(spark, sf01).collect() if r.held_out]
    assert sum(r.lang_pred == langs[r.doc_id] for r in held_out) >= 0.97 * len(held_out) > 200
