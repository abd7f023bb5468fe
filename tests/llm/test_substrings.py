import hashlib
import random
import re

from quire.llm.substrings import remove_repeats


def brute(docs, k):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in docs}
    first = {}
    for i in sorted(words):
        for s in range(len(words[i]) - k + 1):
            first.setdefault(tuple(words[i][s : s + k]), i)
    out = {}
    for i, w in words.items():
        gone = set()
        for s in range(len(w) - k + 1):
            if first[tuple(w[s : s + k])] < i:
                gone.update(range(s, s + k))
        out[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return out


def check(spark, docs, k):
    frame = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, start string")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(frame, k).collect()}
    assert got == brute(docs, k)


def test_matches_brute_force_on_spliced_passages(spark):
    rng = random.Random(5)
    passages = [[f"w{rng.randrange(40)}" for _ in range(n)] for n in (9, 10, 11, 15, 30, 60)]
    docs = []
    for i in range(120):
        words = []
        for _ in range(rng.randrange(5)):
            part = rng.choice(passages)
            a = rng.randrange(len(part))
            words += part[a : a + rng.randrange(40)] + [f"u{rng.randrange(60)}" for _ in range(rng.randrange(12))]
        docs.append((i * 7 % 120, rng.choice([" ", "\t", "\r\n", "  "]).join(words)))
    check(spark, docs, 10)


def test_low_entropy_texts(spark):
    rng = random.Random(6)
    docs = [(i, " ".join(rng.choice("ab") for _ in range(rng.randrange(60)))) for i in range(40)]
    docs += [(100 + i, "a " * (20 + i)) for i in range(5)]
    check(spark, docs, 8)


def test_odd_rows(spark):
    text = " ".join(map(str, range(60)))
    check(spark, [(1, None), (2, ""), (3, " \n\x0b"), (4, text), (5, "été \x85 " + text), (6, text[:-3]), (-7, text)], 50)


def test_empty_table_null_ids_and_repeated_rows(spark):
    text = " ".join(map(str, range(60)))
    schema = "doc_id long, text string"
    assert remove_repeats(spark.createDataFrame([], schema)).count() == 0
    rows = remove_repeats(spark.createDataFrame([(None, text), (3, text), (3, text)], schema)).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in rows) == [(0, 0), (3, 0), (3, 0)]


def test_very_long_text_and_span_output(spark):
    long = " ".join(str(i * i % 99991) for i in range(300_000))
    rows = remove_repeats(spark.createDataFrame([(1, long), (2, "new start " + long + " end")], "doc_id long, text string"))
    got = {r.doc_id: r for r in rows.collect()}
    assert got[1].n_removed == 0 and got[2].kept_text == "new start end"
    assert [tuple(x) for x in got[2].repeats] == [(2, 300_002)]
    assert hashlib.sha256(got[1].kept_text.encode()).digest() == hashlib.sha256(long.encode()).digest()
