import itertools
import random
import re
import unicodedata

from pyspark.sql import functions as F

from quire.operators.history import current_rows
from quire.operators.set_similarity import similar_sets
from quire.plans import papers as P
from quire.plans import text_mining as T


def _shingles(text):
    words = re.findall(r"[^\W_]+", unicodedata.normalize("NFKC", text).lower())
    return {tuple(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_match_exact_jaccard(spark, sf01):
    core = current_rows(P.paper_core_history(spark, sf01)).where(F.col("abstract").isNotNull())
    docs = {r.aid: _shingles(r.abstract) for r in core.select("aid", "abstract").collect()}
    docs = {k: v for k, v in docs.items() if v}
    exact = {}
    for a, b in itertools.combinations(sorted(docs), 2):
        j = len(docs[a] & docs[b]) / len(docs[a] | docs[b])
        if j >= 0.7:
            exact[(a, b)] = j
    got = {(r.aid_a, r.aid_b): r.similarity for r in T.near_duplicate_abstracts(spark, sf01).collect()}
    assert {k for k, j in exact.items() if j >= 0.9} <= set(got)
    assert set(got) <= set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.1 for k in got)


def test_similar_pairs_on_made_up_texts(spark):
    # Made-up abstracts: a base text, a one-word edit, a case/width variant and an unrelated text.
    base = " ".join(f"word{i}" for i in range(60))
    edited = base.replace("word30", "changed")
    variant = base.upper().replace("WORD1 ", "ＷＯＲＤ1 ")
    other = " ".join(f"other{i}" for i in range(60))
    df = spark.createDataFrame([("a", base), ("b", edited), ("c", variant), ("d", other), ("e", "too short")], "k string, t string")
    got = {(r.key_a, r.key_b) for r in T.similar_pairs(df, "k", "t").collect()}
    assert got == {("a", "b"), ("a", "c"), ("b", "c")}


def test_letter_model_learns_signal_words(spark):
    # Made-up corpus: each letter has two signal words mixed into random filler.
    rng = random.Random(5)
    letters = "ABCDEF"
    signal = {letter: [f"sig{letter.lower()}{i}" for i in range(2)] for letter in letters}
    docs, labels = [], []
    for n in range(600):
        own = rng.sample(letters, rng.choice([1, 2]))
        words = [f"filler{rng.randrange(300)}" for _ in range(30)]
        for letter in own:
            words += rng.sample(signal[letter], 1) * 2
        rng.shuffle(words)
        aid = f"{n:04d}"
        docs.append((aid, words))
        labels += [(aid, letter) for letter in own]
    d = spark.createDataFrame(docs, "aid string, tokens array<string>")
    lab = spark.createDataFrame(labels, "aid string, letter string")
    train = d.where(F.col("aid") < "0500")
    weights, constants = T.train_letter_model(train, lab.join(train, "aid", "left_semi").select("aid", "letter"))
    scores = T.score_letters(d.where(F.col("aid") >= "0500"), weights, constants)
    predicted = {(r.aid, r.letter) for r in scores.where("score > 0").collect()}
    truth = {x for x in labels if x[0] >= "0500"}
    tp = len(predicted & truth)
    f1 = 2 * tp / (len(predicted) + len(truth))
    assert f1 > 0.9


def test_letter_of_half_of_all_papers_is_predicted_from_its_words(spark):
    # Made-up corpus: half of the papers have letter H, one in twelve has R, and each letter has its own words.
    rng = random.Random(6)
    docs, labels = [], set()
    for n in range(720):
        words = [f"filler{rng.randrange(400)}" for _ in range(30)]
        for letter, share in (("H", 1 / 2), ("R", 1 / 12), ("S", 1 / 3)):
            if rng.random() < share:
                labels.add((f"{n:04d}", letter))
                words += rng.sample([f"sig{letter}{i}" for i in range(3)], 2)
        docs.append((f"{n:04d}", words))
    d = spark.createDataFrame(docs, "aid string, tokens array<string>")
    known = spark.createDataFrame([x for x in labels if x[0] < "0600"], "aid string, letter string")
    scores = T.score_letters(d.where("aid >= '0600'"), *T.train_letter_model(d.where("aid < '0600'"), known))
    predicted = {(r.aid, r.letter) for r in scores.where("score > 0").collect()}
    for letter in "HRS":
        found, true = ({x for x in pairs if x[1] == letter and x[0] >= "0600"} for pairs in (predicted, labels))
        assert 2 * len(found & true) / (len(found) + len(true)) > 0.9


def test_similar_pairs_equal_brute_force(spark):
    # Made-up texts: families of copies and edits at every similarity, many right at the threshold.
    rng = random.Random(8)
    texts = []
    for _ in range(15):
        base = [f"w{rng.randrange(400)}" for _ in range(rng.choice((3, 7, 20, 60)))]
        for _ in range(10):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.choice((0, -1, rng.randrange(len(copy))))] = f"w{rng.randrange(400)}"
            texts.append(" ".join(copy))
    docs = [(f"{i:03d}", t) for i, t in enumerate([*texts, *texts[:20], "", None, "two words"])]
    sets = {k: s for k, t in docs if (s := _shingles(t or ""))}
    want = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.8:
            want[a, b] = j
    rows = T.similar_pairs(spark.createDataFrame(docs, "k string, t string"), "k", "t").collect()
    assert len(rows) == len(want) > 100 and {(r.key_a, r.key_b): r.similarity for r in rows} == want


def test_classifier_outputs_sorted_nonempty_predictions(spark, sf01):
    rows = T.subject_code_classifier(spark, sf01).collect()
    assert rows and all(r.aid[0] in "ef" for r in rows)
    assert all(r.predicted and r.predicted == sorted(r.predicted) for r in rows)


def test_author_variants_merge_on_shared_evidence(spark, tmp_path):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Made-up papers: two spellings of one author writing with the same coauthor,
    # and an unrelated namesake with a different coauthor.
    feed = [
        ("/a/abc/journa/1", "Smith, Ann; Doe, John", "2020-01-01"),
        ("/a/abc/journa/2", "SMITH,  Ann; Doe, John", "2020-01-01"),
        ("/a/abc/journa/3", "Smith, A.; Roe, Kim", "2020-01-01"),
    ]
    inbox = spark.createDataFrame([(a, t) for a, _, _ in feed], "aref string, ts_entry timestamp_ntz")
    journals = spark.createDataFrame(
        [("abc/journa", 1, "J", "P", 1.0, 1, 1, 1, t)],
        "kuerzel string, rank int, journal string, publisher string, factor double, adj_citations int, "
        "n_articles int, n_citations int, load_ts timestamp_ntz",
    )
    papers = spark.createDataFrame(
        [(a, "h", "", "", d, "T", au, "x", "", "2020", "1", "1", "1", "2", t) for a, au, d in feed],
        "aref string, handle string, jel_codes string, author_shortids string, date string, title string, "
        "authors string, abstract string, keywords string, year string, volume string, issue string, "
        "firstpage string, lastpage string, load_ts timestamp_ntz",
    )
    root = str(tmp_path)
    inbox.write.parquet(f"{root}/article_inbox.parquet")
    journals.write.parquet(f"{root}/journal_feed.parquet")
    papers.write.parquet(f"{root}/paper_feed.parquet")
    got = {r.author: r.person for r in T.author_disambiguation(spark, root).collect()}
    assert got["SMITH,  Ann"] == got["Smith, Ann"] == "SMITH,  Ann"
    assert got["Smith, A."] == "Smith, A."


def test_topics_cover_every_paper(spark, sf01):
    topics = T.paper_topic_clusters(spark, sf01, k=5)
    rows = topics.collect()
    assert rows and all(0 <= r.topic < 5 and len(r.topic_terms) == 5 for r in rows)
    assert len({r.aid for r in rows}) == len(rows)


def test_every_coauthor_links_name_variants(spark, monkeypatch):
    # Made-up papers: both spellings share a coauthor who is not the first by name on either paper.
    authors = [
        ("p1", "Doe, Jane"), ("p1", "Abel, A"), ("p1", "Zorn, Z"),
        ("p2", "Doe, J."), ("p2", "Bell, B"), ("p2", "Zorn, Z"), ("p3", "Doe, Jim"), ("p3", "Cole, C"),
    ]
    schema = "aid string, author string, ts_arch timestamp_ntz"
    tables = {
        "authors": spark.createDataFrame([(*a, None) for a in authors], schema),
        "author_ids": spark.createDataFrame([], "aid string, aut_sid string, ts_arch timestamp_ntz"),
    }
    monkeypatch.setattr(P, "_inputs", lambda *_: (None, None))
    monkeypatch.setattr(P, "member_versions", lambda feed, registry, kind: tables[kind])
    person = {r.author: r.person for r in T.author_disambiguation(spark, "").collect()}
    assert person["Doe, Jane"] == person["Doe, J."] != person["Doe, Jim"]


def test_similar_sets_never_gathers_a_side_in_the_driver(spark, capsys):
    sets = spark.range(40).selectExpr("cast(id as string) as digest", "array(id div 2, id div 2 + 100, id div 2 + 200) as members")
    alike = similar_sets(sets, 0.8)
    assert {(r.digest_a, r.digest_b) for r in alike.collect()} == {
        tuple(sorted((str(k), str(k + 1)))) for k in range(0, 40, 2)
    }
    alike.explain()
    assert "Broadcast" not in capsys.readouterr().out


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def test_topics_take_few_texts_at_a_time(spark, sf001):
    spark.conf.set(BATCH_ROWS, "10000")
    T.paper_topic_clusters(spark, sf001, k=2)
    assert int(spark.conf.get(BATCH_ROWS)) <= 256


def test_classifier_takes_few_texts_at_a_time(spark, sf001):
    spark.conf.set(BATCH_ROWS, "10000")
    T.subject_code_classifier(spark, sf001)
    assert int(spark.conf.get(BATCH_ROWS)) <= 256
