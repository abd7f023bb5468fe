import random
import re
from itertools import permutations

from quire.llm.filter_audit import audit_filters, check_documents


def brute(docs, labels):
    """Apply the filters one after the other, for every part and order."""
    fails = {}
    for i, (doc_id, text, _) in enumerate(docs):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        same = [d for d, t, _ in docs if (t or "") == text and d is not None]
        fails[i] = {
            "A": len(words) < 100,
            "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(d < doc_id for d in same),
        }
    out = {}
    for part in {lang or "" for _, _, lang in docs}:
        here = [i for i, d in enumerate(docs) if (d[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = here
            for step, f in enumerate(order, start=1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[i][f] for i in here) - len(gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in here),
                    sum(labels.get(docs[i][0], (0, 0))[0] == 1 for i in gone),
                    sum(labels.get(docs[i][0], (0, 0))[1] == 1 for i in gone), f,
                ]
        for key, row in out.items():
            if key[0] == part:
                row[-1] = removed_by[row[-1]]
    return out


def audited(spark, docs, labels):
    frame = spark.createDataFrame([(*d, "x", 1) for d in docs], "doc_id long, text string, lang string, part string, good int")
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    rows = audit_filters(check_documents(frame, marks), list("ABCDE")).collect()
    assert all(r.filter == r.filter_order[r.step - 1] for r in rows)
    return {(r.part, r.filter_order, r.step): [r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.shapley]
            for r in rows}


def test_matches_applying_the_filters_in_every_order(spark):
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one two", "é" * 300]
    for _ in range(60):
        words = [rng.choice("AbCd") + str(rng.randrange(rng.choice([20, 4000]))) for _ in range(rng.choice([99, 100, 101, 250]))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words).lower() if rng.random() < 0.6 else " ".join(words))
        if rng.random() < 0.3:
            texts[-1] += rng.choice(["#", " | ", "*"])
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", "", None])) for i in range(150)]
    docs += [(3, "one two", "en"), (3, "one two", "en"), (None, "one two", "en"), (None, None, None)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)}
    assert audited(spark, docs, labels) == brute(docs, labels)


def test_limits_are_exact(spark):
    at = " ".join(["w"] * 21 + [f"w{i}" for i in range(79)])  # 100 words, 80 distinct: passes
    under = " ".join(["w"] * 22 + [f"w{i}" for i in range(78)])
    capitals = " ".join(["Abcdefghi"] * 3)  # 3 of 29 characters
    docs = [(1, at, "a"), (2, under, "b"), (3, capitals, "c"), (4, capitals + "j", "d")]
    assert audited(spark, docs, {}) == brute(docs, {})


def test_empty_table(spark):
    assert audited(spark, [], {}) == {}
    assert audited(spark, [(1, "x", "en")], {})["en", "ABCDE", 1] == [0, 1, 0, 1, 0, 0, 120]
