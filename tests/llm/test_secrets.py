import hashlib
import random
import re
import string

from quire.llm.secrets import KINDS, document_secrets, find_secrets, train_character_models

# All credentials in this file are made up for the tests.
BASE = {
    "assign": (re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 16),
}


def base_spans(text):
    found = [
        (m.start(), k, m.end())
        for k, (pattern, group, least) in enumerate(BASE.values()) for m in pattern.finditer(text or "") if len(m[group]) >= least
    ]
    return sorted(found)


def models(spark):
    rng = random.Random(1)
    key = lambda n: "".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(n))
    syllables = ["con", "fig", "ura", "tion", "hand", "ler", "read", "able", "Name", "get_", "List", "item"]
    rows = [(key(30), True) for _ in range(400)] + [("".join(rng.choices(syllables, k=6)), False) for _ in range(2000)]
    return train_character_models(spark.createDataFrame([*rows, (None, True), ("", False), ("x", None)], "value string, random boolean")), key


def test_patterns_match_a_plain_scan(spark):
    rng = random.Random(2)
    parts = ["token=", "Secret: '", "API_KEY = \"", "apikey:", "AKIA", "AKIAAKIA", "abcdef0123456789", "0a1b", "é", "😀", " ", "\n", "XYZ0123456789ABCDEF", "password", "=", ":", "g", "-._"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(25))) for _ in range(800)] + [None, "", "token=" * 3000, "0123456789abcdef " * 3000]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios, _ = models(spark)
    for r in find_secrets(frame, ratios).collect():
        assert [(s.start, s.kind, s.end) for s in r.found] == base_spans(texts[r.doc_id]), texts[r.doc_id]


def test_models_tell_keys_from_identifiers(spark):
    ratios, key = models(spark)
    keys = [key(32) for _ in range(100)]
    texts = [f"see {k}, then" for k in keys] + ["a configurationhandler readableNameListitem get_Listhandlername"] * 2
    got = {r.doc_id: r.added for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios).collect()}
    hits = sum([(s.start, s.end) for s in got[i]] == [(4, 36)] for i in range(100))
    assert hits >= 95 and got[100] == got[101] == []


def brute_span(run, ratios):
    """The best stretch of a run, by trying all of them; the whole run if that is half of it."""
    best, start, end = max(
        (sum(ratios[128 * ord(x) + ord(y)] for x, y in zip(run[a : b - 1], run[a + 1 : b], strict=True)), a, b)
        for a in range(len(run)) for b in range(a + 1, len(run) + 1)
    )
    if best < 12 or end - start < 12:
        return None
    return (0, len(run)) if 2 * (end - start) >= len(run) else (start, end)


def test_added_spans_are_the_best_stretches(spark):
    ratios, key = models(spark)
    rng = random.Random(5)
    parts = ["readable", "Name", "config", "_", "item", "List"]
    runs = ["".join(key(rng.randrange(8, 20)) if rng.random() < 0.3 else rng.choice(parts) for _ in range(5)) for _ in range(150)]
    runs = [r for r in runs if len(r) >= 12]
    rows = find_secrets(spark.createDataFrame([(i, f"é {r} .") for i, r in enumerate(runs)], "doc_id long, text string"), ratios).collect()
    got = {r.doc_id: [(s.start - 2, s.end - 2) for s in r.added] for r in rows if not r.found}
    want = {i: [span] if (span := brute_span(runs[i], ratios)) else [] for i in got}
    # Stretches with equal sums may differ.
    assert sum(got[i] == want[i] for i in got) >= 0.97 * len(got)
    assert 20 <= sum(map(bool, want.values())) < len(want) - 20


def test_readable_text_beside_a_key(spark):
    ratios, key = models(spark)
    keys = [key(32) for _ in range(100)]
    texts = [f"configuration/handler/readable/{k}" for k in keys] + ["configuration/handler/readable/itemList"]
    got = {r.doc_id: r.added for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), ratios).collect()}
    assert sum(bool(got[i]) for i in range(100)) >= 90 and got[100] == []


def test_all_documents(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = document_secrets(spark, odd).collect()
    assert len(rows) == len(texts)
    for r in rows:
        want = base_spans(texts[r.doc_id])
        joined = [f"{KINDS[k]}:{a}:{b}" for a, k, b in want]
        assert r.base_sha256 == hashlib.sha256(",".join(joined).encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == i for _, k, _ in want) for i in range(3))
        assert set(joined) <= set(r.spans.split(","))
