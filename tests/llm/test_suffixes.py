import random
from collections import Counter

import numpy as np
import pytest

from quire.llm import suffixes
from quire.llm.suffixes import common_prefixes, remove_repeated_strings, suffix_array


def brute(texts, k):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + k] for t in texts for i in range(len(t) - k + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t) + 2, dtype=bool)
        for i in range(len(t) - k + 1):
            if seen[t[i : i + k]] > 1:
                gone[i + 1 : i + k + 1] = True
        spans = int((gone[1:] & ~gone[:-1]).sum())
        out.append((len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone[1:], strict=False) if not g)))
    return out


def check(spark, texts, k, ids=None):
    ids = ids or range(len(texts))
    frame = spark.createDataFrame([(i, t, 1, b"x") for i, t in zip(ids, texts, strict=True)],
                                  "doc_id long, text string, start int, kept binary")
    rows = remove_repeated_strings(frame, k).collect()
    got = Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.repeats), bytes(r.kept)) for r in rows)
    assert got == Counter((i, *b) for i, b in zip(ids, brute(texts, k), strict=True))
    for r in rows:
        assert sum(s.end - s.start for s in r.repeats) == r.n_removed


def spliced(rng, n):
    passages = ["".join(rng.choice("abcdé ") for _ in range(m)) for m in (18, 20, 21, 35, 90)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(6)):
            p = rng.choice(passages)
            a = rng.randrange(len(p))
            parts += [p[a : a + rng.randrange(60)], "".join(rng.choice("efgh 日") for _ in range(rng.randrange(30)))]
        texts.append("".join(parts))
    return texts


def test_matches_brute_force_on_spliced_passages(spark):
    check(spark, spliced(random.Random(1), 150), 20)


def test_frequent_anchors_are_merged_across_shards(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 500)
    monkeypatch.setattr(suffixes, "ANCHOR_PASSAGES", 3)
    monkeypatch.setattr(suffixes, "MERGED_STRINGS", 40)
    rng = random.Random(2)
    common = "a passage in all texts"
    around = ["".join(rng.choice("xy") for _ in range(12)) for _ in range(200)]
    check(spark, spliced(rng, 60) + [a[:6] + common + a[6:] for a in around], 26)


def test_long_texts_in_pieces_and_low_entropy(spark, monkeypatch):
    monkeypatch.setattr(suffixes, "PIECE_BYTES", 300)
    rng = random.Random(3)
    texts = ["a" * 50, "a" * 19, "b" * 20, "b" * 20, "ab" * 30, "c" * 21, "\0" * 25]
    texts += ["".join(rng.choice("ab") for _ in range(rng.randrange(900))) for _ in range(20)]
    texts.append(texts[-1][100:800] + "new" + texts[-2])
    check(spark, texts, 20)


def test_odd_rows(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(400))
    check(spark, [None, "", None, text, text, "é" + text[:150]], 200, [1, 2, None, None, 7, 7])
    check(spark, [text, text[:300], "x" * 500], 200, [5, 5, 5])
    check(spark, ["only " + text], 200)
    assert remove_repeated_strings(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("letters", ["a", "ab", "\0ab", "abcdefgh"])
def test_suffix_order_and_common_prefixes(letters):
    rng = random.Random(4)
    for n in (1, 2, 7, 300, 1500):
        raw = "".join(rng.choice(letters) for _ in range(n)).encode() + b"\xff"
        data = np.frombuffer(raw, dtype=np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
        before, shared = common_prefixes(data, order, 40)
        for a, b in zip(order[:-1], order[1:], strict=True):
            same = next((i for i, (x, y) in enumerate(zip(raw[a:], raw[b:], strict=False)) if x != y), len(raw) - max(a, b))
            assert before[b] == a and shared[b] == min(same, 40)
