import hashlib
import math
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from quire.llm.resampling import crc32_ranges, hashed_runs, radix_ranked, resample


def features(text, longest):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def brute(docs, target, longest=1, percent=10, least=20):
    found = [(d, *features(t, longest)) for d, t in docs]
    s, t = np.zeros(10_000), np.zeros(10_000)
    for _, _, buckets in found:
        np.add.at(s, buckets, 1)
    for text in target:
        np.add.at(t, features(text, longest)[1], 1)
    rows = []
    for doc_id, n_words, buckets in found:
        weight = sum(
            math.floor(1000 * math.log((t[b] + 1) * (s.sum() + 10_000) / ((s[b] + 1) * (t.sum() + 10_000)))) for b in buckets
        )
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(buckets), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= least), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], start=1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


def drawn(spark, docs, target, **options):
    frame = spark.createDataFrame([(*d, 7, 7) for d in docs], "doc_id long, text string, score int, row int")
    aim = spark.createDataFrame([(t, 1) for t in target], "text string, place int")
    return sorted((tuple(r) for r in resample(frame, aim, **options).collect()), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_matches_brute_force(spark, longest):
    rng = random.Random(1)
    vocabulary = ["Alpha", "beta2", "ÉTÉ", "日本", "x", "gamma", *(f"w{i}" for i in range(300))]
    docs = [(i * 13 - 700, rng.choice([" ", "-", ", "]).join(rng.choices(vocabulary, k=rng.randrange(80)))) for i in range(300)]
    docs += [(5000, None), (5001, ""), (5002, " .-\n"), (5003, "q" * 1000), (None, " ".join(["alpha"] * 40))]
    target = [" ".join(rng.choices(vocabulary[:20], k=30)) for _ in range(20)] + [None, ""]
    assert drawn(spark, docs, target, max_words=longest, percent=30) == brute(docs, target, longest, percent=30)


def test_empty_tables_and_repeated_rows(spark):
    assert drawn(spark, [], ["a"]) == []
    same = [(7, "alpha beta " * 12)] * 20
    rows = drawn(spark, same, [])
    assert sorted(r[4] for r in rows if r[4]) == [1, 2]
    assert drawn(spark, same[:9], []) == brute(same[:9], [])


def test_radix_order_of_any_longs(spark):
    rng = random.Random(2)
    edges = [0, 1, -1, (1 << 63) - 1, -(1 << 63), 4095, 4096]
    rows = [(rng.choice(edges + [rng.randrange(-5000, 5000)]), rng.choice(edges)) for _ in range(500)]
    frame = spark.createDataFrame(rows, "a long, b long").repartition(5)
    placed = radix_ranked(frame, ["a", "b"], block_rows=16).collect()
    assert sorted(r.place for r in placed) == list(range(500))
    assert [(r.a, r.b) for r in sorted(placed, key=lambda r: r.place)] == sorted(rows)


def test_checksums_continue():
    data = np.frombuffer(b"hello world" * 20, dtype=np.uint8)
    start, end = np.array([0, 3, 6, 0]), np.array([5, 3, 11, 200])
    first = crc32_ranges(data, start, end)
    assert first.tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(start, end, strict=True)]
    again = crc32_ranges(data, start, end, first)
    assert again.tolist() == [zlib.crc32(data[a:b].tobytes(), c) for a, b, c in zip(start, end, first.tolist(), strict=True)]
    (buckets, first), = hashed_runs(pa.array(["Hello, world", None, "x"]), 10_000, 1)
    assert buckets.tolist() == [zlib.crc32(w) % 10_000 for w in (b"hello", b"world", b"x")] and first.tolist() == [0, 2, 2, 3]
