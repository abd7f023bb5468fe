import itertools
import random
import re

import numpy as np

from quire.llm.decontamination import MASKS, find_leaks

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute(docs, items, least):
    """All alignments of all pairs."""
    found = {}
    for d, _, text, *_ in [(d, 0, t) for d, t, _ in docs]:
        w = words(text)
        for i, other, _ in items:
            b = words(other)
            for shift in range(-len(b), len(w)):
                same = sum(0 <= shift + k < len(w) and w[shift + k] == x for k, x in enumerate(b))
                if b and same / len(b) >= least:
                    found[d, i] = max(same / len(b), found.get((d, i), 0))
    return found


def test_leaks_with_replaced_words_are_found(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [(i, " ".join(word() for _ in range(rng.randrange(14, 60))), "x") for i in range(30)]
    docs = []
    for d in range(200):
        parts = [word() for _ in range(rng.randrange(150))]
        if d % 2:
            leak = [w if rng.random() > 0.04 else word() for w in items[d % 30][1].split()]
            at = rng.randrange(len(parts) + 1)
            parts[at:at] = [leak[0].upper() + ",", *leak[1:]]
        docs.append((d, " ".join(parts), "x"))
    want = brute(docs, items, 0.6)
    for block in (1_000_000, 500):
        leaks = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS), seeds_per_block=block)
        got = {(r.doc_id, r.item_id): r.overlap for r in leaks.collect()}
        assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
        assert len(want) >= 100 and len(got) >= 0.97 * len(want)


def test_odd_rows(spark):
    item = " ".join(f"w{i}" for i in range(20))
    docs = [(1, None, ""), (2, "", ""), (3, item, ""), (3, item, ""), (None, item, ""), (4, item[12:], ""), (5, "x " * 300_000 + item, ""), (6, "a b", "")]
    items = [(1, item, ""), (1, item, ""), (2, None, ""), (3, "", ""), (4, "a b", ""), (None, item, "")]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id or 0, r.item_id or 0, r.start) for r in got) == [
        *((d, i, s) for d, s in ((0, 0), (3, 0), (4, -4), (5, 300_000)) for i in (0, 1)), (6, 4, 0)
    ]
    empty = spark.createDataFrame([], DOCS)
    assert find_leaks(empty, spark.createDataFrame(items, ITEMS)).count() == 0
    assert find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame([], ITEMS)).count() == 0


def test_masks_have_one_length_and_weight():
    assert len({(len(m), m.count("1")) for m in MASKS}) == 1


def test_parts_and_texts_with_words_put_in_are_found(spark):
    # Made-up texts: half of one, and whole ones with a word put in or left out in the middle.
    long, short = [f"a{i}" for i in range(500)], [f"b{i}" for i in range(24)]
    other = [f"c{i}" for i in range(100)]
    docs = [other + long[100:350] + other, long[:250] + ["new"] + long[250:], short[:12] + ["new"] + short[12:], short[:12] + short[13:], other]
    found = find_leaks(
        spark.createDataFrame([(d, " ".join(w), "") for d, w in enumerate(docs)], DOCS),
        spark.createDataFrame([(1, " ".join(long), ""), (2, " ".join(short), "")], ITEMS),
    )
    assert sorted((r.doc_id, r.item_id, r.start) for r in found.collect()) == [(0, 1, 0), (1, 1, 0), (2, 2, 0), (3, 2, 0)]


def test_some_mask_fits_wherever_three_fifths_agree():
    # Longer texts consist of parts of 12 to 23 words, in one of which three fifths agree.
    for n in range(12, 24):
        places = itertools.combinations([1 << i for i in range(n)], -(-3 * n // 5))
        left = np.fromiter(map(sum, places), dtype=np.int32)
        for mask in MASKS:
            bits = int(mask[::-1], 2)
            for shift in range(n - bits.bit_length() + 1):
                left = left[left & (bits << shift) != bits << shift]
        assert len(left) == 0


def test_every_text_with_enough_words_left_is_found(spark):
    # Made-up copies with every third or fourth word, or 10 to 30 % of the words, replaced.
    rng = random.Random(4)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    items = [(i, " ".join(word() for _ in range(rng.randrange(12, 40))), "") for i in range(60)]
    docs = []
    for i, text, _ in items:
        for gone in (3, 4, 0.1, 0.2, 0.3):
            kept = [(k % gone < gone - 1) if gone > 1 else rng.random() >= gone for k in range(60)]
            copy = [w if k else word() for w, k in zip(text.split(), kept)]
            docs.append((len(docs), " ".join([word(), word(), *copy, word()]), ""))
    want = brute(docs, items, 0.6)
    got = {(r.doc_id, r.item_id) for r in find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()}
    assert len(want) > 270 and set(want) <= got


def test_short_texts_are_found_unchanged(spark):
    items = [(n, " ".join(f"w{n}x{i}" for i in range(n)), "") for n in range(1, 13)]
    docs = [(n, f"Before, {text.upper()}? After", "") for n, text, _ in items]
    docs += [(20, " ".join(items[4][1].split()[:4]), ""), (21, "one w6x0 w6x1 w6x2 other w6x3 w6x4 w6x5", "")]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.overlap) for r in got) == [(n, n, 1, 1.0) for n in range(1, 13)]


def test_long_benchmark_texts(spark):
    """Their whole words would not fit beside every seed."""
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(100_000)}"
    items = [(i, " ".join(word() for _ in range(5000)), "") for i in range(40)]
    changed = [w if k % 9 else "new" for k, w in enumerate(items[3][1].split())]
    docs = [(1, "start " + items[7][1] + " end", ""), (2, " ".join(changed), ""), (3, " ".join(items[5][1].split()[700:760]), ""),
            (4, " ".join(word() for _ in range(20_000)), "")]
    got = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS)).collect()
    assert {(r.doc_id, r.item_id, r.start, round(r.overlap, 4)) for r in got} == {
        (1, 7, 1, 1.0), (2, 3, 0, round(sum(k % 9 > 0 for k in range(5000)) / 5000, 4)), (3, 5, -700, 0.012),
    }
