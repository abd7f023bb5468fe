"""Secrets in texts: fixed patterns, and strings that look random to character models.

Two Markov models, one of random strings and one of ordinary identifiers, give
the probability of each character after the one before. Within a run of key
characters, the stretch with the largest log-likelihood ratio is reported if that is
large enough, so readable text beside a key does not hide it. Both are
counted from labelled samples; the log-ratios form one table of fixed size, so all
texts are scored with built-in functions and nothing is shuffled.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read_table

#: Kind, pattern, group that is measured, its least length. A shorter match is dropped, but uses up its text.
PATTERNS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2, 12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
)
RANDOM = ("random", r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12,}", 0, 12)
KINDS = [p[0] for p in (*PATTERNS, RANDOM)]
SPAN = "struct<start:int,kind:int,end:int>"
CHARACTERS = 128
#: Matches that are worked through together. A list that grows is copied at each step, so it is kept short.
TOGETHER = 256


def _chunks(array: Column) -> Column:
    """``array`` in pieces of ``TOGETHER`` elements; an empty one has one empty piece."""
    last = F.floor(F.greatest(F.size(array) - 1, F.lit(0)) / TOGETHER).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(array, i * TOGETHER + 1, F.lit(TOGETHER)))


def _parts(found: Column, pieces: Column, inner: Column) -> Column:
    """For each match: where it ends after the match before, and the part of it that counts, likewise."""
    def part(both: Column) -> Column:
        before, length = F.char_length(both["piece"]), F.coalesce(F.char_length(both["match"]), F.lit(0))
        return F.struct(
            (before + length).alias("step"), (before + both["inner"]["start"]).alias("start"), (before + both["inner"]["end"]).alias("end")
        )

    return F.transform(F.arrays_zip(pieces.alias("piece"), found.alias("match"), inner.alias("inner")), part)


def _placed(chunks: Column, kind: int) -> Column:
    """Spans of the parts that count, from the chunks of what ``_parts`` returns."""
    none = F.array().cast(f"array<{SPAN}>")
    lengths = F.transform(chunks, lambda c: F.aggregate(c, F.lit(0), lambda total, p: total + p["step"]))
    begins = F.aggregate(lengths, F.array(F.lit(0)), lambda done, n: F.concat(done, F.array(F.element_at(done, -1) + n)))

    def add(state: Column, part: Column) -> Column:
        at = state["at"]
        span = F.array(F.struct((at + part["start"]).alias("start"), F.lit(kind).alias("kind"), (at + part["end"]).alias("end")))
        return F.struct(
            (at + part["step"]).alias("at"),
            F.when(part["start"].isNotNull(), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    return F.flatten(F.transform(
        F.arrays_zip(chunks.alias("chunk"), F.slice(begins, 1, F.size(chunks)).alias("begin")),
        lambda c: F.aggregate(c["chunk"], F.struct(c["begin"].alias("at"), none.alias("spans")), add, lambda state: state["spans"]),
    ))


def _whole_match(least: int, match: Column) -> Column:
    """All of a match whose measured group has ``least`` characters, else null."""
    whole = F.struct(F.lit(0).alias("start"), F.char_length(match["match"]).alias("end"))
    return F.when(F.char_length(match["value"]) >= least, whole)


def _best_stretch(run: Column, table: Column, least_ratio: float, least: int) -> Column:
    """The stretch of ``run`` with the largest sum of log-ratios, as ``start, end``; null if it is too small.

    If it is half of the run or more, the whole run is taken.
    """
    codes = F.transform(F.split(run, ""), lambda c: F.ascii(c))
    begin = F.struct(
        F.lit(-1).alias("last"), F.lit(0).alias("at"), F.lit(0).alias("since"), F.lit(0.0).alias("sum"),
        F.lit(0.0).alias("best"), F.lit(0).alias("start"), F.lit(0).alias("end"),
    )

    def step(s: Column, c: Column) -> Column:
        sum_ = s["sum"] + F.when(s["last"] < 0, F.lit(0.0)).otherwise(F.get(table, s["last"] * CHARACTERS + c))
        fresh, better = sum_ <= 0, sum_ > s["best"]
        return F.struct(
            c.alias("last"), (s["at"] + 1).alias("at"), F.when(fresh, s["at"]).otherwise(s["since"]).alias("since"),
            F.greatest(sum_, F.lit(0.0)).alias("sum"), F.greatest(sum_, s["best"]).alias("best"),
            F.when(better, s["since"]).otherwise(s["start"]).alias("start"), F.when(better, s["at"] + 1).otherwise(s["end"]).alias("end"),
        )

    def judge(s: Column) -> Column:
        length = s["end"] - s["start"]
        mostly = length * 2 >= s["at"]
        span = F.struct(
            F.when(mostly, F.lit(0)).otherwise(s["start"]).alias("start"), F.when(mostly, s["at"]).otherwise(s["end"]).alias("end")
        )
        return F.when((s["best"] >= least_ratio) & (length >= least), span)

    return F.aggregate(codes, begin, step, judge)


def _with_spans(docs: DataFrame, pattern: tuple, inner) -> DataFrame:
    """``docs`` with the spans that a pattern finds in ``text``, in an array named by its kind.

    ``inner`` maps the measured group of a match to the part of the match that counts, or
    null. Intermediate arrays are columns of their own, so that each is computed once.
    """
    kind, regex, group, _ = pattern
    matches = docs.withColumn("_found", F.regexp_extract_all("text", F.lit(regex), F.lit(0)))
    matches = matches.withColumn("_value", F.regexp_extract_all("text", F.lit(regex), F.lit(group)) if group else F.col("_found"))
    counted = F.transform(F.arrays_zip(F.col("_found").alias("match"), F.col("_value").alias("value")), inner)
    parts = _parts(F.col("_found"), F.split("text", regex, -1), counted)
    none = F.array().cast(f"array<{SPAN}>")
    return (
        matches.withColumn("_parts", F.when(F.size("_found") > 0, parts))
        .withColumn("_chunks", _chunks(F.col("_parts")))
        .withColumn(kind, F.coalesce(_placed(F.col("_chunks"), KINDS.index(kind)), none))
        .drop("_found", "_value", "_parts", "_chunks")
    )


def train_character_models(samples: DataFrame) -> list[float]:
    """Log-ratios of the two models, random to ordinary, for each pair of characters.

    ``samples`` has ``value`` (ASCII text) and ``random`` (boolean). The entry for
    characters a and b is at ``128 * a + b``. Unseen pairs count once in both. Slashes
    stand in keys and between the readable parts of paths, so they tell nothing.
    """
    codes = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda a, b: a * CHARACTERS + b)
    counted = samples.where("length(value) > 1 and random is not null").select("random", F.explode(pairs).alias("pair"))
    counts, starts = Counter(), Counter()
    for random, pair, n in counted.groupBy("random", "pair").count().collect():
        if 0 <= pair < CHARACTERS**2:
            counts[random, pair] += n
            starts[random, pair // CHARACTERS] += n

    slash = ord("/")

    def chance(random: bool, pair: int) -> float:
        # 64 characters can follow in a key; a pair never seen is as likely as one of them once.
        return (counts[random, pair] + 1) / (starts[random, pair // CHARACTERS] + 64)

    return [
        0.0 if slash in divmod(p, CHARACTERS) else math.log(chance(True, p) / chance(False, p)) for p in range(CHARACTERS**2)
    ]


def labelled_samples(docs: DataFrame, rows: int = 20_000) -> DataFrame:
    """Samples from about ``rows`` of ``docs``, chosen by a hash of the text.

    What the fixed patterns find is labelled random; words of eight or more
    letters are labelled ordinary, as they are, in capitals and joined with capitals
    between, as identifiers are written.
    """
    share = min(1.0, rows / max(1, docs.count()))
    texts = docs.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share * 1_000_003)
    found = [
        texts.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).alias("value")).where(
            F.length("value") >= least
        )
        for _, pattern, group, least in PATTERNS
    ]
    words = texts.select(F.explode(F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z_]{7,}\b"), F.lit(0))).alias("value"))
    word = F.col("value")
    words = words.select(F.explode(F.array(word, F.upper(word), F.concat(word, F.initcap(word)))).alias("value"))
    secrets = found[0].union(found[1]).union(found[2])
    return secrets.select("value", F.lit(True).alias("random")).union(words.select("value", F.lit(False).alias("random")))


def find_secrets(docs: DataFrame, log_ratios: list[float], least_ratio: float = 12.0) -> DataFrame:
    """Places of secrets in every whole ``text`` of ``docs`` (``doc_id, text``).

    Returns ``doc_id``, ``found`` (what the fixed patterns find) and ``added`` (stretches
    of 12 or more key characters outside those whose log-likelihood ratio is
    ``least_ratio`` or more), both ordered arrays of ``start, kind, end``: code
    points, end exclusive, and the position of the kind in ``KINDS``. A null text
    has none. Rows are treated one by one, whatever their ``doc_id``.
    """
    table = F.from_json(F.lit(json.dumps([round(x, 4) for x in log_ratios])), "array<double>")
    spans = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for pattern in PATTERNS:
        whole = partial(_whole_match, pattern[3])
        spans = _with_spans(spans, pattern, lambda m: whole(m))
    spans = _with_spans(spans, RANDOM, lambda m: _best_stretch(m["match"], table, least_ratio, RANDOM[3]))

    def apart(chunk: Column) -> Column:
        # First the spans near the whole chunk, which are few, then each stretch against those.
        near = F.filter("found", lambda f: (f["start"] < F.element_at(chunk, -1)["end"]) & (F.element_at(chunk, 1)["start"] < f["end"]))
        return F.element_at(F.transform(F.array(near), lambda known: F.filter(
            chunk, lambda r: ~F.exists(known, lambda f: (f["start"] < r["end"]) & (r["start"] < f["end"]))
        )), 1)

    return (
        spans.select("doc_id", F.array_sort(F.concat(*(F.col(p[0]) for p in PATTERNS))).alias("found"), "random")
        .select("doc_id", "found", F.when(F.size("random") > 0, _chunks(F.col("random"))).alias("chunks"))
        .select("doc_id", "found", F.coalesce(F.flatten(F.transform("chunks", apart)), F.array().cast(f"array<{SPAN}>")).alias("added"))
    )


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    # With models from many texts each pair tells more, so a higher bar still finds short keys.
    found = find_secrets(docs, train_character_models(labelled_samples(docs)), least_ratio=20.0)
    kinds = F.transform("found", lambda s: s["kind"])
    others = [F.size(F.array_remove(kinds, k)) for k in range(len(PATTERNS))]
    counts = [(F.size("found") - n).cast("long").alias(f"n_{p[0]}") for p, n in zip(PATTERNS, others, strict=True)]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(F.col("found")), 256).alias("base_sha256"),
        _joined(F.array_sort(F.concat("found", "added"))).alias("spans"),
    )
