"""Text jobs over current paper metadata: near-duplicate abstracts, a subject
code classifier, topic clusters and author-name disambiguation.

Tokenising and shingling use small Arrow-batched helpers (Unicode normalisation);
the rest (model counts, scoring, components) are JVM-side expressions, joins and
aggregations.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.text import shingle_set, word_tokens
from quire.operators.graph import connected_components
from quire.operators.history import current_rows
from quire.operators.set_similarity import similar_sets
from quire.plans import papers as P
from quire.session import cap_arrow_batch, cut_lineage

# ---------------------------------------------------------------- near duplicates


def similar_pairs(docs: DataFrame, key: str, text: str, min_similarity: float = 0.8) -> DataFrame:
    """All pairs of documents whose 3-word shingle sets have Jaccard >= ``min_similarity``.

    Equal sets are merged first, so copies are compared once and expanded into pairs
    only in the result. Texts with fewer than three words have no shingles and are skipped.
    """
    cap_arrow_batch(docs.sparkSession)
    signed = cut_lineage(
        docs.select(F.col(key).alias("k"), shingle_set()(F.col(text)).alias("_s")).select("k", "_s.*").where("digest is not null")
    )
    sets = signed.groupBy("digest").agg(F.first("shingles").alias("members"), F.count("*").alias("copies"))
    alike = similar_sets(sets, min_similarity)
    copies = sets.where("copies > 1").select(F.col("digest").alias("digest_a"), F.col("digest").alias("digest_b"), F.lit(1.0).alias("similarity"))
    pairs = alike.unionByName(copies)
    for x in "ab":
        pairs = pairs.join(signed.select(F.col("digest").alias(f"digest_{x}"), F.col("k").alias(f"k_{x}")).hint("merge"), f"digest_{x}")
    return pairs.where((F.col("digest_a") != F.col("digest_b")) | (F.col("k_a") < F.col("k_b"))).select(
        F.least("k_a", "k_b").alias("key_a"), F.greatest("k_a", "k_b").alias("key_b"), "similarity"
    )


def near_duplicate_abstracts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of different papers whose current abstracts are nearly the same text."""
    core = current_rows(P._core(spark, tables_dir)).where(F.col("abstract").isNotNull())
    pairs = similar_pairs(core, "aid", "abstract")
    return pairs.select(F.col("key_a").alias("aid_a"), F.col("key_b").alias("aid_b"), "similarity")


# ---------------------------------------------------------------- subject classifier


def _labelled_papers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """(papers with title/abstract tokens, their subject letters)."""
    cap_arrow_batch(spark)
    feed, registry = P._inputs(spark, tables_dir)
    core = current_rows(P.core_versions(feed, registry)).where(F.col("abstract").isNotNull())
    codes = current_rows(P.member_versions(feed, registry, "subject_codes"))
    letters = codes.where(F.col("jel_code").rlike("^[A-Za-z][0-9]{2}$")).select(
        "aid", F.upper(F.substring("jel_code", 1, 1)).alias("letter")
    ).distinct()
    text = F.concat_ws(" ", F.col("title"), F.col("abstract"))
    docs = core.select("aid", word_tokens(text).alias("tokens")).join(letters.select("aid").distinct(), "aid", "left_semi")
    return docs, letters


def train_letter_model(docs: DataFrame, letters: DataFrame):
    """One-vs-rest Bernoulli Naive Bayes over all words, for all letters at once.

    How often a word and a letter meet is counted with group-bys. Every word has a
    weight for every letter, multiplied by how far their counts rule out chance: with
    G the statistic of the likelihood-ratio test of independence, and K what the best of
    that many unrelated words would reach, the factor is G^4 / (G^4 + K^4). So the noise
    of thousands of unrelated words doesn't pile up, and a word counts for a letter that
    half of all papers have as it does for a rare one.

    Returns ``(weights, constants)``: weights (letter, token, w) added when a
    document holds the token, and per-letter constants (a list of at most 26
    dicts) holding the prior and the weights of absent words.
    """
    present = docs.select("aid", F.explode(F.array_distinct("tokens")).alias("token"))
    per_letter = letters.groupBy("letter").agg(F.count("*").alias("nl")).collect()  # at most 26 rows
    if not per_letter:
        return docs.sparkSession.createDataFrame([], "letter string, token string, w double"), []
    n_docs = docs.count()
    doc_freq = cut_lineage(present.groupBy("token").agg(F.count("*").alias("df")))
    chance = (2 * math.log(doc_freq.count() + 1)) ** 4
    together = present.join(letters, "aid").groupBy("letter", "token").agg(F.count("*").alias("c"))
    sizes = F.array(*[F.struct(F.lit(r.letter).alias("letter"), F.lit(r.nl).alias("nl")) for r in per_letter])
    stats = doc_freq.select("token", "df", F.inline(sizes)).join(together, ["letter", "token"], "left").select(
        "letter", "token", "df", "nl", F.coalesce("c", F.lit(0)).alias("c")
    )
    c, df, nl = F.col("c"), F.col("df"), F.col("nl")

    def information(seen: Column, with_word: Column, with_letter: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * float(n_docs) / with_word / with_letter)).otherwise(0.0)

    no_word, no_letter = n_docs - df, n_docs - nl
    evidence = F.greatest(F.lit(0.0), 2 * (
        information(c, df, nl) + information(df - c, df, no_letter)
        + information(nl - c, no_word, nl) + information(no_letter - df + c, no_word, no_letter)
    ))
    p1 = (c + 1.0) / (nl + 2.0)
    p0 = (df - c + 1.0) / (no_letter + 2.0)
    trust = F.pow(evidence, 4) / (F.pow(evidence, 4) + chance)
    features = cut_lineage(stats.select(
        "letter", "token", (trust * F.log(p1 / p0)).alias("w_in"), (trust * F.log((1.0 - p1) / (1.0 - p0))).alias("w_out")
    ))
    absent = {r.letter: r.w for r in features.groupBy("letter").agg(F.sum("w_out").alias("w")).collect()}
    constants = [
        {"letter": r.letter, "base": math.log((r.nl + 1) / (n_docs - r.nl + 1)) + absent.get(r.letter, 0.0)} for r in per_letter
    ]
    weights = features.select("letter", "token", (F.col("w_in") - F.col("w_out")).alias("w"))
    return weights, constants


def score_letters(docs: DataFrame, weights: DataFrame, constants: list[dict]) -> DataFrame:
    """Log-odds of every letter for every document: (aid, letter, score).

    Each document is paired with every letter by exploding the (at most 26)
    per-letter constants, not by a join; only the document's words
    are joined with the weights.
    """
    present = docs.select("aid", F.explode(F.array_distinct("tokens")).alias("token"))
    sparse = present.join(weights, "token").groupBy("aid", "letter").agg(F.sum("w").alias("_s"))
    per_letter = F.array(*[
        F.struct(F.lit(c["letter"]).alias("letter"), F.lit(c["base"]).alias("base")) for c in constants
    ])
    grid = docs.select("aid", F.explode(per_letter).alias("_c")).select("aid", "_c.letter", "_c.base")
    return grid.join(sparse, ["aid", "letter"], "left").select(
        "aid", "letter", (F.col("base") + F.coalesce("_s", F.lit(0.0))).alias("score")
    )


def subject_code_classifier(spark: SparkSession, tables_dir: str, threshold: float = 0.0) -> DataFrame:
    """Predict subject-code letters from title and abstract for held-out papers.

    Papers whose aid starts with 'e' or 'f' are held out; the rest train. A
    letter is predicted when its log-odds exceed ``threshold`` (0: more likely
    than not); a paper with no such letter gets its single most likely one.
    """
    docs, letters = _labelled_papers(spark, tables_dir)
    docs = cut_lineage(docs)
    held_out = F.substring("aid", 1, 1).isin("e", "f")
    train, test = docs.where(~held_out), docs.where(held_out)
    weights, constants = train_letter_model(train, letters.join(train.select("aid"), "aid", "left_semi"))
    if not constants:
        return spark.createDataFrame([], "aid string, predicted array<string>")
    scores = score_letters(test, weights, constants)
    best = Window.partitionBy("aid").orderBy(F.desc("score"), "letter")
    ranked = scores.withColumn("_r", F.row_number().over(best))
    chosen = ranked.where((F.col("score") > threshold) | (F.col("_r") == 1))
    return chosen.groupBy("aid").agg(F.array_sort(F.collect_list("letter")).alias("predicted"))


# ---------------------------------------------------------------- topics


#: Buckets that words are hashed into for clustering. Centres are dense, so each takes this many numbers.
TOPIC_FEATURES = 1 << 13


def paper_topic_clusters(spark: SparkSession, tables_dir: str, k: int = 20, seed: int = 7) -> DataFrame:
    """Cluster current papers into ``k`` topics by the words of title and abstract.

    TF-IDF vectors over all words (hashed, stop words removed), L2-normalised,
    clustered with k-means (k-means|| start). Each topic is described by its five
    words with the most papers times IDF. Papers without words are topic -1.
    """
    cap_arrow_batch(spark)
    core = current_rows(P._core(spark, tables_dir))
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("abstract", F.lit("")))
    # Written once: the IDF and every k-means round pass over the words.
    words = core.select("aid", word_tokens(text).alias("words"))
    docs = cut_lineage(StopWordsRemover(inputCol="words", outputCol="terms").transform(words).select("aid", "terms"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="tf", numFeatures=TOPIC_FEATURES),
        IDF(inputCol="tf", outputCol="tfidf"),
        Normalizer(inputCol="tfidf", outputCol="features"),
        KMeans(featuresCol="features", predictionCol="topic", k=k, seed=seed),
    ])
    filled = docs.where(F.size("terms") > 0)
    model = pipeline.fit(filled)
    placed = model.transform(filled).select("aid", "terms", F.col("topic").cast("int").alias("topic"))

    used = placed.select("topic", F.explode(F.array_distinct("terms")).alias("term"))
    per_topic = used.groupBy("topic", "term").agg(F.count("*").alias("n"))
    everywhere = Window.partitionBy("term")
    weight = F.col("n") * F.log(F.lit(filled.count() + 1) / F.sum("n").over(everywhere))
    best = Window.partitionBy("topic").orderBy(F.desc("weight"), "term")
    top = per_topic.withColumn("weight", weight).withColumn("place", F.row_number().over(best)).where("place <= 5")
    terms = top.groupBy("topic").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("place", "term"))), lambda t: t["term"]).alias("topic_terms")
    )
    wordless = docs.where(F.size("terms") == 0).select(
        "aid", F.lit(-1).alias("topic"), F.array().cast("array<string>").alias("topic_terms")
    )
    return placed.join(F.broadcast(terms), "topic").select("aid", "topic", "topic_terms").unionByName(wordless)


# ---------------------------------------------------------------- authors


def name_key(name) -> F.Column:
    """Blocking key of a 'Last, First' name: last name and first initial, case and spacing ignored."""
    plain = F.lower(F.regexp_replace(F.trim(name), r"\s+", " "))
    last = F.trim(F.substring_index(plain, ",", 1))
    first = F.trim(F.substring_index(plain, ",", -1))
    return F.concat_ws("|", last, F.substring(first, 1, 1))


def author_disambiguation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group author-name variants into persons.

    Evidence nodes tie variants together in a bipartite graph, whose
    connected components are the persons (named by their smallest variant):

      * the variant spelled without case and spacing differences;
      * its blocking key (last name, first initial) with the key of each
        coauthor of the paper: same-key variants writing with the same
        coauthor are one person;
      * its blocking key with an author short ID of a single-author paper
        (only there are IDs and names paired).

    A paper yields one evidence row for each author and coauthor, which a join
    spreads over tasks; no pairs are formed inside a name group, however large.
    """
    feed, registry = P._inputs(spark, tables_dir)
    authors = current_rows(P.member_versions(feed, registry, "authors")).where(F.col("author") != "").select(
        "aid", "author"
    )
    ids = current_rows(P.member_versions(feed, registry, "author_ids")).where(F.col("aut_sid") != "").select(
        "aid", "aut_sid"
    )
    keyed = authors.withColumn("key", name_key(F.col("author")))
    per_paper = keyed.groupBy("aid").agg(F.count("*").alias("n_authors"))
    spelled = keyed.select("author", F.concat(F.lit("S|"), F.lower(F.regexp_replace(F.trim("author"), r"\s+", " "))).alias("ev"))
    others = keyed.select("aid", F.col("key").alias("other")).distinct()
    coauthor = keyed.join(others, "aid").where(F.col("key") != F.col("other")).select(
        "author", F.concat_ws("|", F.lit("C"), "key", "other").alias("ev")
    )
    solo = keyed.join(per_paper.where(F.col("n_authors") == 1), "aid").join(ids, "aid").select(
        "author", F.concat_ws("|", F.lit("I"), "key", "aut_sid").alias("ev")
    )
    edges = spelled.unionByName(coauthor).unionByName(solo).distinct()
    comps = connected_components(edges.select(F.concat(F.lit("A|"), "author").alias("a"), F.col("ev").alias("b")), "a", "b")
    members = comps.where(F.col("node").startswith("A|")).select(
        F.substring("node", 3, 1 << 30).alias("author"), "component"
    )
    persons = members.groupBy("component").agg(F.min("author").alias("person"))
    variants = keyed.groupBy("author").agg(F.count_distinct("aid").alias("n_papers"))
    return variants.join(members, "author", "left").join(persons, "component", "left").select(
        "author", F.coalesce("person", "author").alias("person"), "n_papers"
    )
