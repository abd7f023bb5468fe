"""Structured Streaming load pipelines: each micro-batch applies its loads.

A feed is read as a stream of files; ``foreachBatch`` hands each micro-batch to
a pipeline, which folds all loads of the batch at once into the stored
tables (the same one-pass folds as the batch jobs, seeded with the stored
current rows), writes the outputs under the batch's id and commits last.

Rules shared by all pipelines:
  * a micro-batch that its stream already committed (a replay) changes nothing;
    batches of other streams, of a stream with a new checkpoint and of batch
    jobs on the same warehouse are batches of their own;
  * a load not later than the last applied one is refused ('stale_load'), but
    late discovery runs count, as registration does not depend on their order;
  * a journal load with no valid row is refused, so an empty ranking cannot
    delist every journal;
  * one audit row per written table and load, with the table's size after it.

Only scalars reach the Spark driver: the newest load time of the batch and
the row counts of what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.functions.times import ntz
from quire.operators import audit as AU
from quire.operators.history import number_loads
from quire.operators.journal_rows import FEED_COLUMNS as JOURNAL_COLUMNS
from quire.operators.journal_rows import group_journal_rows, journal_registry, validate_journal_feed
from quire.operators.paper_rows import FEED_COLUMNS as PAPER_COLUMNS
from quire.operators.paper_rows import classify_papers
from quire.plans import articles as A
from quire.plans import journals as J
from quire.plans import papers as P
from quire.session import persist_compact
from quire.sources.feeds import CITATION_EDGES, REFERENCE_EDGES, read_feed
from quire.streaming.warehouse import Warehouse

METRIC_TABLES = {"rank": "journal_rank", "factor": "journal_factor", "n_articles": "journal_articles"}
MEMBER_TABLES = {
    "authors": "pap_info_authors",
    "author_ids": "pap_info_author_shortids",
    "subject_codes": "pap_info_jel_codes",
}

PAPER_PARTS = ("core", *MEMBER_TABLES, "edges")

REGISTRY_SCHEMA = "pub string, jour string, journal string, publisher string, jid string, ts_entry timestamp_ntz"
ARTICLE_SCHEMA = "aid string, aref string, pub string, jour string, art string, ts_entry timestamp_ntz"
INBOX_SCHEMA = "aref string, ts_entry timestamp_ntz"
METRIC_SCHEMA = "pub string, jour string, metric string, value double, ts_entry timestamp_ntz, ts_arch timestamp_ntz"
CORE_SCHEMA = (
    "aid string, hashval string, date date, handle string, title string, abstract string, year int, "
    "volume string, issue string, firstpage int, lastpage int, abstract_raw string, change_key string, "
    "ts_entry timestamp_ntz, ts_arch timestamp_ntz"
)
AUDIT_SCHEMA = "table_name string, op string, nrows bigint, ts_op timestamp_ntz"


def member_schema(col: str) -> str:
    return f"aid string, {col} string, ts_entry timestamp_ntz, ts_arch timestamp_ntz"


def _newest(df: DataFrame, col: str) -> DataFrame:
    """Rows of the newest value of ``col``; the newest value is a one-row aggregate."""
    return df.join(F.broadcast(df.agg(F.max(col).alias(col))), col, "left_semi")


class LoadPipeline:
    """Common micro-batch bookkeeping: replay detection, stale loads, commit."""

    load_col = "load_ts"

    #: Whether loads must arrive in order; those that do not are refused.
    in_order = True

    name = "load"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.wh = Warehouse(spark, root, self.name)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Spark sets the id of the stream, kept in its checkpoint, while it hands over a batch.
        source = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
        if self.wh.is_applied(source, batch_id):
            return
        last, source_batch, batch_id = self.wh.last_commit(), batch_id, self.wh.next_batch_id()
        self.wh.begin()
        batch = batch.persist()
        try:
            last_load = last["last_load"] if last else None
            if last_load is None or not self.in_order:
                fresh, stale = batch, batch.limit(0)
            else:
                fresh = batch.where(F.col(self.load_col) > ntz(last_load))
                stale = batch.where(F.col(self.load_col) <= ntz(last_load))
            versions = dict((last or {}).get("versions") or {})
            newest = self.apply(fresh, stale, batch_id, versions)
            applied = max((t for t in (newest, last_load) if t is not None), default=None)
            self.wh.commit(batch_id, applied, versions, source, source_batch)
        finally:
            batch.unpersist()

    def apply(self, fresh: DataFrame, stale: DataFrame, batch_id: int, versions: dict):
        raise NotImplementedError

    def put_current(self, table: str, df: DataFrame, batch_id: int, versions: dict) -> None:
        versions[table] = self.wh.write(table, df, batch_id)

    def history_outputs(
        self, name: str, merged: DataFrame, batch_id: int, versions: dict,
        events: list, ops: dict, bases: dict,
    ) -> None:
        """Write a history's current and archive tables; collect their audit events."""
        for table, op in ((f"ct_{name}", "merge"), (f"arch_{name}", "insert")):
            bases[table] = self.wh.size(table)
            ops[table] = op
        self.put_current(f"ct_{name}", merged.where(F.col("ts_arch").isNull()), batch_id, versions)
        self.wh.write(f"arch_{name}", merged.where(F.col("ts_arch").isNotNull()), batch_id)
        events.append(AU.history_events(merged, name))


class JournalPipeline(LoadPipeline):
    """Ranking loads: register journals, then merge the three metric histories."""

    name = "journal"

    def __init__(self, spark: SparkSession, root: str, metrics: tuple[str, ...] = tuple(METRIC_TABLES)) -> None:
        """``metrics`` names the histories to merge; the registry is always kept."""
        super().__init__(spark, root)
        self.metrics = metrics

    def apply(self, fresh, stale, batch_id, versions):
        grouped = persist_compact(group_journal_rows(fresh))
        valid, rejected = validate_journal_feed(fresh, grouped)
        stale_rows = stale.select(*JOURNAL_COLUMNS, F.lit("stale_load").alias("reason"))
        self.wh.write("journal_rejects", rejected.unionByName(stale_rows), batch_id)
        loads = persist_compact(valid.select("load_ts").distinct())
        newest = loads.agg(F.max("load_ts")).first()[0]
        if newest is None:
            grouped.unpersist()
            loads.unpersist()
            return None
        old_registry = self.wh.current("idx_jid", REGISTRY_SCHEMA)
        bases = {"idx_jid": self.wh.size("idx_jid")}
        ops = {"idx_jid": "insert"}
        added = journal_registry(valid).join(old_registry.select("pub", "jour"), ["pub", "jour"], "left_anti")
        self.put_current("idx_jid", old_registry.unionByName(added), batch_id, versions)
        applied = fresh.join(loads, "load_ts", "left_semi")
        self.put_current("lz_journal_info", _newest(applied, "load_ts").select(*JOURNAL_COLUMNS), batch_id, versions)
        events = [AU.registry_events(added, "idx_jid")]
        stacked = None
        for metric, name in METRIC_TABLES.items():
            part = self.wh.current(f"ct_{name}", METRIC_SCHEMA).select("pub", "jour", "metric", "value", "ts_entry")
            stacked = part if stacked is None else stacked.unionByName(part)
        versions_of = J.metric_versions(valid, current=stacked).where(F.col("metric").isin(*self.metrics))
        merged = persist_compact(versions_of)
        for metric in self.metrics:
            name = METRIC_TABLES[metric]
            part = merged.where(F.col("metric") == metric)
            self.history_outputs(name, part, batch_id, versions, events, ops, bases)
        audit = AU.sizes_after_loads(AU.union_all(events), loads, ops, bases).unionByName(
            AU.per_load_counts(applied, loads, "lz_journal_info", "overwrite")
        )
        self.wh.write("triggered_tab_monitor", audit, batch_id)
        for df in (merged, grouped, loads):
            df.unpersist()
        return newest


class ArticlePipeline(LoadPipeline):
    """Discovery runs: register new article paths, drain the inbox."""

    load_col = "ts_entry"
    in_order = False
    name = "article"

    def __init__(self, spark: SparkSession, root: str, journals: DataFrame | None = None) -> None:
        super().__init__(spark, root)
        self.journals = journals

    def apply(self, fresh, stale, batch_id, versions):
        runs = persist_compact(fresh.select(F.col("ts_entry").alias("load_ts")).distinct())
        newest = runs.agg(F.max("load_ts")).first()[0]
        if newest is None:
            runs.unpersist()
            return None
        journals = self.journals if self.journals is not None else self.wh.current("idx_jid", REGISTRY_SCHEMA)
        journals = persist_compact(journals.select("pub", "jour"))
        old = self.wh.current("idx_aid", ARTICLE_SCHEMA)
        base = self.wh.size("idx_aid")
        registry, rejected = A.register_articles(fresh, journals, current=old)
        registry = persist_compact(registry)
        self.wh.write("aref_rejects", rejected.unionByName(
            stale.select("aref", "ts_entry", F.lit("stale_load").alias("reason"))), batch_id)
        self.put_current("idx_aid", registry, batch_id, versions)
        # The rest of the latest run so far, which may have come with an earlier batch.
        waiting = self.wh.current("lz_aref_inbox", INBOX_SCHEMA).unionByName(fresh.select("aref", "ts_entry"))
        self.put_current("lz_aref_inbox", A.drain_inbox(waiting, registry), batch_id, versions)
        added = registry.join(old.select("aref"), "aref", "left_anti")
        # Rows left in the inbox after each run: its rows whose path is not registered.
        left = fresh.join(registry.select("aref"), "aref", "left_anti")
        audit = AU.sizes_after_loads(
            AU.registry_events(added, "idx_aid"), runs, {"idx_aid": "insert"}, {"idx_aid": base}
        ).unionByName(AU.per_load_counts(left, runs, "lz_aref_inbox", "overwrite", load_col="ts_entry"))
        self.wh.write("triggered_tab_monitor", audit, batch_id)
        for df in (registry, runs, journals):
            df.unpersist()
        return newest


class PaperPipeline(LoadPipeline):
    """Paper loads: merge core metadata and member sets, replace the edge tables."""

    name = "paper"

    def __init__(
        self, spark: SparkSession, root: str, tables_dir: str, registry: DataFrame | None = None,
        parts: tuple[str, ...] = PAPER_PARTS,
    ) -> None:
        """``parts`` names what to merge; only with ``edges`` are the link feeds read."""
        super().__init__(spark, root)
        self.parts = parts
        self.tables_dir = tables_dir
        self.registry = registry

    def _open_members(self, kind: str) -> DataFrame:
        col = P.MEMBER_LISTS[kind][1]
        stored = self.wh.current(f"ct_{MEMBER_TABLES[kind]}", member_schema(col))
        return stored.select("aid", F.lit(kind).alias("kind"), F.col(col).alias("member"), "ts_entry")

    def apply(self, fresh, stale, batch_id, versions):
        loads = persist_compact(fresh.select("load_ts").distinct())
        newest = loads.agg(F.max("load_ts")).first()[0]
        registry = self.registry if self.registry is not None else self.wh.current("idx_aid", ARTICLE_SCHEMA)
        # The registry and the classified rows feed the rejects, the core fold
        # and the fold of the member lists: compute each once.
        registry = persist_compact(registry.select("aid", "aref", "pub", "jour", "art"))
        classified = persist_compact(classify_papers(fresh, registry))
        rejects = classified.where(F.col("reason").isNotNull()).select(*PAPER_COLUMNS, "reason")
        stale_rows = stale.select(*PAPER_COLUMNS, F.lit("stale_load").alias("reason"))
        self.wh.write("pap_info_rejects", rejects.unionByName(stale_rows), batch_id)
        if newest is None:
            for df in (loads, registry, classified):
                df.unpersist()
            return None
        self.put_current("lz_pap_info", _newest(fresh, "load_ts").select(*PAPER_COLUMNS), batch_id, versions)
        events, ops, bases = [], {}, {}
        merged = []
        if "core" in self.parts:
            core_current = self.wh.current("ct_pap_info_core", CORE_SCHEMA).drop("ts_arch")
            core = persist_compact(P.partial_core_versions(classified, current=core_current))
            self.history_outputs("pap_info_core", core, batch_id, versions, events, ops, bases)
            merged.append(core)
        kinds = [kind for kind in MEMBER_TABLES if kind in self.parts]
        if kinds:
            current = AU.union_all([self._open_members(kind) for kind in kinds])
            members = persist_compact(P.stacked_member_versions(classified, registry, kinds, current=current))
            merged.append(members)
        for kind in kinds:
            member = F.col("member").alias(P.MEMBER_LISTS[kind][1])
            part = members.where(F.col("kind") == kind).select("aid", member, "ts_entry", "ts_arch")
            self.history_outputs(MEMBER_TABLES[kind], part, batch_id, versions, events, ops, bases)
        audit = AU.sizes_after_loads(AU.union_all(events), loads, ops, bases).unionByName(
            AU.per_load_counts(fresh, loads, "lz_pap_info", "overwrite")
        )

        if "edges" in self.parts:
            # Edge tables hold the links of the newest load only.
            at = F.col("load_ts") == ntz(newest)
            refs = read_feed(self.spark, self.tables_dir, REFERENCE_EDGES).where(at)
            cits = read_feed(self.spark, self.tables_dir, CITATION_EDGES).where(at)
            self.put_current("lz_references", refs.select("referrer", "referent"), batch_id, versions)
            self.put_current("lz_citations", cits.select("referent", "referrer"), batch_id, versions)
        self.wh.write("triggered_tab_monitor", audit, batch_id)
        for df in (loads, registry, classified, *merged):
            df.unpersist()
        return newest


class RankAlertPipeline(LoadPipeline):
    """Alerts when a journal moves ten or more places between consecutive loads.

    The state is the previous load's valid ranks, stored as a current table,
    so the first load of a micro-batch is compared with the last load of the
    one before. Alerts are appended per batch, so a replay never repeats them.
    """

    name = "rank_alerts"

    def __init__(self, spark: SparkSession, root: str, threshold: int = 10) -> None:
        super().__init__(spark, root)
        self.threshold = threshold

    def apply(self, fresh, stale, batch_id, versions):
        valid, _ = validate_journal_feed(fresh)
        ranks = persist_compact(valid.select("pub", "jour", "rank", "load_ts"))
        self.wh.write("rank_alert_rejects", stale.select(*JOURNAL_COLUMNS, F.lit("stale_load").alias("reason")), batch_id)
        newest = ranks.agg(F.max("load_ts")).first()[0]
        if newest is None:
            ranks.unpersist()
            return None
        loads = number_loads(ranks)
        previous = self.wh.current("lz_last_ranks", "pub string, jour string, rank int, load_ts timestamp_ntz")
        rows = ranks.join(F.broadcast(loads), "load_ts").unionByName(previous.withColumn("_seq", F.lit(0)))
        w = Window.partitionBy("pub", "jour").orderBy("_seq")
        marked = rows.select(
            "pub", "jour", "load_ts", "rank", "_seq",
            F.lag("_seq").over(w).alias("_prev_seq"), F.lag("rank").over(w).alias("prev_rank"),
        ).where(
            (F.col("_seq") >= 1) & (F.col("_prev_seq") == F.col("_seq") - 1)
            & F.col("rank").isNotNull() & F.col("prev_rank").isNotNull()
        )
        direction = (
            F.when(F.col("prev_rank") - F.col("rank") >= self.threshold, "rise")
            .when(F.col("rank") - F.col("prev_rank") >= self.threshold, "fall")
        )
        alerts = marked.withColumn("direction", direction).where(F.col("direction").isNotNull())
        self.wh.write("rank_alerts", alerts.select("pub", "jour", "load_ts", "direction", "prev_rank", "rank"), batch_id)
        self.put_current("lz_last_ranks", _newest(ranks, "load_ts"), batch_id, versions)
        ranks.unpersist()
        return newest


class PartialCountPipeline(LoadPipeline):
    """Counts within each micro-batch, stored side by side.

    Sums, maxima and sets of keys merge, so readers combine the batches when they need
    totals. The stream itself keeps no state, however many keys there are, and a
    batch that is replayed was committed before and adds nothing.
    """

    in_order = False

    def __init__(self, spark: SparkSession, root: str, name: str, keys: list, measures: list) -> None:
        self.name, self.keys, self.measures = name, keys, measures
        super().__init__(spark, root)

    def apply(self, fresh, stale, batch_id, versions):
        self.wh.write("partial_counts", fresh.groupBy(*self.keys).agg(*self.measures), batch_id)
