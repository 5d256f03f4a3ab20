"""Incremental medallion layers on Structured Streaming.

Waiting landings go through the layers together, and the feeds side by side. Their JSON files become partitions of the bronze tables, where each
row is marked as late or on time for its own landing, and as the first arrival of its event or a copy. So the
streams give the same tables however many landings a micro-batch holds, and a backlog costs what its rows cost.
The silver streams read the stored bronze tables, and tables derived from silver read the stored silver tables. Every
stream runs with ``trigger(availableNow=True)``: it processes everything new since its checkpoint and stops, and
a restart resumes from the checkpoints. A warehouse made with ``each_landing`` gives every landing a micro-batch of its
own, within one run of each stream. The layout of one warehouse folder::

    <wh>/bronze_<feed>/run_id=<run>/batch=<nnnn>/   gated rows of one landed batch
    <wh>/silver_<feed>/                     append-only Parquet, deduplicated and validated
    <wh>/silver_patient_location_history/batch_id=<n>/   versions that a micro-batch added or changed
    <wh>/silver_alert_episodes/             Parquet partitioned by key bucket, as is silver_vitals
    <wh>/gold_department_hourly_log/        per-micro-batch updates of the hourly groups
    <wh>/_checkpoints/<stream>/             offsets, commits and state of each stream
    <wh>/_checkpoints/stored/feed=<feed>/   landed batches that are complete in bronze, and their newest event
    <wh>/_checkpoints/landings/             landings that went through all layers
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.functions.ids import run_of_landing_file
from wardflow.operators.dedup import DEFAULT_DELAY, dedup_stream, mark_arrivals
from wardflow.operators.history import HISTORY_COLUMNS, scd2_history
from wardflow.operators.latest import latest_per_key
from wardflow.operators.quality import gate_ids
from wardflow.plans import gold, silver
from wardflow.plans.episodes import alert_episodes
from wardflow.schemas import FEEDS, KEY
from wardflow.session import side_by_side, stream_session
from wardflow.sources.landing import JSON_TIMESTAMP_FORMAT, batch_path, landing_file_of, landing_journal
from wardflow.sources.tables import create_folder, path_exists, read_stored, set_arrival_order

SILVER_ROWS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "triage": silver.triage_rows,
    "vitals": silver.vitals_rows,
    "adt": silver.adt_rows,
    "chief_complaints": silver.complaint_rows,
}
LANDED_BATCH = ("run_id", "batch")  # partitions of the bronze tables
ARRIVAL_MARKS = ("_late", "_first")
Landing = tuple[datetime, dict[str, list[tuple]]]  # when it arrived, and its (run, batch) pairs by feed
KEY_BUCKETS = 64  # of silver vitals and alert episodes
PATIENT_PARTS = 32  # of the state of each hourly group
IDS_IN_PARTITION = 250_000  # of the state of the bounded dedup

# A version of the location history as the newest micro-batch that wrote it left it. {0} is the folder.
LOCATION_HISTORY = f"""
SELECT {', '.join(HISTORY_COLUMNS)}, __START_AT, __END_AT
FROM (SELECT *, max(batch_id) OVER (PARTITION BY patient_id, encounter_id, __START_AT) AS newest FROM parquet.`{{0}}`)
WHERE batch_id = newest
"""


class Warehouse:
    """Paths of one warehouse folder and the streams that maintain it."""

    def __init__(self, spark: SparkSession, root: str, landing: str, each_landing: bool = False):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = landing.rstrip("/")
        self.each_landing = each_landing
        self.one_file = False  # whether each landing is one file of every table, which then is one micro-batch

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def checkpoint(self, stream: str) -> str:
        return f"{self.root}/_checkpoints/{stream}"

    def read(self, table: str) -> DataFrame | None:
        """Batch read of a table, or None if nothing was written yet."""
        return read_stored(self.spark, self.path(table))

    # --- landings ----------------------------------------------------------------------

    def waiting_landings(self, feeds: Sequence[str] = tuple(FEEDS)) -> Iterator[Landing]:
        """When each landing that was not taken yet arrived, oldest first, and its (run, batch) pairs by feed."""
        done = self.checkpoint("landings")
        waiting = landing_journal(self.spark, self.landing).where(F.col("feed").isin(list(feeds)))
        if path_exists(self.spark, done):
            waiting = waiting.join(self.spark.read.parquet(done), ["feed", "run_id", "batch"], "left_anti")
        # One row per landed batch.
        rows = waiting.select(F.unix_micros("landed_ts").alias("at"), "feed", "run_id", "batch").distinct().collect()
        for at, landing in groupby(sorted(rows), key=lambda r: r["at"]):
            batches: dict[str, list[tuple]] = {}
            for r in landing:
                batches.setdefault(r["feed"], []).append((r["run_id"], r["batch"]))
            yield datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=at), batches

    def advance(
        self,
        feeds: Sequence[str] = tuple(FEEDS),
        refine: Callable[[str], StreamingQuery] | None = None,
        derive: Mapping[str, Sequence[Callable[[], StreamingQuery]]] | None = None,
        after_landing: Callable[[datetime], None] | None = None,
    ) -> int:
        """Take the waiting landings of ``feeds`` through bronze, silver and the tables derived from it.

        ``refine`` starts the stream that reads a feed's bronze table (by default, into silver), and ``derive`` names
        the streams that follow for a feed. With ``after_landing``, each landing goes through all layers before the next
        one, and it is called before the landing counts as taken. Whatever a stop interrupted runs again and
        leaves the same rows. Returns the number of landings taken.
        """
        refine = refine or self.start_silver
        derive = {"adt": (self.start_history, self.start_hourly)} if derive is None else derive
        taken = 0
        for landings in self._together(list(self.waiting_landings(feeds)), alone=after_landing is not None):
            batches: dict[str, list[tuple]] = {}
            for at, landing in landings:
                for feed, parts in landing.items():
                    batches.setdefault(feed, []).extend((at, *part) for part in parts)

            def take(feed: str) -> None:
                self.store_bronze(feed, batches[feed])
                run_all([refine(feed)])
                run_all(side_by_side(self.spark, lambda start: start(), derive.get(feed, ())))

            side_by_side(self.spark, take, batches)
            if after_landing:
                after_landing(landings[-1][0])
            record = [(feed, run, batch) for feed, parts in batches.items() for _, run, batch in parts]
            rows = self.spark.createDataFrame(record, "feed string, run_id string, batch string")
            rows.coalesce(1).write.mode("append").parquet(self.checkpoint("landings"))
            taken += len(landings)
        return taken

    def _together(self, landings: list[Landing], alone: bool) -> Iterator[list[Landing]]:
        """Waiting landings in groups that the streams take in one run.

        Landings that a stopped run had stored come first, as a group of their own: rows are marked within their group.
        """
        stored = self.read("_checkpoints/stored")
        known = set() if stored is None else {tuple(r) for r in stored.select("feed", *LANDED_BATCH).collect()}
        begun = [any((f, *p) in known for f, parts in batches.items() for p in parts) for _, batches in landings]
        resumed = len(begun) - begun[::-1].index(True) if any(begun) else 0
        ordered = False
        if self.each_landing:
            create_folder(self.spark, self.checkpoint("order"))
            ordered = set_arrival_order(self.spark, [self.checkpoint("order")])

        def kind(place: int) -> tuple:
            one_file = ordered and all(len(parts) == 1 for parts in landings[place][1].values())
            return place < resumed, one_file, place if alone or (self.each_landing and not one_file) else None

        for (_, one_file, _), places in groupby(range(len(landings)), kind):
            self.one_file = one_file
            yield [landings[i] for i in places]

    # --- bronze ------------------------------------------------------------------------

    def _feed_rows(self, feed: str, raw: DataFrame) -> DataFrame:
        _, schema = FEEDS[feed]
        return raw.select(
            *schema.fieldNames(),
            landing_file_of(F.col("_metadata.file_path"), feed).alias("_source_file"),
            F.current_timestamp().alias("_ingest_ts"),
        )

    def _json(self, reader, feed: str):
        return reader.schema(FEEDS[feed][1]).option("timestampFormat", JSON_TIMESTAMP_FORMAT).option("mode", "PERMISSIVE")

    def store_bronze(self, feed: str, batches: Sequence[tuple]) -> None:
        """Parse the files of (landed, run, batch) triples under the fixed feed schema, gate on ids and mark arrivals.

        Batches that are stored already are left alone.
        """
        # Each feed has a folder of its own, as feeds are stored at the same time.
        table, record_path = f"bronze_{feed}", self.checkpoint(f"stored/feed={feed}")
        stored = read_stored(self.spark, record_path)
        known, newest = set(), None
        if stored is not None:
            stored = stored.select(*LANDED_BATCH, F.unix_micros("newest_event").alias("newest")).collect()
            known = {(r["run_id"], r["batch"]) for r in stored}
            newest = max((r["newest"] for r in stored if r["newest"] is not None), default=None)
        new = [b for b in batches if b[1:] not in known]
        if not new:
            return
        rows = self._feed_rows(feed, self._json(self.spark.read, feed).json([batch_path(self.landing, feed, *b[1:]) for b in new]))
        rows = rows.withColumn("run_id", run_of_landing_file(F.col("_source_file")))
        rows = rows.withColumn("batch", F.regexp_extract("_source_file", r"_([0-9]+)\.json$", 1))
        # One row per landed batch.
        landed = self.spark.createDataFrame(new, "landed_ts timestamp, run_id string, batch string")
        rows = gate_ids(rows).join(F.broadcast(landed), [*LANDED_BATCH]).withColumn("landing_file", F.col("_source_file"))
        rows = mark_arrivals(rows, newest_before=F.timestamp_micros(F.lit(newest).cast("bigint"))).drop("landed_ts", "landing_file")
        rows = rows.repartition(*LANDED_BATCH) if self.one_file else rows.hint("rebalance", *LANDED_BATCH)
        table_writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        table_writer.partitionBy(*LANDED_BATCH).parquet(self.path(table))
        folders = [f for f in (batch_path(self.root, table, *b[1:]) for b in new) if path_exists(self.spark, f)]
        if self.one_file:
            set_arrival_order(self.spark, folders)
        reader = self.spark.read.schema(FEEDS[feed][1])
        written = reader.parquet(*folders) if folders else self.spark.createDataFrame([], FEEDS[feed][1])
        record = landed.select(*LANDED_BATCH).crossJoin(written.agg(F.max("event_ts").alias("newest_event")))
        record.coalesce(1).write.mode("append").parquet(record_path)

    def start_bronze(self, feed: str) -> StreamingQuery:
        """Append all new landing files of one feed, whichever landing they belong to, to a bronze table of its own.

        Rows without ids are dropped; the progress metrics count them per rule.
        """
        files = self._json(self.spark.readStream, feed).option("recursiveFileLookup", "true")
        rows = self._feed_rows(feed, files.json(f"{self.landing}/{feed}"))
        return self._append(gate_ids(rows, f"bronze_{feed}_gate"), f"bronze_{feed}", f"bronze_{feed}")

    def bronze(self, feed: str) -> DataFrame:
        """The stored bronze rows; none before the first landing."""
        stored = self.read(f"bronze_{feed}")
        if stored is not None:
            return stored.drop(*LANDED_BATCH, *ARRIVAL_MARKS)
        rows = self.spark.createDataFrame([], FEEDS[feed][1])
        return rows.withColumns({"_source_file": F.lit(None).cast("string"), "_ingest_ts": F.lit(None).cast("timestamp")})

    # --- silver ------------------------------------------------------------------------

    def table_stream(self, table: str, partitions: int | None = None) -> DataFrame:
        schema = self.spark.read.parquet(self.path(table)).schema
        files = stream_session(self.spark, self.root, partitions).readStream.schema(schema)
        return (files.option("maxFilesPerTrigger", 1) if self.one_file else files).parquet(self.path(table))

    def deduped_stream(self, feed: str, bounded: bool = False) -> DataFrame:
        """Stored bronze rows, first arrival per event id behind a one-day watermark.

        The bounded form forgets ids as its watermark passes, so it may emit later copies again and judges each landing by itself.
        """
        rows = self.table_stream(f"bronze_{feed}", self._bounded_partitions(feed) if bounded else None)
        rows = rows.where("not _late" if bounded else "_first").drop(*LANDED_BATCH, *ARRIVAL_MARKS)
        return dedup_stream(rows, "event_id", DEFAULT_DELAY if bounded else None, bounded)

    def _bounded_partitions(self, feed: str) -> int:
        """How many state partitions the bounded dedup needs, at most those of the session.

        An id leaves the state two days behind the newest event, so that it holds the ids of three calendar days at most.
        Each partition costs a file per micro-batch, however few ids it holds. A stream keeps the number it started with.
        """
        days = self.spark.read.parquet(self.path(f"bronze_{feed}")).groupBy(F.to_date("event_ts")).count()
        ids = 3 * (days.agg(F.max("count")).first()[0] or 0)
        return min(ids // IDS_IN_PARTITION + 1, int(self.spark.conf.get("spark.sql.shuffle.partitions")))

    def start_silver(self, feed: str) -> StreamingQuery:
        """Deduplicated rows that pass the feed's rules, appended to the silver table."""
        rows = SILVER_ROWS[feed](self.deduped_stream(feed))
        name = f"silver_{feed}"
        if feed != "vitals":
            return self._append(rows.repartition(1) if self.one_file else rows, name, name)
        bucket = F.pmod(F.xxhash64(*KEY), F.lit(KEY_BUCKETS)).cast("int")
        return self._append(rows.withColumn("_bucket", bucket).repartition("_bucket"), name, name, "_bucket")

    def silver(self, feed: str) -> DataFrame:
        """The stored silver rows; none before the first landing."""
        stored = self.read(f"silver_{feed}")
        return SILVER_ROWS[feed](self.bronze(feed).limit(0)) if stored is None else stored

    def start_dedup(self, feed: str, bounded: bool = False) -> StreamingQuery:
        """Only the dedup step, with the feed columns, into ``dedup_<feed>``."""
        _, schema = FEEDS[feed]
        rows = self.deduped_stream(feed, bounded).select(*schema.fieldNames())
        name = f"dedup_{'bounded_' if bounded else ''}{feed}"
        # The bounded form has few state partitions, each of which may write a file of its own.
        return self._append(rows.repartition(1) if self.one_file and not bounded else rows, name, name)

    def _append(self, df: DataFrame, table: str, stream: str, *partitions: str) -> StreamingQuery:
        return (
            df.writeStream.format("parquet")
            .option("path", self.path(table))
            .option("checkpointLocation", self.checkpoint(stream))
            .partitionBy(*partitions)
            .outputMode("append")
            .trigger(availableNow=True)
            .queryName(f"{stream}_{id(self)}")
            .start()
        )

    def _each_batch(self, stream: DataFrame, table: str, apply: Callable[[DataFrame, int], None], mode: str = "append"):
        return (
            stream.writeStream.foreachBatch(apply)
            .outputMode(mode)
            .option("checkpointLocation", self.checkpoint(table))
            .trigger(availableNow=True)
            .queryName(f"{table}_{id(self)}")
            .start()
        )

    # --- tables per encounter ----------------------------------------------------------

    def start_history(self) -> StreamingQuery:
        """Keep the location history equal to the batch history of the silver ADT rows seen so far.

        A micro-batch reads the known versions of its encounters, adds its events and writes only versions that are
        new or end at another time. Nothing stored is rewritten, however old the table is. Replaying a
        micro-batch replaces what it wrote.
        """
        table = "silver_patient_location_history"

        def apply(batch: DataFrame, batch_id: int) -> None:
            events = batch.where(F.col("encounter_id").isNotNull()).select(*HISTORY_COLUMNS)
            touched = events.groupBy(*KEY).agg(F.min("event_ts").alias("_first"))
            known = self.read(table)
            if known is not None:
                known = known.where(F.col("batch_id") < batch_id).join(touched, KEY, "left_semi")
                known = latest_per_key(known, [*KEY, "__START_AT"], [F.desc("batch_id")])
                events = events.union(known.select(*HISTORY_COLUMNS))
            changed = scd2_history(events).join(touched, KEY).where("__END_AT IS NULL OR __END_AT >= _first")
            changed.drop("_first").write.mode("overwrite").parquet(f"{self.path(table)}/batch_id={batch_id}")

        return self._each_batch(self.table_stream("silver_adt"), table, apply)

    def history(self) -> DataFrame:
        folder = self.path("silver_patient_location_history")
        if not path_exists(self.spark, folder):
            return gold.location_history(self.silver("adt"))
        return self.spark.sql(LOCATION_HISTORY.format(folder))

    def start_episodes(self) -> StreamingQuery:
        """Keep the alert episodes of all silver vitals; late readings may start, join or split some.

        Each micro-batch recomputes the key buckets it touches, reads only those partitions of the
        append-only source, and overwrites only those of the target. Replaying a micro-batch after a
        crash (even one that interrupted the overwrite) rebuilds the same partitions.
        """
        table = "silver_alert_episodes"

        def apply(batch: DataFrame, batch_id: int) -> None:
            known = batch.where(F.col("encounter_id").isNotNull())
            touched = [r[0] for r in known.select("_bucket").distinct().collect()]
            if not touched:
                return
            rows = self.spark.read.parquet(self.path("silver_vitals")).where(F.col("_bucket").isin(touched))
            episodes = alert_episodes(rows, ("_bucket",)).repartition("_bucket").write.mode("overwrite").partitionBy("_bucket")
            episodes.option("partitionOverwriteMode", "dynamic").parquet(self.path(table))

        return self._each_batch(self.table_stream("silver_vitals"), table, apply)

    def episodes(self) -> DataFrame | None:
        df = self.read("silver_alert_episodes")
        return None if df is None else df.drop("_bucket")

    # --- hourly flow -------------------------------------------------------------------

    def start_hourly(self) -> StreamingQuery:
        """Per hour, department and event type: events and the set of patients.

        Each group's state is split by a hash of the patient, so that no row of it holds all patients of an
        hour, and is evicted one day behind the event-time watermark. Each micro-batch appends the parts it changed
        (their full current values) to a log keyed by batch id; the table adds up the latest
        entry of each part, and a replayed batch rewrites the same entry.
        """
        log = self.path("gold_department_hourly_log")
        stream = self.table_stream("silver_adt").withWatermark("event_ts", DEFAULT_DELAY)
        part = F.pmod(F.xxhash64("patient_id"), F.lit(PATIENT_PARTS)).cast("int").alias("_part")
        # Only a window expression ties the state to the watermark, so that closed hours leave it.
        groups = stream.groupBy(F.window("event_ts", "1 hour").alias("_hour"), "department", "event_type", part)
        groups = groups.agg(F.count(F.lit(1)).alias("event_count"), F.collect_set("patient_id").alias("_patients"))

        def apply(batch: DataFrame, batch_id: int) -> None:
            out = batch.select(
                F.col("_hour.start").alias("event_hour"),
                "department",
                "event_type",
                "_part",
                F.col("event_count").cast("bigint"),
                F.size("_patients").cast("bigint").alias("patient_count"),
                F.lit(batch_id).cast("bigint").alias("_batch"),
            )
            out.write.mode("overwrite").parquet(f"{log}/batch_id={batch_id}")

        return self._each_batch(groups, "gold_department_hourly", apply, mode="update")

    def department_hourly(self) -> DataFrame:
        log = self.read("gold_department_hourly_log")
        if log is None:
            return gold.department_hourly(self.silver("adt"))
        key = ["event_hour", "department", "event_type"]
        latest = latest_per_key(log, [*key, "_part"], [F.col("_batch").desc()])
        counts = [F.sum(c).cast("bigint").alias(c) for c in ("event_count", "patient_count")]
        return latest.groupBy(*key).agg(*counts).orderBy(*key)


def run_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for started availableNow queries; re-raise the first failure."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"stream {q.name} failed: {q.exception()}")
