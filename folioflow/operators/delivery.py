"""Batching documents into JSON request bodies, posting them, and analysing receipts."""

from __future__ import annotations

import datetime as _dt
import time
import urllib.error
import urllib.request
from typing import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from folioflow import KEY
from folioflow.operators.common import guarded_broadcast, live_shards
from folioflow.operators.feed import PAYLOAD_COLUMNS
from folioflow.operators.ranking import positions_within
from folioflow.session import few_rows_at_once, materialise, new_work_dir
from folioflow.sources.files import pyarrow_filesystem
from folioflow.sources.tables import SCHEMAS

BATCH_SIZE = 100
WORKERS = 8  # requests open at once, unless a run says otherwise
TURN_BYTES = 256 << 20  # bodies sent before the next are read
RECEIPT_SCHEMA = SCHEMAS["index_receipts"]
_REQUEST_COLUMNS = [
    "shard_id", "batch_no", "n_docs", "status_code", "error", "started_at", "finished_at", "elapsed_ms",
]
_REQUEST_SCHEMA = (
    "shard_id int, batch_no int, n_docs int, status_code int, error string, "
    "started_at timestamp_ntz, finished_at timestamp_ntz, elapsed_ms int"
)


def json_batches(docs: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Pack each shard's documents, ordered by item_id, into JSON arrays of at most ``size``.

    Absent (NULL) optional fields are left out of each object. Batch numbers start at 0 per shard;
    the last batch of a shard may be short and none is empty.
    """
    # Only keys are numbered, so no document text is sorted or stored for it.
    positions = positions_within(docs.select(*KEY), "shard_id", "item_id")
    return json_bodies(docs, positions.select(*KEY, (F.col("position") / F.lit(size)).cast("int").alias("batch_no")))


def json_bodies(docs: DataFrame, batch_numbers: DataFrame) -> DataFrame:
    """One JSON array per batch, from the batch number of each document (shard_id, item_id, batch_no)."""
    payload = F.to_json(F.struct(*PAYLOAD_COLUMNS))
    grouped = (
        docs.join(batch_numbers, KEY)
        .select("shard_id", "batch_no", F.struct("item_id", payload.alias("doc")).alias("entry"))
        .groupBy("shard_id", "batch_no")
        .agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    )
    return grouped.select(
        "shard_id",
        "batch_no",
        F.size("entries").alias("n_docs"),
        F.col("entries")[0]["item_id"].alias("first_item_id"),
        F.element_at("entries", -1)["item_id"].alias("last_item_id"),
        F.concat(F.lit("["), F.array_join(F.transform("entries", lambda e: e["doc"]), ","), F.lit("]")).alias("body"),
    )


class HttpTransport:
    """POST a JSON body to the index service; any non-2xx status fails the batch."""

    def __init__(self, url: str, timeout_s: float = 60.0):
        self.url = url
        self.timeout_s = timeout_s

    def __call__(self, shard_id: int, batch_no: int, body: str) -> tuple[int | None, str | None]:
        req = urllib.request.Request(
            self.url, data=body.encode("utf-8"), method="POST",
            headers={"Content-Type": "application/json"},
        )
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, None
        except urllib.error.HTTPError as e:
            return e.code, None
        except Exception as e:
            return None, f"{type(e).__name__}: {e}"


class FolderTransport:
    """Deliver bodies as files in a folder the index service picks up (also a no-network sink)."""

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def __call__(self, shard_id: int, batch_no: int, body: str) -> tuple[int | None, str | None]:
        # Executors write through a filesystem resolved from the URI (local, HDFS, object store),
        # never through a path relative to the worker's current folder.
        fs, root = pyarrow_filesystem(self.path)
        target = f"{root}/shard_id={shard_id}"
        fs.create_dir(target, recursive=True)
        with fs.open_output_stream(f"{target}/batch_{batch_no:08d}.json") as f:
            f.write(body.encode("utf-8"))
        return 200, None


Transport = Callable[[int, int, str], "tuple[int | None, str | None]"]


def accept_all(shard_id: int, batch_no: int, body: str) -> tuple[int | None, str | None]:
    """A transport that takes every request and keeps nothing."""
    return 200, None


def sending_turns(sizes: DataFrame, turn_bytes: int) -> list[tuple[int, int]]:
    """The first and last batch number of each turn, from the size of each batch (batch_no, n_bytes).

    A turn ends with the batch number at which all shards together reach ``turn_bytes``.
    """
    # Only one number per batch number is summed up in order, never a body.
    before = Window.orderBy("batch_no").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.floor(F.coalesce(F.sum("n_bytes").over(before), F.lit(0)) / F.lit(turn_bytes))
    levels = sizes.groupBy("batch_no").agg(F.sum("n_bytes").alias("n_bytes")).select("batch_no", turn.alias("turn"))
    turns = levels.groupBy("turn").agg(F.min("batch_no").alias("first"), F.max("batch_no").alias("last"))
    return [(r["first"], r["last"]) for r in turns.orderBy("turn").collect()]


def send_in_order(batches: DataFrame, transport: Transport, workers: int = WORKERS, turn_bytes: int = TURN_BYTES) -> DataFrame:
    """Post each body from the executors, with at most ``workers`` requests open at once.

    Returns one row per request sent: shard_id, batch_no, n_docs, status_code, error, started_at,
    finished_at (UTC) and elapsed_ms. The requests are sent by this call and their rows are stored, so
    using the result sends nothing again. Bodies go out in turns of about ``turn_bytes`` bytes, so no task
    reads more than that, however large a shard is. In a turn each worker is one task that sends its
    shards' batches one after another, in order. After a failed request its shard sends nothing more; the
    others go on, as errors are rows and never fail the Spark job. Speculative execution must be off, as
    it would send twice.
    """
    if workers < 1:
        raise ValueError("workers must be at least 1")

    def now() -> _dt.datetime:
        return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)

    def post(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        stopped = None
        for pdf in frames:
            out = []
            for shard_id, batch_no, n_docs, body in pdf.itertuples(index=False):
                if shard_id == stopped:
                    continue
                started, clock = now(), time.monotonic()
                try:
                    status, error = transport(int(shard_id), int(batch_no), body)
                except Exception as e:
                    status, error = None, f"{type(e).__name__}: {e}"
                elapsed = int((time.monotonic() - clock) * 1000)
                out.append((shard_id, batch_no, n_docs, status, error, started, now(), elapsed))
                if status is None or not 200 <= status <= 299:
                    stopped = shard_id
            yield pd.DataFrame(out, columns=_REQUEST_COLUMNS).astype(
                {"shard_id": "int32", "batch_no": "int32", "n_docs": "int32", "status_code": "Int32", "elapsed_ms": "int32",
                 "started_at": "datetime64[us]", "finished_at": "datetime64[us]"}
            )

    spark = batches.sparkSession
    bodies = batches.select("shard_id", "batch_no", "n_docs", "body", F.octet_length("body").cast("long").alias("n_bytes"))
    # Sorted by batch number, so that a turn reads only its own part of each file.
    bodies = materialise(bodies.sortWithinPartitions("batch_no"), "request-bodies")
    path = new_work_dir(spark, "requests")
    sent = spark.createDataFrame([], _REQUEST_SCHEMA)
    for first, last in sending_turns(bodies.select("batch_no", "n_bytes"), turn_bytes):
        failed = guarded_broadcast(sent.filter(~is_ok()).select("shard_id").distinct())
        due = bodies.filter(F.col("batch_no").between(first, last)).drop("n_bytes").join(failed, "shard_id", "left_anti")
        lanes = due.select("shard_id", "batch_no", "n_docs", "body").repartition(workers, "shard_id")
        with few_rows_at_once(spark):
            lanes.sortWithinPartitions("shard_id", "batch_no").mapInPandas(post, _REQUEST_SCHEMA).write.mode("append").parquet(path)
        sent = spark.read.schema(_REQUEST_SCHEMA).parquet(path)
    return sent


def deliver_batches(batches: DataFrame, transport: Transport, run_id: int, workers: int = WORKERS) -> DataFrame:
    """Send the batches in order and return one receipt per request; see ``send_in_order``."""
    sent = send_in_order(batches, transport, workers).withColumnRenamed("started_at", "sent_at")
    return sent.withColumn("run_id", F.lit(run_id).cast("long")).select(*RECEIPT_SCHEMA.fieldNames())


def is_ok(status: str = "status_code"):
    c = F.col(status)
    return c.isNotNull() & (c >= 200) & (c <= 299)


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Distinct receipts with the outcome of each batch."""
    outcome = (
        F.when(is_ok(), F.lit("ok"))
        .when(F.col("status_code").isNotNull(), F.lit("http_error"))
        .otherwise(F.lit("transport_error"))
    )
    return receipts.distinct().withColumn("outcome", outcome)


def run_summary(receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per past run and live shard: batches, delivered documents, failures; zeros when absent."""
    live = guarded_broadcast(live_shards(catalog))
    r = receipts.distinct().join(live, "shard_id", "left_semi")
    per = r.groupBy("run_id", "shard_id").agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.sum(F.when(is_ok(), F.col("n_docs")).otherwise(0)).alias("n_docs"),
        F.count_if(~is_ok()).alias("n_failed"),
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
    )
    # Every run is reported for every live shard: the bounded live-shard list is a scalar
    # sub-query, exploded beside each run.
    shard_list = live.agg(F.collect_list("shard_id")).scalar()
    grid = receipts.select("run_id").distinct().select("run_id", F.explode(shard_list).alias("shard_id"))
    out = grid.join(per, ["run_id", "shard_id"], "left")
    return out.select(
        "run_id",
        "shard_id",
        F.coalesce("n_batches", F.lit(0)).cast("long").alias("n_batches"),
        F.coalesce("n_docs", F.lit(0)).cast("long").alias("n_docs"),
        F.coalesce("n_failed", F.lit(0)).cast("long").alias("n_failed"),
        (F.coalesce("n_failed", F.lit(0)) > 0).alias("failed"),
        "first_sent_at",
        "last_sent_at",
    )


def run_outcomes(receipts: DataFrame) -> DataFrame:
    """One row per (shard_id, run_id) with whether any batch of the shard failed in that run."""
    return clean_receipts(receipts).groupBy("shard_id", "run_id").agg(
        F.max(F.col("outcome") != "ok").alias("failed")
    )


def delivery_failure_rates(receipts: DataFrame) -> DataFrame:
    """Per shard: runs, failed runs, failure rate, error counts, last failure time."""
    c = clean_receipts(receipts)
    runs = run_outcomes(receipts).groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("n_runs"), F.count_if("failed").alias("n_failed_runs")
    )
    errs = c.groupBy("shard_id").agg(
        F.count_if(F.col("outcome") == "http_error").alias("n_http_errors"),
        F.count_if(F.col("outcome") == "transport_error").alias("n_transport_errors"),
        F.max(F.when(F.col("outcome") != "ok", F.col("sent_at"))).alias("last_failure_at"),
    )
    return runs.join(errs, "shard_id").select(
        "shard_id",
        "n_runs",
        "n_failed_runs",
        (F.col("n_failed_runs") / F.col("n_runs")).alias("failure_rate"),
        "n_http_errors",
        "n_transport_errors",
        "last_failure_at",
    )


def delivery_throughput(receipts: DataFrame) -> DataFrame:
    """Per run: shards, delivered documents, busy time and documents per second."""
    c = clean_receipts(receipts)
    span = F.timestamp_diff("MICROSECOND", F.min("sent_at"), F.max("sent_at")) / F.lit(1e6)
    agg = c.groupBy("run_id").agg(
        F.count_distinct("shard_id").alias("n_shards"),
        F.coalesce(F.sum(F.when(F.col("outcome") == "ok", F.col("n_docs"))), F.lit(0)).cast("long").alias("n_docs_ok"),
        F.count(F.lit(1)).alias("n_batches"),
        F.sum("elapsed_ms").cast("long").alias("busy_ms"),
        span.alias("span_seconds"),
    )
    return agg.withColumn(
        "docs_per_second",
        F.when(F.col("busy_ms") != 0, F.col("n_docs_ok") * F.lit(1000.0) / F.col("busy_ms")),
    )


def shard_failure_streaks(receipts: DataFrame) -> DataFrame:
    """Per shard: longest and current run of consecutive failed runs, by run_id order.

    Streaks are found with the gaps-and-islands trick: within a shard, failed runs that share the
    value (run position - failed-run position) are consecutive.
    """
    o = run_outcomes(receipts)
    w = Window.partitionBy("shard_id").orderBy("run_id")
    numbered = o.withColumn("pos", F.row_number().over(w)).withColumn(
        "fpos", F.sum(F.col("failed").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    islands = (
        numbered.filter("failed")
        .groupBy("shard_id", (F.col("pos") - F.col("fpos")).alias("island"))
        .agg(F.count(F.lit(1)).alias("len"), F.max("pos").alias("end_pos"))
    )
    per_shard = o.groupBy("shard_id").agg(F.count(F.lit(1)).alias("n_runs"), F.max("run_id").alias("last_run_id"))
    streaks = islands.join(per_shard, "shard_id").groupBy("shard_id").agg(
        F.max("len").alias("longest_streak"),
        F.max(F.when(F.col("end_pos") == F.col("n_runs"), F.col("len"))).alias("current_streak"),
    )
    return per_shard.join(streaks, "shard_id", "left").select(
        "shard_id",
        "n_runs",
        F.coalesce("longest_streak", F.lit(0)).cast("int").alias("longest_streak"),
        F.coalesce("current_streak", F.lit(0)).cast("int").alias("current_streak"),
        "last_run_id",
    )


def last_failed_runs(receipts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Live shards whose most recent recorded run failed, with that run's id."""
    o = run_outcomes(receipts)
    last = o.groupBy("shard_id").agg(F.max_by(F.struct("run_id", "failed"), "run_id").alias("last"))
    return (
        last.filter(F.col("last.failed"))
        .select("shard_id", F.col("last.run_id").alias("failed_run_id"))
        .join(guarded_broadcast(live_shards(catalog)), "shard_id", "left_semi")
    )
