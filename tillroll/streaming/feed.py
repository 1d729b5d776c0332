"""Ingest and clean the web shop's line feed with Structured Streaming.

The feed is processed by three chained streaming queries, each with its own checkpoint,
so a restart at any point resumes where it stopped:

1. ``ingest_messages`` (stateless): every message is stored with a flag saying whether
   its payload is one JSON object, through Spark's exactly-once file sink. Messages
   that are not go on to the quarantine table (``quarantine_messages``).
2. ``accept_first_copies``: among JSON-object messages, the first copy (smallest
   offset) of each distinct payload text is accepted and its eight raw fields are
   parsed; later copies are redeliveries.
3. ``clean_accepted_lines``: accepted lines go through the batch cleaning filters;
   among lines equal in all eight raw values only the one with the smallest offset
   stays; the survivors are typed exactly like the batch clean table.

Steps 2 and 3 keep "first seen" state with a built-in streaming aggregation keyed by the
payload (or the eight raw values): ``min_by`` keeps the smallest offset and its message
fields, and the earliest and latest micro-batch time in which the key was seen tell
whether the key is new in the current micro-batch. All of it runs in the JVM, in the
state store, with one small row of state per key. Each micro-batch's new rows are
written once, to a folder named after the batch id; a replayed batch whose folder was
already committed is skipped, and any repeat that still reached a reader is absorbed by
the next step, which keeps the smallest offset per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.cleaning import keep_valid, type_clean_lines
from tillroll.plans.workspace import committed
from tillroll.schema import CLEAN_SCHEMA, FEED_SCHEMA, RAW_COLUMNS, RAW_SCHEMA
from tillroll.streaming.payloads import is_json_object, parsed_payload, raw_line_columns

MESSAGE_COLUMNS = ["msg_offset", "msg_partition", "arrival_time", "event_time", "payload"]

MESSAGES_SCHEMA = T.StructType(
    [f for f in FEED_SCHEMA.fields if f.name in MESSAGE_COLUMNS]
    + [T.StructField("is_object", T.BooleanType())]
)

BATCH_ID = T.StructField("batch_id", T.LongType())

ACCEPTED_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_partition", T.IntegerType()),
        T.StructField("arrival_time", T.TimestampNTZType()),
        T.StructField("event_time", T.TimestampNTZType()),
        T.StructField("payload", T.StringType()),
    ]
    + list(RAW_SCHEMA.fields)
    + [BATCH_ID]
)

CLEAN_FEED_SCHEMA = T.StructType(
    [T.StructField("msg_offset", T.LongType())] + list(CLEAN_SCHEMA.fields) + [BATCH_ID]
)


def exact_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    The streaming file source needs a folder or a glob; wrapping the last character in
    a one-letter class lets the same code read one file or a folder of files.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The line feed stored as Parquet, read as a stream with the declared feed schema."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(exact_glob(path))


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


# 1. Messages ------------------------------------------------------------------------------


def ingest_messages(feed: DataFrame, messages_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the ingest query: every message, flagged, appended through the file sink."""
    flagged = feed.select(*MESSAGE_COLUMNS).withColumn("is_object", is_json_object(parsed_payload("payload")))
    writer = (
        flagged.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(messages_path)


def read_messages(spark: SparkSession, messages_path: str, stream: bool = False) -> DataFrame:
    """The messages table: as a batch table, or as a stream of its committed files."""
    if stream:
        return spark.readStream.schema(MESSAGES_SCHEMA).parquet(messages_path)
    return spark.read.schema(MESSAGES_SCHEMA).parquet(messages_path)


def quarantined_messages(messages: DataFrame) -> DataFrame:
    """Messages whose payload is not one JSON object, kept exactly as received."""
    return messages.where(~F.col("is_object")).select("msg_offset", "arrival_time", "payload")


QUARANTINE_SCHEMA = "msg_offset bigint, arrival_time timestamp_ntz, payload string"


def quarantine_messages(messages: DataFrame, quarantine_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start the query appending quarantined messages to the quarantine table."""
    writer = (
        quarantined_messages(messages)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    return _trigger(writer, available_now).start(quarantine_path)


# Write-once batches ---------------------------------------------------------------------


def _write_each_batch_once(path: str, shape: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path}/batch_id={batch_id}"
        if committed(batch.sparkSession, folder):
            return
        shape(batch).write.mode("overwrite").parquet(folder)

    return write


def first_seen(df: DataFrame, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Running "first copy" per key: the smallest-offset row's ``carry`` columns.

    Without ``carry``, ``first`` is the offset alone, which Spark can aggregate by hash
    instead of sorting the rows.
    ``_since`` and ``_seen`` are the first and last micro-batch times at which the key
    occurred; in update mode a key whose two times are equal is new in this batch.
    """
    # current_timestamp() is the micro-batch's time, fixed for the batch and on replays.
    timed = df.withColumn("_batch_time", F.current_timestamp())
    return timed.groupBy(*keys).agg(
        (F.min_by(F.struct(*carry), F.col("msg_offset")) if carry else F.min("msg_offset")).alias("first"),
        F.min("_batch_time").alias("_since"),
        F.max("_batch_time").alias("_seen"),
    )


def _new_keys(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("_since") == F.col("_seen"))


# 2. Accepted lines --------------------------------------------------------------------------


def accept_first_copies(messages: DataFrame, accepted_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that accepts the first copy of every JSON-object payload."""
    objects = messages.where(F.col("is_object"))
    first = first_seen(objects, ["payload"], ["msg_offset", "msg_partition", "arrival_time", "event_time"])

    def shape(batch: DataFrame) -> DataFrame:
        return _new_keys(batch).select(
            "first.msg_offset",
            "first.msg_partition",
            "first.arrival_time",
            "first.event_time",
            "payload",
            *raw_line_columns(parsed_payload("payload")),
        )

    writer = (
        first.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_each_batch_once(accepted_path, shape))
    )
    return _trigger(writer, available_now).start()


def read_accepted(spark: SparkSession, accepted_path: str, stream: bool = False) -> DataFrame:
    """Accepted messages with their parsed raw line."""
    if stream:
        return spark.readStream.schema(ACCEPTED_SCHEMA).parquet(accepted_path)
    return spark.read.schema(ACCEPTED_SCHEMA).parquet(accepted_path)


def accepted_lines(accepted: DataFrame) -> DataFrame:
    """Accepted messages as raw lines with their offset and times."""
    return accepted.select("msg_offset", "arrival_time", "event_time", *RAW_COLUMNS)


def redelivered_messages(messages: DataFrame, accepted: DataFrame) -> DataFrame:
    """Messages dropped as redeliveries, with the offset of the copy that was kept.

    A join on the payload text; the accepted side has one row per payload.
    """
    kept = accepted.select("payload", F.col("msg_offset").alias("kept_offset"))
    copies = messages.where(F.col("is_object")).select("msg_offset", "payload")
    return copies.join(kept, "payload").where(F.col("msg_offset") != F.col("kept_offset")).select(
        "msg_offset", "kept_offset"
    )


# 3. Clean lines ------------------------------------------------------------------------------


def clean_accepted_lines(accepted: DataFrame, clean_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the query that cleans accepted lines like the batch clean table."""
    valid = keep_valid(accepted.select("msg_offset", *RAW_COLUMNS))
    first = first_seen(valid, RAW_COLUMNS)

    def shape(batch: DataFrame) -> DataFrame:
        lines = _new_keys(batch).select(F.col("first").alias("msg_offset"), *RAW_COLUMNS)
        return type_clean_lines(lines, keep=("msg_offset",))

    writer = (
        first.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_write_each_batch_once(clean_path, shape))
    )
    return _trigger(writer, available_now).start()


def read_clean_lines(spark: SparkSession, clean_path: str, stream: bool = False) -> DataFrame:
    """The clean feed lines: offset plus the clean table's columns."""
    reader = spark.readStream if stream else spark.read
    df = reader.schema(CLEAN_FEED_SCHEMA).parquet(clean_path)
    return df.drop("batch_id")
