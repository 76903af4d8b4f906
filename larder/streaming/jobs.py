"""Streaming ingest, running counts and scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from larder.operators import products, text
from larder.functions.missing import is_missing
from larder.schema import FEATURES

BATCH_COLUMN = "batch_id"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large keyed state on local disk (RocksDB) instead of the JVM heap,
    unless the session already chose a state store."""
    if spark.conf.get(STATE_PROVIDER_CONF, None) is None:
        spark.conf.set(STATE_PROVIDER_CONF, ROCKSDB_PROVIDER)


def file_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of a folder in arrival order.

    By default a micro-batch takes every file that has arrived;
    ``max_files_per_trigger`` bounds a batch when a large backlog should be
    worked off in steps.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "text":
        return reader.option("lineSep", "\n").text(path)
    return reader.format(fmt).load(path)


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COLUMN}={batch_id}"


# ---------------------------------------------------------------- dump ingest


def start_dump_ingest(
    dump_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Type arriving dump rows into ``out_dir/products``; set aside the rest
    with a reason in ``out_dir/quarantine``.  Each batch is written to its own
    folder, replaced if the batch is replayed."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            products.typed_products(batch).write.mode("overwrite").parquet(_batch_dir(f"{out_dir}/products", batch_id))
            products.quarantined_rows(batch).write.mode("overwrite").parquet(
                _batch_dir(f"{out_dir}/quarantine", batch_id)
            )
        finally:
            batch.unpersist()

    return _start(dump_stream.writeStream.foreachBatch(write_batch), checkpoint, available_now, processing_time)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Rows written batch by batch, without the batch column."""
    return spark.read.parquet(path).drop(BATCH_COLUMN)


# -------------------------------------------------------- keyed latest state


def _start_changes(
    updates: DataFrame, changes_dir: str, checkpoint: str, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(changes_dir, batch_id))

    writer = updates.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time)


def read_latest(spark: SparkSession, changes_dir: str, key: str) -> DataFrame:
    """The current table behind a change log: each key's row from its latest batch."""
    changes = spark.read.parquet(changes_dir)
    fields = [c for c in changes.columns if c not in (key, BATCH_COLUMN)]
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*fields), F.col(BATCH_COLUMN)).alias("_row"))
    return latest.select(key, *[F.col(f"_row.{f}").alias(f) for f in fields])


def compact_latest(spark: SparkSession, changes_dir: str, key: str, out_dir: str) -> DataFrame:
    """Write the current table behind a change log as Parquet and return it.

    Readers of the compacted copy no longer merge every batch's changes; run
    it as often as reads need, while the stream keeps appending changes.
    ``out_dir`` must be a new folder, never one that is being read.
    """
    read_latest(spark, changes_dir, key).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def start_latest_per_code(
    dump_stream: DataFrame,
    changes_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Keep each code's latest version and version count as rows arrive.

    The state holds, per code, the count and the maximum of (modified,
    updated, ...) so a late older version never replaces a newer one and no
    row is dropped (there is no watermark).  Each batch writes the codes it
    changed to a folder of its own, so a replay after a crash at any point
    replaces only that batch.  ``read_latest`` gives the current table and
    ``compact_latest`` stores it.
    """
    use_rocksdb_state(dump_stream.sparkSession)
    return _start_changes(products.latest_per_code(dump_stream), changes_dir, checkpoint, available_now, processing_time)


def start_word_count(
    line_stream: DataFrame,
    changes_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running word count over arriving text lines; each batch writes the
    updated counts of the words it changed."""
    use_rocksdb_state(line_stream.sparkSession)
    return _start_changes(text.count_words(line_stream), changes_dir, checkpoint, available_now, processing_time)


# ------------------------------------------------------------ running counts


def start_missing_counts(
    dump_stream: DataFrame,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Running missing-value counts per column; each batch replaces
    ``out_dir`` with the current ``(column_name, missing_count)`` rows."""
    fields = dump_stream.schema.fields
    totals = dump_stream.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f.name) for f in fields])

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = F.inline(
            F.array(
                *[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("missing_count")) for f in fields]
            )
        )
        batch.select(rows).coalesce(1).write.mode("overwrite").parquet(out_dir)

    writer = totals.writeStream.outputMode("update").foreachBatch(write_batch)
    return _start(writer, checkpoint, available_now, processing_time)


# ------------------------------------------------------------------- scoring


def start_scoring(
    product_stream: DataFrame,
    model_path: str,
    out_dir: str,
    checkpoint: str,
    id_col: str = "code",
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Label arriving product rows with a saved assemble-scale-cluster model
    and append ``(code, prediction)`` through the exactly-once file sink."""
    model = PipelineModel.load(model_path)
    scored = model.transform(product_stream.select(id_col, *FEATURES)).select(
        id_col, F.col("prediction").cast("bigint").alias("prediction")
    )
    writer = scored.writeStream.format("parquet").option("path", out_dir).outputMode("append")
    return _start(writer, checkpoint, available_now, processing_time)


__all__ = [
    "file_stream",
    "read_batches",
    "compact_latest",
    "read_latest",
    "start_dump_ingest",
    "start_latest_per_code",
    "start_missing_counts",
    "start_scoring",
    "start_word_count",
]
