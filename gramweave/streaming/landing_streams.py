"""Streaming upkeep of the current corpus, live predictions and class gram counts.

Every micro-batch is stored under the id that its stream keeps in the checkpoint
folder and its number. A batch replayed after a stop replaces what its first try
left, and a stream started anew on an existing table adds to it.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)
from pyspark.sql.streaming import StreamingQuery

from gramweave.operators import classifier as nb
from gramweave.operators import corpus as cp
from gramweave.sources.label_files import read_predictions
from gramweave.sources.store import BatchTable

LANDING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("generation", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("content", StringType()),
    ]
)

CORPUS_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("file_type", StringType()),
        StructField("name", StringType()),
        StructField("generation", LongType()),
        StructField("landed_at", TimestampType()),
        StructField("size_bytes", LongType()),
        StructField("content", StringType()),
    ]
)

PREDICTION_SCHEMA = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("generation", LongType()),
        StructField("prediction", StringType()),
        StructField("predicted", BooleanType()),
    ]
)

DOC_COUNT_SCHEMA = StructType(
    [
        StructField("doc_id", StringType()),
        StructField("generation", LongType()),
        StructField("label", StringType()),
        StructField("gram", StringType()),
        StructField("tf", LongType()),
    ]
)

LATE_SCHEMA = StructType([StructField("day", DateType()), StructField("late_landings", LongType())])

CLASS_COUNT_SCHEMA = StructType(
    [
        StructField("label", StringType()),
        StructField("gram", StringType()),
        StructField("tf", LongType()),
    ]
)


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landing rows dropped as Parquet files into ``folder``, as a stream."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """Name of a stream's micro-batch, the same when it is replayed and unlike any other stream's."""
    saved = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return f"{json.loads(saved)['id']}-{batch_id}"


def corpus_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, CORPUS_SCHEMA)


def stored_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The current corpus kept in the table at ``path``: the newest version of every object."""
    return cp.current_corpus(corpus_table(spark, path).read())


def run_current_corpus(landings: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the corpus table at ``table_path`` up to date from a landing stream."""
    spark = landings.sparkSession
    table = corpus_table(spark, table_path)

    def store(batch: DataFrame, batch_id: int) -> None:
        table.write(cp.current_corpus(batch), batch_name(spark, checkpoint, batch_id))

    return _start(landings, store, checkpoint)


def _start(landings: DataFrame, store: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    writer = landings.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(availableNow=True).start()


def _newer(batch: DataFrame, tracked: DataFrame, stored: DataFrame, bucket: str, kind: str) -> DataFrame:
    """Versions in a batch that replace the stored ones: the columns of ``tracked``, generation and text.

    ``tracked`` has a row for each ``doc_id`` to follow. Only the object at exactly
    the path of such a sample counts as its file.
    """
    paths = tracked.withColumn("path", cp.object_path(bucket, kind, F.col("doc_id")))
    newest = cp.current_corpus(batch.join(paths.select("path"), "path", "left_semi"))
    found = paths.join(newest.select("path", "generation", F.col("content").alias("text")), "path").drop("path")
    known = stored.groupBy("doc_id").agg(F.max("generation").alias("_known"))
    newer = F.col("_known").isNull() | (F.col("generation") > F.col("_known"))
    return found.join(known, "doc_id", "left").where(newer).drop("_known")


def score_batch(
    model: nb.NaiveBayesModel,
    table: BatchTable,
    batch: DataFrame,
    name: str,
    names: DataFrame,
    bucket: str,
    kind: str = "bytes",
) -> None:
    """Score the newer versions of tracked samples (``doc_id``) in a batch and store their predictions.

    A version with fewer than n tokens leaves the sample without a
    prediction (kept as a row with ``predicted`` false, so that an older
    prediction does not come back).
    """
    fresh = _newer(batch, names.select("doc_id"), table.read(without=name), bucket, kind)
    pred = nb.predict(model, fresh.select("doc_id", "text"))
    rows = fresh.select("doc_id", "generation").join(pred, "doc_id", "left")
    table.write(rows.withColumn("predicted", F.col("prediction").isNotNull()), name)


def run_predictions(
    landings: DataFrame,
    model: nb.NaiveBayesModel,
    names: DataFrame,
    table_path: str,
    checkpoint: str,
    bucket: str,
    kind: str = "bytes",
) -> StreamingQuery:
    """Classify tracked samples as their files land, keeping one current prediction each."""
    spark = landings.sparkSession
    table = BatchTable(spark, table_path, PREDICTION_SCHEMA)

    def store(batch: DataFrame, batch_id: int) -> None:
        score_batch(model, table, batch, batch_name(spark, checkpoint, batch_id), names, bucket, kind)

    return _start(landings, store, checkpoint)


def current_predictions(spark: SparkSession, table_path: str) -> DataFrame:
    """The prediction for the newest scored version of every sample that has one."""
    rows = BatchTable(spark, table_path, PREDICTION_SCHEMA).read()
    newest = F.max_by(F.struct("generation", "prediction", "predicted"), "generation").alias("v")
    latest = rows.groupBy("doc_id").agg(newest).where("v.predicted")
    return latest.select("doc_id", "v.generation", "v.prediction")


def count_batch(
    doc_table: BatchTable,
    class_table: BatchTable,
    batch: DataFrame,
    name: str,
    labels: DataFrame,
    bucket: str,
    n: int = 1,
    kind: str = "bytes",
) -> None:
    """Store the gram counts of training samples whose newer version landed in a batch.

    The class table gets the batch's changes: the counts of the new versions
    less those of the versions they replace. Both are worked out from the other
    batches' rows, so a replay after a stop at any point stores the same rows.
    """
    earlier = doc_table.read(without=name)
    fresh = _newer(batch, labels.select("doc_id", "label"), earlier, bucket, kind)
    grams = nb.keyed_grams(fresh.select("doc_id", "generation", "label", "text"), n)
    # A version without grams keeps a row with a null gram, which marks its generation.
    occ = grams.select("doc_id", "generation", "label", F.explode_outer("grams").alias("gram"))
    counts = occ.groupBy("doc_id", "generation", "label", "gram").agg(F.count("gram").alias("tf"))
    new = doc_table.write(counts, name)
    replaced = earlier.join(new.select("doc_id").distinct(), "doc_id", "left_semi")
    latest = replaced.groupBy("doc_id").agg(F.max("generation").alias("generation"))
    old = replaced.join(latest, ["doc_id", "generation"]).withColumn("tf", -F.col("tf"))
    changes = new.unionByName(old).where(F.col("gram").isNotNull()).groupBy("label", "gram").agg(F.sum("tf").alias("tf"))
    class_table.write(changes.where(F.col("tf") != 0), name)


def run_term_frequencies(
    landings: DataFrame,
    labels: DataFrame,
    doc_path: str,
    class_path: str,
    checkpoint: str,
    bucket: str,
    n: int = 1,
    kind: str = "bytes",
) -> StreamingQuery:
    """Maintain per-family gram counts as training files land."""
    spark = landings.sparkSession
    docs = BatchTable(spark, doc_path, DOC_COUNT_SCHEMA)
    classes = BatchTable(spark, class_path, CLASS_COUNT_SCHEMA)

    def store(batch: DataFrame, batch_id: int) -> None:
        count_batch(docs, classes, batch, batch_name(spark, checkpoint, batch_id), labels, bucket, n, kind)

    return _start(landings, store, checkpoint)


def class_counts(spark: SparkSession, class_path: str) -> DataFrame:
    """The maintained (label, gram, tf) counts, without grams whose count fell to zero."""
    changes = BatchTable(spark, class_path, CLASS_COUNT_SCHEMA).read()
    return changes.groupBy("label", "gram").agg(F.sum("tf").alias("tf")).where(F.col("tf") > 0)


def prediction_times(dumps: DataFrame, bucket: str, kind: str = "bytes") -> DataFrame:
    """When each sample was first predicted by a saved run: (path, predicted_at), the path of its file."""
    rows, _ = read_predictions(dumps)
    runs = dumps.groupBy("run_id").agg(F.first("written_at").alias("written_at"))
    first = rows.join(runs, "run_id").groupBy("doc_id").agg(F.min("written_at").alias("predicted_at"))
    return first.select(cp.object_path(bucket, kind, F.col("doc_id")).alias("path"), "predicted_at")


def run_late_landings(landings: DataFrame, predicted: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Count landings that arrive after their sample was predicted, from a landing stream.

    ``predicted`` comes from ``prediction_times``. The log repeats rows, also in later batches, so
    the stream remembers each late (path, generation) that it has counted. It has no watermark, as
    a landing may turn up at any time; what it remembers grows with the late landings only.
    """
    spark = landings.sparkSession
    table = BatchTable(spark, table_path, LATE_SCHEMA)
    arrived = landings.where("content is not null").select("path", "generation", "landed_at")
    late = arrived.join(predicted, "path").where("landed_at > predicted_at").dropDuplicates(["path", "generation"])
    # The UTC day, whatever the time zone of the session.
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros("landed_at") / 86_400_000_000).cast("int"))

    def store(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(day.alias("day")).agg(F.count("*").alias("late_landings"))
        table.write(counts, batch_name(spark, checkpoint, batch_id))

    return _start(late, store, checkpoint)


def late_landings(spark: SparkSession, table_path: str) -> DataFrame:
    """Late landings per UTC day of all batches: (day, late_landings)."""
    rows = BatchTable(spark, table_path, LATE_SCHEMA).read()
    return rows.groupBy("day").agg(F.sum("late_landings").alias("late_landings"))
