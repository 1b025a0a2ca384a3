"""Brings saved predictions up to date without scoring every sample again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.operators import classifier as nb
from gramweave.operators import corpus as cp
from gramweave.operators import labels as lb
from gramweave.operators.saved_models import read_model
from gramweave.plans.family import BUCKET, Feed, family_data, feed, fit_family
from gramweave.session import materialize, scratch_path
from gramweave.sources import label_files as lf
from gramweave.sources import sinks


def last_runs(dumps: DataFrame, lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each list's newest readable run (list_name, written_at) and the predictions in it.

    A list without a readable run has a null ``written_at``.
    """
    saved, unreadable = lf.read_predictions(dumps)
    runs = dumps.groupBy("run_id").agg(F.first("list_name").alias("list_name"), F.first("written_at").alias("written_at"))
    readable = runs.join(unreadable.select("run_id"), "run_id", "left_anti")
    last = readable.groupBy("list_name").agg(F.max(F.struct("written_at", "run_id")).alias("last"))
    last = lists.join(last, "list_name", "left").select("list_name", "last.*")
    return last.drop("run_id"), saved.join(last.select("run_id"), "run_id", "left_semi").drop("run_id")


def refresh(f: Feed, model: nb.NaiveBayesModel, output_dir: str, bucket: str = BUCKET) -> DataFrame:
    """Scores only what the last run of each test list lacks or what landed after it, and saves all predictions anew.

    Writes one JSON object per test list to the new folder ``output_dir``. Returns (list_name,
    doc_id, prediction, rescored). Every other prediction of the last run stays as it was, also
    those for names that left the list. A name that is scored again and has no document, or one
    shorter than n, loses its prediction.
    """
    names = lb.list_names(f.name_lists, kind="test").select("list_name", F.col("name").alias("doc_id")).distinct()
    lists = f.name_lists.where("kind = 'test'").select("list_name").distinct()
    runs, saved = last_runs(f.prediction_dumps, lists)
    saved = materialize(saved)
    wanted = names.select("doc_id").distinct().withColumn("path", cp.object_path(bucket, "bytes", F.col("doc_id")))
    log = f.dump_files.where("content is not null")
    # Landing times are compared first, so that texts are only read for the samples to score.
    newest = log.groupBy("path").agg(F.max(F.struct("generation", "landed_at")).alias("v"))
    landed = wanted.join(newest, "path", "left").select("doc_id", "path", "v.generation", "v.landed_at")
    state = names.join(landed, "doc_id").join(runs, "list_name").join(
        saved.select("list_name", "doc_id", F.lit(True).alias("saved")), ["list_name", "doc_id"], "left"
    )
    due = materialize(
        state.where(F.col("saved").isNull() | F.coalesce(F.col("landed_at") > F.col("written_at"), F.lit(False)))
        .select("list_name", "doc_id", "path", "generation")
    )
    versions = due.where("generation is not null").select("doc_id", "path", "generation").distinct()
    texts = log.select("path", "generation", F.col("content").alias("text")).join(versions, ["path", "generation"])
    texts = texts.groupBy("doc_id").agg(F.first("text").alias("text"))  # A version can be listed more than once.
    scored = due.select("list_name", "doc_id").join(nb.predict(model, texts), "doc_id")
    kept = saved.join(due, ["list_name", "doc_id"], "left_anti")
    rows = materialize(
        kept.select("list_name", "doc_id", "prediction", F.lit(False).alias("rescored")).unionByName(
            scored.select("list_name", "doc_id", "prediction", F.lit(True).alias("rescored"))
        )
    )
    sinks.write_prediction_objects(rows, output_dir, by="list_name", groups=lists)
    return rows


def refresh_saved_predictions(
    spark: SparkSession, tables_dir: str, model_dir: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """Brings the saved predictions of every test list up to date; see ``refresh``.

    Uses the saved model in ``model_dir``, or trains one on the train lists.
    """
    f = feed(spark, tables_dir)
    model = read_model(spark, model_dir) if model_dir else fit_family(family_data(f))
    return refresh(f, model, output_dir or scratch_path(spark, "refreshed-predictions"))


def as_saved_runs(spark: SparkSession, output_dir: str, run_id: str, written_at: datetime) -> DataFrame:
    """The objects that ``refresh`` wrote, as rows to add to the table of saved runs."""
    objects = spark.read.schema("value string, list_name string").text(output_dir, wholetext=True)
    return objects.select(
        F.concat(F.lit(f"{run_id}-"), "list_name").alias("run_id"),
        "list_name",
        F.lit(written_at).alias("written_at"),
        F.col("value").alias("body"),
    )
