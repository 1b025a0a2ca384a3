"""Jobs over the landing log of sample files (``dump_files``).

They reduce the log to the current version of every object, inspect
re-deliveries, read the hex dumps as token and gram rows, and land the
objects that manifests name into a landed-samples table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.functions.text import hex_byte
from gramweave.operators import corpus as cp
from gramweave.operators import grams as gr
from gramweave.operators import labels as lb
from gramweave.operators import sketches as sk
from gramweave.plans.family import BUCKET, check_file_type, documents_for, family_data, feed
from gramweave.plans.reporting import warn_rows
from gramweave.session import materialize, scratch_path
from gramweave.sources import files as fl
from gramweave.sources.fetch import MissingObjects
from gramweave.sources.tables import read_table

log = logging.getLogger(__name__)


def current_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every object: one row per path, bodies that arrived only."""
    return cp.current_corpus(read_table(spark, tables_dir, "dump_files"))


def document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document id of every distinct landed path: base name, stripped, without its last extension."""
    paths = read_table(spark, tables_dir, "dump_files").select("path").distinct()
    from gramweave.functions.text import document_id as doc_id

    return paths.select("path", doc_id("path").alias("doc_id"))


def relanded_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per path: landings, versions, bodies, landing span, current generation, truncated copies."""
    return cp.relanded_objects(read_table(spark, tables_dir, "dump_files"))


def hex_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bytes files as (doc_id, text), doc_id the base name without '.bytes'."""
    corpus = current_corpus(spark, tables_dir).where(F.col("file_type") == "bytes")
    return corpus.select(F.col("name").alias("doc_id"), F.col("content").alias("text"))


def filter_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two-hex-digit tokens of every current hex dump, renumbered: (doc_id, pos, token)."""
    return gr.filter_tokens(hex_dumps(spark, tables_dir), hex_byte)


def ngram_occurrences(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Byte n-gram occurrences of every current hex dump, addresses and '??' dropped first."""
    return gr.ngram_occurrences(hex_dumps(spark, tables_dir), n, token_filter=hex_byte)


def approx_top_grams(
    spark: SparkSession, tables_dir: str, min_share: float = 0.005, max_share: float = 0.0025
) -> DataFrame:
    """Byte bigrams holding at least 0.5% of all bigram occurrences of the current hex dumps."""
    occ = ngram_occurrences(spark, tables_dir, 2)
    return sk.heavy_hitters(occ, "gram", min_share, max_share)


def approx_vocabulary_size(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Estimated distinct grams per family in the training files (HLL sketch)."""
    d = family_data(feed(spark, tables_dir))
    occ = gr.ngram_occurrences(d.train, n, keep=["label"])
    return sk.approx_distinct(occ, "gram", ["label"])


def read_manifest(
    spark: SparkSession, tables_dir: str, folder: str = f"{BUCKET}/bytes", extension: str = ".bytes"
) -> DataFrame:
    """Name lists to the paths to read; lists with a blank name are reported and left out."""
    rows, bad = fl.resolve_manifest(read_table(spark, tables_dir, "name_lists"), folder, extension)
    warn_rows(
        bad, log, "list %s has a blank name on line %d", ["list_name", "first_blank_line"], ["list_name"]
    )
    return rows.select("list_name", "line_no", "name", "path")


def resolve_samples(
    spark: SparkSession,
    tables_dir: str,
    file_type: str = "bytes",
    lists: Sequence[str] | None = None,
    bucket: str = BUCKET,
) -> DataFrame:
    """One row per distinct name in the chosen lists: path, and generation and content if landed."""
    check_file_type(file_type)
    f = feed(spark, tables_dir)
    names = lb.list_names(f.name_lists)
    if lists is not None:
        names = names.where(F.col("list_name").isin(list(lists)))
    return documents_for(names.select("name"), f.dump_files, file_type, bucket)


def land_samples(resolved: DataFrame, target: str, strict: bool = True) -> DataFrame:
    """Append the found objects that ``target`` lacks, then report the missing ones.

    Rows already in the target are neither duplicated nor changed, so a
    repeated run is a no-op. The missing paths are written as a table (they
    are never gathered on the driver) and returned. With ``strict`` the run
    fails after landing, naming the first missing paths and carrying the
    table.
    """
    spark = resolved.sparkSession
    found = resolved.where(F.col("content").isNotNull())
    try:
        existing = spark.read.parquet(target).select("name")
        todo = found.join(existing, "name", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        todo = found
    todo.write.mode("append").parquet(target)
    path = scratch_path(spark, "missing")
    resolved.where(F.col("content").isNull()).select("path").write.parquet(path)
    missing = spark.read.parquet(path)
    log.warning("objects not found are listed in %s", path)
    if strict:
        MissingObjects.raise_for(missing, "path")
    return missing


def fetch_samples(
    spark: SparkSession,
    tables_dir: str,
    file_type: str = "bytes",
    lists: Sequence[str] | None = None,
    target: str | None = None,
    strict: bool = True,
) -> DataFrame:
    """Land the object of every distinct name of the chosen lists in the table at ``target``.

    Names without an object fail the run with ``MissingObjects`` after the others have
    landed. Without ``strict`` they are only written as a table, whose path is logged.
    Returns all names with their object, null when it never landed.
    """
    resolved = materialize(resolve_samples(spark, tables_dir, file_type, lists))
    land_samples(resolved, target or scratch_path(spark, "landed"), strict)
    return resolved
