"""The landing log of sample files, reduced to the current version of every object.

The log is dirty as landed: one object can land many times (one re-delivered
sample may be a large share of all rows), early versions can be truncated,
rows repeat, and bodies can be missing. Every reduction here is a hash or
sort aggregate with a map-side partial step, so a hot path folds to one row
per map task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.functions.text import document_id
from gramweave.session import materialize

CORPUS_COLUMNS = ["path", "file_type", "name", "generation", "landed_at", "size_bytes", "content"]


def file_type(path: Column | str) -> Column:
    """The folder right after the bucket: 'gs://b/bytes/x.bytes' -> 'bytes'."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"^[^:/]+://[^/]+/([^/]+)/", 1)


def object_path(bucket: str, kind: str, name: Column) -> Column:
    """Path of sample ``name`` of file type ``kind``: '<bucket>/<kind>/<name>.<kind>'."""
    return F.concat(F.lit(f"{bucket.rstrip('/')}/{kind}/"), name, F.lit(f".{kind}"))


def current_corpus(landings: DataFrame) -> DataFrame:
    """One row per path: its largest generation among rows whose body arrived."""
    best = (
        landings.where(F.col("content").isNotNull())
        .groupBy("path")
        .agg(
            F.max_by(
                F.struct("generation", "landed_at", "size_bytes", "content"), "generation"
            ).alias("v")
        )
    )
    return best.select(
        "path",
        file_type("path").alias("file_type"),
        document_id("path").alias("name"),
        "v.generation",
        "v.landed_at",
        "v.size_bytes",
        "v.content",
    )


def landed_paths(landings: DataFrame) -> DataFrame:
    """Distinct paths that have at least one row with a body."""
    return landings.where(F.col("content").isNotNull()).select("path").distinct()


def relanded_objects(landings: DataFrame) -> DataFrame:
    """Per path: landings, versions, distinct bodies, first/last landing, current generation,
    and whether some earlier body is a strict prefix of the current one (a truncated copy).

    Bodies are told apart by their length and digest. Only paths with more than one body have
    their texts moved and compared with the current one.
    """
    arrived = F.col("content").isNotNull()
    body = F.when(arrived, F.concat_ws(" ", F.length("content"), F.sha2("content", 256)))
    stats = materialize(
        landings.select("path", "generation", "landed_at", body.alias("_body"))
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("generation").alias("n_versions"),
            F.count_distinct("_body").alias("n_contents"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.max(F.when(F.col("_body").isNotNull(), F.col("generation"))).alias("current_generation"),
        )
    )
    several = landings.where(arrived).join(stats.where("n_contents > 1").select("path"), "path", "left_semi")
    current = current_corpus(several).select("path", F.col("content").alias("_cur"))
    truncated = (F.length("content") < F.length("_cur")) & F.startswith(F.col("_cur"), F.col("content"))
    flags = several.select("path", "content").distinct().join(current, "path").groupBy("path").agg(F.max(truncated).alias("_cut"))
    return stats.join(flags, "path", "left").select(
        *stats.columns, F.coalesce(F.col("_cut"), F.lit(False)).alias("had_truncated")
    )
