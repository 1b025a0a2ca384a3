"""Writers: prediction objects as JSON and ordered text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines(df: DataFrame, path: str, order: Sequence[str], line_col: str = "line") -> None:
    """Write ``line_col`` as one text file, lines in ``order``.

    One file is written by one task; the rows stream through an external
    sort, so the task holds no more than a sort buffer in memory.
    """
    (
        df.repartition(1)
        .sortWithinPartitions(*order)
        .select(line_col)
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .text(path)
    )


def _entry(key: str, value: str) -> F.Column:
    """'"key": value' as JSON text, with the key and value escaped."""
    obj = F.to_json(F.create_map(F.col(key).cast("string"), F.col(value).cast("string")))
    return F.regexp_replace(obj, r"^\{|\}$", "")


def _braces() -> tuple[F.Column, F.Column]:
    """The first and the last line of an object."""
    return tuple(
        F.struct(F.lit(place).alias("_s"), F.lit("").alias("_k"), F.lit(line).alias("line")) for place, line in ((0, "{"), (2, "}"))
    )


def _object_lines(predictions: DataFrame, by: Sequence[str], key: str, value: str) -> DataFrame:
    """Lines of one JSON object per ``by`` group: '{', one entry per line, '}'.

    Columns: by..., _s (0 open, 1 entry, 2 close), _k (entry key) and line;
    sorting a group by (_s, _k) gives its object's text. Every entry but the
    first of its group starts with ','. With groups, a group's first entry
    also emits the '{' and '}' lines, so all lines of a group come from one
    row stream and any partitioning by ``by`` keeps them together.
    """
    entries = predictions.select(*by, F.col(key).cast("string").alias("_k"), _entry(key, value).alias("_e"))
    if by:
        firsts = entries.groupBy(*by).agg(F.min("_k").alias("_first"))
        with_first = entries.join(firsts, list(by))
    else:
        # One object, written from a single partition: its '{' and '}' are
        # added as rows of their own, so an empty object is still written.
        with_first = entries.withColumn("_first", entries.agg(F.min("_k")).scalar())
    is_first = F.col("_k") == F.col("_first")
    entry = F.struct(
        F.lit(1).alias("_s"),
        F.col("_k"),
        F.concat(F.when(is_first, F.lit("")).otherwise(F.lit(",")), F.col("_e")).alias("line"),
    )
    opening, closing = _braces()
    if not by:
        edges = predictions.sparkSession.range(1).select(F.inline(F.array(opening, closing)))
        return edges.unionByName(with_first.select(F.inline(F.array(entry))))
    lines = F.when(is_first, F.array(opening, entry, closing)).otherwise(F.array(entry))
    return with_first.select(*by, F.inline(lines))


def write_prediction_object(
    predictions: DataFrame, path: str, key: str = "doc_id", value: str = "prediction"
) -> None:
    """Write predictions as one JSON object ``{doc_id: label, ...}`` in one file.

    The object is laid out one entry per line between '{' and '}', so it is
    written as a stream and can be read back line by line in parallel. Keys
    must be unique. With no predictions the file holds '{', '}'.
    """
    write_lines(_object_lines(predictions, (), key, value), path, order=["_s", "_k"])


def read_prediction_object(spark: SparkSession, path: str) -> DataFrame:
    """Read back an object written by ``write_prediction_object``: (doc_id, prediction)."""
    lines = spark.read.option("lineSep", "\n").text(path)
    entries = lines.where(~F.col("value").isin("{", "}")).select(
        F.from_json(
            F.concat(F.lit("{"), F.regexp_replace("value", r"^,", ""), F.lit("}")), "map<string,string>"
        ).alias("m")
    )
    return entries.select(F.explode("m").alias("doc_id", "prediction"))


def read_json_object(spark: SparkSession, path: str) -> DataFrame:
    """Read any file holding one JSON object from name to label: (doc_id, prediction)."""
    raw = spark.read.text(path, wholetext=True)
    return raw.select(F.explode(F.from_json("value", "map<string,string>")).alias("doc_id", "prediction"))


def write_prediction_objects(
    predictions: DataFrame,
    path: str,
    by: str,
    key: str = "doc_id",
    value: str = "prediction",
    groups: DataFrame | None = None,
) -> None:
    """One JSON object per ``by`` value (for example per test list), in folders ``by=<value>``.

    Values in ``groups`` that have no predictions get an empty object.

    Each object is laid out like ``write_prediction_object``'s, one entry per
    line. Its lines go to one task and reach the file through that task's
    sort, so a large group is streamed, never held whole in memory.
    """
    lines = _object_lines(predictions, [by], key, value)
    if groups is not None:
        bare = groups.select(by).distinct().join(predictions.select(by), by, "left_anti")
        lines = lines.unionByName(bare.select(by, F.inline(F.array(*_braces()))))
    (
        lines.repartition(by)
        .sortWithinPartitions(by, "_s", "_k")
        .select(by, "line")
        .write.mode("overwrite")
        .partitionBy(by)
        .option("lineSep", "\n")
        .text(path)
    )
