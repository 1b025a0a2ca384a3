"""Name lists and label lists: stripping, positional pairing and label maps.

A name list is a text file with one sample name per line; its label list
labels line i of the name list on its own line i. Both arrive as tables of
(list_name, line_no, line). Labels are exact strings and are never parsed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gramweave.functions.text import strip_space


def list_names(name_lists: DataFrame, kind: str | None = None) -> DataFrame:
    """Stripped, non-blank names: (list_name, kind, line_no, name)."""
    df = name_lists if kind is None else name_lists.where(F.col("kind") == kind)
    df = df.select("list_name", "kind", "line_no", strip_space("line").alias("name"))
    return df.where(F.col("name") != "")


def stripped_labels(label_lists: DataFrame) -> DataFrame:
    """(list_name, line_no, label) with each label line stripped."""
    return label_lists.select("list_name", "line_no", strip_space("line").alias("label"))


def positional_pairs(names: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Every name line with the label on the same line of its list (null when there is none)."""
    return names.join(stripped_labels(label_lists), ["list_name", "line_no"], "left")


def name_labels(names: DataFrame, label_lists: DataFrame) -> DataFrame:
    """One row per distinct name: the label at its greatest (list_name, line_no) line.

    Also returns that line and the number of lines the name is on.
    """
    last = names.groupBy("name").agg(
        F.max(F.struct("list_name", "line_no")).alias("_at"), F.count(F.lit(1)).alias("n_lines")
    )
    last = last.select("name", "n_lines", "_at.list_name", "_at.line_no")
    return last.join(stripped_labels(label_lists), ["list_name", "line_no"], "left")


def pair_labels(names: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Per (list_name, name): the name's last line in the list and the label on that line."""
    last = names.groupBy("list_name", "name").agg(F.max("line_no").alias("line_no"))
    return last.join(stripped_labels(label_lists), ["list_name", "line_no"], "left").select(
        "list_name", "name", "line_no", "label"
    )


def line_counts(name_lists: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Per list in either table: kind, name_lines and label_lines (an absent list counts 0)."""
    n = name_lists.groupBy("list_name").agg(
        F.first("kind").alias("kind"), F.count(F.lit(1)).alias("name_lines")
    )
    lab = label_lists.groupBy("list_name").agg(F.count(F.lit(1)).alias("label_lines"))
    j = n.join(lab, "list_name", "full")
    return j.select(
        "list_name",
        "kind",
        F.coalesce("name_lines", F.lit(0)).cast("bigint").alias("name_lines"),
        F.coalesce("label_lines", F.lit(0)).cast("bigint").alias("label_lines"),
    )


def list_alignment(name_lists: DataFrame, label_lists: DataFrame) -> DataFrame:
    """Line counts of every list and its label list, with the surplus on either side."""
    c = line_counts(name_lists, label_lists)
    diff = F.col("name_lines") - F.col("label_lines")
    return c.select(
        "list_name",
        "kind",
        "name_lines",
        "label_lines",
        F.greatest(diff, F.lit(0)).alias("surplus_names"),
        F.greatest(-diff, F.lit(0)).alias("surplus_labels"),
        (diff == 0).alias("aligned"),
    )


def zip_lines(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict positional pairing of two line tables, per list.

    Returns (pairs, rejected): pairs of the lists whose line counts agree,
    (list_name, line_no, a, b) with both lines stripped; and the rejected
    lists with both counts.
    """
    a = first.select("list_name", "line_no", strip_space("line").alias("a"))
    b = second.select("list_name", "line_no", strip_space("line").alias("b"))
    ca = a.groupBy("list_name").agg(F.count(F.lit(1)).alias("first_lines"))
    cb = b.groupBy("list_name").agg(F.count(F.lit(1)).alias("second_lines"))
    counts = ca.join(cb, "list_name", "full").select(
        "list_name",
        F.coalesce("first_lines", F.lit(0)).cast("bigint").alias("first_lines"),
        F.coalesce("second_lines", F.lit(0)).cast("bigint").alias("second_lines"),
    )
    ok = counts.where(F.col("first_lines") == F.col("second_lines")).select("list_name")
    rejected = counts.where(F.col("first_lines") != F.col("second_lines"))
    pairs = a.join(ok, "list_name", "left_semi").join(b, ["list_name", "line_no"])
    return pairs.select("list_name", "line_no", "a", "b"), rejected


def label_conflicts(pairs: DataFrame) -> DataFrame:
    """Names tagged with more than one distinct label across (name, label) sources."""
    g = pairs.where(F.col("label").isNotNull()).groupBy("name").agg(
        F.array_sort(F.collect_set("label")).alias("_labels")
    )
    return g.where(F.size("_labels") >= 2).select(
        "name",
        F.size("_labels").cast("bigint").alias("n_labels"),
        F.array_join("_labels", ",").alias("labels"),
    )
