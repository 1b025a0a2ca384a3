"""Jobs on plain files: sample folders, name files and label files, given by path.

Name files hold one sample name per line. The label file that belongs to a name
file has the same base name, in another folder, and labels line i on its line i.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate, hex_byte
from gramweave.operators import classifier as nb
from gramweave.operators import labels as lb
from gramweave.operators.grams import count_piece_ngrams
from gramweave.plans.family import merge_lines, score_lists
from gramweave.plans.reporting import warn_rows
from gramweave.session import materialize, scratch_path
from gramweave.sources import sinks
from gramweave.sources.files import list_files, read_files, read_lines
from gramweave.sources.label_files import parse_label_csv
from gramweave.sources.pieces import PIECE_BYTES, SPLIT_BYTES, read_pieces

log = logging.getLogger(__name__)


def list_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Lines of name or label files: (list_name, line_no, line), the list named like its file."""
    return read_lines(spark, paths).select(F.col("file").alias("list_name"), "line_no", F.col("raw").alias("line"))


def read_samples(spark: SparkSession, folder: str, names: DataFrame, extension: str) -> tuple[DataFrame, DataFrame]:
    """The files ``<folder>/<name><extension>`` of ``names``, with their text, and the names without a file.

    The folder's listing is joined with the names, and tasks then open only the files that are left.
    All columns of ``names`` are kept; they must be strings.
    """
    wanted = names.withColumn("file_name", F.concat("name", F.lit(extension))).distinct()
    found = materialize(wanted.join(list_files(spark, folder), "file_name", "left"))
    texts = read_files(found.where("size_bytes is not null"), folder)
    return texts.select(*names.columns, F.col("content").alias("text")), found.where("size_bytes is null").select("name")


def classify_files(
    spark: SparkSession,
    train_dir: str,
    train_names: str | Sequence[str],
    train_labels: str | Sequence[str],
    test_names: str | Sequence[str],
    test_dir: str | None = None,
    expected_labels: str | Sequence[str] | None = None,
    extension: str = ".bytes",
    n: int = 1,
    alpha: float = 1.0,
    vsize: float | None = None,
    token_filter: TokenPredicate | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on the samples of one folder, then predict and score those of another.

    Returns (list_name, doc_id, prediction, expected) for each test file and name
    with a prediction; ``expected`` is null without a label. Writes under
    ``output_dir``: ``predictions/`` with one JSON object per test file, ``scores/``
    with matches, total and accuracy, and ``left_out/`` with the names that lack a
    label or a sample file.
    """
    nb.check_params(n, alpha)
    out = output_dir or scratch_path(spark, "classified-files")
    test_lines = list_lines(spark, test_names).withColumn("kind", F.lit("test"))
    test = lb.list_names(test_lines)
    train = lb.list_names(list_lines(spark, train_names).withColumn("kind", F.lit("train")))
    labels = list_lines(spark, train_labels)
    labelled = materialize(lb.name_labels(train, labels).select("name", "label"))
    label_map = labelled.where("label is not null").select(F.col("name").alias("doc_id"), "label")
    train_texts, no_train_text = read_samples(spark, train_dir, labelled, extension)
    test_texts, no_test_text = read_samples(spark, test_dir or train_dir, test.select("name"), extension)
    reasons = [(labelled.where("label is null"), "no_label"), (no_train_text, "no_train_text"), (no_test_text, "no_test_text")]
    left_out = reduce(DataFrame.unionByName, [rows.select("name", F.lit(reason).alias("reason")) for rows, reason in reasons])
    left_out.write.mode("overwrite").parquet(f"{out}/left_out")

    texts = train_texts.where("label is not null").withColumnRenamed("name", "doc_id")
    model = nb.fit(texts, label_map, n=n, alpha=alpha, vsize=vsize, token_filter=token_filter)
    predicted = nb.predict(model, test_texts.withColumnRenamed("name", "doc_id"))

    known = lb.name_labels(test, labels.limit(0)).select("name", "label")
    if expected_labels is not None:
        known = lb.name_labels(train.union(test), labels.union(list_lines(spark, expected_labels))).select("name", "label")
    expected = test.select("list_name", "name").distinct().join(known, "name", "left").withColumnRenamed("name", "doc_id")
    rows = materialize(
        expected.join(predicted, "doc_id").select("list_name", "doc_id", "prediction", F.col("label").alias("expected"))
    )
    lists = test_lines.select("list_name").distinct()
    sinks.write_prediction_objects(rows, f"{out}/predictions", by="list_name", groups=lists)
    score_lists(lists, rows, expected).write.mode("overwrite").parquet(f"{out}/scores")
    log.info("predictions, scores and left-out names are in %s", out)
    return rows


def merge_files(spark: SparkSession, names_path: str, labels_path: str, output_path: str) -> DataFrame:
    """Merge a name file and its label file into 'name, label' lines; fails on unequal lengths before writing."""
    names, labels = (
        list_lines(spark, path).withColumn("list_name", F.lit(names_path)) for path in (names_path, labels_path)
    )
    return merge_lines(names, labels, output_path)


def merge_folders(spark: SparkSession, names_dir: str, labels_dir: str, output_dir: str) -> DataFrame:
    """Merge each name file of a folder with the label file of the same name into 'name, label' lines.

    Writes one text file per list to the new folder ``output_dir``, as ``list_name=<name>/part-*``.
    Lists whose files have different line counts are not written. They are logged and
    returned with both counts: (list_name, first_lines, second_lines).
    """
    pairs, rejected = lb.zip_lines(list_lines(spark, names_dir), list_lines(spark, labels_dir))
    fields = ["list_name", "first_lines", "second_lines"]
    rejected = materialize(rejected.select(fields))
    warn_rows(rejected, log, "list %s is not merged: %d name lines, %d label lines", fields, ["list_name"])
    lines = pairs.select("list_name", "line_no", F.concat("a", F.lit(", "), "b").alias("line"))
    merged = lines.repartition("list_name").sortWithinPartitions("list_name", "line_no").select("list_name", "line")
    merged.write.partitionBy("list_name").option("lineSep", "\n").text(output_dir)
    return rejected


def read_label_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Label map of every list that ``merge_folders`` wrote: (list_name, doc_id, line_no, label).

    A file with a line that is not exactly 'name, label' is logged and gives no rows. Of
    repeated names the last line counts.
    """
    lines = read_lines(spark, folder, partition="list_name").select("list_name", "line_no", F.col("raw").alias("line"))
    pairs, invalid = parse_label_csv(lines, "list_name")
    warn_rows(invalid, log, "merged file of list %s is invalid: first bad line %d", ["list_name", "first_bad_line"], ["list_name"])
    return pairs.select("list_name", "doc_id", "line_no", "label")


def count_file_ngrams(
    spark: SparkSession,
    folder: str,
    n: int = 2,
    token_filter: TokenPredicate | None = hex_byte,
    split_bytes: int = SPLIT_BYTES,
    piece_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """How often each n-gram occurs in each file of a folder: (file_name, gram, n_occurrences).

    For files that are too large for one task: tasks read ranges of them, and the counts
    equal those of each file read whole.
    """
    return count_piece_ngrams(read_pieces(spark, folder, split_bytes, piece_bytes), n, token_filter)
