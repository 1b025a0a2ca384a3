"""Malware-family classification of landed sample files.

Inputs are the feed's tables: ``dump_files`` (the landing log of ``.bytes``
hex dumps and ``.asm`` listings), ``name_lists`` (train and test manifests),
``label_lists`` (positional labels, and the expected results of test lists),
``label_pairs`` ('name, label' CSV files) and ``prediction_dumps`` (outputs
of earlier runs).

A name is a manifest line stripped of white space; blank names are ignored.
Its document is the current version of the object at
``<bucket>/<type>/<name>.<type>``. Its label is the label line at the same
position as its greatest (list_name, line_no) line.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate, hex_byte, tokens
from gramweave.operators import classifier as nb
from gramweave.operators import corpus as cp
from gramweave.operators import evaluation as ev
from gramweave.operators import labels as lb
from gramweave.operators.explain import explain_predictions as explain
from gramweave.operators.ranking import top_k
from gramweave.operators.saved_models import model_rows, read_model, write_model
from gramweave.plans.reporting import warn_rows
from gramweave.session import materialize, scratch_path
from gramweave.sources import label_files as lf
from gramweave.sources import sinks
from gramweave.sources.tables import read_table

log = logging.getLogger(__name__)

# The landing bucket that dump_files lists; sample paths are
# <bucket>/<type>/<name>.<type>.
BUCKET = "gs://corpus-zx41q"
FILE_TYPES = ("bytes", "asm")


@dataclass
class Feed:
    dump_files: DataFrame
    name_lists: DataFrame
    label_lists: DataFrame
    label_pairs: DataFrame
    prediction_dumps: DataFrame


def feed(spark: SparkSession, tables_dir: str) -> Feed:
    tables = [
        read_table(spark, tables_dir, name)
        for name in ("dump_files", "name_lists", "label_lists", "label_pairs", "prediction_dumps")
    ]
    return Feed(*tables)


def check_file_type(kind: str) -> None:
    if kind not in FILE_TYPES:
        raise ValueError(f"file type must be one of {FILE_TYPES}, got {kind!r}")


def documents_for(names: DataFrame, landings: DataFrame, kind: str, bucket: str = BUCKET) -> DataFrame:
    """Distinct rows of ``names`` with their object's path and current version (null when it never landed).

    The landing log is cut to the wanted paths before versions are compared.
    """
    check_file_type(kind)
    wanted = names.distinct().withColumn("path", cp.object_path(bucket, kind, F.col("name")))
    current = cp.current_corpus(landings.join(wanted.select("path"), "path", "left_semi"))
    found = wanted.join(current.select("path", "generation", "content"), "path", "left")
    return found.select(*names.columns, "path", "generation", "content")


@dataclass
class FamilyData:
    train: DataFrame  # doc_id, label, text: labelled train names with a document
    label_map: DataFrame  # doc_id, label: labelled train names (priors)
    test: DataFrame  # doc_id, text: test names with a document
    expected: DataFrame  # list_name, doc_id, label: test list names with their label
    left_out: DataFrame  # doc_id, reason: train names without a label or a document


def family_data(f: Feed, kind: str = "bytes", bucket: str = BUCKET) -> FamilyData:
    check_file_type(kind)
    names = lb.list_names(f.name_lists)
    labelled = lb.name_labels(names, f.label_lists).select("name", "label")
    train_names = names.where(F.col("kind") == "train").select("name").distinct()
    test_names = names.where(F.col("kind") == "test")
    train_labels = train_names.join(labelled, "name", "left")
    t = documents_for(train_labels, f.dump_files, kind, bucket)
    train = t.where(F.col("label").isNotNull() & F.col("content").isNotNull()).select(
        F.col("name").alias("doc_id"), "label", F.col("content").alias("text")
    )
    label_map = train_labels.where(F.col("label").isNotNull()).select(F.col("name").alias("doc_id"), "label")
    # Looked up by path, so that this report moves no texts.
    paths = train_labels.withColumn("path", cp.object_path(bucket, kind, F.col("name")))
    absent = paths.join(cp.landed_paths(f.dump_files), "path", "left_anti").withColumn("reason", F.lit("no_document"))
    unlabelled = paths.where("label is null").withColumn("reason", F.lit("no_label"))
    left_out = unlabelled.unionByName(absent.where("label is not null")).select(F.col("name").alias("doc_id"), "reason")
    test_docs = documents_for(test_names.select("name"), f.dump_files, kind, bucket)
    test = test_docs.where(F.col("content").isNotNull()).select(
        F.col("name").alias("doc_id"), F.col("content").alias("text")
    )
    expected = (
        test_names.select("list_name", "name")
        .distinct()
        .join(labelled, "name", "left")
        .select("list_name", F.col("name").alias("doc_id"), "label")
    )
    return FamilyData(train, label_map, test, expected, left_out)


def fit_family(
    d: FamilyData,
    n: int = 1,
    alpha: float = 1.0,
    vsize: float | None = None,
    token_filter: TokenPredicate | None = None,
) -> nb.NaiveBayesModel:
    return nb.fit(d.train, d.label_map, n=n, alpha=alpha, vsize=vsize, token_filter=token_filter)


def _predict_family(spark, tables_dir, kind="bytes", n=1, token_filter=None) -> DataFrame:
    nb.check_params(n, 1.0)
    d = family_data(feed(spark, tables_dir), kind)
    model = fit_family(d, n=n, token_filter=token_filter)
    return nb.predict(model, d.test)


def predict_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family of every test-list sample from its hex dump (unigrams): (doc_id, prediction)."""
    return _predict_family(spark, tables_dir)


def predict_family_asm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family of every test-list sample from its disassembly listing."""
    return _predict_family(spark, tables_dir, kind="asm")


def predict_family_bigram_asm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family of every test-list sample from the token bigrams of its disassembly listing."""
    return _predict_family(spark, tables_dir, kind="asm", n=2)


def predict_family_hex_bigram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Family from byte bigrams of two-hex-digit tokens only (V = 65536)."""
    return _predict_family(spark, tables_dir, n=2, token_filter=hex_byte)


def train_and_evaluate(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    n: int = 1,
    alpha: float = 1.0,
    kind: str = "bytes",
) -> DataFrame:
    """Train on the train lists, predict the test lists, save and score the predictions.

    Writes, under ``output_dir``: ``predictions/`` with one JSON object per
    test list, and ``left_out/`` with the train names that could not train.
    Returns per test list: matches, total predicted names and accuracy.
    """
    nb.check_params(n, alpha)
    out = output_dir or scratch_path(spark, "train-and-evaluate")
    tables = feed(spark, tables_dir)
    d = family_data(tables, kind)
    d.left_out.write.mode("overwrite").parquet(f"{out}/left_out")
    model = fit_family(d, n=n, alpha=alpha)
    pred = materialize(nb.predict(model, d.test))
    per_list = d.expected.join(pred, "doc_id")
    lists = tables.name_lists.where("kind = 'test'").select("list_name").distinct()
    sinks.write_prediction_objects(per_list, f"{out}/predictions", by="list_name", groups=lists)
    return score_lists(lists, per_list, d.expected)


def score_lists(lists: DataFrame, predictions: DataFrame, expected: DataFrame) -> DataFrame:
    """Matches, total predicted names and accuracy of every list, those without predictions included."""
    scores = ev.accuracy(predictions.select("list_name", "doc_id", "prediction"), expected, by=["list_name"])
    return lists.join(scores, "list_name", "left").select(
        "list_name",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        "accuracy",
    )


def fit_model(
    spark: SparkSession,
    tables_dir: str,
    n: int = 1,
    alpha: float = 1.0,
    vsize: float | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on the labelled train-list samples and write the model tables to the new folder ``output_dir``.

    Returns the (label, gram) table: tf, df, weight and loglik.
    """
    nb.check_params(n, alpha)
    out = output_dir or scratch_path(spark, "model")
    model = fit_family(family_data(feed(spark, tables_dir)), n=n, alpha=alpha, vsize=vsize)
    write_model(model, out)
    return spark.read.parquet(f"{out}/grams")


def predict_with_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Classify every test-list sample with a model read back from its tables.

    The model is trained and written first when ``model_dir`` holds none.
    Predictions are also saved as one JSON object.
    """
    d = family_data(feed(spark, tables_dir))
    path = model_dir or scratch_path(spark, "model")
    if model_dir is None:
        write_model(fit_family(d), path)
    model = read_model(spark, path)
    pred = materialize(nb.predict(model, d.test))
    sinks.write_prediction_object(pred, f"{path}/predictions")
    return pred


def model_export(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the hex-byte bigram model, save it, and return what a job reads that only knows the folder.

    One row per (label, gram) with the values of the class and the model's parameters.
    """
    out = output_dir or scratch_path(spark, "model")
    write_model(fit_family(family_data(feed(spark, tables_dir)), n=2, token_filter=hex_byte), out)
    return model_rows(read_model(spark, out, n=2, token_filter="hex_byte"))


def explain_predictions(spark: SparkSession, tables_dir: str, model_dir: str | None = None, k: int = 10) -> DataFrame:
    """The grams that spoke most for each test sample's family against the runner-up.

    Uses the saved model in ``model_dir``, or trains one on the train lists.
    """
    d = family_data(feed(spark, tables_dir))
    return explain(read_model(spark, model_dir) if model_dir else fit_family(d), d.test, k)


def predict_family_csv_labels(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """Train with labels from the 'name, label' CSV files, then classify the test lists.

    Invalid CSV files and train names without a CSV label are written to
    ``report_dir`` (``invalid_files/``, ``unlabelled/``).
    """
    f = feed(spark, tables_dir)
    out = report_dir or scratch_path(spark, "csv-labels")
    label_map = lf.merged_label_map(f.label_pairs)
    _, invalid = lf.parse_label_csv(f.label_pairs)
    invalid.write.mode("overwrite").parquet(f"{out}/invalid_files")
    names = lb.list_names(f.name_lists)
    train_names = names.where(F.col("kind") == "train").select("name").distinct()
    train_names.join(
        label_map.select(F.col("doc_id").alias("name")), "name", "left_anti"
    ).write.mode("overwrite").parquet(f"{out}/unlabelled")
    labelled = train_names.join(label_map.withColumnRenamed("doc_id", "name"), "name")
    train = documents_for(labelled, f.dump_files, "bytes").where(F.col("content").isNotNull()).select(
        F.col("name").alias("doc_id"), "label", F.col("content").alias("text")
    )
    model = nb.fit(train, label_map)
    test = documents_for(names.where(F.col("kind") == "test").select("name"), f.dump_files, "bytes").where(
        F.col("content").isNotNull()
    ).select(F.col("name").alias("doc_id"), F.col("content").alias("text"))
    return nb.predict(model, test)


def top_grams_per_class(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k highest-weighted grams of every family (weight desc, gram asc)."""
    model = fit_family(family_data(feed(spark, tables_dir)))
    ranked = top_k(model.grams, ["label"], [F.col("weight").desc(), F.col("gram").asc()], k, salt="gram")
    return ranked.select("label", F.col("rank").cast("int"), "gram", "tf", "weight", "loglik")


def vocabulary_size(spark: SparkSession, tables_dir: str, sizes: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Distinct grams over the training files for each n, against the assumed 256^n."""
    from gramweave.functions.text import gram_array
    from gramweave.operators.grams import spread

    d = family_data(feed(spark, tables_dir))
    toks = spread(d.train.select("text")).select(tokens("text").alias("t"))
    # Repeats inside a document are dropped before its grams become rows.
    own = F.array_distinct(F.concat(*[gram_array("t", n) for n in sizes]))
    found = toks.select(F.explode_outer(own).alias("gram")).where(F.col("gram").isNotNull()).distinct()
    # A token has no white space, so the spaces in a gram tell its n.
    n_tokens = F.length("gram") - F.length(F.translate("gram", " ", "")) + 1
    distinct = found.groupBy(n_tokens.alias("n")).agg(F.count(F.lit(1)).alias("distinct_grams"))
    grid = spark.createDataFrame([(n, 256**n) for n in sizes], "n int, assumed_v bigint")
    return grid.join(distinct, "n", "left").select(
        "n", F.coalesce("distinct_grams", F.lit(0)).cast("bigint").alias("distinct_grams"), "assumed_v"
    )


def short_documents(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Test names that cannot be predicted: no landed document, or fewer than n tokens."""
    nb.check_params(n, 1.0)
    f = feed(spark, tables_dir)
    names = lb.list_names(f.name_lists, kind="test")
    docs = documents_for(names.select("name"), f.dump_files, "bytes")
    counted = docs.select("name", F.when(F.col("content").isNotNull(), F.size(tokens("content"))).alias("k"))
    out = counted.where(F.col("k").isNull() | (F.col("k") < n))
    return out.select(
        "name",
        F.col("k").cast("bigint").alias("n_tokens"),
        F.when(F.col("k").isNull(), "no_document").otherwise("too_short").alias("reason"),
    )


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's share of the training label map, as a plain probability."""
    d = family_data(feed(spark, tables_dir))
    p = nb.class_priors(d.label_map)
    return p.select("label", F.col("n_docs").alias("n_names"), "prior")


def class_log_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each family's share of the training label map, as a natural logarithm."""
    d = family_data(feed(spark, tables_dir))
    p = nb.class_priors(d.label_map)
    return p.select("label", F.col("n_docs").alias("n_names"), "log_prior")


def label_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct training name: its line count, label and whether a document landed."""
    f = feed(spark, tables_dir)
    names = lb.list_names(f.name_lists, kind="train")
    labelled = lb.name_labels(names, f.label_lists)
    landed = cp.landed_paths(f.dump_files).withColumn("has_document", F.lit(True))
    j = labelled.withColumn("path", cp.object_path(BUCKET, "bytes", F.col("name"))).join(landed, "path", "left")
    return j.select(
        "name", "n_lines", "label", F.coalesce("has_document", F.lit(False)).alias("has_document")
    )


def manifest_check(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Sort every manifest line into ok, blank, duplicate or missing; quarantine the bad ones."""
    f = feed(spark, tables_dir)
    from gramweave.functions.text import strip_space

    lines = f.name_lists.select(
        "list_name", "line_no", "line", strip_space("line").alias("name")
    )
    first = lines.groupBy("list_name", "name").agg(F.min("line_no").alias("_first"))
    landed = cp.landed_paths(f.dump_files).withColumn("_landed", F.lit(True))
    j = (
        lines.join(first, ["list_name", "name"])
        .withColumn("path", cp.object_path(BUCKET, "bytes", F.col("name")))
        .join(landed, "path", "left")
    )
    status = (
        F.when(F.col("name") == "", "blank")
        .when(F.col("line_no") > F.col("_first"), "duplicate")
        .when(F.col("_landed").isNull(), "missing")
        .otherwise("ok")
    )
    out = j.select(
        "list_name", "line_no", "name", (F.col("name") != F.col("line")).alias("padded"), status.alias("status")
    )
    target = quarantine_dir or scratch_path(spark, "quarantine")
    out.where(F.col("status") != "ok").write.mode("overwrite").parquet(target)
    return out


def list_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts of each name list and its label list, with short and overlong label files."""
    f = feed(spark, tables_dir)
    return lb.list_alignment(f.name_lists, f.label_lists)


def pair_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (list, name) with the label on its last line in the list."""
    f = feed(spark, tables_dir)
    names = lb.list_names(f.name_lists).select("list_name", "line_no", "name")
    return lb.pair_labels(names, f.label_lists)


def zip_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict line-by-line pairing of every name list with its label list; unequal lists are rejected."""
    f = feed(spark, tables_dir)
    pairs, rejected = lb.zip_lines(f.name_lists, f.label_lists)
    warn_rows(
        rejected,
        log,
        "list %s rejected: %d name lines, %d label lines",
        ["list_name", "first_lines", "second_lines"],
        ["list_name"],
    )
    return pairs


def label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training names given more than one family across positional lists and CSV files."""
    f = feed(spark, tables_dir)
    names = lb.list_names(f.name_lists, kind="train").select("list_name", "line_no", "name")
    positional = lb.positional_pairs(names, f.label_lists).select("name", "label")
    csv = lf.csv_pair_lines(f.label_pairs).select(F.col("doc_id").alias("name"), "label")
    return lb.label_conflicts(positional.unionByName(csv))


def read_label_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label map per 'name, label' CSV file; invalid files are reported and give no rows."""
    pairs, invalid = lf.parse_label_csv(feed(spark, tables_dir).label_pairs)
    warn_rows(
        invalid, log, "invalid label file %s: first bad line %d", ["file_name", "first_bad_line"], ["file_name"]
    )
    return pairs.select("file_name", "doc_id", "label")


def read_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved prediction objects as (run_id, list_name, doc_id, prediction) rows."""
    rows, invalid = lf.read_predictions(feed(spark, tables_dir).prediction_dumps)
    warn_rows(invalid, log, "run %s: body is not a JSON object", ["run_id"], ["run_id"])
    return rows


def _saved_runs(f: Feed):
    rows, _ = lf.read_predictions(f.prediction_dumps)
    runs = f.prediction_dumps.select("run_id", "list_name").dropDuplicates(["run_id"])
    names = lb.list_names(f.name_lists).select("list_name", "line_no", "name")
    expected = lb.pair_labels(names, f.label_lists).select(
        "list_name", F.col("name").alias("doc_id"), "label"
    )
    return rows, runs, expected


def evaluate_saved_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy of every saved run against the expected labels of the list it predicted."""
    rows, runs, expected = _saved_runs(feed(spark, tables_dir))
    p = rows.select("run_id", "list_name", "doc_id", F.col("prediction"))
    flagged = p.join(expected.withColumn("_in", F.lit(True)), ["list_name", "doc_id"], "left")
    hit = F.col("_in").isNotNull() & F.col("prediction").eqNullSafe(F.col("label"))
    per_run = flagged.groupBy("run_id").agg(
        F.count_if(hit).alias("matches"), F.count(F.lit(1)).alias("total")
    )
    out = runs.join(per_run, "run_id", "left")
    m, t = F.coalesce("matches", F.lit(0)).cast("bigint"), F.coalesce("total", F.lit(0)).cast("bigint")
    return out.select(
        "run_id", "list_name", m.alias("matches"), t.alias("total"), F.try_divide(m.cast("double"), t).alias("accuracy")
    )


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run: predicted names counted by (expected, predicted) family."""
    rows, _, expected = _saved_runs(feed(spark, tables_dir))
    j = rows.join(expected, ["list_name", "doc_id"], "left")
    return j.groupBy("run_id", F.col("label").alias("expected"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )


def top_confusions(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Per saved run, its k most frequent mistakes: (expected, predicted) cells with expected <> predicted.

    A name with no expected label is a mistake, as in evaluate_saved_runs.
    Cells rank by count, then expected and predicted (nulls first); share is
    the cell's part of the run's mistakes.
    """
    cells = confusion_matrix(spark, tables_dir).where(~F.col("expected").eqNullSafe(F.col("predicted")))
    per_run = cells.groupBy("run_id").agg(F.sum("n").alias("_mistakes"))
    order = [F.col("n").desc(), F.col("expected").asc_nulls_first(), F.col("predicted").asc_nulls_first()]
    ranked = top_k(cells, ["run_id"], order, k, salt="predicted")
    return ranked.join(per_run, "run_id").select(
        "run_id",
        F.col("rank").cast("int"),
        "expected",
        "predicted",
        F.col("n").cast("bigint"),
        (F.col("n") / F.col("_mistakes")).alias("share"),
    )


def class_precision_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run and family: tp, fp, fn, precision, recall and F1."""
    return ev.precision_recall(confusion_matrix(spark, tables_dir), by=["run_id"])


def merge_label_files(
    spark: SparkSession, tables_dir: str, list_name: str | None = None, output_path: str | None = None
) -> DataFrame:
    """Merge one name list and its label list into 'name, label' lines, failing on unequal lengths.

    The list defaults to the first one, in sorted order, that has as many labels as names. If
    there is none, the first list of all is taken, and the job fails.
    """
    f = feed(spark, tables_dir)
    if list_name is None:
        lists = lb.list_alignment(f.name_lists, f.label_lists).where("name_lines > 0")
        aligned = F.min(F.when(F.col("aligned"), F.col("list_name")))
        list_name = lists.agg(F.coalesce(aligned, F.min("list_name"))).first()[0]
    names = f.name_lists.where(F.col("list_name") == list_name)
    labels = f.label_lists.where(F.col("list_name") == list_name)
    return merge_lines(names, labels, output_path or scratch_path(spark, "merged"))


def merge_lines(names: DataFrame, labels: DataFrame, output_path: str) -> DataFrame:
    """Write the lines of one list and its labels as 'name, label' lines; fails on unequal lengths before writing."""
    pairs, rejected = lb.zip_lines(names, labels)
    for r in rejected.collect():
        raise ValueError(f"list {r.list_name}: {r.first_lines} name lines but {r.second_lines} label lines")
    lines = pairs.select("line_no", F.concat_ws(", ", "a", "b").alias("line"))
    sinks.write_lines(lines, output_path, order=["line_no"])
    return lines


def write_label_pairs(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the training label map as 'name, label' lines in list order; return the lines read back."""
    f = feed(spark, tables_dir)
    names = lb.list_names(f.name_lists, kind="train").select("list_name", "line_no", "name")
    last = lb.name_labels(names, f.label_lists).where(F.col("label").isNotNull())
    lines = last.select("list_name", "line_no", F.concat_ws(", ", "name", "label").alias("line"))
    out = output_path or scratch_path(spark, "label-pairs")
    sinks.write_lines(lines.select("list_name", "line_no", "line"), out, order=["list_name", "line_no"])
    from gramweave.sources.files import read_lines

    return read_lines(spark, out).select("line_no", F.col("raw").alias("line"))


def family_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This model's test-list predictions counted by (list, expected, predicted) family."""
    d = family_data(feed(spark, tables_dir))
    pred = nb.predict(fit_family(d), d.test)
    per_list = d.expected.join(pred, "doc_id")
    return per_list.groupBy("list_name", F.col("label").alias("expected"), F.col("prediction").alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
