"""Shows how the filters of a corpus overlap: what each one removes, in every order they can run in.

Spark counts the rows that fail each combination of filters. From these few counts a
walk over all subsets of filters finds how many rows survive each subset. The subsets
follow a Gray code, so that each step switches one filter on or off. What a filter
removes at its place in an order is the difference of two survivor counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The result has a row for each order and place, which is 35,280 for seven filters.
MAX_FILTERS = 7


def survivors(cells: dict[int, np.ndarray], n_filters: int) -> np.ndarray:
    """Rows that survive each subset of filters; bit i of a subset's number stands for filter i.

    ``cells`` maps a combination of failed filters to its counts, an array of equal
    length for each. Every cell keeps the number of active filters that it fails, and
    its rows survive while this number is 0.
    """
    alive = sum(cells.values())
    failures = dict.fromkeys(cells, 0)
    states = np.zeros((1 << n_filters, len(alive)), np.int64)
    states[0] = alive
    subset = 0
    for step in range(1, 1 << n_filters):
        bit = step & -step
        subset ^= bit
        change = 1 if subset & bit else -1
        for failed in cells:
            if failed & bit:
                before = failures[failed]
                failures[failed] = before + change
                if before == 0:
                    alive = alive - cells[failed]
                elif before + change == 0:
                    alive = alive + cells[failed]
        states[subset] = alive
    return states


def _report(names: list[str], marks: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    k = len(names)
    orders = np.array(list(permutations(range(k))))
    filters = orders.ravel()
    after = np.cumsum(1 << orders, axis=1).ravel()
    before, alone, rest = after - (1 << filters), 1 << filters, (1 << k) - 1 - (1 << filters)
    labels = np.repeat(["".join(names[i] for i in order) for order in orders], k)
    steps = np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders))
    for batch in batches:
        # Parts are handled one at a time, as each gives a row for every order and place.
        for part, cells in zip(*(batch.column(i) for i in range(2)), strict=True):
            counts = {c["failed"]: np.array(c["counts"], np.int64) for c in cells.as_py()}
            states = survivors(counts, k)
            removed = states[before] - states[after]
            failing = states[0, 0] - states[alone, 0]
            values = {
                "kept": states[after, 0],
                "removed": removed[:, 0],
                "redundant": failing - removed[:, 0],
                "unique_fails": states[rest, 0] - states[-1, 0],
                **{f"{mark}_lost": removed[:, i] for i, mark in enumerate(marks, 1)},
                "shapley": np.bincount(filters, removed[:, 0]).astype(np.int64)[filters],
            }
            columns = {"part": pa.array([part.as_py()] * len(steps), pa.string()), "filter_order": labels, "step": steps}
            yield pa.RecordBatch.from_pydict(columns | values)


def audit_filters(
    docs: DataFrame,
    filters: dict[str, Column],
    part: Column,
    *,
    copies: str | None = None,
    marks: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """What each filter removes at each place of each order, for every ``part`` of ``docs``.

    ``filters`` maps a filter's name to its failure condition over the columns of
    ``docs``; null counts as passed. ``copies`` names one more filter, the last, which a
    row fails if any row of the table with a smaller id has the same text. ``marks`` has the
    column ``id_col`` and true-or-false columns; losses are also counted for each of them.

    Returns ``part``, ``filter_order`` (the names in order), ``step`` (from 1; the
    filter at this place), ``kept`` after it, ``removed`` by it, ``redundant`` (failing
    it but removed before), ``unique_fails`` (failing nothing else), ``<mark>_lost`` for each
    mark and ``shapley``: what the filter removes, summed over all orders.

    A null part counts as the empty string, and a null text as an empty one. Rows
    without an id neither are copies nor make others copies. Of rows with equal ids
    and texts, none is a copy of another. An id with several marks has all of them.
    An empty table gives no rows.
    """
    names = [*filters, *([copies] if copies else [])]
    if not 0 < len(names) <= MAX_FILTERS:
        raise ValueError(f"between 1 and {MAX_FILTERS} filters can be audited, got {len(names)}")
    failed = F.lit(0)
    for i, condition in enumerate(filters.values()):
        failed = failed + F.when(condition, F.lit(1 << i)).otherwise(F.lit(0))
    rows = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(part.cast("string"), F.lit("")).alias("part"),
        failed.alias("failed"),
        F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)).alias("text_key"),
    )
    marked = [c for c in marks.columns if c != id_col] if marks is not None else []
    flags = [f"mark_{i}" for i in range(len(marked))]
    if marked:
        given = marks.groupBy(F.col(id_col).alias("id")).agg(
            *[F.max(F.coalesce(F.col(c).cast("boolean"), F.lit(False))).alias(f) for c, f in zip(marked, flags, strict=True)]
        )
        rows = rows.join(given, "id", "left").na.fill(False, flags)

    group = ["part", "failed", *flags]
    if copies:
        cells = _with_copies(rows, group, 1 << len(filters))
    else:
        cells = rows.groupBy(*group).agg(F.count("*").alias("n"))
    counts = [F.sum("n"), *[F.sum(F.when(F.col(f), F.col("n")).otherwise(0)) for f in flags]]
    totals = cells.groupBy("part", "failed").agg(F.array(*counts).alias("counts"))
    # A part has at most one cell for each subset of filters.
    parts = totals.groupBy("part").agg(F.collect_list(F.struct("failed", "counts")).alias("cells"))
    losses = "".join(f", `{mark}_lost` long" for mark in marked)
    schema = f"part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long{losses}, shapley long"
    return parts.mapInArrow(lambda batches: _report(names, marked, batches), schema)


def _with_copies(rows: DataFrame, group: list[str], bit: int) -> DataFrame:
    """Counts ``n`` of each group, where rows with a smaller id of equal text elsewhere also fail ``bit``.

    Equal texts are first counted by group, so that a text that fills a third of the
    table is a few rows when its smallest id is looked up.
    """
    by_id = rows.groupBy("id", "text_key", *group).agg(F.count("*").alias("n"))
    known = F.col("id").isNotNull()
    texts = by_id.groupBy("text_key", *group).agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(~known, F.col("n"))), F.lit(0)).alias("without_id"),
        F.min(F.when(known, F.struct("id", "n"))).alias("first"),
    )
    smallest = F.min("first.id").over(Window.partitionBy("text_key"))
    is_first = F.coalesce(F.col("first.id") == F.col("smallest"), F.lit(False))
    passed = F.col("without_id") + F.when(is_first, F.col("first.n")).otherwise(0)
    split = texts.withColumn("smallest", smallest).withColumn("passed", passed)
    cells = F.array(
        F.struct(F.lit(0).alias("copy"), F.col("passed").alias("rows")),
        F.struct(F.lit(bit).alias("copy"), (F.col("n") - F.col("passed")).alias("rows")),
    )
    return split.select(*group, F.inline(cells)).select(
        "part", (F.col("failed") + F.col("copy")).alias("failed"), *group[2:], F.col("rows").alias("n")
    )
