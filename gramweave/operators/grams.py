"""Tokens and n-grams as rows: tokenize, filter_tokens, ngrams, occurrences."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gramweave.functions.text import TokenPredicate, gram_array, keep_tokens, tokens
from gramweave.session import materialize


SPLITS_PER_CORE = 4


def spread(df: DataFrame, by: str | None = None) -> DataFrame:
    """Spread rows over all cores when the input comes from fewer files than cores.

    A document is one row and tokenising is the CPU-heavy step. A table stored
    in a handful of files (each one row group) is otherwise tokenised by one
    task; a large table read from many files keeps its file splits and is not
    shuffled.

    With ``by``, the id of a document, rows are always dealt by it. Spark then counts the grams
    of each document where its text lies, and shuffles texts instead of their grams.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if by is not None:
        usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(max(usual, cores * SPLITS_PER_CORE), by)
    try:
        n_files = len(df.inputFiles())
    except Exception:
        return df
    if 0 < n_files < cores:
        # Several tasks per core even out documents of very different lengths.
        return df.repartition(cores * SPLITS_PER_CORE)
    return df


def with_grams(
    docs: DataFrame,
    n: int,
    text_col: str = "text",
    token_filter: TokenPredicate | None = None,
    out: str = "grams",
) -> DataFrame:
    """Add an array column of the document's n-grams (filtered tokens, then windows)."""
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    # Tokens get a column of their own, else every shifted slice would tokenise the text again.
    docs = docs.withColumn("_tokens", keep_tokens(tokens(text_col), token_filter))
    return docs.withColumn(out, gram_array("_tokens", n)).drop("_tokens")


def tokenize(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per token occurrence: (id, pos, token), pos 0-based."""
    return spread(docs.select(id_col, text_col)).select(
        id_col, F.posexplode(tokens(text_col)).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def filter_tokens(
    docs: DataFrame,
    predicate: TokenPredicate,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Kept tokens only, renumbered 0-based among the kept tokens: (id, pos, token)."""
    kept = keep_tokens(tokens(text_col), predicate)
    return spread(docs.select(id_col, text_col)).select(
        id_col, F.posexplode(kept).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def ngrams(
    docs: DataFrame,
    n: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    token_filter: TokenPredicate | None = None,
) -> DataFrame:
    """One row per window start: (id, pos, gram)."""
    g = with_grams(spread(docs.select(id_col, text_col)), n, text_col, token_filter)
    return g.select(id_col, F.posexplode("grams").alias("pos", "gram")).withColumn(
        "pos", F.col("pos").cast("bigint")
    )


def ngram_occurrences(
    docs: DataFrame,
    n: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
    token_filter: TokenPredicate | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Bag of gram occurrences: one (id, gram) row per occurrence, repeats kept.

    ``keep`` names extra document columns (a label, say) to carry onto every
    occurrence row.
    """
    extra = list(keep or [])
    g = with_grams(spread(docs.select(id_col, text_col, *extra)), n, text_col, token_filter)
    return g.select(id_col, *extra, F.explode("grams").alias("gram"))


def count_piece_ngrams(
    pieces: DataFrame, n: int = 2, token_filter: TokenPredicate | None = None, by: str = "file_name", order: str = "start"
) -> DataFrame:
    """How often each n-gram occurs in texts that are given in pieces: (by, gram, n_occurrences).

    Counts are those of the whole texts, whose pieces must end between tokens. The grams inside
    each piece are counted where it is read. Only its first and last n - 1 kept tokens
    go further, to form the grams that cross its end, with tokens of as many pieces as it takes.
    """
    if n < 1:
        raise ValueError(f"n must be at least 1, got {n}")
    kept = pieces.select(by, order, keep_tokens(tokens("text"), token_filter).alias("own")).where(F.size("own") > 0)
    if n == 1:
        return kept.select(by, F.explode("own").alias("gram")).groupBy(by, "gram").agg(F.count("*").alias("n_occurrences"))
    # A piece's edges travel among its grams, so that it is read once. They start with a line break, which no gram has.
    last = F.slice("own", F.greatest(F.size("own") - (n - 2), F.lit(1)), n - 1)
    edges = F.concat_ws("\n", F.lit(""), F.col(order).cast("string"), F.array_join(F.slice("own", 1, n - 1), " "), F.array_join(last, " "))
    found = kept.select(by, F.explode(F.concat(gram_array("own", n), F.array(edges))).alias("gram"))
    counts = materialize(found.groupBy(by, "gram").agg(F.count("*").alias("n_occurrences")))
    is_edge = F.col("gram").startswith("\n")
    part = F.split("gram", "\n")
    ends = counts.where(is_edge).select(
        by, part[1].cast(pieces.schema[order].dataType).alias(order), F.split(part[2], " ").alias("head"), F.split(part[3], " ").alias("tail")
    )
    # Every piece here has a token, so the next n - 1 pieces have all that is needed.
    following = Window.partitionBy(by).orderBy(order).rowsBetween(1, n - 1)
    after = F.slice(F.flatten(F.collect_list("head").over(following)), 1, n - 1)
    crossing = ends.select(by, F.concat("tail", after).alias("own")).select(by, F.explode(gram_array("own", n)).alias("gram"))
    together = counts.where(~is_edge).unionByName(crossing.withColumn("n_occurrences", F.lit(1).cast("long")))
    return together.groupBy(by, "gram").agg(F.sum("n_occurrences").alias("n_occurrences"))
