"""Finds the licence of every file: its own header, or the nearest licence file above it."""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gramweave.session import materialize

#: Short notices by which the licences are usually named in headers and licence files.
TEMPLATES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-2-Clause", "Licensed under the 2-Clause BSD License"),
    ("BSD-3-Clause", "Licensed under the 3-Clause BSD License"),
    ("CC-BY-4.0", "Licensed under Creative Commons CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under Creative Commons CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "Licensed under Creative Commons CC BY-SA 4.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("ISC", "Released under the ISC License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
NOTICE = r"(?i)licen[cs]e|copyright|spdx|public domain|redistribution|permission is hereby|creative commons"
#: A short notice has to grant something; to name a holder of rights is not enough.
GRANT = r"(?i)licen[cs]e|spdx|public domain|permission is hereby|creative commons"
DENIAL = r"(?i)\b(not|never|no longer|nor)\s+(\w+\s+)?(licen[cs]ed|released|available|covered|distributed)\b"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)(\.\w+)?$"
MIN_COSINE = 0.5
#: From this cosine on, a passage counts as a copy of a licence text or of its standard header.
MIN_TEXT_COSINE = 0.9
#: The shortest standard header has some 35 words.
MIN_TEXT_TERMS = 25
#: Weight of a term that no template has. Terms of a single template weigh about 3.
UNKNOWN_WEIGHT = 1.0
BREAK = "\0"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)"), lambda w: w != "")


def notices() -> list[tuple[str, str]]:
    """(licence, notice) of the short notices, and of the identifier line of each licence."""
    return TEMPLATES + [(name, f"SPDX-License-Identifier: {name}") for name in sorted({n for n, _ in TEMPLATES})]


def license_texts() -> list[tuple[str, str]]:
    """(licence, text) of whole licences and their standard headers, from files named after the licence."""
    folder = resources("gramweave.llm") / "license_texts"
    texts = {f.name: f.read_text("utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    found = [(name.removesuffix(".txt").split("_")[0], text) for name, text in sorted(texts.items())]
    # The Affero licence is worded like the GPL, apart from its name and one section.
    return [*found, ("AGPL-3.0", texts["GPL-3.0.txt"].replace("GNU General", "GNU Affero General").replace("GNU GENERAL", "GNU AFFERO GENERAL"))]


def _vectors(spark, templates: list[tuple[str, str]]) -> tuple[DataFrame, DataFrame]:
    """TF-IDF vectors of the templates, scaled to length 1, and the weight of each term."""
    names = spark.createDataFrame([(i, *t) for i, t in enumerate(templates)], "template int, license string, notice string")
    terms = names.select("template", "license", F.explode(_terms(F.col("notice"))).alias("term"))
    counts = terms.groupBy("template", "license", "term").count()
    idf = counts.groupBy("term").agg(F.log(F.lit(1.0 + len(templates)) / F.count("*")).alias("idf"))
    weighted = counts.join(idf, "term").withColumn("w", F.col("count") * F.col("idf"))
    norms = weighted.groupBy("template").agg(F.sqrt(F.sum(F.col("w") ** 2)).alias("norm"))
    return weighted.join(norms, "template").select("template", "license", "term", (F.col("w") / F.col("norm")).alias("w")), idf


def _compare(passages: DataFrame, templates: list[tuple[str, str]], min_cosine: float) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of all templates that the ``passage`` of a row is like.

    Terms that no template has count against all of them.
    """
    vectors, idf = _vectors(passages.sparkSession, templates)
    terms = (
        passages.select("path", "passage_no", F.explode(_terms(F.col("passage"))).alias("term"))
        .groupBy("path", "passage_no", "term")
        .count()
        .join(F.broadcast(idf), "term", "left")
        .withColumn("tfidf", F.col("count") * F.coalesce("idf", F.lit(UNKNOWN_WEIGHT)))
    )
    # The templates are a fixed, small table.
    matches = terms.join(F.broadcast(vectors), "term").groupBy("path", "passage_no", "license", "template").agg(
        F.sum(F.col("tfidf") * F.col("w")).alias("dot")
    )
    norms = terms.groupBy("path", "passage_no").agg(F.sqrt(F.sum(F.col("tfidf") ** 2)).alias("norm"))
    best = matches.join(norms, ["path", "passage_no"]).withColumn("cosine", F.col("dot") / F.col("norm"))
    return best.where(F.col("cosine") >= min_cosine).select("path", "license", "cosine")


def _blocks(text: Column) -> Column:
    """Runs of paragraphs that all speak of rights, such as a header with blank lines in it."""
    paragraphs = F.split(text, r"\n[ \t\r]*\n")
    return F.split(F.array_join(F.transform(paragraphs, lambda p: F.when(p.rlike(NOTICE), p).otherwise(BREAK)), "\n"), BREAK)


def header_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``path``, ``license`` and ``cosine`` of the best match of each file that has one.

    Licence files as a whole, and header blocks of other files, are compared with whole
    licence texts and standard headers. Where none is a copy of one, every line that
    grants rights is compared with short notices, alone and with the line after it.
    Ties go to the first licence by name.
    """
    # Written once, because the comparisons below read these texts several times.
    noted = materialize(files.select("path", "text").where(F.col("path").isNotNull() & F.col("text").rlike(NOTICE)))
    is_license_file = F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE)
    blocks = noted.select(
        "path", F.posexplode(F.when(is_license_file, F.array("text")).otherwise(_blocks(F.col("text")))).alias("passage_no", "passage")
    ).where(F.size(_terms(F.col("passage"))) >= MIN_TEXT_TERMS)
    lines = F.split("text", "\n")
    wrapped = F.transform(lines, lambda line, i: F.concat_ws(" ", line, F.get(lines, i + 1)))
    noted_lines = noted.select("path", F.posexplode(F.concat(lines, wrapped)).alias("passage_no", "passage")).where(
        F.col("passage").rlike(GRANT) & ~F.col("passage").rlike(DENIAL)
    )
    copies = _compare(blocks, license_texts(), MIN_TEXT_COSINE).withColumn("rank", F.lit(0))
    named = _compare(noted_lines, notices(), min_cosine).withColumn("rank", F.lit(1))
    return (
        copies.unionByName(named)
        .groupBy("path")
        .agg(F.min(F.struct("rank", (-F.round("cosine", 9)).alias("order"), "license")).alias("best"))
        .select("path", "best.license", (-F.col("best.order")).alias("cosine"))
    )


def _folder(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """All rows of ``files`` with ``license``, ``license_from`` and ``license_cosine``.

    ``files`` has ``path``, with / between folders, and ``text``. A file without a
    notice of its own takes the licence of the nearest folder above it (its own
    folder first) that holds a licence file; ``license_from`` is the path of the file
    that the licence comes from. Where none has one, or the path is null, all three
    are null. Of several licence files in a folder the first by name counts.
    Columns with these names are replaced.
    """
    files = files.drop("license", "license_from", "license_cosine")
    own = materialize(header_licenses(files, min_cosine))
    folders = (
        own.where(F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILE))
        .groupBy(_folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct("path", "license", "cosine")).alias("given"))
    )
    # Folders are resolved once each, however many files they hold.
    parts = F.split("folder", "/")
    depths = F.sequence(F.lit(0), F.size(parts))
    above = F.transform(depths, lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    inherited = (
        files.where(F.col("path").isNotNull())
        .select(_folder(F.col("path")).alias("folder"))
        .distinct()
        .select("folder", F.inline(above))
        .join(folders, "above")
        .groupBy("folder")
        .agg(F.max_by("given", "depth").alias("_given"))
    )
    own = own.select(F.col("path").alias("_path"), F.struct("path", "license", "cosine").alias("_own"))
    joined = files.join(own, F.col("path") == F.col("_path"), "left").join(
        inherited.withColumnRenamed("folder", "_folder"), _folder(F.col("path")) == F.col("_folder"), "left"
    )
    found = F.coalesce("_own", "_given")
    return (
        joined.withColumn("license", found["license"])
        .withColumn("license_from", found["path"])
        .withColumn("license_cosine", found["cosine"])
        .drop("_path", "_own", "_folder", "_given")
    )
