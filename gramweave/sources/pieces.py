"""Reads text files that are too large for one task, as pieces that end between two tokens."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gramweave.sources.files import list_files, open_path

#: Bytes of a file that one task reads, and about how many of them become one row.
SPLIT_BYTES = 64 << 20
PIECE_BYTES = 1 << 20
#: ASCII white space. It separates tokens and is never part of another UTF-8 character.
SPACE = re.compile(rb"[\x09-\x0D\x1C-\x20]")


def _pieces(file: pa.NativeFile, start: int, end: int, piece_bytes: int) -> Iterator[tuple[int, bytes]]:
    """Place and text of all words that start at ``start`` or later and before ``end``.

    Words are what ASCII white space separates. The first one is left out if it began before
    ``start``, and the last one is read to its end.
    """
    own, at = b"", start
    if start:
        file.seek(start - 1)
        inside = not SPACE.match(file.read(1))
        while inside:
            block = file.read(piece_bytes)
            cut = SPACE.search(block)
            if cut or not block:
                own, inside = block[cut.start() if cut else 0 :], False
                at += cut.start() if cut else 0
            else:
                at += len(block)
            if at >= end:
                return
    fresh = own
    while True:
        if at + len(own) >= end:
            # The last word may go on behind the end.
            cut = SPACE.search(own, max(0, end - 1 - at, len(own) - len(fresh)))
            if cut:
                yield at, own[: cut.start()]
                return
        else:
            new = len(own) - len(fresh)
            cut = max((m.start() for m in SPACE.finditer(own, max(new, len(own) - 4096))), default=-1)
            if cut < 0:
                cut = max((m.start() for m in SPACE.finditer(own, new)), default=-1)
            if cut > 0:
                yield at, own[:cut]
                own, at = own[cut:], at + cut
        fresh = file.read(piece_bytes)
        if not fresh:
            yield at, own
            return
        own += fresh


def read_pieces(spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """All files of a folder as (file_name, start, text): consecutive pieces that no token crosses.

    Tasks read ranges of ``split_bytes`` and hold about ``piece_bytes`` of them at a time, more
    only where a single word is longer. White space between two pieces may be in
    neither. ``start`` orders the pieces of a file. The folder must be reachable from all executors.
    """
    files = list_files(spark, folder).withColumnRenamed("size_bytes", "size")
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    splits = files.where("size > 0").select("file_name", "size", F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_path(folder)
        for row in (r for b in batches for r in b.to_pylist()):
            with store.open_input_file(f"{base.rstrip('/')}/{row['file_name']}") as file:
                for at, text in _pieces(file, row["start"], min(row["start"] + split_bytes, row["size"]), piece_bytes):
                    yield pa.RecordBatch.from_pydict(
                        {"file_name": [row["file_name"]], "start": pa.array([at], pa.int64()), "text": pa.array([text], pa.binary())}
                    )

    parts = spark.sparkContext.defaultParallelism * 4
    pieces = splits.repartition(parts, "file_name", "start").mapInArrow(read, "file_name string, start long, text binary")
    return pieces.withColumn("text", F.col("text").cast("string"))
