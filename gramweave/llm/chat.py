"""Formats conversations as marked turns with a loss mask over the assistant's text.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a
line break. Where a text itself holds ``<|``, a backslash goes between the two
characters (and one more where backslashes stand there already), so a marker in
the output is always a real one and every text can be read back unchanged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
LEARNED_ROLE = "assistant"


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    left out. Turns are put in order by ``turn``, ties by role and text; repeated
    rows are repeated turns. A null text or role is empty, a line break in a role
    becomes a space, and rows without a ``conv_id`` form one conversation without
    an id. ``loss_spans`` has the start and length, in bytes of ``formatted``, of
    every assistant text. Memory is bounded by an Arrow batch and the longest
    conversation.
    """
    ordered = (
        turns.select("conv_id", "turn", "role", "text")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text")
    )
    kind = dict(ordered.dtypes)["conv_id"]
    return ordered.mapInArrow(
        _assemble, f"conv_id {kind}, formatted string, loss_spans array<struct<start: int, length: int>>"
    )


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Formats whole conversations; the last one of a batch waits for the next batch."""
    waiting: list[pa.Table] = []
    for batch in batches:
        table = pa.Table.from_batches([batch])
        starts = _conversation_starts(table["conv_id"])
        if not len(starts):
            continue
        if waiting and waiting[-1]["conv_id"][-1].as_py() != table["conv_id"][0].as_py():
            yield _format(pa.concat_tables(waiting))
            waiting = []
        last = int(starts[-1])
        if last:
            yield _format(pa.concat_tables([*waiting, table.slice(0, last)]))
            waiting = []
        waiting.append(table.slice(last))
    if waiting:
        yield _format(pa.concat_tables(waiting))


def _conversation_starts(ids: pa.ChunkedArray) -> np.ndarray:
    """Row numbers at which another conversation begins; nulls stand together."""
    codes = ids.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else codes


def _bytes(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all values, and the start and length of each."""
    values = pc.fill_null(column, "").cast(pa.large_string()).combine_chunks()
    values = pa.concat_arrays(values.chunks) if isinstance(values, pa.ChunkedArray) else values
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data, offsets[:-1], np.diff(offsets)


def _format(turns: pa.Table) -> pa.RecordBatch:
    """Writes headers and contents of all turns to their places in one buffer."""
    escape = {"pattern": r"<(\\*)\|", "replacement": r"<\1\\|"}
    roles = pc.replace_substring_regex(pc.replace_substring(turns["role"], "\n", " "), **escape)
    texts = pc.replace_substring_regex(turns["text"], **escape)
    segments = [START, _bytes(roles), "\n", _bytes(texts), END]
    lengths = np.stack(
        [np.full(len(turns), len(s)) if isinstance(s, str) else s[2] for s in segments], axis=1
    )
    ends = np.cumsum(lengths.ravel()).reshape(lengths.shape)
    begins = ends - lengths
    out = np.empty(ends[-1, -1], np.uint8)
    for segment, begin in zip(segments, begins.T, strict=True):
        if isinstance(segment, str):
            out[begin[:, None] + np.arange(len(segment))] = np.frombuffer(segment.encode(), np.uint8)
        else:
            data, source, length = segment
            within = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
            out[np.repeat(begin, length) + within] = data[np.repeat(source, length) + within]

    starts = _conversation_starts(turns["conv_id"])
    bounds = np.append(begins[starts, 0], ends[-1, -1])
    formatted = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(out))
    learned = pc.fill_null(pc.equal(turns["role"], LEARNED_ROLE), False).to_numpy()
    conversation = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(turns))))
    spans = pa.StructArray.from_arrays(
        [
            pa.array(begins[learned, 3] - bounds[conversation[learned]], pa.int32()),
            pa.array(lengths[learned, 3], pa.int32()),
        ],
        names=["start", "length"],
    )
    counts = np.bincount(conversation[learned], minlength=len(starts))
    masks = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), spans)
    ids = turns["conv_id"].take(pa.array(starts)).combine_chunks()
    ids = pa.concat_arrays(ids.chunks) if isinstance(ids, pa.ChunkedArray) else ids
    return pa.RecordBatch.from_arrays(
        [ids, formatted.cast(pa.string()), masks], names=["conv_id", "formatted", "loss_spans"]
    )


def unescape(text: str) -> str:
    """The text as it was before control strings in it were escaped."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


def read_learned(formatted: str, spans: list[dict]) -> str:
    """All text under the loss mask, unescaped, with nothing between."""
    data = formatted.encode()
    return "".join(unescape(data[s["start"] : s["start"] + s["length"]].decode()) for s in spans)
