"""Files read in ranges and counted piece by piece, against the same files read whole."""

import os
import random
from collections import Counter

import pytest

from gramweave.operators import grams as op
from gramweave.plans.sample_files import count_file_ngrams
from gramweave.sources.pieces import read_pieces
from tests.brute import grams

# Made-up texts: tokens of several bytes, all kinds of white space, long runs of dropped tokens, one giant token.
SPACES = [" ", "\r\n", "\t", "\u2003", "\xa0", "\x1c", "  "]


def is_hex(token):
    return len(token) == 2 and all(c in "0123456789abcdefABCDEF" for c in token)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    mixed = "".join(rng.choice(["00", "ff", "FF", "é漢", "\U0001f642", "??", "A1"]) + rng.choice(SPACES) for _ in range(400))
    return {
        "mixed": mixed,
        "gap": "00 " + "?? " * 300 + "01 " + "dropped " * 90 + "02",
        "giant": "00 01 " + "x" * 900 + " 02 03",
        "one": "AB",
        "blank": " \n" * 200,
        "empty": "",
        "tail": "00 01 ",
    }


@pytest.mark.parametrize(("n", "split", "piece"), [(1, 7, 3), (2, 64, 16), (3, 50, 1000), (4, 1 << 26, 33)])
@pytest.mark.parametrize("keep", [None, is_hex])
def test_counts_do_not_depend_on_the_ranges(spark, tmp_path, texts, n, split, piece, keep):
    from gramweave.functions.text import hex_byte

    for name, text in texts.items():
        with open(tmp_path / name, "w", encoding="utf-8", newline="") as f:
            f.write(text)
    got = count_file_ngrams(spark, os.fspath(tmp_path), n, hex_byte if keep else None, split, piece).collect()
    want = {(name, g): k for name, text in texts.items() for g, k in Counter(grams(text, n, keep)).items()}
    assert {(r.file_name, r.gram): r.n_occurrences for r in got} == want


def test_tasks_hold_pieces_and_not_files(spark, tmp_path):
    (tmp_path / "big").write_text("00 11 22\n" * 2000)
    sizes = [len(r.text) for r in read_pieces(spark, os.fspath(tmp_path), 5000, 100).collect()]
    assert max(sizes) < 250 and sum(sizes) > 17_900


def test_tokens_of_pieces_are_not_stored(spark, monkeypatch):
    """Only counts and the edges of pieces are written, however long a piece is."""
    stored = []
    monkeypatch.setattr(op, "materialize", lambda df: stored.append(df) or df)
    pieces = spark.createDataFrame([("f", i, "00 11 22 " * 500) for i in range(3)], "file_name string, start long, text string")
    counts = {r.gram: r.n_occurrences for r in op.count_piece_ngrams(pieces, 2).collect()}
    assert counts == {"00 11": 1500, "11 22": 1500, "22 00": 1499}
    assert max(len(str(value)) for df in stored for row in df.collect() for value in row) < 50
