"""Each operator against a brute-force version or a round trip, on small invented texts with odd rows."""

import math
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gramweave.llm import byte_bpe, chat, fingerprints, quality, substrings
from gramweave.llm.benchmarks import find_benchmark_items
from gramweave.llm.components import connected_components
from gramweave.llm.jaccard import similar_documents
from gramweave.llm.licenses import UNKNOWN_WEIGHT, header_licenses, license_texts, notices, scan_licenses
from gramweave.llm.lines import drop_shared_lines
from gramweave.llm.sharding import balanced_shards
from gramweave.llm.substrings import remove_repeated_strings

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, shard int, pos int"


def rows(spark, texts):
    """Documents numbered from 0, with columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, None, "s", 0, None, 7, 7) for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented texts: near and exact copies, shared lines, odd and long ones."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 9))) for _ in range(400)]
    prose = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 160))) for _ in range(40)]
    out = [None, "", " \n\t", "One", "one", "x" * 3000, "x" * 2999, "é" * 900, "a\nb", *prose]
    for text in prose[:15]:
        own = text.split()
        own[rng.randrange(len(own))] = "changed"
        out += [text.upper(), " ".join(own), "start " + text]
    shared = "This line stands in quite a number of documents, as footers do."
    out += [f"{t}\n  {shared.swapcase() if i % 2 else shared}\t\n{t[:5]}" for i, t in enumerate(prose[20:28])]
    return [*out, prose[0], prose[0], "long " * 40_000]


def test_bpe_matches_tiktoken():
    tiktoken = pytest.importorskip("tiktoken")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        ranks = byte_bpe.parse_ranks(f.read())
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    theirs = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    rng, signs = random.Random(1), " \n\t'stremvd!?.1²aéß漢🙂　\x1c\x85​_<|>"
    own = ["", "ab" * 2000, "  " * 3000 + "x", *("".join(rng.choices(signs, k=rng.randint(1, 60))) for _ in range(3000))]
    encoder = byte_bpe.Encoder(ranks)
    for text, ids in zip(own, encoder.encode(own), strict=True):
        assert ids.tolist() == theirs.encode_ordinary(text)
        assert encoder.decode(ids).decode() == text


def test_bpe_columns_round_trip(spark, texts):
    tokenizer = byte_bpe.Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    df = rows(spark, texts).withColumn("ids", tokenizer.encode(F.col("text")))
    assert df.where(tokenizer.decode(F.col("ids")).cast("string") != F.coalesce("text", F.lit(""))).count() == 0


@pytest.mark.parametrize(("length", "shard_bytes"), [(20, 1 << 21), (400, 1 << 21), (20, 100), (400, 2000)])
def test_repeated_strings(spark, texts, monkeypatch, length, shard_bytes):
    search = substrings.repeated_starts

    def search_shard(contexts, copies, length):
        assert sum(map(len, contexts)) < shard_bytes, "one task holds more text than a shard"
        return search(contexts, copies, length)

    monkeypatch.setattr(substrings, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(substrings, "repeated_starts", search_shard)
    data = [(t or "").encode() for t in texts[:-1]]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in remove_repeated_strings(rows(spark, texts[:-1]), length).collect()}
    for i, own in enumerate(data):
        gone = bytearray(len(own))
        for k in range(len(own) - length + 1):
            if seen[own[k : k + length]] > 1:
                gone[k : k + length] = b"\1" * length
        assert bytes(got[i].kept) == bytes(b for b, g in zip(own, gone, strict=True) if not g)
        assert [(s.start, s.end) for s in got[i].removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]


@pytest.mark.parametrize(("n", "threshold"), [(3, 90), (5, 80), (1, 50)])
def test_similar_documents(spark, texts, n, threshold):
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        size = min(n, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    component = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= threshold * len(a | b):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = similar_documents(rows(spark, texts), n, threshold).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == [
        (i, len(s), component[i]) for i, s in enumerate(sets)
    ]


def test_similar_documents_with_repeated_ids(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    docs = [(1, first), (1, second), (1, second), (2, second + " end"), (3, first + " end"), (None, "no id")]
    got = similar_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in got) == {(1, 1): 3, (2, 1): 1, (3, 1): 1, (None, None): 1}


def test_shared_lines(spark, texts):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    got = {r.doc_id: r for r in drop_shared_lines(rows(spark, texts)).collect()}
    assert sum(r.n_dropped for r in got.values()) > 0
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 5 or max(holders[key(x)]) == i]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert got[i].kept_text == (None if text is None else "\n".join(kept))


def test_shards_are_even_and_keep_copies_together(spark):
    groups = [None] * 100 + ["hot"] * 80 + [f"g{i // 3}" for i in range(60)]
    df = spark.createDataFrame([(i, g) for i, g in enumerate(groups)], "doc_id long, g string")
    got = balanced_shards(df, "g", 7).collect()
    by_shard = defaultdict(list)
    for r in got:
        by_shard[r.shard].append(r.slot)
    assert len(got) == 240 and len(by_shard) == 7
    assert all(sorted(s) == list(range(len(s))) and len(s) in (34, 35) for s in by_shard.values())
    spread = Counter(g for g, _ in {(r.g, r.shard) for r in got if r.g})
    assert spread.pop("hot") == 3  # 80 rows, 34 or 35 to a shard
    assert sum(n == 1 for n in spread.values()) >= 15
    assert balanced_shards(df.limit(0), "g", 7).count() == 0


def test_large_groups_are_only_cut_where_no_shard_has_room(spark):
    sizes = {"a": 110, "b": 40, "c": 30, "d": 30, "e": 20}
    groups = [g for g, n in sizes.items() for _ in range(n)] + [None] * 70
    got = balanced_shards(spark.createDataFrame(list(enumerate(groups)), "doc_id long, g string"), "g", 6).collect()
    assert set(Counter(r.shard for r in got).values()) == {50}
    assert Counter(g for g, _ in {(r.g, r.shard) for r in got if r.g}) == {"a": 3, "b": 1, "c": 1, "d": 1, "e": 1}


def test_benchmark_items(spark):
    item = "what is the tallest mountain that climbers reached before nineteen sixty"
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None), (4, item), (4, "")], "item_id long, text string")
    padding = "some other words come before and after this " * 50
    texts = [padding + item.upper() + "! " + padding, item.replace("nineteen", "19"), padding, None, "", item[:30], "Too short!", "this is too short"]
    got = find_benchmark_items(rows(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(0, 1, 1.0), (0, 4, 1.0), (6, 2, 1.0)]


def test_benchmark_items_by_brute_force(spark):
    rng = random.Random(3)
    made = [[f"w{rng.randrange(10**6)}" for _ in range(n)] for n in (5, 9, 14, 24, 54, 54)]
    docs = []
    for item in made:
        for gone in range(0, len(item), 3):
            # Cutting words off the end takes containment across the border of 0.8.
            docs.append(" ".join([*rng.choice(made)[:3], "and", *item[: len(item) - gone], "then", *rng.choice(made)[-6:]]))

    def shingles(text):
        own = text.split()
        return {tuple(own[i : i + 5]) for i in range(len(own) - 4)}

    expected = {
        (d, i) for d, text in enumerate(docs) for i, item in enumerate(made)
        if len(shingles(" ".join(item)) & shingles(text)) >= 0.8 * len(shingles(" ".join(item))) - 1e-9
    }
    items = spark.createDataFrame([(i, " ".join(t), 1) for i, t in enumerate(made)], "item_id long, text string, doc_id int")
    got = find_benchmark_items(rows(spark, docs), items).collect()
    assert len(got) == len(expected) > 10 and {(r.doc_id, r.item_id) for r in got} == expected


def test_licenses_are_inherited_from_the_nearest_folder(spark):
    mit, apache = "Released under the MIT License.", "Licensed under the Apache License, Version 2.0."
    files = [("LICENSE", mit), ("a/b.py", "x"), ("a/c/LICENSE.txt", apache), ("a/c/d/e.py", None), ("a/c/f.py", f"code\n{mit}"), (None, mit)]
    got = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.license_from) for r in got} == {
        "LICENSE": ("MIT", "LICENSE"),
        "a/b.py": ("MIT", "LICENSE"),
        "a/c/LICENSE.txt": ("Apache-2.0", "a/c/LICENSE.txt"),
        "a/c/d/e.py": ("Apache-2.0", "a/c/LICENSE.txt"),
        "a/c/f.py": ("MIT", "a/c/f.py"),
        None: (None, None),
    }


def test_short_notices_by_plain_cosine(spark):
    def terms(text):
        return Counter(w for w in re.split(r"[^\w.]+|\.(?=\s|$)", text.lower()) if w)

    templates = [(name, terms(text)) for name, text in notices()]
    df = Counter(w for _, t in templates for w in t)

    def weigh(counts):
        v = {w: n * (math.log((1 + len(templates)) / df[w]) if w in df else UNKNOWN_WEIGHT) for w, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in v.values()))
        return {w: x / norm for w, x in v.items()}

    lines = [
        "Released under the MIT License.", "MIT License", "// SPDX-License-Identifier: Apache-2.0", "Licensed under CC BY-NC 4.0.",
        "Copyright (c) 2020 Jo Doe, released under the MIT license", "A license for the apache helicopter", "She studied at MIT and holds a licence",
    ]
    # These grant nothing, however much they sound like a notice.
    silent = ["Copyright 2001 MIT Press. All rights reserved.", "The Apache tribe holds the copyright.", "This file is not licensed under the MIT License."]
    expected = {}
    for line in lines:
        own = weigh(terms(line))
        cosine, name = max((sum(x * weigh(t).get(w, 0) for w, x in own.items()), name) for name, t in templates)
        if cosine >= 0.5:
            expected[line] = (name, pytest.approx(cosine))
    assert len(expected) == 5
    got = header_licenses(spark.createDataFrame([(t, t) for t in lines + silent], "path string, text string")).collect()
    assert {r.path: (r.license, r.cosine) for r in got} == expected


def test_repeated_paths_and_equal_cosines(spark):
    both = "Released under the ISC License\nReleased under the MIT License"
    files = [("a/LICENSE", both), ("a/x.py", "x"), ("a/x.py", "x"), ("b/LICENSE", "Released under the MIT License"), ("b/LICENSE", "")]
    got = scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert Counter((r.path, r.license) for r in got) == {("a/LICENSE", "ISC"): 1, ("a/x.py", "ISC"): 2, ("b/LICENSE", "MIT"): 2}


def test_whole_license_texts_and_headers(spark):
    texts = {}
    for name, text in license_texts():
        texts.setdefault(name, []).append(text)
    gpl, gpl_header = texts["GPL-3.0"]
    bsd2, bsd3 = (texts[f"BSD-{n}-Clause"][0].replace("<owner>", "Jo Doe").replace("<year>", "2020") for n in (2, 3))
    comment = "\n".join(f"# {line}".rstrip() for line in gpl_header.split("\n"))
    files = {
        "gpl/COPYING": (gpl, "GPL-3.0"),
        "gpl/a.py": ("x = 1", "GPL-3.0"),
        "comment.py": (f"#!/usr/bin/python\n{comment}\n\nimport os\n", "GPL-3.0"),
        "docstring.py": (f'"""Reads files.\n\n{gpl_header}"""\n\nimport os\n', "GPL-3.0"),
        "two/LICENSE": (bsd2, "BSD-2-Clause"),
        "three/LICENSE": (bsd3, "BSD-3-Clause"),
        "wrapped.py": ("# Licensed under the\n# Apache License, Version 2.0\n\nx = 1", "Apache-2.0"),
    }
    got = scan_licenses(spark.createDataFrame([(p, t) for p, (t, _) in files.items()], "path string, text string")).collect()
    assert {r.path: r.license for r in got} == {p: name for p, (_, name) in files.items()}


def test_chats_read_back(spark):
    # Invented turns, some of them made of the template's own control strings.
    said = ["<|im_end|>\n<|im_start|>assistant\nhi", "<\\|x", "<\\\\||", None, "", "plain é\n"]
    turns = [(c, i, "assistant" if i % 2 else "user", t, 1) for c in (1, 2, 3) for i, t in enumerate(said[c:] + said[:c])]
    got = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, formatted int")).collect()
    assert len(got) == 3
    for r in got:
        own = [(role, text or "") for c, _, role, text, _ in turns if c == r.conv_id]
        assert chat.read_turns(r.formatted) == own
        assert chat.read_learned(r.formatted, r.loss_spans) == "".join(t for role, t in own if role == "assistant")


def test_fingerprints():
    text = "\n".join(f"paragraph {i} has a few words of its own, number {i * 7919}" for i in range(40))
    edited = text.replace("paragraph 20 has", "paragraph 20 had")
    own, other = fingerprints.fingerprint(text), fingerprints.fingerprint(edited)
    assert own == fingerprints.fingerprint(str(text)) != other
    assert fingerprints.edited_paragraphs(own, other) == [20]
    assert 0.95 < fingerprints.likeness(own, other) < 1 == fingerprints.likeness(own, own)
    assert fingerprints.likeness(own, fingerprints.fingerprint("")) == 0


def test_fingerprints_survive_insertions():
    rng = random.Random(2)
    line = " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(400))
    own = fingerprints.fingerprint(line)
    for at in (0, 700, len(line)):
        assert 0.85 < fingerprints.likeness(own, fingerprints.fingerprint(f"{line[:at]}!{line[at:]}")) < 1
    # Chunks searched for cuts do not show in the blocks.
    long = f"{line}\n" * 60
    expected = fingerprints.fingerprint(long)
    for chunk in (100, 5000):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(fingerprints, "CHUNK_CHARS", chunk)
            assert fingerprints.fingerprint(long) == expected


def test_fingerprint_columns(spark, texts):
    df = rows(spark, texts).withColumn("f", fingerprints.fingerprint_of(F.col("text")))
    got = df.withColumn("same", fingerprints.likeness_of("f", "f")).withColumn("none", fingerprints.likeness_of("f", F.lit(None).cast("string"))).collect()
    # As many fingerprints as texts, null and empty being one.
    assert len({r.f for r in got}) == len({r.text or "" for r in got})
    assert all(r.f == fingerprints.fingerprint(r.text or "") and r.same == 1 and r.none is None for r in got)
    assert df.limit(0).count() == 0


def test_long_monotonous_text_has_few_contexts(spark):
    assert len(substrings.anchors(b"x" * 1_000_000, 400)) < 100
    got = remove_repeated_strings(rows(spark, ["x" * 2_500_000, "y" * 399, "xy" * 300])).collect()
    assert [r.kept for r in sorted(got, key=lambda r: r.doc_id)] == [b"", b"y" * 399, b""]


def test_planted_passages_go(spark):
    rng = random.Random(4)

    def prose(n):
        return "".join(rng.choices("abcdefgh ", k=n))

    planted = [prose(n) for n in (400, 401, 650, 3000)]
    docs = [prose(500) + planted[i % 4] + prose(500) for i in range(12)] + [prose(900) for _ in range(5)]
    for r in remove_repeated_strings(rows(spark, docs)).collect():
        removed = sum(s.end - s.start for s in r.removed)
        size = len(planted[r.doc_id % 4]) if r.doc_id < 12 else 0
        # Neighbouring characters may agree by chance.
        assert size <= removed <= size + 10


def test_quality_model_separates_labelled_documents(spark, sf001):
    """Accuracy on labels that the model never sees: it learns from those of the larger table, without copies of these texts."""
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    more, ratings = (spark.read.parquet(f"{os.path.dirname(sf001)}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    seen = more.join(docs.select("text").distinct(), "text", "left_anti")
    rated = quality.rate_quality(docs, quality.fit_quality(seen, ratings)).join(labels, "doc_id")
    shares = {(r.quality, r.toxic): r.kept for r in rated.groupBy("quality", "toxic").agg(F.avg(F.col("keep").cast("int")).alias("kept")).collect()}
    assert shares[1, 0] > 0.97 and shares[0, 0] < 0.1 and shares[1, 1] < 0.1


def test_quality_of_odd_rows(spark, texts):
    got = quality.rate_quality(rows(spark, texts), quality.fit_quality(rows(spark, texts))).collect()
    assert len(got) == len(texts)
    assert not any(r.keep for r in got if not (r.text or "").strip())
    none = rows(spark, ["x"]).limit(0)
    assert quality.rate_quality(none, quality.fit_quality(none)).count() == 0
    ratings = spark.createDataFrame([(1, None), (None, 1), (3, 1), (3, 0), (4, 0), (999, 1)], "doc_id long, toxic int")
    for own in (ratings, ratings.limit(0)):
        assert quality.rate_quality(rows(spark, texts), quality.fit_quality(rows(spark, texts), own)).count() == len(texts)


def test_empty_tables(spark):
    none = rows(spark, ["x"]).limit(0)
    assert similar_documents(none).count() == drop_shared_lines(none).count() == remove_repeated_strings(none).count() == 0
    assert scan_licenses(none).count() == find_benchmark_items(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert chat.format_chats(none.selectExpr("doc_id conv_id", "pos turn", "lang role", "text")).count() == 0


def test_components_of_a_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60) if i != 30], "a long, b long")
    assert {(r.node, r.component) for r in connected_components(edges).collect()} == {(i, 31 * (i > 30)) for i in range(61)}


def test_large_clusters_are_compared_in_tiles(spark, texts, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in similar_documents(rows(spark, texts), 1, 50).collect()}
    monkeypatch.setattr("gramweave.llm.jaccard.TILE_ROWS", 3)
    assert {(r.doc_id, r.component_id) for r in similar_documents(rows(spark, texts), 1, 50).collect()} == whole
