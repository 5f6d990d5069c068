"""The dataset manifest, best-fit packing and collocations against direct versions, on made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from array import array
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import bins, manifest, phrases

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def _digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_digest(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _way(levels, at):
    way = []
    for level in levels[:-1]:
        first = at - at % 16
        way.append((level[first:at], level[at + 1:first + 16]))
        at //= 16
    return way


def _manifest(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    leaf = lambda r, text: _digest(*map(_written, (r[0], r[3], r[2], r[4], text)))
    trees = {s: _levels([leaf(r, r[1]) for r in sorted(groups[s])]) for s in names}
    over, expected = _levels([trees[s][-1][0] for s in names]), {}
    for i, s in enumerate(names):
        for k, r in enumerate(sorted(groups[s])):
            way = _way(trees[s], k) + _way(over, i)
            altered = r[1] and zlib.crc32(str(r[0]).encode()) % 5 == 0
            node = leaf(r, re.sub("[A-Z]", lambda m: m[0].lower(), r[1])) if altered else trees[s][0][k]
            for left, right in way:
                node = _digest(*left, node, *right)
            proof = _digest(*[d for left, right in way for d in left + right])
            expected[r[0]] = trees[s][0][k], trees[s][-1][0], over[-1][0], proof, node, node == over[-1][0]
    return expected


@pytest.fixture()
def save(spark, scratch_dir):
    def save(rows, schema=DOCUMENTS):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/documents.parquet")
        return scratch_dir
    return save


def test_manifest_equals_direct_trees(spark, save):
    # One source has more rows than a superblock; others have one row, 16, 17 and a null name.
    sizes = {"big": 4100, "é": 17, "z": 16, "one": 1, None: 3, "": 2}
    rows = [(7 * len(source or "") + 10000 * i + k, None if k == 1 else f"Text {k} É", None if k % 3 else "en", source, k or None)
            for i, (source, n) in enumerate(sizes.items()) for k in range(n)]
    got = manifest.document_manifest(spark, save(rows))
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == _manifest(rows)


def test_manifest_of_one_row_none_and_repeats(spark, save):
    one = [(1, "A", None, "s", 1)]
    assert {r[0]: tuple(r[1:]) for r in manifest.document_manifest(spark, save(one)).collect()} == _manifest(one)
    leaves = spark.createDataFrame([], "id long, g string, leaf string")
    assert manifest.manifest(leaves, "id", "g", "leaf").count() == 0
    twice = spark.createDataFrame([(None, "g", "a", "x"), (None, "g", "a", "x"), (2, None, "b", "y")], "id long, g string, leaf string, tree string")
    rows = manifest.manifest(twice, "id", "g", "leaf").collect()
    assert len(rows) == 3 and all(r.verified for r in rows) and len({r.root for r in rows}) == 1


def _place_one_by_one(lengths, capacity, weights):
    full = np.array([capacity.tokens, capacity.documents, capacity.attention], dtype=float)
    open_bins = []
    for length in sorted(lengths, reverse=True):
        ask = np.array([length, 1, length ** 2])
        fitting = [b for b in open_bins if (b[0] >= ask).all()]
        if fitting:
            chosen = min(fitting, key=lambda b: ((b[0] - ask) / full) ** 2 @ weights)
        else:
            chosen = [full.copy(), []]
            open_bins.append(chosen)
        chosen[0] = chosen[0] - ask
        chosen[1].append(length)
    return sorted(sorted(b[1]) for b in open_bins)


@pytest.mark.parametrize("documents", [3, 100])
def test_best_fit_on_counts_equals_piece_after_piece(documents):
    draw = random.Random(documents)
    lengths = [draw.choice([draw.randint(1, 50), 50, 7]) for _ in range(700)]
    capacity = bins.Capacity(50, documents, 2500, weights=(0.61, 0.07, 0.32))
    places = bins.best_fit(Counter(lengths), capacity)
    filled = defaultdict(list)
    for length, n in Counter(lengths).items():
        for sequence, offset in zip(*places.of(np.full(n, length), np.arange(n))):
            filled[sequence].append((offset, length))
    for pieces in filled.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
    assert sorted(sorted(length for _, length in pieces) for pieces in filled.values()) == _place_one_by_one(
        lengths, capacity, np.array(capacity.weights))


def test_packed_documents_hold_every_token_once(spark, save):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = Tokenizer.from_file(file).encode
    texts = [None, "", "a  b\n\n c ", "it's 12 é中 <|endoftext|> x", "word " * 5000, " " * 3000, "same", "same"] + ["few words here"] * 40
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    got = bins.documents_in_bins(spark, save(rows)).collect()
    pieces, sequences = defaultdict(list), defaultdict(int)
    for r in sorted(got, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences[r.sequence_id]
        sequences[r.sequence_id] += r.length
        pieces[r.doc_id].append(r)
    assert max(sequences.values()) <= 2048 and len(sequences) == -(-sum(sequences.values()) // 2048)
    for i, text in enumerate(texts):
        ids, at = encode(text or "", add_special_tokens=False).ids + [0], 0
        for k, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, at) and (k == 0 or r.length == 2048)
            assert r.ids_crc32 == zlib.crc32(array("I", ids[at:at + r.length]).tobytes())
            at += r.length
        assert at == len(ids)


def test_packing_keeps_other_columns_and_takes_empty_tables(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rows = spark.createDataFrame([("a b", 5, "kept"), ("c", 6, None)], "text string, length long, ids string")
    packed = bins.pack_best_fit(rows, file, bins.Capacity(8, 8, 64))
    assert packed.columns == ["ids", "piece", "start", "length", "tokens", "sequence_id", "offset"]
    assert {r["ids"] for r in packed.collect()} == {"kept", None}
    assert bins.pack_best_fit(rows.limit(0), file, bins.Capacity(8, 8, 64)).count() == 0


def _collocations(rows, most):
    count, total, result = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                count[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in count.items():
        frequent = {p: a for p, a in f.items() if a >= 10 and len(p) > 1}
        inside = {q for p, a in frequent.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, phrase.decode(), -a, left, right, total[lang], -score)
                   for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(result)


def test_collocations_equal_counting_everything(spark, save, monkeypatch):
    draw = random.Random(4)
    words = ["New", "york", "CITY", "é中", "\x1c", "a", "the", "\x00", "x" * 70]
    text = lambda: "".join(draw.choice(words) + draw.choice([" ", " ", " ", "\t ", ", ", "\n", ".", " ; "]) for _ in range(60))
    rows = [(i, text(), draw.choice(["en", "fr", None, "und", ""]), None, None) for i in range(120)]
    rows += [(900, None, "en", None, None), (901, "", "de", None, None), (902, "rare words", "de", None, None), (903, "a " * 40000, "xx", None, None)]
    folder = save(rows)
    got = phrases.document_phrases(spark, folder, most=25)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = _collocations(rows, 25)
    assert sorted(tuple(r) for r in got.collect()) == expected and len(expected) > 60
    # The same in many small shards.
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    counts = {(r.group, r.phrase): r.n for r in phrases.phrase_counts(docs, "text", "lang")[0].collect()}
    assert {(r.group, r.phrase): r.n for r in phrases.phrase_counts(docs, "text", "lang", shard_phrases=100)[0].collect()} == counts


def test_more_phrases_do_not_read_the_texts_more_often(spark):
    reads = spark.sparkContext.accumulator(0)

    def noted(text):
        reads.add(1)
        return text
    rows = spark.createDataFrame([(f"w{i % 40} v{i % 60} " * 3, "en") for i in range(1200)], "text string, lang string")
    texts = rows.select(F.udf(noted, "string")("text").alias("text"), "lang")
    found = []
    for size in (1_000_000, 10):
        before = reads.value
        assert phrases.phrase_counts(texts, "text", "lang", shard_phrases=size)[0].count() > 100
        found.append(reads.value - before)
    assert found[0] == found[1]


def test_no_collocations_in_empty_tables(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
    assert phrases.collocations(spark.createDataFrame([("a b", None)], "text string, lang string")).count() == 0


def test_joined_binary_keeps_every_value():
    values = [b"", b"ab", b"\0", b"", b"c" * 70_000]
    assert bins.joined_binary(iter(values)).to_pylist() == values
    assert bins.joined_binary(iter([])).to_pylist() == []
