"""Stages of the corpus pipeline on small invented documents."""

from __future__ import annotations

import random

import corpus_pipeline


def made_up(letters: str, seed: int, n: int) -> str:
    """Words of an invented language with an alphabet of its own."""
    return " ".join("".join(random.Random(f"{seed} {k}").choices(letters, k=5)) for k in range(n))


def test_language_stage_keeps_mixtures_and_drops_texts_without_language(spark):
    alphabets = {"x": "abcde", "y": "klmno", "z": "vwxyz"}
    rows = [(f"{lang}{k}", made_up(letters, k, 60), lang) for lang, letters in alphabets.items() for k in range(20)]
    rows += [("mixed", " ".join(made_up(x, 99, 60) for x in alphabets.values()), None), ("one", made_up("klmno", 98, 60), None),
             ("digits", "12 34 !", None), ("null", None, None)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string")
    kept = {r.doc_id: r.lang for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()}
    assert set(kept) == {r[0] for r in rows} - {"digits", "null"}
    assert kept["one"] == "y" and kept["mixed"] in alphabets


def test_language_stage_keeps_all_without_labels(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() == 2


def test_stages_keep_columns_whose_names_the_operators_use(spark, scratch_dir):
    clean = made_up("abcde", 1, 80)
    # The credential is made up for this test.
    rows = [(1, clean, "x", "h", 5, "a"), (2, clean, "x", "h", 5, "b"), (3, made_up("abcde", 2, 80) + " password = Qw3rTy99zz", None, "h", 5, "c"),
            (4, "few words", "x", None, 5, "d"), (5, None, None, None, None, None)]
    clashing = ["quality", "kept", "main", "secrets", "record", "host", "has_any", "fingerprint"]
    docs = spark.createDataFrame([(*r, *[r[5]] * len(clashing)) for r in rows],
                                 ", ".join(["doc_id long, text string, lang string, source string, n_chars long, note string",
                                            *[f"{c} string" for c in clashing]]))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        done = stage(spark, docs, "")
        assert done.columns == docs.columns, name
        assert all(r[c] == r["note"] for r in done.collect() for c in clashing), name
        assert stage(spark, docs.limit(0), "").count() == 0, name
    kept = {stage: {r.doc_id for r in run(spark, docs, "").collect()} for stage, run in corpus_pipeline.STAGES[:-1]}
    assert kept == {"quality rules": {1, 2, 3}, "language identification": {1, 2, 3, 4}, "near duplicates": {1, 3, 4, 5},
                    "secrets": {1, 2, 3, 4, 5}}


def test_the_whole_run(spark, scratch_dir):
    texts = {k: made_up("abcde", k, 300) for k in range(30)}
    rows = [(k, text, "x", "h", len(text)) for k, text in texts.items()] + [(100, texts[0], "x", "h", 1), (101, "short", "x", "h", 5)]
    # The credential is made up for this test.
    rows.append((102, made_up("abcde", 77, 200) + " api_key: Zx81kLmN0pQ", "x", "h", 9))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch_dir}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch_dir).collect()
    assert {r.doc_id for r in pieces} == {*texts, 102}
    for doc in texts:
        own = [r for r in pieces if r.doc_id == doc]
        assert sum(r.length for r in own) == own[0].doc_tokens and all(r.length & (r.length - 1) == 0 for r in own)
