"""Each stage of the corpus pipeline on rows with gaps, repeats and extra columns."""

import os
import tempfile

import pytest

import corpus_pipeline as pipeline
from cartwise.llm.corpus import GOOD

PROSE = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix a potion of number {} in the dark"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, key string, live int"


def documents(spark, rows):
    """Documents with columns whose names the stages use themselves."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 0.0, "x", 1) for i, t, s in rows], SCHEMA)


def rows_of(df):
    assert df.columns[:5] == list(pipeline.COLUMNS)
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


ODD = [(None, PROSE.format("none"), "a"), (1, None, "a"), (2, "", None), (3, PROSE.format("one"), "a"), (3, PROSE.format("one"), "a"), (4, PROSE.format("one"), "b"), (5, " \n", "b")]


def test_quality_stage_drops_what_it_learned_to_reject(spark):
    good = [(i, " ".join([PROSE.format(f"n{i}")] * 3), "a") for i in range(10, 70)]
    bad = [(i, " ".join(f"w{k * i}### x$$$" for k in range(40)), "a") for i in range(100, 160)]
    folder = tempfile.mkdtemp(prefix="cartwise-labels-")
    spark.createDataFrame([(i, int(i < 100), 0) for i, *_ in good + bad], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    kept = rows_of(pipeline.keep_good(spark, documents(spark, good + bad + ODD), folder))
    assert {i for i, *_ in good} <= {i for i, _ in kept} and not {i for i, *_ in bad} & {i for i, _ in kept}
    assert 0 < GOOD < 1 and [i for i, _ in kept].count(3) == 2


def test_near_duplicate_stage_keeps_one_of_each_group(spark):
    left = rows_of(pipeline.keep_one_of_each_group(spark, documents(spark, ODD), ""))
    assert left == sorted([(i, t) for i, t, _ in ODD if i != 4 and i != 3] + [(3, PROSE.format("one"))], key=repr)


def test_secret_stage_masks_live_values_only(spark):
    # Made-up credentials: one in a single document, one copied into many.
    live, copied = 'password = "h7Kq2LmZx9Tr4Vw8"', 'token: "Zx81kLmNq04TrsWv"'
    docs = [(50, f"first line\n{live}\nlast line", "a"), *((i, f"{copied} in text {i}", f"s{i}") for i in range(2, 12)), *ODD[:2]]
    text = dict(rows_of(pipeline.mask_secrets(spark, documents(spark, docs), "")))
    assert "h7Kq2LmZx9Tr4Vw8" not in text[50] and text[50].startswith("first line") and text[50].endswith("last line")
    assert all(copied in text[i] for i in range(2, 12))
    assert set(text) == {None, 1, 50, *range(2, 12)}


def test_mix_stage_repeats_documents_by_source(spark):
    mixed = pipeline.mix(spark, documents(spark, ODD + [(i, PROSE.format(i), "c") for i in range(20, 60)]), "")
    taken = rows_of(mixed)
    assert taken and "copy" in mixed.columns
    assert all(taken.count(x) % 2 == 0 for x in taken if x[0] == 3)  # both repeated rows are taken as often


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_piece_stage_restores_every_text(spark):
    found = pipeline.encode(spark, documents(spark, ODD), "").collect()
    assert len(found) == len(ODD) and all(r.restored for r in found)


@pytest.mark.parametrize("stage", ["near_duplicates", "secrets", "mix"])
def test_stages_take_an_empty_table(spark, stage):
    assert dict(pipeline.STAGES)[stage](spark, documents(spark, ODD).limit(0), "").collect() == []
