"""The stages of the corpus pipeline on small tables.  All documents and labels are made up for the tests."""

from __future__ import annotations

import random
import tempfile

import pytest

import corpus_pipeline as pipeline

DOC = "doc_id long, text string, lang string, source string, n_chars long, extra int"
WORDS = ["tree", "river", "stone", "walk", "light", "house", "green", "water", "cloud", "road"]


def table(spark, texts: dict):
    return spark.createDataFrame([(k, t, "en", "web", len(t or ""), 0) for k, t in texts.items()], DOC)


@pytest.fixture(scope="module")
def labelled(spark):
    """Documents with labels: even ids are good and harmless, odd ones are junk or insults."""
    pick = random.Random(1)
    good = {2 * k: " ".join(pick.choices(WORDS, k=40)) + "." for k in range(150)}
    root = tempfile.mkdtemp(prefix="coinfold-labels-")
    rows = [(k, int(k % 2 == 0), int(k % 2 == 1)) for k in range(300)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, good


def test_classifying_stages_drop_what_they_reject(spark, labelled):
    root, good = labelled
    junk = {k + 1: t.replace(" ", "&&& ") for k, t in good.items()}
    insults = {k + 1: t + " idiot" for k, t in good.items()}
    for stage, bad in ((pipeline.keep_good, junk), (pipeline.keep_harmless, insults)):
        kept = stage(spark, table(spark, good | bad), root)
        assert kept.columns == pipeline.COLUMNS and {r.doc_id for r in kept.collect()} == set(good)
        assert stage(spark, table(spark, {}), root).count() == 0


def test_one_of_each_group_stays_and_repeats_are_cut(spark):
    pick = random.Random(2)
    texts = {k: " ".join(pick.choices(WORDS, k=60)) for k in range(5)}
    passage = " ".join(pick.choices(WORDS, k=40))
    texts |= {10: texts[3], 11: f"{texts[4]} first {passage}", 12: f"second {passage} é end", 13: None, 14: ""}
    docs = table(spark, texts)
    distinct = pipeline.keep_distinct(spark, docs, "")
    assert distinct.columns == pipeline.COLUMNS
    kept = {r.doc_id for r in distinct.collect()}
    assert 3 in kept and 10 not in kept and {11, 12, 13} <= kept and 14 not in kept
    cut = {r.doc_id: r for r in pipeline.cut_repeats(spark, distinct, "").collect()}
    assert set(cut) == kept and cut[12].text == "second é end" and cut[11].text == f" first {passage}"
    assert cut[12].n_chars == len(cut[12].text) and cut[13].text is None and cut[0].text == texts[0]


def test_every_document_is_packed(spark):
    packed = pipeline.pack(spark, table(spark, {1: "a b c", 2: None, 3: "word " * 5000}), "").toPandas()
    assert set(packed.doc_id) == {1, 2, 3} and packed.groupby("sequence_id").length.sum().max() <= 4096
    assert packed[packed.doc_id == 3].length.sum() == 5001
