"""The stages on the small table with odd rows: what goes, what stays, and the columns."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from kartwheel.llm.work import saved


def test_stages_keep_documents_and_columns(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for _, stage in corpus_pipeline.STAGES:
        before, docs = docs, saved(stage(spark, docs, odd_dir), "stage")
        counts.append(docs.count())
        if stage is not corpus_pipeline.sequences:
            assert docs.columns == columns
    assert counts[0] - 60 < counts[1] == counts[2] < counts[0]
    assert 0.8 * counts[2] < counts[3] == counts[4] < counts[2]
    assert counts[5] >= counts[4]
    # A sequence read back: its pieces in order are the texts of the stage before.
    rows = docs.where("sequence_id = 3").orderBy("offset").collect()
    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json")
    text = {r.doc_id: r.text or "" for r in before.collect()}
    assert sum(len(r.ids) for r in rows) <= 2048
    for r in rows:
        own = [*tokenizer.encode(text[r.doc_id]).ids, 0]
        assert r.ids == own[r.start:r.start + r.length]


def test_extra_columns_and_missing_languages(spark):
    rows = [(i, "the cat and the dog sat here", "en", "a", 1, 2.0, "x") for i in range(5)] + [
        (i, "der Hund und die Katze schlafen", "de", "a", 1, 2.0, "x") for i in range(5, 10)] + [
        (10, "und die Katze und der Hund", None, "a", 1, 2.0, "x"), (11, "...", "en", "a", 1, 2.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, lang_pred string")
    out = corpus_pipeline.known_language(spark, docs, "")
    assert out.columns == docs.columns
    assert {r.doc_id: (r.lang, r.score, r.lang_pred) for r in out.collect()} == {
        i: ("en" if i < 5 else "de", 2.0, "x") for i in range(11)}


def test_run_on_no_documents(spark, tmp_path):
    kind = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame([], kind).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
