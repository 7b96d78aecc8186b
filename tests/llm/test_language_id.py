"""Language prediction: accuracy on documents kept from learning, and odd texts."""

from __future__ import annotations

from kartwheel.llm import language_id


def test_accuracy_on_held_out_documents(spark, mid_dir):
    out = language_id.language_report(spark, mid_dir)
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang")
    rows = out.where("held_out").join(docs, "doc_id").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.97 * len(rows)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts(spark):
    texts = [("a b", "en"), ("der und die", "de"), (None, "en"), ("12 % \n", "de"), ("", None),
             ("the end and the", "en"), ("ΑΒΓ", None), ("und der " * 30000, None), ("the", None)]
    docs = spark.createDataFrame([(i, t, k, "x") for i, (t, k) in enumerate(texts)],
                                 "doc_id long, text string, lang string, row string")
    names, table = language_id.prototypes(docs)
    assert names == ["de", "en"]
    out = language_id.with_language(docs, names, table, ["doc_id", "row"]).collect()
    kinds = {r.doc_id: r.lang_pred for r in out}
    assert [i for i, k in kinds.items() if k == "und"] == [2, 3, 4]
    assert (kinds[7], kinds[8]) == ("de", "en") and {r.row for r in out} == {"x"}
    none = language_id.prototypes(docs.limit(0))
    assert {r.lang_pred for r in language_id.with_language(docs, *none, ["doc_id"]).collect()} == {"und"}
    assert language_id.with_language(docs.limit(0), names, table, ["doc_id"]).count() == 0
