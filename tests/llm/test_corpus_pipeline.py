"""Stages of the corpus pipeline keep every row and column that they don't mean to change."""

import corpus_pipeline
from .test_operators import words

OWN = ["only", "kept", "removed", "unfit", "evidence"]


def documents(spark):
    """Made-up documents: without ids, with one id for different texts, a repeated row, and columns named like results."""
    texts = [(None, words(80, 1)), (None, words(80, 2)), (1, words(80, 3)), (1, words(80, 4)), (2, words(80, 5)), (2, words(80, 5)), (3, words(80, 4)), (4, None)]
    rows = [(i, t, "en", "s", len(t or ""), *(f"{c}{n}" for c in OWN)) for n, (i, t) in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, n_chars long, {', '.join(c + ' string' for c in OWN)}")


def test_stages_lose_no_row_and_no_value(spark, tmp_path):
    docs = documents(spark)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    want = sorted(map(str, docs.drop("text", "n_chars").collect()))
    for stage in (corpus_pipeline.fit_documents, corpus_pipeline.new_lines):
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns and sorted(map(str, got.drop("text", "n_chars").collect())) == want
    found = corpus_pipeline.different_documents(spark, docs, str(tmp_path)).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found if r["text"]) == sorted(
        [(0, words(80, 1)), (0, words(80, 2)), (1, words(80, 3)), (1, words(80, 4)), (2, words(80, 5))]
    )
    assert all(r[c].startswith(c) for r in found for c in OWN) and len(found) == 6
