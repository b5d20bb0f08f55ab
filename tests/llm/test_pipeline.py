"""The chain of corpus stages over a small table."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from seasonlab.llm.jobs import documents


def test_stages_keep_clean_documents(spark, docs, tmp_path):
    """Every stage but the last returns documents; a made-up Japanese text and
    texts without letters go, and one of each group of copies stays."""
    foreign = spark.createDataFrame([(900, "これは日本語の文章です。", None, "big")], "doc_id long, text string, lang string, source string")
    table = docs.select("doc_id", "text", "lang", "source").unionByName(foreign)
    table.write.parquet(str(tmp_path / "documents.parquet"))
    rows, kept = documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, rows, str(tmp_path)).write.parquet(str(tmp_path / name))
        rows = spark.read.parquet(str(tmp_path / name))
        assert rows.schema == table.schema
        kept[name] = Counter(r.doc_id for r in rows.collect())
    written = {r.doc_id for r in table.collect() if r.doc_id != 900 and any(c.isalpha() for c in r.text or "")}
    assert set(kept["language ID"]) == written
    assert rows.where("lang IS NULL").count() == 0
    texts = {"".join(c.lower() if c < "\x80" else c for c in r.text) for r in table.collect() if r.doc_id in written}
    assert kept["exact dedup"].total() == len(texts)
    assert sum(i in kept["near dedup"] for i in range(200, 230)) == 1
    assert set(kept["source mixing"]) == set(kept["near dedup"])
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.collect()} == set(kept["near dedup"])


def test_empty_table(spark, no_docs, tmp_path):
    no_docs.select("doc_id", "text", "lang", "source").write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
