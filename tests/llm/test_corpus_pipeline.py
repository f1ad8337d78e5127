import corpus_pipeline
from tests import support as S
from vitrine.llm.decontamination import marked


def test_keeps_distinct_clean_documents(spark):
    folder = S.data_dir("sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    kept = corpus_pipeline.run(spark, folder)
    rows = kept.collect()
    assert 0 < len(rows) < len(docs) and {r.doc_id for r in rows} <= set(docs)
    texts = [r.text for r in rows]
    assert len(set(texts)) == len(texts) and all(r.taken > 0 for r in rows)
    assert marked(kept, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").count() == 0
