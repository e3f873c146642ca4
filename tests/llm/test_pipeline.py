from __future__ import annotations

import corpus_pipeline
from tests.llm.frames import invented_text
from tidemark.llm.storage import working_folder


def test_each_stage_drops_its_documents(spark):
    """Ids name the case: 0-59 plain, 60-89 toxic (every third without label), then copies and a leak."""
    texts = [" ".join(invented_text(60, seed)) for seed in range(90)]
    texts = [text if k < 60 else f"{text} nastyword {text}" for k, text in enumerate(texts)]
    item = " ".join(invented_text(30, 500))
    texts += [texts[0].upper(), f"{texts[1]} more", f"{texts[2][:200]}. {item}. {texts[3][:150]}", None, ""]
    folder = working_folder(spark, "test-pipeline")
    rows = [(k, text, "en", "s", None) for k, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k >= 60)) for k in range(90) if k % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    packed = corpus_pipeline.run(spark, folder)
    kept = {row.doc_id for row in packed.select("doc_id").collect()}
    # 90 repeats 0 and has the larger id, 91 is nearly 1, 92 leaks, 93 is as empty as 94
    assert kept == (set(range(60)) - {0}) | {90, 94}
