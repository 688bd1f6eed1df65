import random
from collections import Counter

import corpus_pipeline
from tests.llm.support import SCHEMA, documents, random_text, random_word
from tests.support.compare import get_executed_plan


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    clean = [random_text(rng, 150) for _ in range(60)]
    # Synthetic navigation menus serve as low-quality documents.
    menus = [" | ".join(random_word(rng) for _ in range(60)) for _ in range(10)]
    texts = [*clean, clean[0].lower(), f"{clean[1]} And more.", None, *menus]
    rows = [(doc_id, text, "en", "ab"[doc_id % 2]) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    # Source a is weighted heavily enough to reach its two-epoch cap, which leaves budget for one epoch of b.
    assert Counter(row.doc_id for row in result) == {
        doc_id: 2 - doc_id % 2 for doc_id in range(1, 61)
    }
    assert all(
        row.is_lossless and row.n_tokens == len(row.token_ids) > 150 for row in result
    )


def test_tokenization_uses_one_python_worker_per_task(spark):
    plan = get_executed_plan(
        corpus_pipeline.tokenize(spark, documents(spark, ["Hello", None]), "")
    )
    assert plan.count("ArrowEvalPython") == plan.count("convert_batches") == 1
