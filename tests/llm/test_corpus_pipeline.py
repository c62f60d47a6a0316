"""The stages from documents to token ids on a small made-up collection."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_clashing_columns(spark, tmp_path):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(400)]
    texts = [" ".join(rng.choice(words) for _ in range(80)) for _ in range(60)]
    item = " ".join(f"exam{i}" for i in range(40))
    texts += [texts[0], f"{texts[1]} {item} {texts[2]}"]
    rows = [(i, t, "en", f"src{i % 3}", len(t), f"s{i}", [i], f"w{i}") for i, t in enumerate(texts)]
    tables = {"documents": spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int, "
                                                       "sampled string, matches array<int>, log_weight string"),
              "labels": spark.createDataFrame([], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(found) == set(range(60))
    assert all((r.sampled, r.matches, r.log_weight) == (f"s{i}", [i], f"w{i}") and r.n_tokens > 80 for i, r in found.items())
