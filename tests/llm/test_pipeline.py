import random

import corpus_pipeline

from .data import documents, words


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(6)
    clean = [words(rng, 120) for _ in range(40)]
    shared = words(rng, 70)
    question = words(rng, 30)
    texts = clean + [clean[0], clean[1] + " more", f"{clean[2][:300]} {question} {words(rng, 40)}"] + [
        f"{words(rng, 50)} {shared} {words(rng, 50)}" for _ in range(3)] + [None, "", "12 34 !!"]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs, kept = documents(spark, texts), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), name)
        assert docs.columns == documents(spark, []).columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    n = len(texts)
    assert set(kept["language"]) == set(range(n - 3))
    assert set(kept["near_duplicates"]) == set(range(n - 3)) - {40, 41}
    assert all(shared[20:-20] not in kept["repeated_text"][i] for i in range(43, 46))
    assert all(kept["repeated_text"][i] == clean[i] for i in range(3, 40))
    assert set(kept["decontamination"]) == set(kept["repeated_text"]) - {42}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(kept["decontamination"])
    assert all(len(r.ids) == 4 * r.length > 0 for r in packed)


def test_no_documents_and_repeated_rows(spark, tmp_path):
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    same = documents(spark, ["one two three four five six"] * 4, [5, 5, None, 9])
    assert [r.doc_id for r in corpus_pipeline.distinct_documents(spark, same, "").collect()] == [5]
