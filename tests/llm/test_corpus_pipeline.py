import random

import pytest

import corpus_pipeline

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("dan", "vel", "sor", "pin") for c in ("a", "et", "is")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A made-up corpus with copies, a benchmark passage, an address, null and repeated ids, and clashing columns."""
    draw = random.Random(5)
    text = lambda n=60: " ".join(draw.choices(WORDS, k=n))
    shared, passage = text(), text(12)
    rows = [(i, text()) for i in range(40)]
    rows += [(5, shared), (None, shared), (5, "alone " + text()), (None, text() + " " + passage + " " + text()), (None, "null id " + text()),
             (60, "write to a.b@example.org " + text()), (61, None), (62, ""), (63, text(4_000))]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or ""), ["own"], "x", 7) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, spans array<string>, toxicity string, row int")
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("p", passage)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    spark.createDataFrame([(i, 0) for i in range(20)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    return path, rows, shared, passage


def test_every_stage_keeps_the_right_rows(spark, folder):
    path, rows, shared, passage = folder
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns = docs.columns
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.checkpointed(stage(spark, docs, path), name)
        assert docs.columns == columns
        kept[name] = docs.collect()
    texts = [t for _, t in rows]
    assert sorted(r["text"] or "" for r in kept["toxicity"]) == sorted(t or "" for t in texts)
    texts.remove(shared)  # one of two copies, whatever their ids
    assert sorted(r["text"] or "" for r in kept["near_copies"]) == sorted(t or "" for t in texts)
    texts = [t for t in texts if passage not in (t or "")]
    assert sorted(r["text"] or "" for r in kept["benchmark"]) == sorted(t or "" for t in texts)
    last = {r["text"]: r for r in kept["personal_data"]}
    assert len(kept["personal_data"]) == len(texts) and any("write to <EMAIL> " in (t or "") for t in last)
    assert all(r["n_chars"] == len(r["text"] or "") and r["spans"] == ["own"] and r["toxicity"] == "x" and r["row"] == 7 for r in last.values())


def test_the_pipeline_packs_all_kept_documents(spark, folder):
    path, rows, _, _ = folder
    packed = corpus_pipeline.run(spark, path).collect()
    assert sum(r["piece"] == 0 for r in packed) == len(rows) - 2
    fill = {}
    for r in sorted(packed, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == fill.get(r["sequence_id"], 0) and len(r["ids"]) == 4 * r["length"]
        fill[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(fill.values()) <= 1024


def test_an_empty_corpus_stays_empty(spark, folder, tmp_path):
    path = folder[0]
    for name in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{path}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
