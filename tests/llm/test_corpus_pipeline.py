import re

import corpus_pipeline


def test_stages_remove_what_they_are_for(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    left, kept = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, sf001).cache()
        assert left.columns == docs.columns
        kept[name] = {r.doc_id for r in left.select("doc_id").collect()}
    sizes = [docs.count(), *map(len, kept.values())]
    assert all(a > b for a, b in zip(sizes, sizes[1:])) and sizes[-1] > 0.6 * sizes[0]
    texts = [re.sub(r"\s+", " ", r.text or "") for r in left.collect()]
    assert len(texts) == len(set(texts))


def test_whole_run(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    out = corpus_pipeline.run(spark, sf001)
    assert out.columns == [*docs.columns, "epochs"]
    assert out.count() == out.select("doc_id").distinct().count() > 0
    assert out.join(docs, ["doc_id", "text"]).count() == out.count()


def write_tables(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (2, 0, 1)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, "one two three four five six seven eight nine ten")], "item_id long, text string").write.parquet(
        f"{folder}/benchmark.parquet")
    return str(folder)


def test_odd_rows_and_empty_tables(spark, tmp_path):
    plain = " ".join(f"word{i}" for i in range(60))
    rows = [(1, plain, "en", "a"), (1, plain, "en", "a"), (2, None, None, None), (3, "", "en", "a"), (4, plain, "fr", None),
            (5, "x one two three four five six seven eight nine ten y", "en", "b"), (None, f"other {plain} text", "de", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").selectExpr(
        "*", "1 as id", "2 as _id", "3 as row", "4 as nth", "5 as _text", "6 as _hash")
    out = corpus_pipeline.run(spark, write_tables(spark, tmp_path / "odd", docs))
    assert out.columns == [*docs.columns, "epochs"]
    kept = [r.doc_id for r in out.collect()]
    assert len(kept) == len(set(kept)) and 1 in kept and not {4, 5} & set(kept)
    assert {tuple(r)[4:10] for r in out.collect()} == {(1, 2, 3, 4, 5, 6)}
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path / "none", docs.limit(0))).count() == 0
