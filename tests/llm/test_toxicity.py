import numpy as np

from campuslens.llm.toxicity import drop_toxic, label_model, toxicity_report
from campuslens.llm.toxicity_voters import VOTERS, votes


def test_label_model_finds_reliable_voters():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    accuracy = (0.95, 0.9, 0.85, 0.6, 0.5)
    cast = np.stack([np.where(rng.random(len(truth)) < a, truth, ~truth) * 2 - 1 for a in accuracy], axis=1)
    patterns, where, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    toxic = label_model(patterns, np.zeros(len(patterns), int), counts.astype(float))
    assert ((toxic > 0.5)[where.ravel()] == truth).mean() > 0.94


def test_odd_rows(spark):
    # The insults are made up for the test.
    rows = [(None, "plain"), (1, None), (2, ""), (3, "you stupid worthless clown, what an idiot"),
            (4, "a calm text about rivers " * 20_000), (5, "stupid stupid moron, pathetic trash"),
            (5, "you stupid worthless clown, what an idiot"), (6, "rivers"), (7, "the clown in the circus sang " + "la " * 400)]
    docs = spark.createDataFrame(rows * 20, "doc_id long, text string").selectExpr("*", "1 as votes", "'c' as label")
    labels = spark.createDataFrame([(3, 1, 1), (5, 0, 1), (6, 1, 0), (6, 1, None), (7, 1, 0), (None, 1, 1), (99, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    left = drop_toxic(docs, labels)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.select("doc_id").distinct().collect()} == {None, 1, 2, 4, 6, 7}
    assert left.count() == 6 * 20
    assert drop_toxic(docs.limit(0), labels.limit(0)).count() == 0
    assert len(votes(None, frozenset())) == len(votes(rows[3][1].encode(), frozenset())) == len(VOTERS)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    got = toxicity_report(spark, sf001)
    assert got.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    rows = got.join(labels, "doc_id").filter("held_out").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    wrong = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) / len(caught) > 0.75 and sum(wrong) / len(wrong) < 0.03
