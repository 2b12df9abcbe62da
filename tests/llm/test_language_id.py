from campuslens.llm.language_id import (language, language_report, language_samples, normalised,
                                        phrases, predict, _parsers)
from pyspark.sql import functions as F


def slow_phrases(text, texts):
    """Cut ``text`` into the longest pieces that occur in any of ``texts``."""
    count = i = 0
    while i < len(text):
        n = 1
        while i + n < len(text) and any(text[i:i + n + 1] in t for t in texts):
            n += 1
        i, count = i + n, count + 1
    return count


def test_phrases_are_longest_matches():
    texts = ("the cat sat on the mat", "that hat", "aaaa b")
    root = _parsers((("en", texts),))["en"]
    for text in ("the hat sat on that cat", "zzz", "aaaaaaaa", "cat on the mat aaaa b q"):
        assert phrases(text, root) == slow_phrases(text, [normalised(t) for t in texts])


def test_predictions_equal_those_of_searching_all_samples():
    samples = (("en", ("the cat sat on the mat", "that hat")), ("fr", ("le chat est sur le tapis",)), ("xx", ("zz",)))
    for text in ("the hat", "le tapis", "chat", "a cat est sur", "zz zz", "qqq"):
        slow = sorted((slow_phrases(normalised(text), [normalised(t) for t in own]), lang) for lang, own in samples)
        assert predict(text, samples) == (slow[0][1], 1 - slow[0][0] / slow[1][0])


def test_samples_are_whole_different_texts(spark):
    rows = [("en", "same text")] * 50 + [("en", f"text {i} " * 5) for i in range(9)] + [("de", "x" * 500), ("de", "y" * 400)]
    df = spark.createDataFrame(rows, "lang string, text string")
    samples = dict(language_samples(df, chars=100))
    assert samples["de"] in (("x" * 500,), ("y" * 400,))
    assert len(set(samples["en"])) == len(samples["en"]) > 1 and sum(map(len, samples["en"])) <= 100
    assert set(samples["en"]) <= {t for _, t in rows}
    assert len(dict(language_samples(df))["en"]) == 10


def test_odd_rows(spark):
    learned = [("en", "the dog and the other dogs were there"), ("de", "der Hund und die anderen Hunde waren da"),
               (None, "no language"), ("fr", None), ("es", "")]
    samples = language_samples(spark.createDataFrame(learned, "lang string, text string"))
    assert [lang for lang, _ in samples] == ["de", "en"]
    rows = [None, "", "12 34 --", "½", "the other dogs", "die anderen Hunde", "the " * 100_000, "DER HUND", "漢字"]
    docs = spark.createDataFrame(list(enumerate(rows)), "n long, text string").selectExpr("*", "1 as lang")
    got = docs.select("n", language(F.col("text"), samples).alias("f")).orderBy("n").collect()
    assert [r.f.lang for r in got] == ["und"] * 4 + ["en", "de", "en", "de", "de"]
    assert all(0 <= r.f.score <= 1 for r in got)
    assert language_samples(spark.createDataFrame(learned, "lang string, text string").limit(0)) == ()
    assert docs.select(language(F.col("text"), ()).alias("f")).filter("f.lang <> 'und'").count() == 0


def test_held_out_accuracy(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = language_report(spark, sf001).join(truth, "doc_id").filter("held_out and lang_pred <> 'und'").collect()
    assert len(rows) > 200 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
