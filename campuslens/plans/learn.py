"""Learned jobs: the field of study of a programme, and segments of admitted profiles.

Both are Spark ML pipelines, so features, training and scoring run distributed:
tokenisation and hashing are per-row transformers, and the models are fitted by
tree-aggregated passes over the data.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import vector_to_array
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    Imputer,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campuslens.plans.star import load_star
from campuslens.session import new_run_dir
from campuslens.sources import read_table

log = logging.getLogger(__name__)

HOLDOUT_MOD = 10
HOLDOUT_BELOW = 2
HASH_FEATURES = 1 << 14


def _split(programmes: DataFrame) -> tuple[F.Column, F.Column]:
    bucket = F.pmod(F.col("id_form"), F.lit(HOLDOUT_MOD))
    labelled = F.col("id_domaine").isNotNull()
    return labelled & (bucket >= HOLDOUT_BELOW), labelled & (bucket < HOLDOUT_BELOW)


def field_classifier_pipeline() -> Pipeline:
    """Words and word pairs of the label, hashed and IDF-weighted, plus the level, into a
    multinomial logistic regression."""
    words = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                           toLowercase=True, minTokenLength=2)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=HASH_FEATURES)
    tf_p = HashingTF(inputCol="pairs", outputCol="tf_p", numFeatures=HASH_FEATURES)
    idf_w = IDF(inputCol="tf_w", outputCol="idf_w")
    idf_p = IDF(inputCol="tf_p", outputCol="idf_p")
    level = StringIndexer(inputCol="niveau", outputCol="level_ix", handleInvalid="keep")
    level_vec = OneHotEncoder(inputCols=["level_ix"], outputCols=["level_vec"], handleInvalid="keep")
    features = VectorAssembler(inputCols=["idf_w", "idf_p", "level_vec"], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=40,
                               regParam=1e-4, elasticNetParam=0.0, family="multinomial")
    return Pipeline(stages=[words, pairs, tf_w, tf_p, idf_w, idf_p, level, level_vec, features,
                            model])


def learn_field_classifier(spark: SparkSession, data_dir: str,
                           out_dir: str | None = None) -> DataFrame:
    """Learn the field of a programme from its label and level; predict it for every programme.

    Training uses labelled programmes outside the hold-out buckets (id_form mod 10
    below 2).  The hold-out accuracy is logged and written with the predictions
    for programmes that have no field yet.
    """
    programmes = read_table(spark, data_dir, "programmes").select(
        "id_form", "libelle", "niveau", "id_domaine")
    data = programmes.withColumn("text", F.coalesce("libelle", F.lit(""))).withColumn(
        "label", F.col("id_domaine").cast("double"))
    train, holdout = _split(programmes)
    model = field_classifier_pipeline().fit(data.filter(train))
    scored = model.transform(data).select(
        "id_form", "id_domaine", F.col("prediction").cast("bigint").alias("predicted_field"),
        train.alias("_train"), holdout.alias("_holdout"))
    out_dir = out_dir or new_run_dir(spark, "learn_field_classifier")
    scored.write.mode("errorifexists").parquet(f"{out_dir}/scored")
    scored = spark.read.parquet(f"{out_dir}/scored")
    acc = (scored.filter("_holdout").agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("predicted_field") == F.col("id_domaine")).cast("double")).alias("accuracy")))
    acc.write.mode("errorifexists").parquet(f"{out_dir}/holdout_accuracy")
    log.info("field classifier hold-out: %s", spark.read.parquet(f"{out_dir}/holdout_accuracy").first())
    (scored.filter(F.col("id_domaine").isNull()).select("id_form", "predicted_field")
     .write.mode("errorifexists").parquet(f"{out_dir}/predicted_missing_fields"))
    return scored.select("id_form", "predicted_field")


PROFILE_FEATURES = ("pct_femmes", "pct_boursiers", "pct_mention_tb", "taux_acces")


def cluster_admitted_profiles(spark: SparkSession, data_dir: str, annee: int = 2023, k: int = 5,
                              seed: int = 7) -> DataFrame:
    """Segment a campaign's programmes by admitted profile with k-means.

    Missing shares are imputed with the campaign's median, features are scaled to
    unit variance, and each programme gets its segment and its distance to the
    segment centre.
    """
    s = load_star(spark, data_dir)
    rows = (s.admission_stats.join(s.campaign_years(annee), "id_campagne")
            .select("id_ps", "id_form", "annee",
                    *[F.col(c).cast("double").alias(c) for c in PROFILE_FEATURES]))
    imputed = [f"{c}_i" for c in PROFILE_FEATURES]
    pipe = Pipeline(stages=[
        Imputer(inputCols=list(PROFILE_FEATURES), outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=50),
    ])
    model = pipe.fit(rows)
    centres = model.stages[-1].clusterCenters()
    out = model.transform(rows)
    centre_arr = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    feats = vector_to_array(F.col("features"))
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(centre_arr, F.col("segment") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return out.select("id_ps", "id_form", F.col("annee").cast("smallint"),
                      *PROFILE_FEATURES, F.col("segment").cast("int"), dist.alias("distance"))
