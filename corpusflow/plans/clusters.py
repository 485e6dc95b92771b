"""Group the shared documents by subject: k-means over the TF-IDF vectors of their lemmas.

Terms are hashed to the places of a vector.  Vectors have length 1, so the squared distance that k-means lowers
falls as the cosine rises; scaling also cancels a division of the counts by a document's highest one.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corpusflow.plans.documents import document_lemmas
from corpusflow.session import checkpoint_root

TERM_PLACES = 1 << 18


def cluster_lemma_lists(documents: DataFrame, clusters: int = 4, starts: int = 4) -> DataFrame:
    """``document, cluster`` for each row of ``documents`` (document, lemmas) that has lemmas.

    The best of several starts counts, since k-means can end in a poor grouping.  Fewer clusters come out where
    there are fewer different documents.
    """
    checkpoint_root(documents.sparkSession)
    lists = documents.select("document", "lemmas").where(F.size("lemmas") > 0).checkpoint()
    if lists.isEmpty():
        return lists.select("document", F.lit(0).alias("cluster"))
    weighting = Pipeline(stages=[
        HashingTF(inputCol="lemmas", outputCol="counts", numFeatures=TERM_PLACES),
        IDF(inputCol="counts", outputCol="weights"),
        Normalizer(inputCol="weights", outputCol="features"),
    ])
    vectors = weighting.fit(lists).transform(lists).select("document", "features").checkpoint()
    models = [KMeans(k=clusters, seed=seed, solver="row", predictionCol="cluster").fit(vectors) for seed in range(starts)]
    best = min(models, key=lambda m: m.summary.trainingCost)
    return best.transform(vectors).select("document", "cluster")


def cluster_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster, from 0 to 3, of every shared document with lemmas."""
    return cluster_lemma_lists(document_lemmas(spark, tables_dir))
