"""Group stored articles into themes with unsupervised clustering."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exists,
    explode,
    log,
    row_number,
    sort_array,
    struct,
    unwrap_udt,
)

from feedloom.models.features import article_terms, tf_idf_stages
from feedloom.sources.dataset import Dataset
from feedloom.sources.tables import empty_dataframe
from feedloom.workspace import materialize

_THEMES_SCHEMA = "theme_no int, theme_terms array<string>, theme_size bigint"
_TERMS_PER_THEME = 8
_SEED = 0


def discover_themes(articles: DataFrame, n_themes: int) -> DataFrame:
    """Return each article's ``id`` and ``title`` with its theme's number, top terms and size.

    Themes are clusters of TF-IDF vectors by cosine distance (spherical k-means), numbered from 1
    in descending order of size. Articles with an all-zero TF-IDF vector, which share no
    informative term with any other article, get a null theme.
    """
    spark = articles.sparkSession
    texts = materialize(articles.select("id", "title", article_terms()))
    clustered = empty_dataframe(spark, f"id string, title string, {_THEMES_SCHEMA}")
    unclustered = texts
    if not texts.isEmpty():
        vectorizer = Pipeline(stages=tf_idf_stages(texts)).fit(texts)
        vectors = vectorizer.transform(texts)
        is_nonzero = exists(unwrap_udt("features")["values"], lambda weight: weight > 0)
        clusterable = vectors.filter(is_nonzero)
        unclustered = vectors.filter(~is_nonzero)
        if not clusterable.isEmpty():
            model = KMeans(k=n_themes, distanceMeasure="cosine", seed=_SEED).fit(
                clusterable
            )
            assigned = materialize(
                model.transform(clusterable).select(*texts.columns, "prediction")
            )
            summaries = broadcast(_summarize_clusters(assigned, texts.count()))
            clustered = assigned.join(summaries, "prediction").select(clustered.columns)
    return clustered.unionByName(
        unclustered.select("id", "title"), allowMissingColumns=True
    )


def _summarize_clusters(assigned: DataFrame, n_articles: int) -> DataFrame:
    """Return one row per cluster, with the terms most overrepresented relative to the corpus."""
    counts = assigned.groupBy("prediction").count().orderBy(desc("count"), "prediction")
    numbered = [(number, *row) for number, row in enumerate(counts.collect(), start=1)]
    sizes = assigned.sparkSession.createDataFrame(
        numbered, "theme_no int, prediction int, theme_size bigint"
    )

    occurrences = assigned.select("prediction", explode("terms").alias("term"))
    term_counts = occurrences.groupBy("term", "prediction").agg(count("*").alias("n"))
    corpus_frequency = F.sum("n").over(Window.partitionBy("term")) / n_articles
    score = (col("n") / col("theme_size") - corpus_frequency) * -log(corpus_frequency)
    scored = term_counts.join(broadcast(sizes), "prediction").withColumn(
        "excess", score
    )
    rank = row_number().over(
        Window.partitionBy("prediction").orderBy(desc("excess"), "term")
    )
    ranked = scored.filter("excess > 0").withColumn("rank", rank)
    terms = sort_array(collect_list(struct("rank", "term")))["term"].alias(
        "theme_terms"
    )
    top_terms = (
        ranked.filter(col("rank") <= _TERMS_PER_THEME).groupBy("prediction").agg(terms)
    )
    summaries = sizes.join(top_terms, "prediction", "left")
    return summaries.withColumn("theme_terms", coalesce("theme_terms", array()))


def story_topics(spark: SparkSession, data_dir: str, n_themes: int = 24) -> DataFrame:
    """Return every stored article with its theme and the theme's top terms, for browsing."""
    return discover_themes(Dataset(spark, data_dir)["stored_articles"], n_themes)
