"""Train a classifier on section feeds to categorize articles that appear only in mixed feeds."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, when

from feedloom.functions.dates import utc_day
from feedloom.models.features import article_terms, tf_idf_stages
from feedloom.operators.dedup import first_per_key
from feedloom.operators.entries import filter_non_null_ids, with_section
from feedloom.schemas import ENTRY_ORDER
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize, new_scratch_path

MIXED_SECTION = "latest"


def labelled_articles(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each article's first-seen ``terms`` and ``polled_at``, and its ``known_section``.

    ``known_section`` is null unless all section feeds that contain the article agree.
    """
    entries = filter_non_null_ids(entries)
    article_feeds = with_section(
        entries.select("id", "feed").distinct(), feeds, keys_from=entries
    )
    min_section = F.min("section_name")
    max_section = F.max("section_name")
    known_sections = (
        article_feeds.filter(col("section_name") != MIXED_SECTION)
        .groupBy("id")
        .agg(when(min_section == max_section, min_section).alias("known_section"))
    )
    texts = entries.select("id", "title", "description", *ENTRY_ORDER)
    first_seen = first_per_key(texts, ["id"], ENTRY_ORDER)
    return first_seen.select("id", "polled_at", article_terms()).join(
        known_sections, "id", "left"
    )


def train_section_model(train_df: DataFrame, path: str) -> None:
    """Fit a model that predicts ``known_section`` from ``terms`` and save it to a new directory.

    Complement naive Bayes (Rennie et al., ICML 2003) trains in a single pass and is robust to
    class imbalance.
    """
    label_indexer = StringIndexer(inputCol="known_section", outputCol="label")
    stages = [
        label_indexer,
        *tf_idf_stages(train_df),
        NaiveBayes(modelType="complement"),
    ]
    Pipeline(stages=stages).fit(train_df).save(path)


def predict_sections(articles: DataFrame, path: str) -> DataFrame:
    """Add ``predicted_section`` using the saved model. Predictions depend only on ``terms``."""
    label_indexer, *scoring_stages = PipelineModel.load(path).stages
    section = get(lit(list(label_indexer.labels)), col("prediction").cast("int"))
    scored = PipelineModel(scoring_stages).transform(articles)
    return scored.select(*articles.columns, section.alias("predicted_section"))


def section_classifier(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 2, 28)
) -> DataFrame:
    """Train on labelled articles first polled before ``train_before`` and classify all articles."""
    data = Dataset(spark, data_dir)
    is_training = col("known_section").isNotNull() & (
        utc_day(col("polled_at")) < train_before
    )
    labelled = labelled_articles(data["feed_entries"], data["feeds"])
    articles = materialize(labelled.withColumn("is_training", is_training))
    train_df = articles.filter("is_training")
    if train_df.isEmpty():
        predictions = articles.withColumn("predicted_section", lit(None).cast("string"))
    else:
        model_path = new_scratch_path(spark, "section-model")
        train_section_model(train_df, model_path)
        predictions = predict_sections(articles, model_path)
    return predictions.select("id", "known_section", "is_training", "predicted_section")
