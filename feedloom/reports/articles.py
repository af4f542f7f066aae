"""Reader-facing article views and data quality checks on article ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    lit,
    row_number,
    sort_array,
    struct,
    unix_seconds,
    when,
    zeroifnull,
)

from feedloom.functions.dates import DAY_SECONDS, publication_time, utc_day
from feedloom.operators import ordered
from feedloom.operators.components import connected_components
from feedloom.operators.cursors import with_published_day
from feedloom.operators.dedup import first_per_key, last_per_key
from feedloom.operators.entries import (
    UNKNOWN_SECTION,
    filter_non_null_ids,
    with_section,
)
from feedloom.operators.skew import salted_join
from feedloom.schemas import ENTRY_ORDER
from feedloom.sources.dataset import Dataset
from feedloom.workspace import materialize, scratch


def article_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article with its publication timestamp and source feed statistics."""
    data = Dataset(spark, data_dir)
    entries = filter_non_null_ids(data["feed_entries"])
    per_feed = entries.groupBy("id", "feed").agg(
        F.min("polled_at").alias("first_seen_at"),
        F.max("polled_at").alias("last_seen_at"),
    )
    feed_stats = (
        with_section(per_feed, data["feeds"], keys_from=entries)
        .groupBy("id")
        .agg(
            count("*").alias("n_feeds"),
            sort_array(collect_set("section_name")).alias("sections"),
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("last_seen_at"),
        )
    )
    return (
        data["stored_articles"]
        .join(feed_stats, "id", "left")
        .select(
            "id",
            "title",
            "link",
            publication_time(col("published")).alias("published_at"),
            zeroifnull("n_feeds").alias("n_feeds"),
            coalesce("sections", array()).alias("sections"),
            "first_seen_at",
            "last_seen_at",
        )
    )


def latest_headlines(
    spark: SparkSession, data_dir: str, per_feed: int = 10
) -> DataFrame:
    """Return the latest version of each feed's newest articles, excluding future-dated ones."""
    entries = filter_non_null_ids(Dataset(spark, data_dir)["feed_entries"])
    headlines = entries.select("feed", "id", "title", "link", "published", *ENTRY_ORDER)
    # Spark also applies the rank limit before the shuffle, so large feeds do not skew this window.
    rank_window = Window.partitionBy("feed").orderBy(desc("published_at"), "id")
    return (
        last_per_key(headlines, ["feed", "id"], ENTRY_ORDER)
        .withColumn("published_at", publication_time(col("published")))
        .filter(utc_day(col("published_at")) <= utc_day(col("polled_at")))
        .withColumn("headline_rank", row_number().over(rank_window))
        .filter(col("headline_rank") <= per_feed)
        .select("feed", "headline_rank", "id", "title", "link", "published_at")
    )


def daily_section_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct articles by publication date and section, with subtotals and a grand total."""
    data = Dataset(spark, data_dir)
    entries = filter_non_null_ids(data["feed_entries"])
    day = col("published_day")
    section = col("section_name")
    day_struct = when(day.isNotNull(), struct(*ENTRY_ORDER, day))
    per_feed = (
        with_published_day(entries)
        .groupBy("id", "feed")
        .agg(F.min(day_struct).alias("dating"))
    )
    articles = (
        with_section(per_feed, data["feeds"], UNKNOWN_SECTION, keys_from=entries)
        .groupBy("id")
        .agg(F.min("dating").alias("dating"), collect_set(section).alias("sections"))
        .filter(col("dating").isNotNull())
    )
    # As in a cube, null means all days or all sections, so plain counts also give distinct totals.
    days = array("dating.published_day", lit(None))
    counts = (
        articles.withColumn("published_day", explode(days))
        .withColumn("section_name", explode(array_append("sections", lit(None))))
        .groupBy(day, section)
        .agg(count("*").alias("n"))
    )
    # Union a zero count so the grand total row exists even when there are no articles.
    zero_total = spark.sql("SELECT 0L AS n")
    grain = (
        when(day.isNotNull() & section.isNotNull(), "day_section")
        .when(day.isNotNull(), "day")
        .when(section.isNotNull(), "section")
        .otherwise("total")
    )
    return (
        counts.unionByName(zero_total, allowMissingColumns=True)
        .groupBy(day, section)
        .agg(F.sum("n").alias("n_articles"))
        .select(grain.alias("grain"), day, section, "n_articles")
    )


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the seconds from publication to first poll, per section."""
    data = Dataset(spark, data_dir)
    entries = filter_non_null_ids(data["feed_entries"]).select(
        "feed", "id", "published", *ENTRY_ORDER
    )
    delay_seconds = unix_seconds("polled_at") - unix_seconds(
        publication_time(col("published"))
    )
    first_entries = first_per_key(entries, ["feed", "id"], ENTRY_ORDER)
    delays = first_entries.select("feed", delay_seconds.alias("delay"))

    delay, n = col("delay"), col("n")
    n_non_negative = when(delay >= 0, n).otherwise(0)
    section_delays = with_section(
        delays, data["feeds"], UNKNOWN_SECTION, keys_from=entries
    )
    histogram = materialize(
        section_delays.groupBy("section_name", delay).agg(count("*").alias("n"))
    )
    histogram = histogram.filter(delay.isNotNull())
    totals = histogram.groupBy("section_name").agg(
        F.sum(n_non_negative).alias("n_delays")
    )
    cumulative_counts = ordered.with_running_aggregates(
        histogram, ["section_name"], ["delay"], n_shorter=ordered.total(n_non_negative)
    )

    def percentile(percent: int) -> Column:
        reaches_rank = (col("n_shorter") + n) * 100 >= col("n_delays") * percent
        return F.min(when((delay >= 0) & reaches_rank, delay))

    return (
        salted_join(cumulative_counts, totals, ["section_name"], keys_from=histogram)
        .groupBy("section_name", "n_delays")
        .agg(
            F.sum(n - n_non_negative).alias("n_negative"),
            F.sum(when(delay > DAY_SECONDS, n).otherwise(0)).alias("n_over_one_day"),
            percentile(50).alias("p50_seconds"),
            percentile(95).alias("p95_seconds"),
            percentile(100).alias("max_seconds"),
        )
    )


def id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with multiple links, where deduplicating by primary key may drop other articles."""
    data = Dataset(spark, data_dir)
    stored = data["stored_articles"]
    entries = data["feed_entries"].select("id", "link", "title", "feed")
    entries_with_link = filter_non_null_ids(entries).filter(col("link") != "")
    # Collisions are rare, so find them with a cheap min/max check before counting distinct values.
    collision_flags = entries_with_link.groupBy("id").agg(
        (F.min("link") != F.max("link")).alias("collides")
    )
    colliding_ids = materialize(collision_flags.filter("collides").select("id"))
    collisions = materialize(
        salted_join(entries_with_link, colliding_ids, ["id"], "left_semi").distinct()
    )
    article_links = stored.select("id", "link")
    stored_links = salted_join(
        article_links, collisions.select("link").distinct(), ["link"], "left_semi"
    )
    stored_links = stored_links.select("link", lit(True).alias("is_stored")).distinct()
    unstored_link = when(col("is_stored").isNull(), col("link"))
    counts = (
        salted_join(collisions, stored_links, ["link"], "left")
        .groupBy("id")
        .agg(
            count_distinct("link").alias("n_links"),
            count_distinct("title").alias("n_titles"),
            count_distinct("feed").alias("n_feeds"),
            count_distinct(unstored_link).alias("n_unstored_links"),
        )
    )
    stored_link = col("link").alias("stored_link")
    return counts.join(article_links, "id", "left").select(
        "id", "n_links", "n_titles", "n_feeds", stored_link, "n_unstored_links"
    )


def article_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ids that refer to the same article, using connected components over shared links."""
    entries = Dataset(spark, data_dir)["feed_entries"]
    id_links = materialize(
        entries.filter(col("id") != "").select("id", "link").distinct()
    )
    non_empty_links = id_links.filter(col("link") != "")
    # An edge from each id to its link's minimum id gives the same components as all pairwise edges.
    link_min_ids = non_empty_links.groupBy("link").agg(
        F.min("id").alias("neighbour"), count("*").alias("n_ids")
    )
    edges = salted_join(
        non_empty_links, link_min_ids.filter(col("n_ids") > 1), ["link"]
    )
    with scratch(spark) as checkpoint:
        labels = connected_components(
            edges.select(col("id").alias("node"), "neighbour"), checkpoint
        )
        groups = labels.groupBy("label").agg(
            F.min("node").alias("lowest"), count("*").alias("n")
        )
        members = materialize(salted_join(labels, groups, ["label"]).drop("label"))
    ids = id_links.select("id").distinct()
    return ids.join(members, col("id") == col("node"), "left").select(
        "id",
        coalesce("lowest", "id").alias("group_id"),
        coalesce("n", lit(1)).alias("group_size"),
    )
