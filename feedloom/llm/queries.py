"""Run the corpus operators on a dataset directory with production settings and compact output.

Reports contain digests in place of texts, token IDs and secrets, so runs are cheap to compare and
no sensitive content is exposed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from feedloom.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    token_counts,
    warc,
)
from feedloom.llm.corpus import read_table
from feedloom.llm.forest import Forest
from feedloom.llm.word_memo import tokenizer_path
from feedloom.workspace import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token checksum."""
    pieces = packing.tokenize_into_pieces(docs, tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def personal_data_report(docs: DataFrame, tagger: personal_data.Tagger) -> DataFrame:
    """Return each document's rule match counts, a digest of those matches, and all its spans."""
    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    kinds = rule_spans["kind"]
    return personal_data.find_personal_data(docs, tagger).select(
        "doc_id",
        *(
            (_size(kinds) - _size(array_remove(kinds, kind))).alias(f"n_{kind}")
            for kind in personal_data.BASE_KINDS
        ),
        sha2(personal_data.format_spans(rule_spans), 256).alias("base_sha256"),
        personal_data.format_spans(col("spans")).alias("spans"),
    )


def secrets_report(docs: DataFrame, forest: Forest, dictionary: DataFrame) -> DataFrame:
    """Return the offsets, digest, score and classification of each candidate secret."""
    return secret_scan.scan_secrets(docs, forest, dictionary).select(
        "doc_id",
        "start",
        (col("start") + length("value")).alias("end"),
        sha2("value", 256).alias("value_sha256"),
        F.round("score", 4).alias("score"),
        "is_secret",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines; return each document's line counts and a digest of its remaining text."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("row.doc_id", "n_lines", "n_dropped", digest)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as deduplicated WARC files, read them back and return the record index."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_archives(read_table(spark, data_dir, "pages"), warc_dir)
    index = warc.resolve_revisits(warc.read_archives(spark, warc_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes, tokens, and code points that fit within the token limit."""
    docs = read_table(spark, data_dir, "documents")
    prefix_tokens = col("prefix_tokens")
    return token_counts.count_prefix_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ).select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        token_counts.total_tokens(prefix_tokens).alias("n_tokens"),
        (token_counts.total_tokens(prefix_tokens) > TOKEN_LIMIT).alias("over_limit"),
        token_counts.longest_prefix(prefix_tokens, TOKEN_LIMIT).alias(
            "chars_within_limit"
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark overlap by matched words and benchmark items."""
    contamination = decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        _size("hit_words").alias("n_hit"),
        _size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (_size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the retained copy."""
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    verdicts = quality.evaluate_quality(read_table(spark, data_dir, "documents"))
    statistics = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distance = F.round("distance", 3).alias("distance")
    return verdicts.select("doc_id", *statistics, "base_failed", "kept", distance)


def _size(array: Column | str) -> Column:
    return size(array).cast("long")
