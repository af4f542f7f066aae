"""Tokenize multilingual articles and build TF-IDF feature vectors."""

from __future__ import annotations

from pyspark.ml import Estimator, Transformer
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    array_union,
    concat_ws,
    explode,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

from feedloom.functions.binding import let
from feedloom.functions.text import without_accents

# Feature hashing size limits. Beyond the maximum, terms collide but none are dropped.
MIN_DIMENSIONS, MAX_DIMENSIONS = 1 << 12, 1 << 18
_DIMENSIONS_PER_TERM = 4

_MARKUP = r"</?[A-Za-z][^<>]*>|&#?\w+;"
_WORD = r"[\p{L}\p{M}\p{N}&&[^\p{IsHan}]]+"
_HANZI_BIGRAM = r"(?=(\p{IsHan}{2}))"


def article_terms() -> Column:
    """Extract distinct lowercase terms from ``title`` and ``description``.

    Markup and accents are stripped. Hanzi are written without spaces, so they are tokenized as
    overlapping character bigrams.
    """
    plain_text = regexp_replace(concat_ws(" ", "title", "description"), _MARKUP, " ")
    terms = let(
        without_accents(plain_text),
        lambda text: array_union(
            regexp_extract_all(lower(text), lit(_WORD), 0),
            regexp_extract_all(text, lit(_HANZI_BIGRAM), 1),
        ),
    )
    return terms.alias("terms")


def tf_idf_stages(texts: DataFrame) -> list[Estimator | Transformer]:
    """Build pipeline stages that convert ``terms`` into L2-normalized TF-IDF ``features``."""
    [n_terms] = texts.select(explode("terms")).agg(approx_count_distinct("col")).first()
    target_size = 1 << (n_terms * _DIMENSIONS_PER_TERM).bit_length()
    n_features = min(max(target_size, MIN_DIMENSIONS), MAX_DIMENSIONS)
    return [
        HashingTF(
            inputCol="terms", outputCol="present", numFeatures=n_features, binary=True
        ),
        IDF(inputCol="present", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
    ]
