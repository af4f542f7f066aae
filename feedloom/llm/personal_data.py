"""Detect personal data (PII) with regex rules and a semi-Markov CRF tagger.

The rules match well-formed e-mail addresses, IPv4 addresses, card numbers and international phone
numbers. The tagger learns any entity type labelled in its training data, such as obfuscated
addresses, local phone numbers, names and streets, and predicts span boundaries and types jointly.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, concat_ws, length, transform, xxhash64

from feedloom.functions.binding import register_module_by_value
from feedloom.llm.batches import (
    sizes_to_offsets,
    broadcast_with_class,
    slice_text_batches,
)
from feedloom.llm.corpus import doc_id, text_or_empty
from feedloom.llm.semi_markov import Lattice, Segment, SemiMarkovCrf
from feedloom.llm.span_features import Tokens, passes_luhn

# The lookbehinds do not affect the matches. They keep the search linear on long character runs.
_BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
BASE_KINDS = tuple(_BASE_PATTERNS)
_BASE_RULES = {kind: regex.compile(pattern) for kind, pattern in _BASE_PATTERNS.items()}
# Line prefilter: every pattern requires a digit or an at sign, and none matches a line break.
_RULE_LINE = re.compile(r"^[^\n0-9@]*+[0-9@].*", re.MULTILINE)
_SPAN = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("by_rule", pa.bool_()),
    ]
)
_FINDINGS_SCHEMA = """
    doc_id long, spans array<struct<kind string, start long, end long, by_rule boolean>>,
    redacted string
"""

Span = tuple[str, int, int, bool]


@dataclass
class Tagger:
    """A trained model, with ``kinds`` mapping its type indices to entity type names."""

    kinds: Sequence[str]
    model: SemiMarkovCrf

    def spans(self, text: str) -> list[Span]:
        """Return all rule matches, plus the best-scoring model spans that do not overlap them."""
        spans = list(_find_rule_spans(text))
        tokens = Tokens(text)
        starts, ends = tokens.starts, tokens.ends
        is_matched = np.zeros(len(tokens), bool)
        for _kind, start, end, _by_rule in spans:
            is_matched[ends.searchsorted(start, "right") : starts.searchsorted(end)] = (
                True
            )
        matched_cumsum = sizes_to_offsets(is_matched)
        candidates = [
            segment
            for lattice in tokens.pruned_lattices(self.model)
            for segment in self.model.promising(lattice)
            if matched_cumsum[segment[0]] == matched_cumsum[segment[1]]
        ]
        for start, end, kind in self.model.decode(candidates):
            spans.append(
                (self.kinds[kind], int(starts[start]), int(ends[end - 1]), False)
            )
        return sorted(spans, key=lambda span: (span[1], self.kinds.index(span[0])))


def train_tagger(
    examples: DataFrame, max_examples: int = 5_000, max_chars: int = 400
) -> Tagger:
    """Train a tagger on rows holding one line of ``text`` and all its ``spans`` (kind, start, end).

    Uses a deterministic sample of up to ``max_examples`` rows of at most ``max_chars`` code points.
    Null spans are treated as empty. With no examples, the tagger returns only rule matches.
    The model runs on all text, so the training data should include negative examples.
    """
    eligible = examples.filter(length("text") <= max_chars).select("text", "spans")
    sample = eligible.orderBy(xxhash64("text", "spans")).limit(max_examples).collect()
    sample_kinds = {span["kind"] for row in sample for span in row["spans"] or ()}
    kinds = (*BASE_KINDS, *sorted(sample_kinds - set(BASE_KINDS)))
    labelled = [
        _align_spans_to_tokens(row["text"], row["spans"] or (), kinds) for row in sample
    ]
    model = SemiMarkovCrf(len(kinds))
    model.fit([example for example in labelled if len(example[0].starts)])
    return Tagger(kinds, model)


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id``, ``spans`` and ``redacted`` text (null if no spans) for each input row.

    Each span has a ``kind``, ``start`` and exclusive ``end`` offsets in code points, and a
    ``by_rule`` flag. Spans are sorted by start, then kind. Only rule matches can overlap, and no
    span crosses a line break. Null or empty text has no spans. IDs are passed through unchanged,
    including nulls and duplicates. No shuffle is required.
    """
    broadcast_tagger = broadcast_with_class(docs.sparkSession, tagger)

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            spans = _spans_by_text(batch["text"], broadcast_tagger.value)
            redacted = [
                _redact(text, doc_spans)
                for text, doc_spans in zip(batch["text"], spans)
            ]
            columns = [
                batch["doc_id"],
                pa.array(spans, pa.list_(_SPAN)),
                pa.array(redacted, "str"),
            ]
            yield pa.record_batch(columns, ["doc_id", "spans", "redacted"])

    return docs.select(doc_id(), text_or_empty().alias("text")).mapInArrow(
        tag_batches, _FINDINGS_SCHEMA
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(formatted, ",")


def _spans_by_text(texts: pa.Array, tagger: Tagger) -> list[list[Span]]:
    """Return the spans of each text.

    Lines are tagged independently, so the texts can be joined with newlines and tagged in one call.
    """
    strings = texts.to_pylist()
    offsets = sizes_to_offsets([len(text) + 1 for text in strings]).tolist()
    spans: list[list[Span]] = [[] for _text in strings]
    for kind, start, end, by_rule in tagger.spans("\n".join(strings)):
        text_idx = bisect_right(offsets, start) - 1
        spans[text_idx].append(
            (kind, start - offsets[text_idx], end - offsets[text_idx], by_rule)
        )
    return spans


def _find_rule_spans(text: str) -> Iterator[Span]:
    for line in _RULE_LINE.finditer(text):
        for kind, rule in _BASE_RULES.items():
            for match in rule.finditer(line[0]):
                if _is_valid(kind, match[0]):
                    yield kind, line.start() + match.start(), line.start() + match.end(), True


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = "".join(filter(str.isdigit, value))
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def _redact(text: pa.Scalar, spans: list[Span]) -> str | None:
    if not spans:
        return None
    original, parts, cursor = text.as_py(), [], 0
    for kind, start, end, _by_rule in spans:
        if start >= cursor:
            parts += [original[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, original[cursor:]])


def _align_spans_to_tokens(
    text: str, spans: Sequence, kinds: Sequence[str]
) -> tuple[Lattice, list[Segment]]:
    """Return the line's lattice and its spans expanded to token boundaries."""
    tokens = Tokens(text)
    starts = tokens.ends.searchsorted(
        [span["start"] for span in spans], "right"
    ).tolist()
    ends = tokens.starts.searchsorted([span["end"] for span in spans]).tolist()
    return tokens.lattice(), list(
        zip(starts, ends, (kinds.index(span["kind"]) for span in spans))
    )


register_module_by_value(__name__)
