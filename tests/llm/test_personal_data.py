"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest

from feedloom.llm.personal_data import BASE_KINDS, find_personal_data, train_tagger
from feedloom.llm.queries import personal_data_report
from feedloom.llm.semi_markov import Lattice, SemiMarkovCrf
from feedloom.llm.span_features import Tokens
from tests.helpers import assert_same_rows, collect_records
from tests.llm.samples import EDGE_CASE_TEXTS, make_corpus, random_words

EXAMPLES_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"
RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def base_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn_sum = sum(
            sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    spans = [
        (kind, *match.span())
        for kind, pattern in RULES.items()
        for match in re.finditer(
            pattern, text if re.search("[0-9@]", text or "") else ""
        )
        if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def example(rng):
    def random_digits(n):
        return "".join(rng.choices("0123456789", k=n))

    kind, cue, value = rng.choice(
        [
            ("name", "Dr. ", " ".join(random_words(rng, rng.randint(1, 3))).title()),
            (
                "phone",
                "",
                f"({random_digits(3)}) {random_digits(3)}-{random_digits(4)}",
            ),
            (
                "national_id",
                "",
                f"{random_digits(3)}-{random_digits(2)}-{random_digits(4)}",
            ),
            ("email", "", "{} at {} dot org".format(*random_words(rng, 2))),
            ("birth_date", "born ", f"19{random_digits(2)}-03-14"),
            (None, "updated ", f"19{random_digits(2)}-03-14"),
            (None, "", random_digits(rng.randint(1, 4))),
        ]
    )
    prefix = " ".join([*random_words(rng, rng.randint(0, 5)), cue])
    text = " ".join([prefix + value, *random_words(rng, rng.randint(0, 5))])
    return text, [(kind, len(prefix), len(prefix) + len(value))] if kind else []


@pytest.fixture(scope="module")
def tagger(spark):
    rng = random.Random(0)
    rows = [example(rng) for _ in range(1500)] + [
        (None, None),
        ("", []),
        ("no anchor", None),
    ]
    return train_tagger(make_corpus(spark, rows, EXAMPLES_SCHEMA))


def enumerate_labellings(n_tokens, min_start=0):
    yield []
    for start in range(min_start, n_tokens):
        for end in range(start + 1, min(start + 2, n_tokens) + 1):
            for rest in enumerate_labellings(n_tokens, end):
                yield from ([(start, end, kind), *rest] for kind in range(2))


@pytest.mark.parametrize("seed", range(10))
def test_decoding_and_gradient_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    model = SemiMarkovCrf(2)
    spans = [
        (start, end) for start in range(5) for end in (start + 1, start + 2) if end <= 5
    ]
    lattice = Lattice(5, *np.array(spans).T, np.arange(len(spans))[:, None])
    model.weights[: len(spans)] = rng.normal(size=(len(spans), 2))
    model.touching = rng.normal(size=(2, 2))

    def count_features(labelling):
        counts = np.zeros((len(spans) + 2, 2))
        for n, (start, end, kind) in enumerate(labelling):
            counts[spans.index((start, end)), kind] += 1
            if n and labelling[n - 1][1] == start:
                counts[len(spans) + labelling[n - 1][2], kind] += 1
        return counts

    labellings = list(enumerate_labellings(5))
    feature_counts = np.array([count_features(labelling) for labelling in labellings])
    scores = (
        feature_counts * np.vstack([model.weights[: len(spans)], model.touching])
    ).sum(axis=(1, 2))
    assert model.decode(model.promising(lattice)) == labellings[scores.argmax()]

    _feature_ids, weight_grad, transition_grad = model.gradient(
        [(lattice, labellings[77])]
    )
    expected = feature_counts[77] - np.average(
        feature_counts, axis=0, weights=np.exp(scores)
    )
    assert np.vstack([weight_grad, transition_grad]) == pytest.approx(
        expected, abs=1e-6
    )


def test_predicts_exact_span_boundaries_and_kinds_on_held_out_data(spark, tagger):
    rng = random.Random(1)
    held_out = [example(rng) for _ in range(400)]
    docs_df = make_corpus(
        spark, [(n, text) for n, (text, _spans) in enumerate(held_out)]
    )
    is_correct = [
        [tuple(span.values())[:3] for span in row["spans"]]
        == held_out[row["doc_id"]][1]
        for row in collect_records(find_personal_data(docs_df, tagger))
    ]
    assert len(is_correct) == 400 and sum(is_correct) >= 388


def test_learns_case_insensitive_patterns_without_digits_or_at_signs(spark):
    rng, rows = random.Random(3), []
    for _ in range(200):
        for kind, cue, value in [
            ("email", "", "{}(at){}.net".format(*random_words(rng, 2))),
            ("name", "Signed ", " ".join(random_words(rng, 2)).title()),
            (None, "", " ".join(random_words(rng, 3))),
        ]:
            prefix = " ".join([*random_words(rng, rng.randint(0, 3)), cue])
            text = " ".join([prefix + value, *random_words(rng, rng.randint(0, 3))])
            rows.append(
                (text, [(kind, len(prefix), len(prefix + value))] if kind else [])
            )
    texts = [
        "contact: jane(at)example.net",
        "JANE(AT)EXAMPLE.NET",
        "signed Jane Miller",
        "so be",
    ]
    trained_tagger = train_tagger(make_corpus(spark, rows, EXAMPLES_SCHEMA))
    result_df = find_personal_data(
        make_corpus(spark, list(enumerate(texts))), trained_tagger
    ).orderBy("doc_id")
    redacted = [row["redacted"] for row in collect_records(result_df)]
    assert redacted == ["contact: [EMAIL]", "[EMAIL]", "signed [NAME]", None]


def test_pruning_preserves_all_viable_spans(tagger):
    rng = random.Random(4)
    weight_rng = np.random.default_rng(4)
    lines = [example(rng)[0] for _ in range(400)]
    tokens = Tokens("\n".join([*lines, " ".join(lines)]))
    random_model = SemiMarkovCrf(2)
    random_model.weights[:] = weight_rng.normal(-0.6, 1, random_model.weights.shape)
    random_model.touching[0, 1] = 2
    for model in (tagger.model, random_model):
        pruned_lattices, full_lattice = (
            list(tokens.pruned_lattices(model)),
            tokens.lattice(),
        )
        assert (
            0
            < sum(len(lattice.starts) for lattice in pruned_lattices)
            < len(full_lattice.starts)
        )
        assert [
            span for lattice in pruned_lattices for span in model.promising(lattice)
        ] == model.promising(full_lattice)


def test_multiline_tokens_and_features_match_per_line_results():
    text = "\n".join(
        [*filter(None, EDGE_CASE_TEXTS), "", " a_b\0٣²\x1c😀é1\xa0北京 ", "41 11-1"]
    )
    tokens = Tokens(text)
    expected = [match.span() for match in re.finditer(r"[^\W_]+|\S", text)]
    assert list(zip(tokens.starts, tokens.ends)) == expected
    per_line_features = np.concatenate(
        [Tokens(line).lattice().features for line in text.split("\n")]
    )
    assert np.array_equal(tokens.lattice().features, per_line_features)


def test_redacts_pii_at_end_of_long_text(spark, tagger):
    filler = "😀 word\n" + "plain word " * 30_000
    rows = [(1, f"{filler}ann@mail.example or Dr. Ann Lee said"), (2, "nothing here")]
    result_df = find_personal_data(make_corpus(spark, rows), tagger).select(
        "doc_id", "redacted"
    )
    assert dict(result_df.collect()) == {
        1: f"{filler}[EMAIL] or Dr. [NAME] said",
        2: None,
    }


def test_rule_based_spans_match_reference_regexes_and_are_always_retained(
    spark, tagger
):
    rng = random.Random(2)
    fragments = [
        "4111 1111-1111 1111",
        "+1 (555) 010-0199",
        "10.0.0.255",
        "a@b.example",
        "256",
        "007",
    ]
    fragments += [*"@.+- \n_😀٣", "x"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(600)),
    ]
    rows = [*enumerate(texts), (None, texts[-1]), (0, None)]
    actual = collect_records(personal_data_report(make_corpus(spark, rows), tagger))

    expected, serialized_spans = [], {}
    for doc_id, text in rows:
        spans = base_spans(text)
        serialized_spans[doc_id] = ["{}:{}:{}".format(*span) for span in spans]
        counts = {
            f"n_{kind}": [span[0] for span in spans].count(kind) for kind in BASE_KINDS
        }
        digest = hashlib.sha256(",".join(serialized_spans[doc_id]).encode()).hexdigest()
        expected.append({"doc_id": doc_id, **counts, "base_sha256": digest})
    assert all(
        set(row.pop("spans").split(",")) >= set(serialized_spans[row["doc_id"]])
        for row in actual
    )
    assert_same_rows(actual, expected)


def test_long_character_runs_take_linear_time(tagger):
    text = f"{'a' * 300_000} {'1' * 300_000} {'0' * 9000}1.2.3.4"
    assert [span[0] for span in tagger.spans(text) if span[3]] == ["ip"]


def test_untrained_tagger_returns_only_rule_based_spans(spark):
    untrained_tagger = train_tagger(make_corpus(spark, [], EXAMPLES_SCHEMA))
    assert untrained_tagger.spans("Dr. Lee, 10.0.0.1") == [("ip", 9, 17, True)]
    assert find_personal_data(make_corpus(spark, []), untrained_tagger).count() == 0
