"""Tests for date and time functions. The malformed inputs are synthetic."""

from datetime import date

import pytest

from feedloom.functions import dates
from tests.helpers import evaluate, utc

PUBLICATION_TIMES = {
    "Mon, 03 Jun 2024 07:30:00 +0800": utc(2024, 6, 2, 23, 30),
    "Mon, 3 Jun 2024 07:30:00 +08:00": utc(2024, 6, 2, 23, 30),
    "FRI, 03 jUN 2024 07:30:00 gmt": utc(2024, 6, 3, 7, 30),
    "Thu, 29 Feb 2024 23:59:59 -0030": utc(2024, 3, 1, 0, 29, 59),
    "Thu, 01 Jan 1970 00:00:00 +18:00": utc(1969, 12, 31, 6),
    "Mon, 03 Jun 2024 07:30:00 -0000": utc(2024, 6, 3, 7, 30),
    "Mon, 03 Jun 2024 07:30:00 +1801": None,
    "Mon, 03 Jun 2024 07:30:00 +0860": None,
    "Mon, 03 Jun 2024 07:30:00 UTC": None,
    "Mon, 03 Jun 2024 07:30:00": None,
    "Mon, 03 Jun 2024 24:00:00 GMT": None,
    "Mon, 03 Jun 2024 07:30:60 GMT": None,
    "Mon, 31 Feb 2024 07:30:00 GMT": None,
    "Mon, 00 Feb 2024 07:30:00 GMT": None,
    "Mon, 03 Foo 2024 07:30:00 GMT": None,
    "Mon, 03 Jun 0000 07:30:00 GMT": None,
    "Xyz, 03 Jun 2024 07:30:00 GMT": None,
    "Mon,  03 Jun 2024 07:30:00 GMT": None,
    "Mon, 03 Jun 2024 07:30:00 GMT\n": None,
    "2024-06-03T07:30:00Z": None,
    "": None,
    None: None,
}


def test_publication_time(spark):
    actual = evaluate(spark, dates.publication_time, PUBLICATION_TIMES)
    assert dict(zip(PUBLICATION_TIMES, actual)) == PUBLICATION_TIMES


def test_day_and_hour_truncation_uses_utc(spark):
    timestamps = [
        utc(2024, 6, 2, 23, 59, 59, 999999),
        utc(1969, 12, 31, 23, 59, 59, 500000),
    ]
    assert evaluate(spark, dates.utc_day, timestamps, "timestamp") == [
        date(2024, 6, 2),
        date(1969, 12, 31),
    ]
    expected_hours = [utc(2024, 6, 2, 23), utc(1969, 12, 31, 23)]
    assert evaluate(spark, dates.utc_hour, timestamps, "timestamp") == expected_hours


def test_shift_date_text(spark):
    valid_cases = {
        "2024-03-01": "2024-02-29",
        "2024-3-1": "2024-02-29",
        "0999-01-01": "0998-12-31",
    }
    invalid_inputs = [
        "2024-02-30",
        " 2024-03-01",
        "2024-03-01\n",
        "2024-03-01T00:00",
        "24-3-1",
        "",
        None,
    ]
    actual = evaluate(
        spark,
        lambda text: dates.shift_date_text(text, -1),
        [*valid_cases, *invalid_inputs],
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("2024-06-03T07:30:00+08:00", "Sun, 02 Jun 2024 23:30:00 GMT"),
        ("2024-06-03T07:30:00.250Z", "Mon, 03 Jun 2024 07:30:00 GMT"),
        ("2024-06-03T07:30-0100", "Mon, 03 Jun 2024 08:30:00 GMT"),
        ("2024-06-03", "Mon, 03 Jun 2024 00:00:00 GMT"),
        ("2024-13-03", "2024-13-03"),
        ("soon", "soon"),
        (None, None),
    ],
)
def test_converts_iso_timestamps_to_rss_format(spark, text, expected):
    assert evaluate(spark, dates.iso_to_rss_time, [text]) == [expected]
