from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.functions.text import digest, is_blank, without_accents
from feedloom.functions.transliterate import to_ascii
from tests.helpers import evaluate

TRANSLITERATIONS = {
    "Café Café ß œ ø ł Æ": "Cafe Cafe ss oe o l AE",
    "Москва, Щука и Южный": "Moskva, Shchuka i Iuzhnyi",
    "北京": "bei jing",
    "北京😀上海": "bei jing shang hai",
    "绿女𠀀": "lu nu he",
    "Αθήνα": "Athena",
    "“a” ‘b’ – c…\xa0d": "\"a\" 'b' - c... d",
    "a😀b": "ab",
    "😀": "",
    " \t\n": " \t\n",
    "": "",
    None: None,
}


def test_to_ascii(spark):
    assert (
        dict(zip(TRANSLITERATIONS, evaluate(spark, to_ascii, TRANSLITERATIONS)))
        == TRANSLITERATIONS
    )


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=40, max_size=60))
def test_to_ascii_returns_ascii_and_is_idempotent(spark, texts):
    transliterated = evaluate(spark, to_ascii, texts)
    assert all(text.isascii() for text in transliterated)
    assert evaluate(spark, to_ascii, transliterated) == transliterated


def test_long_strings_are_fully_converted(spark):
    text = "é" * 200_000 + "ß"
    assert evaluate(spark, to_ascii, [text]) == evaluate(spark, without_accents, [text])
    assert evaluate(spark, to_ascii, [text]) == ["e" * 200_000 + "ss"]


def test_without_accents_preserves_non_latin_scripts(spark):
    folded = {
        "é é Ǻ ệ": "e e A e",
        "ßæÆœŒøØłŁđĐ": "ssaeAEoeOEoOlLdD",
        "": "",
        None: None,
    }
    unchanged = ["й ё 北京 😀 × þ ǽ “x”"]
    assert evaluate(spark, without_accents, [*folded, *unchanged]) == [
        *folded.values(),
        *unchanged,
    ]


def test_is_blank(spark):
    blank = [None, "", " \t\r\n"]
    non_blank = ["\xa0", " a"]
    assert evaluate(spark, is_blank, blank + non_blank) == [
        True,
        True,
        True,
        False,
        False,
    ]


def test_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    distinct_rows = [
        (None, None),
        (None, ""),
        ("", None),
        ("ab", ""),
        ("a", "b"),
        ("null", None),
    ]
    df = spark.createDataFrame(distinct_rows * 2, "a string, b string")
    assert df.select(digest(["a", "b"])).distinct().count() == len(distinct_rows)
