"""Character-by-character transliteration of any script to ASCII.

The lookup table is built once per process from the ICU library that ships with Spark.
Spark has no built-in that maps one character to several, so the lookup is a pandas UDF, and
only strings that contain a non-ASCII character are sent to it.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, pandas_udf, when

from feedloom.functions.text import has_non_ascii

# Conventional English romanisations of Cyrillic letters that ICU distinguishes only by an accent.
_CYRILLIC = {
    "ё": "io",
    "є": "ie",
    "ж": "zh",
    "ї": "yi",
    "й": "i",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "'",
    "ю": "iu",
    "я": "ia",
}
# Overrides for symbols and letters common in news text that ICU skips or maps misleadingly.
_SYMBOLS = {
    "£": "GBP",
    "¥": "JPY",
    "\N{SOFT HYPHEN}": "",
    "°": "deg",
    "·": ".",
    "Ə": "E",
    "ə": "e",
    "‚": "'",
    "„": '"',
    "€": "EUR",
}

_ICU_TRANSFORM = "Any-Latin; Latin-ASCII; NFKD; Any-Latin; Latin-ASCII"
_CHARACTERS_PER_CALL = 500
_PINYIN_RULE = re.compile(r"^\[(.+)\] > (.+);$", re.MULTILINE)
# Unicode noncharacters that delimit syllables, so a space can be inserted between adjacent ones.
_SYLLABLE_START = "\ufdd0"
_SYLLABLE_END = "\ufdd1"
_UNMAPPED_CHARACTERS = re.compile(f"[^\\x00-\\x7f{_SYLLABLE_START}{_SYLLABLE_END}]+")


def to_ascii(text: Column) -> Column:
    """Strip accents, romanise other scripts and drop unmapped characters, such as emoji.

    ``Café`` gives ``Cafe``, ``Москва`` gives ``Moskva`` and ``北京`` gives ``bei jing``.
    """
    table = _build_transliteration_table()

    def transliterate_string(value: str) -> str:
        translated = _UNMAPPED_CHARACTERS.sub("", value.translate(table))
        spaced = translated.replace(_SYLLABLE_END + _SYLLABLE_START, " ")
        return spaced.encode("ascii", "ignore").decode("ascii")

    @pandas_udf("string")
    def transliterate(texts: pd.Series) -> pd.Series:
        return texts.map(transliterate_string, na_action="ignore")

    return coalesce(transliterate(when(has_non_ascii(text), text)), text)


@cache
def _build_transliteration_table() -> dict[int, str]:
    """Map code points to ASCII strings. The table size is bounded by Unicode, not by the data."""
    icu = SparkSession.active()._jvm.com.ibm.icu.text.Transliterator
    uppercase = {
        letter.upper(): latin.capitalize() for letter, latin in _CYRILLIC.items()
    }
    table = (
        _build_romanisation_map(icu)
        | _build_pinyin_map(icu)
        | _CYRILLIC
        | uppercase
        | _SYMBOLS
    )
    return {
        ord(character): replacement
        for character, replacement in table.items()
        if replacement
    }


def _build_romanisation_map(icu) -> dict[str, str]:
    """Transliterate each assigned character individually with ICU, excluding hanzi."""
    transliterator = icu.getInstance(_ICU_TRANSFORM)
    characters = [
        character
        for character in map(chr, range(0x80, sys.maxunicode + 1))
        if (name := unicodedata.name(character, ""))
        and not name.startswith("CJK UNIFIED")
    ]
    table = {}
    for start in range(0, len(characters), _CHARACTERS_PER_CALL):
        chunk = characters[start : start + _CHARACTERS_PER_CALL]
        romanised = _fold_to_ascii(transliterator.transliterate("\n".join(chunk)))
        table.update(zip(chunk, romanised.split("\n"), strict=True))
    return table


def _build_pinyin_map(icu) -> dict[str, str]:
    """Map each hanzi to toneless pinyin. Parsing ICU's rules is far faster than applying them."""
    rules = _PINYIN_RULE.findall(icu.getInstance("Han-Latin").toRules(False))
    return {
        chr(code_point): _SYLLABLE_START + _fold_to_ascii(syllable) + _SYLLABLE_END
        for hanzi, syllable in rules
        for first, last in re.findall("(.)(?:-(.))?", hanzi)
        for code_point in range(ord(first), ord(last or first) + 1)
    }


def _fold_to_ascii(text: str) -> str:
    return unicodedata.normalize("NFD", text).encode("ascii", "ignore").decode("ascii")
