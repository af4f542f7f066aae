"""Text predicates, content digests and accent folding, using only built-in expressions."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    translate,
    unhex,
    when,
)

# Latin letters that Unicode does not decompose, and their usual ASCII equivalents.
_LIGATURES = {"ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE"}
_STROKED_LETTERS = {"ø": "o", "Ø": "O", "ł": "l", "Ł": "L", "đ": "d", "Đ": "D"}

_LATIN_BLOCKS = (range(0x00C0, 0x0250), range(0x1E00, 0x1F00))
_COMBINING_MARKS = range(0x0300, 0x0370)


def has_non_ascii(text: Column) -> Column:
    """Check whether the text contains a character above U+007F. Return false for null."""
    return coalesce(octet_length(text) != length(text), lit(False))


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def digest(fields: Sequence[str]) -> Column:
    """Hash text fields with SHA-256, to compare versions without shuffling their text.

    The comparison is null-safe: null equals null and differs from the empty string.
    """
    lengths = [
        coalesce(octet_length(field), lit(-1)).cast("string") for field in fields
    ]
    return unhex(sha2(concat_ws(",", *lengths, *fields), 256))


def without_accents(text: Column) -> Column:
    """Fold Latin letters to ASCII and drop combining marks; leave other characters unchanged."""
    letter_map = _base_letters() | _STROKED_LETTERS
    # translate deletes characters that have no replacement, which removes the combining marks.
    marks = "".join(map(chr, _COMBINING_MARKS))
    folded = translate(text, "".join(letter_map) + marks, "".join(letter_map.values()))
    for ligature, replacement in _LIGATURES.items():
        folded = replace(folded, lit(ligature), lit(replacement))
    return when(has_non_ascii(text), folded).otherwise(text)


def _base_letters() -> dict[str, str]:
    accented = map(chr, chain(*_LATIN_BLOCKS))
    bases = {letter: unicodedata.normalize("NFD", letter)[0] for letter in accented}
    return {
        letter: base for letter, base in bases.items() if base in string.ascii_letters
    }
