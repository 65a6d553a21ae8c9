"""Text expressions for comparing names and types."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Maps lowercase accented Latin letters to their base letters using NFD decomposition.
_ACCENT_FOLDING_MAP = {
    letter: parts[0]
    for letter in map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    if letter.islower() and (parts := unicodedata.normalize("NFD", letter)) != letter
}


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name, collapse repeated spaces and trim it. Preserves accents and Unicode normalization form."""
    return trim(regexp_replace(lower(name), " {2,}", " "))


def fold_name(name: Column | str) -> Column:
    """Lowercase a name and strip accents, whether composed or decomposed."""
    without_marks = regexp_replace(lower(name), r"[̀-ͯ]", "")
    return translate(
        without_marks,
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )


def words(text: Column | str) -> Column:
    """Tokenize text into runs of letters, combining marks and digits."""
    return regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
