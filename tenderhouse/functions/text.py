"""String trimming, null placeholder handling and search term matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's own trim removes spaces only.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# Placeholders that upstream tools write for missing values.
NULL_STRINGS = ("", "None", "nan", "NaN")

# Accented uppercase Latin letters and their ASCII equivalents.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
UNACCENTED = "AAAAAACEEEEIIIINOOOOOUUUUY"

# SQL LIKE wildcards allowed in search terms, mapped to their regex equivalents.
WILDCARDS = {"%": ".*", "_": "."}


def _starts_with_visible_ascii(text: Column) -> Column:
    return text.between("!", "~")


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether ``text`` starts and ends with visible ASCII, as nearly all values do.

    Checking two bytes is several times cheaper than trimming, which decodes the whole string.
    """
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return _starts_with_visible_ascii(text) & last_byte.between(
        F.lit(b"!"), F.lit(b"~")
    )


def _to_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def _trim(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    text = _to_column(text)
    return F.when(_has_visible_ascii_ends(text), text).otherwise(_trim(text))


def normalize_whitespace(text: Column | str) -> Column:
    """Trim ``text`` and collapse each run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def fold(text: Column | str) -> Column:
    """Normalize ``text`` to single-spaced uppercase words without accents or punctuation."""
    unaccented = F.translate(
        F.regexp_replace(F.upper(text), r"\p{M}", ""), ACCENTED, UNACCENTED
    )
    return F.trim(F.regexp_replace(unaccented, r"[^\p{L}\p{N}]+", " "))


def is_blank(text: Column | str) -> Column:
    """Check whether ``text`` is null, empty or only whitespace."""
    text = _to_column(text)
    return text.isNull() | (~_starts_with_visible_ascii(text) & (_trim(text) == ""))


def text_or_null(text: Column | str, max_length: int | None = None) -> Column:
    """Trim ``text`` and truncate it to ``max_length`` characters; ``NULL_STRINGS`` become null."""
    text = _to_column(text)
    is_clean = _has_visible_ascii_ends(text) & (
        F.octet_length(text) > max(map(len, NULL_STRINGS))
    )
    trimmed = _trim(text)
    cleaned = F.when(~trimmed.isin(*NULL_STRINGS), trimmed)
    if max_length is not None:
        is_clean &= F.octet_length(text) <= max_length
        cleaned = F.substring(cleaned, 1, max_length)
    return F.when(is_clean, text).otherwise(cleaned)


def text_or_empty(text: Column | str) -> Column:
    return F.coalesce(text_or_null(text), F.lit(""))


def contains_term(text: Column | str, term: str) -> Column:
    """Check whether ``text`` contains ``term``, ignoring case but not accents.

    In the term, ``_`` matches one character and ``%`` matches zero or more. Everything else,
    including backslashes, is matched literally.
    """
    pattern = "".join(
        WILDCARDS.get(char) or _escape_regex_char(char) for char in term.strip("%")
    )
    return F.regexp_like(text, F.lit(f"(?ius){pattern}"))


def _escape_regex_char(char: str) -> str:
    return char if char.isalnum() else f"\\x{{{ord(char):x}}}"


def abbreviate(text: Column | str, max_length: int) -> Column:
    """Truncate ``text`` to ``max_length`` characters, appending an ellipsis if it was longer."""
    ellipsis = F.when(F.length(text) > max_length, "…").otherwise("")
    return F.concat(F.substring(text, 1, max_length), ellipsis)
