"""String comparison and text folding, all as built-in Spark column expressions.

:func:`fold` lower-cases, drops combining marks and maps composed letters to their base
letter, so composed and decomposed forms of a word are the same.  Account keys (usernames,
emails) compare by the folded string without trailing spaces; leading and inner spaces
count, and so do letters that merely look alike.  Keys are folded only while comparing; the
stored strings are returned untouched.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default full-text stopword list of the original database's search index.
STOPWORDS = (
    "a about an are as at be by com de en for from how i in is it la of on or that the "
    "this to und was what when where who will with www"
).split()

MIN_TERM_CHARS = 3
MAX_TERM_CHARS = 84
TOKEN_PATTERN = r"[\p{L}\p{N}_]+"


def valid_status(col: Column | str) -> Column:
    """Friendship status is pending or accepted, ignoring case and trailing spaces."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c)).isin("pending", "accepted")


def _base_letter_map() -> tuple[str, str]:
    """Precomposed letters and their base letters, derived from Unicode decompositions."""
    src, dst = [], []
    for cp in [*range(0x00C0, 0xD800), *range(0xF900, 0x10000)]:
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if len(decomposed) > 1 and all(unicodedata.category(m).startswith("M") for m in decomposed[1:]):
            src.append(ch)
            dst.append(decomposed[0].lower())
    # Letters with a stroke have no decomposition but fold to their base letter.
    for ch, base in (("đ", "d"), ("Đ", "d")):
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


_FROM, _TO = _base_letter_map()


def fold(col: Column | str) -> Column:
    """Lower-case, accent-free form of a text column (ß becomes ss)."""
    c = F.col(col) if isinstance(col, str) else col
    stripped = F.regexp_replace(F.lower(c), r"\p{M}+", "")
    return F.replace(F.translate(stripped, _FROM, _TO), F.lit("ß"), F.lit("ss"))


def account_key(col: Column | str) -> Column:
    """What usernames and emails are compared by, for equality, joins and grouping."""
    return F.rtrim(fold(col))


def tokens(col: Column | str) -> Column:
    """Array of tokens (maximal runs of letters, digits, underscore) of the folded text."""
    return F.regexp_extract_all(fold(col), F.lit(TOKEN_PATTERN), F.lit(0))


def is_term(token: Column, stopwords=STOPWORDS, min_chars: int = MIN_TERM_CHARS,
            max_chars: int = MAX_TERM_CHARS) -> Column:
    """A token is indexed when its length is in range and it is not a stopword."""
    n = F.char_length(token)
    return (n >= min_chars) & (n <= max_chars) & ~token.isin(list(stopwords))
