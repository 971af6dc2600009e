"""Address text normalisation and tokenisation as native Spark column expressions.

Everything here compiles to JVM expressions (regular expressions, ``lower``),
so it stays inside whole-stage code generation and never leaves the executor
JVM.  The Python counterparts at the bottom define the same semantics for the
few places that run inside Python workers and for tests.
"""

from __future__ import annotations

import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's ``str.strip()`` / ``str.isspace()`` treat as white
# space: tab, line feed, vertical tab, form feed, carriage return, the four
# information separators U+001C-U+001F, space, next line U+0085, no-break space
# U+00A0, ogham space mark U+1680, the en/em/thin/hair spaces U+2000-U+200A,
# line and paragraph separators U+2028/U+2029, narrow no-break space U+202F,
# medium mathematical space U+205F and ideographic space U+3000.  Zero-width
# space U+200B, the byte-order mark U+FEFF and U+180E are not white space.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
)

# A token is a maximal run of Unicode letters, combining marks and digits.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_OUTER_WHITESPACE = rf"\A{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+\z"
_INNER_WHITESPACE = rf"{WHITESPACE_CLASS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL."""
    return F.regexp_replace(_col(c), _OUTER_WHITESPACE, "")


def normalize(c: Column | str) -> Column:
    """Strip outer Unicode white space, then lower-case. Inner text is unchanged."""
    return F.lower(strip_unicode(c))


def squeeze_whitespace(c: Column | str) -> Column:
    """Replace every run of Unicode white space with one ASCII space."""
    return F.regexp_replace(_col(c), _INNER_WHITESPACE, " ")


def tokenize(c: Column | str) -> Column:
    """Tokens of already-normalised text as ``array<string>``.

    NULL text gives NULL; text without letters or digits gives an empty array.
    """
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def address_tokens(c: Column | str) -> Column:
    """Tokens of raw address text: normalise, then tokenise."""
    return tokenize(normalize(c))


def address_words(c: Column | str) -> Column:
    """The tokens of raw address text joined by single spaces; they are its own tokens again."""
    return F.array_join(address_tokens(c), " ")


def blank_to_null(c: Column | str) -> Column:
    """Normalised-upper form used for country hints: strip, upper-case, blank -> NULL."""
    s = F.upper(strip_unicode(c))
    return F.when(s != "", s)


# --- Python reference semantics (used inside Python workers and in tests) ---

_TOKEN_RE = regex.compile(TOKEN_PATTERN)
_INNER_RE = regex.compile(_INNER_WHITESPACE)


def py_normalize(text: str | None) -> str | None:
    return None if text is None else text.strip().lower()


def py_tokens(text: str | None) -> list[str] | None:
    n = py_normalize(text)
    return None if n is None else _TOKEN_RE.findall(n)


def py_squeeze(text: str) -> str:
    return _INNER_RE.sub(" ", text)
