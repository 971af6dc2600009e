"""Whether a declared postcode is written inside an address text.

Postcodes are keyed in many ways: ``SW1A 2AA``, ``sw1a2aa``, ``SW1A-2AA``.  The
text may split or join them differently again.  Both sides are reduced to
normalised tokens; the postcode counts as present when the concatenation of
its tokens equals the concatenation of one consecutive run of whole text
tokens (a single token, or the same tokens in sequence, are special cases).

The test is one native regular-expression match per row, so it runs inside
whole-stage code generation with no explode, join or shuffle: the postcode
``sw1a 2aa`` becomes the pattern `` s ?w ?1 ?a ?2 ?a ?a `` matched against the
text tokens joined by single spaces and padded with one space at each end.
Tokens contain only letters, marks and digits, so they carry no regular
expression syntax, and the padding spaces pin both ends to token boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from placewise.functions.text import address_tokens

NO_POSTCODE = "no_postcode"
NO_TEXT = "no_text"
FOUND = "found"
MISSING = "missing"


def _run_pattern(tokens: Column) -> Column:
    """Regex matching any run of whole tokens whose concatenation is ``tokens``'s."""
    joined = F.array_join(tokens, "")
    # An optional single space between every two characters lets a match cross
    # a token boundary anywhere inside the postcode.
    spaced = F.regexp_replace(joined, r"(?<=.)(?=.)", " ?")
    return F.concat(F.lit(" "), spaced, F.lit(" "))


def postcode_status(postcode: Column | str, text: Column | str) -> Column:
    """``no_postcode``, ``no_text``, ``found`` or ``missing`` for each row."""
    p = address_tokens(postcode)
    t = address_tokens(text)
    padded_text = F.concat(F.lit(" "), F.array_join(t, " "), F.lit(" "))
    return (
        F.when(F.coalesce(F.array_size(p), F.lit(0)) == 0, F.lit(NO_POSTCODE))
        .when(F.coalesce(F.array_size(t), F.lit(0)) == 0, F.lit(NO_TEXT))
        .when(F.regexp_like(padded_text, _run_pattern(p)), F.lit(FOUND))
        .otherwise(F.lit(MISSING))
    )


def py_postcode_status(postcode: str | None, text: str | None) -> str:
    """Brute-force statement of the same rule, for tests."""
    from placewise.functions.text import py_tokens

    p = py_tokens(postcode) or []
    t = py_tokens(text) or []
    if not p:
        return NO_POSTCODE
    if not t:
        return NO_TEXT
    target = "".join(p)
    for i in range(len(t)):
        for j in range(i + 1, len(t) + 1):
            if "".join(t[i:j]) == target:
                return FOUND
    return MISSING
