"""Text expressions: ASCII clean-up, snippets, blank detection, numeric ids, domains.

All are built-in Spark expressions, evaluated inside whole-stage code generation. Lengths and
substrings count Unicode code points, so a character above U+FFFF counts once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space by the tokenizer and the blank-value profile:
# space, tab, line feed, carriage return, vertical tab and form feed. Patterns end in \z: $ would
# also match before a final U+0085, U+2028 or U+2029.
WHITESPACE_CLASS = "[ \\t\\n\\r\\x0B\\f]"
SNIPPET_LENGTH = 200
ELLIPSIS = "..."


def strip_non_ascii(text: Column) -> Column:
    """Delete every character above U+007F; ASCII control characters stay; NULL stays NULL."""
    return F.regexp_replace(text, "[^\\x00-\\x7F]", "")


def strip_non_ascii_tokens(tokens: Column) -> Column:
    """The same for each token of an array; emptied tokens stay in place."""
    return F.transform(tokens, strip_non_ascii)


def snippet(text: Column, max_length: int = SNIPPET_LENGTH) -> Column:
    """First ``max_length`` code points plus ``...`` when longer, else the text unchanged."""
    return (F.when(F.char_length(text) > max_length,
                   F.concat(F.substring(text, 1, max_length), F.lit(ELLIPSIS)))
            .otherwise(text))


def is_blank(text: Column) -> Column:
    """Non-empty and made only of the six white-space characters."""
    return (F.length(text) > 0) & text.rlike(f"^{WHITESPACE_CLASS}+\\z")


def numeric_id_order(text: Column) -> list[Column]:
    """Sort keys that order digit strings as numbers, whatever their length.

    Leading zeros are ignored; a shorter digit string is a smaller number; equal lengths
    compare as text. Two keys are returned: the length and the digits.
    """
    digits = F.regexp_replace(text, "^0+(?=.)", "")
    return [F.length(digits), digits]


def normalise_domain(domain: Column) -> Column:
    """Lower-case a host and remove one leading ``www.``."""
    return F.regexp_replace(F.lower(domain), "^www\\.", "")


def pair_digest(title: Column, content: Column) -> Column:
    """SHA-256 of the pair's JSON form (which keeps NULL and the empty text apart)."""
    return F.sha2(F.to_json(F.struct(title.alias("t"), content.alias("c"))), 256)


def prediction_text(prediction: Column) -> Column:
    """The prediction as integer text: ``0``, ``1``, or the empty string when NULL."""
    return F.coalesce(prediction.cast("bigint").cast("string"), F.lit(""))
