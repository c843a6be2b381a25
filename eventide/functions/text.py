"""Tokenisers with JVM ``String.split`` semantics, as built-in expressions.

Spark's ``split`` keeps trailing empty strings; a JVM ``split`` drops them,
except that an empty input yields one empty token. Both tokenisers strip the
trailing delimiters first (``\\z`` anchors at the very end, unlike ``$``),
then split, which reproduces the JVM result:

* an empty line gives ``[""]``;
* a line made only of delimiters gives ``[]``;
* a leading delimiter gives a leading empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One whitespace character, as the JVM regex class \s: space, tab, line feed,
# vertical tab, form feed, carriage return.
WHITESPACE = r"\s"
# One character outside ASCII letters, digits and underscore (JVM \W).
NON_WORD_RUN = r"\W+"


def _split_jvm(text: Column, delimiter: str, trailing: str) -> Column:
    stripped = F.regexp_replace(text, trailing + r"\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter)))


def whitespace_tokens(text: Column) -> Column:
    """Tokens cut at each single whitespace character; case and punctuation kept."""
    return _split_jvm(text, WHITESPACE, r"\s+")


def normalised_tokens(text: Column) -> Column:
    """Lower-cased tokens cut at runs of non-word characters.

    Non-ASCII letters, apostrophes and hyphens separate words, so every token
    holds only ``a-z``, ``0-9`` and ``_``.
    """
    return _split_jvm(F.lower(text), NON_WORD_RUN, NON_WORD_RUN)
