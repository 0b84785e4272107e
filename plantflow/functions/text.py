"""Text cleaning expressions.

All of them stay inside Spark's JVM expressions (no Python UDF), so they are
code-generated and run where the data lies.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word ends after any character that is not a letter or a decimal digit.
_WORD_END = r"(?<=[^\p{L}\p{Nd}])"


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(c)


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits and
    lower-case the rest of the run.

    Any other character (punctuation, spaces, combining marks) is kept and
    ends the run, so ``d'água-viva`` becomes ``D'Água-Viva``. Spark's own
    ``initcap`` only starts words after spaces, so the text is split after
    every such character and each piece is capitalised on its own.
    """
    return F.array_join(F.transform(F.split(c, _WORD_END), F.initcap), "")


def clean_title(c: Column) -> Column:
    """Strip outer spaces, then title-case."""
    return title_case(strip_spaces(c))


def digits_only(c: Column) -> Column:
    """Keep only the characters 0-9, in order ('n/a' becomes '')."""
    return F.regexp_replace(c, "[^0-9]", "")


def clean_email(c: Column) -> Column:
    """Strip outer spaces, then lower-case."""
    return F.lower(strip_spaces(c))


def base_name(path: Column) -> Column:
    """The text after the last '/' of a path."""
    return F.substring_index(path, "/", -1)


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern``.

    Java's ``$`` also matches before a final line break, so the match is
    additionally anchored at the absolute end of input (``\\z``).
    """
    return c.rlike(f"^(?:{pattern})\\z")
