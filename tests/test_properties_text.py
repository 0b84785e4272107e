"""Title-casing agrees with a plain statement of the rule on random text."""

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plantflow.functions.text import clean_title

ALPHABET = list("abcxyzABCXYZ0189 -'.\t") + list("áéíóúãõçÁÉÇÀüñ") + ["́", "̃"]


def reference_title(text: str) -> str:
    """Strip U+0020 at both ends; the first character of each run of letters
    and decimal digits is upper-cased, the rest of the run lower-cased."""
    out, in_word = [], False
    for ch in text.strip(" "):
        word_char = unicodedata.category(ch).startswith("L") or unicodedata.category(ch) == "Nd"
        out.append((ch.lower() if in_word else ch.upper()) if word_char else ch)
        in_word = word_char
    return "".join(out)


@settings(max_examples=1, deadline=None)
@given(st.lists(st.text(alphabet=ALPHABET, max_size=24), min_size=200, max_size=200))
def test_title_case_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r["t"] for r in df.select(clean_title(F.col("s")).alias("t")).collect()]
    assert got == [reference_title(t) for t in texts]
