"""Text expressions: the training job's cleaning rule, lengths and class names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three deletions of the cleaning rule, applied in this order: links,
# mentions, then every character that is not an ASCII letter or whitespace.
LINK_PATTERN = r"http\S+"
MENTION_PATTERN = r"@\w+"
NON_LETTER_PATTERN = r"[^a-zA-Z\s]"


def clean_text(text) -> Column:
    """Delete links, mentions and non-letters; no trimming, lower-casing or collapsing."""
    t = F.col(text) if isinstance(text, str) else text
    for pattern in (LINK_PATTERN, MENTION_PATTERN, NON_LETTER_PATTERN):
        t = F.regexp_replace(t, pattern, "")
    return t


def code_points(text) -> Column:
    """Length in Unicode code points, counting markup and spaces; NULL stays NULL."""
    return F.length(F.col(text) if isinstance(text, str) else text)


def sentiment_name(label, upper: bool = False) -> Column:
    """1 is positive and anything else, NULL included, negative."""
    c = F.col(label) if isinstance(label, str) else label
    pos, neg = ("POSITIVE", "NEGATIVE") if upper else ("positive", "negative")
    return F.when(c == 1, F.lit(pos)).otherwise(F.lit(neg))
