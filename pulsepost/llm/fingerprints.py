"""Fingerprints of documents as hash trees over pieces, paragraphs and sections.

A paragraph is a line. Its leaves are pieces of up to five words that end with a
sentence at the latest. A section ends after a paragraph whose hash says so, one
in eight, so an edit moves the borders next to it only. The hash of a branch is
made from the hashes below it; the root stands for the whole text.

A fingerprint is written as ``root/section paragraph.leaf.leaf paragraph.leaf/section
...``. Two texts are equal if their roots are. Otherwise branches that only one of
them has show where they differ, without either text at hand.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to four words that don't end a sentence, with the space behind them, and one more word.
PIECE = r"(?:\S++(?<![.!?])\s++){0,4}\S++\s*+|\s++"
#: Hexadecimal digits written for a leaf and for a paragraph. Parents are made from full hashes.
LEAF, PARAGRAPH = 6, 16
#: A section ends after a paragraph whose hash starts with one of these.
ENDS = ("0", "1")


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _paragraph(line: Column) -> Column:
    """The full hash of a paragraph, its leaves, and the end of its section if that is here."""
    leaves = F.transform(F.regexp_extract_all(line, F.lit(PIECE), F.lit(0)), F.md5)

    def written(hashes: Column) -> Column:
        own = F.md5(F.array_join(hashes, ""))
        short = F.array_join(F.transform(hashes, lambda h: F.concat(F.lit("."), F.substring(h, 1, LEAF))), "")
        return _let(own, lambda h: F.concat(h, short, F.when(F.substring(h, 1, 1).isin(*ENDS), "/").otherwise(" ")))

    return _let(leaves, written)


def fingerprint(text: Column) -> Column:
    """The fingerprint of ``text``; null counts as an empty text."""
    lines = F.split(F.coalesce(text.cast("string"), F.lit("")), "\n", -1)
    sections = F.split(F.rtrim(F.array_join(F.transform(lines, _paragraph), "")), "/", -1)
    sections = F.transform(F.filter(sections, lambda s: s != ""), lambda s: F.struct(F.md5(s).alias("hash"), s.alias("below")))
    shortened = lambda s: F.concat(F.substring(s.hash, 1, PARAGRAPH), F.lit(" "), F.regexp_replace(s.below, f"([0-9a-f]{{{PARAGRAPH}}})[0-9a-f]{{{32 - PARAGRAPH}}}", "$1"))
    return _let(sections, lambda s: F.concat(F.md5(F.array_join(s["hash"], "")), F.lit("/"), F.array_join(F.transform(s, shortened), "/")))


def _parts(printed: Column) -> Column:
    """The root and the distinct leaves."""
    leaves = F.regexp_extract_all(printed, F.lit(rf"\.([0-9a-f]{{{LEAF}}})"), F.lit(1))
    return F.array_distinct(F.concat(F.array(F.substring(printed, 1, 32)), leaves))


def likeness(a: Column, b: Column) -> Column:
    """How much of two texts is the same, from 0 to 1, by their fingerprints.

    This is the share of their distinct pieces that both have, with each root as one
    more piece, so only equal texts give 1.
    """
    return _let(F.array(_parts(a), _parts(b)), lambda x: 2.0 * F.size(F.array_intersect(x[0], x[1])) / (F.size(x[0]) + F.size(x[1])))


def changed_paragraphs(before: Column, after: Column) -> Column:
    """The numbers, from 0, of the paragraphs of ``after`` that ``before`` doesn't have.

    Sections that both have are skipped as a whole.
    """
    sections = lambda printed: F.slice(F.split(printed, "/", -1), 2, 1 << 30)
    paragraphs = lambda s: F.regexp_extract_all(s, F.lit(rf" ([0-9a-f]{{{PARAGRAPH}}})"), F.lit(1))
    old, new = sections(before), sections(after)
    other = lambda one, two: F.flatten(F.transform(F.array_except(one, two), paragraphs))
    fresh = F.array_except(other(new, old), other(old, new))
    fresh = F.array_except(fresh, paragraphs(before))
    numbered = F.transform(paragraphs(after), lambda p, at: F.struct(p.alias("hash"), at.alias("at")))
    return _let(fresh, lambda hashes: F.transform(F.filter(numbered, lambda p: F.array_contains(hashes, p.hash)), lambda p: p["at"]))


def fingerprints(documents: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each row's ``text`` as the column ``name``, replacing one of that name.

    A null text has the fingerprint of an empty one. Repeated rows get equal
    fingerprints, and an empty table stays empty.
    """
    return documents.withColumn(name, fingerprint(F.col(text)))
