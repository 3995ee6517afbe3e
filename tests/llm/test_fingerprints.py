"""Hash tree fingerprints against a plain Python version, and what they say about edits."""

import hashlib
import re

from pyspark.sql import functions as F

from pulsepost.llm.fingerprints import changed_paragraphs, fingerprints, likeness

SENTENCE = "The {} fox jumps over the lazy dog near the river bank. It sleeps!\n"
BOOK = "".join(SENTENCE.format(k) for k in range(60))
# Made-up texts with odd white space and characters that the written form itself uses.
TEXTS = [None, "", "\n", " \n\n a", "one", "a/b c.d 0123456789abcdef.012345/", "Zwei. Sätze? 😀 " * 9, BOOK, BOOK[:-1], "\x0bx\t" * 30, "w" * 5000]


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def pieces(line):
    """Up to five words with the space behind them, fewer where a sentence ends."""
    out, open_words = [], 0
    for word in re.findall(r"[^ \t\n\x0b\f\r]+[ \t\n\x0b\f\r]*|^[ \t\n\x0b\f\r]+", line):
        if not open_words:
            out.append("")
        out[-1] += word
        open_words = 0 if word.isspace() or word.rstrip()[-1] in ".!?" or open_words == 4 else open_words + 1
    return out


def plain_fingerprint(text):
    sections, below = [], []
    lines = (text or "").split("\n")
    for at, line in enumerate(lines):
        leaves = [md5(p) for p in pieces(line)]
        own = md5("".join(leaves))
        below.append((own, "".join("." + leaf[:6] for leaf in leaves)))
        if own[0] in "01" or at == len(lines) - 1:
            sections.append((md5(" ".join(h + short for h, short in below)), " ".join(h[:16] + short for h, short in below)))
            below = []
    return "/".join([md5("".join(h for h, _ in sections))] + [f"{h[:16]} {short}" for h, short in sections])


def test_fingerprints_agree_with_a_plain_version(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("fingerprint", F.lit("clash"))
    found = {r.doc_id: r.fingerprint for r in fingerprints(rows).collect()}
    assert found == {at: plain_fingerprint(text) for at, text in enumerate(TEXTS)}
    # Only the null and the empty text are equal.
    assert len(set(found.values())) == len(TEXTS) - 1


def compared(spark, a, b):
    rows = fingerprints(fingerprints(spark.createDataFrame([(a, b)], "a string, b string"), "a", "fa"), "b", "fb")
    return rows.select(likeness(F.col("fa"), F.col("fb")), changed_paragraphs(F.col("fa"), F.col("fb"))).first()


def test_differing_branches_locate_edits(spark):
    lines = BOOK.split("\n")
    lines[7], lines[41] = "Another line.", lines[41].replace("lazy", "quick")
    near, changed = compared(spark, BOOK, "\n".join(lines))
    assert changed == [7, 41] and 0.9 < near < 1
    lines.insert(3, "A new line moves the others down.")
    assert compared(spark, BOOK, "\n".join(lines))[1] == [3, 8, 42]


def test_likeness(spark):
    assert tuple(compared(spark, BOOK, BOOK)) == (1.0, [])
    assert tuple(compared(spark, None, "")) == (1.0, [])
    # A repeated line changes no piece, but the texts differ.
    assert 0.5 < compared(spark, "a b\nc", "a b\na b\nc")[0] < 1
    assert compared(spark, "one two three", "four five")[0] == 0
    cut = len(BOOK) // 3
    assert abs(compared(spark, BOOK, BOOK[:-cut] + "x y z. " * (cut // 7))[0] - 2 / 3) < 0.2


def test_no_rows(spark):
    assert fingerprints(spark.createDataFrame([], "text string")).count() == 0
