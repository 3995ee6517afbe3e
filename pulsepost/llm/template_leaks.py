"""Find benchmark items in documents, even with their numbers, names or units changed.

Texts become templates: numbers, names in running text and units turn into typed
placeholders. A capitalised word that opens a sentence may be a name or not, so there
is a template for either reading. Documents and items that share a window of a
template, or of the plain words, are lined up at that window. The shared passage counts if it is long
enough and its slots are filled consistently: what is one value in the item is one
value in the document. A long verbatim passage counts by itself, so copies in
another case or with other line breaks are found too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import stored

#: Words in a window, and the distance between the windows of a document.
WINDOW, STRIDE = 8, 4
#: The shortest passage that is sure to hold a whole window of a document.
PASSAGE = WINDOW + STRIDE - 1
#: The shortest verbatim passage that counts whatever stands around it; of a shorter item, the whole item.
VERBATIM = 13
#: Words of a template passage that must not be placeholders, so that rows of numbers match nothing.
LITERAL = 4
#: Items of fewer words than PASSAGE must stand in a document as a whole; those of fewer than SHORTEST could do so by chance.
SHORTEST = 5

# Mark a name, and another capitalised word, from where it is recognised until it is replaced.
NAME, CAPITAL = "\u0001", "\u0002"
NUMBER_WORDS = "zero one two three four five six seven eight nine ten eleven twelve twenty thirty forty fifty hundred thousand million".split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams pound pounds ounce ounces tonne tonnes "
    "ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years "
    "dollar dollars euro euros cent cents percent degree degrees mph kmh watt watts volt volts"
).split()


def raw_words(text: Column) -> Column:
    """The lower-case words and numbers of a text, names and other capitalised words marked; an empty array for null."""
    named = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?=\p{Lu}\p{Ll})(?<=[\p{Ll}0-9],? )", NAME)
    named = F.regexp_replace(named, rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{M}}\p{{N}}{NAME}])", CAPITAL)
    plain = F.regexp_replace(named, rf"[^\p{{L}}\p{{M}}\p{{N}}{NAME}{CAPITAL}.,]+|[.,](?![0-9])|(?<![0-9])[.,]", " ")
    return F.filter(F.split(F.lower(plain), " +"), lambda word: word != "")


def plain(words: Column) -> Column:
    """The same words without marks."""
    return F.transform(words, lambda word: F.translate(word, NAME + CAPITAL, ""))


def template(words: Column) -> Column:
    """The same words with a placeholder for each number, name and unit."""
    joined = F.translate(F.array_join(words, " "), CAPITAL, "")
    names = F.regexp_replace(joined, rf"{NAME}[^ ]*", "<name>")
    numbers = F.regexp_replace(names, rf"(?<![^ ])(?:[0-9][^ ]*|(?:{'|'.join(NUMBER_WORDS)})(?![^ ]))", "<number>")
    units = F.regexp_replace(numbers, rf"<number> (?:{'|'.join(UNITS)})(?![^ ])", "<number> <unit>")
    return F.when(F.size(words) > 0, F.split(units, " ")).otherwise(F.array().cast("array<string>"))


def open_template(words: Column, template: Column) -> Column:
    """The template with every other capitalised word taken for a name, too."""
    return F.zip_with(words, template, lambda word, kind: F.when(word.startswith(CAPITAL) & ~kind.startswith("<"), "<name>").otherwise(kind))


def _windows(stride: int, *views: Column, width: int = WINDOW) -> Column:
    """(``at``, ``window``) for the windows that begin at multiples of ``stride``: their distinct codes in all ``views`` of the same words; null for fewer than ``width`` words."""
    last = F.size(views[0]) - width
    codes = lambda at: F.array_distinct(F.array(*(F.xxhash64(F.slice(view, at + 1, F.lit(width))) for view in views)))
    each = lambda k: F.transform(codes(k * stride), lambda code: F.struct((k * stride).alias("at"), code.alias("window")))
    return F.when(last >= 0, F.flatten(F.transform(F.sequence(F.lit(0), F.floor(last / stride).cast("int")), each)))


def _runs(equal: Column) -> Column:
    """(``at``, ``words``) of each longest possible run of true values."""
    breaks = F.filter(F.transform(equal, lambda same, at: F.when(~same, at)), lambda at: at.isNotNull())
    after = F.concat(breaks, F.array(F.size(equal)))
    return F.zip_with(F.concat(F.array(F.lit(-1)), breaks), after, lambda a, b: F.struct((a + 1).alias("at"), (b - a - 1).alias("words")))


def template_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The benchmark items that each document gives away.

    Takes ``doc_id`` and ``text``, and ``item_id`` and ``text``; other columns
    are ignored. Returns ``doc_id``, ``item_id``, ``first_word`` (from 0, within
    the document) and ``words``, the length of the longest passage that both share:
    as a template of at least PASSAGE words with consistent slots, or verbatim but
    for case with at least VERBATIM words or the whole item. A template passage needs
    LITERAL ordinary words, and one in any WINDOW words in a row. Clean documents have
    no row.

    Null and empty texts, rows without an id, and items of fewer than SHORTEST
    words match nothing. Repeated rows give one result. Either table may be empty.
    """
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    items = stored(
        benchmark.where("item_id IS NOT NULL").select("item_id", raw_words(F.col("text").cast("string")).alias("marked")).distinct()
        .where(F.size("marked") >= SHORTEST).select("item_id", plain(F.col("marked")).alias("item_words"), template(F.col("marked")).alias("item_template"), "marked")
        .withColumn("item_open", open_template(F.col("marked"), F.col("item_template"))).drop("marked"),
        "items",
    )
    long, short = items.where(F.size("item_words") >= PASSAGE), items.where(F.size("item_words") < PASSAGE)
    literal = lambda view: F.exists(F.slice(view, F.col("at") + 1, F.lit(WINDOW)), lambda word: ~word.startswith("<"))
    known = [long.select("item_id", F.inline(_windows(1, F.col("item_words"))))]
    known += [long.select("item_id", view, F.inline(_windows(1, F.col(view)))).where(literal(view)).drop(view) for view in ("item_template", "item_open")]
    known.append(short.select("item_id", F.lit(0).alias("at"), F.xxhash64("item_words").alias("window")))
    known = stored(reduce(DataFrame.unionByName, known).distinct().withColumnRenamed("at", "item_at"), "windows")
    # Short items are looked up at every word of a document, once for each length that they have.
    widths = [row.n for row in short.select(F.size("item_words").alias("n")).distinct().collect()]
    viewed = lambda table: (
        table.select("doc_id", raw_words(F.col("text")).alias("marked"))
        .select("doc_id", "marked", plain(F.col("marked")).alias("words"), template(F.col("marked")).alias("template"))
        .select("doc_id", "words", "template", open_template(F.col("marked"), F.col("template")).alias("open"))
    )
    met = (
        viewed(texts)
        .select("doc_id", F.explode(F.array_compact(F.array(_windows(STRIDE, F.col("words"), F.col("template"), F.col("open")), *(_windows(1, F.col("words"), width=n) for n in widths)))).alias("found"))
        .select("doc_id", F.inline("found"))
        .join(known, "window")
        .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("offset"))
        .distinct()
    )
    met = stored(met, "met")

    # Line document and item up, and find the longest run of equal words that counts. One with inconsistent slots hides no other.
    begin, shift = F.greatest(F.col("offset"), F.lit(0)), F.greatest(-F.col("offset"), F.lit(0))
    length = F.least(F.size("words") - begin, F.size("item_words") - shift)
    lined = F.arrays_zip(
        *(F.slice(view, at + 1, length).alias(view) for view, at in (("item_template", shift), ("template", begin), ("item_open", shift), ("open", begin))),
        F.slice("item_words", shift + 1, length).alias("here"),
        F.slice("words", begin + 1, length).alias("there"),
    )

    def consistent(run: Column, view: str) -> Column:
        """Whether each value in the item is one value in the document, between enough ordinary words."""
        slots = F.filter(F.slice("lined", run.at + 1, run.words), lambda slot: slot[view].startswith("<"))
        filled = F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s[view], s.here, s.there))))
        return (run.words - F.size(slots) >= LITERAL) & (filled == F.size(F.array_distinct(F.transform(slots, lambda s: F.struct(s[view], s.here)))))

    def as_template(view: str) -> Column:
        runs = _runs(F.transform("lined", lambda s: s[f"item_{view}"] == s[view]))
        return F.filter(runs, lambda run: (run.words >= PASSAGE) & consistent(run, view))

    verbatim = F.filter(_runs(F.transform("lined", lambda s: s.here == s.there)), lambda run: run.words >= F.least(F.lit(VERBATIM), F.col("n")))
    return (
        viewed(texts.join(met.select("doc_id").distinct(), "doc_id", "left_semi"))
        .join(met, "doc_id")
        .join(items, "item_id")
        .select("doc_id", "item_id", begin.alias("begin"), F.size("item_words").alias("n"), lined.alias("lined"))
        .select("doc_id", "item_id", "begin", F.explode(F.concat(as_template("template"), as_template("open"), verbatim)).alias("run"))
        .groupBy("doc_id", "item_id")
        .agg(F.max(F.struct(F.col("run.words").alias("words"), (-F.col("begin") - F.col("run.at")).alias("first"))).alias("best"))
        .select("doc_id", "item_id", (-F.col("best.first")).cast("long").alias("first_word"), F.col("best.words").cast("long").alias("words"))
    )
