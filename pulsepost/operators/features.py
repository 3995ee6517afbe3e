"""Text features: tokens, stop words, a ranked vocabulary, IDF and TF-IDF rows.

The vocabulary is ranked in a DataFrame by (term_count descending, term) so
the cut-off at ``vocab_size`` is repeatable; the counting is a partial/final
aggregate over exploded tokens, so a very common term (including the empty
token left by runs of spaces) reduces to one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def tokens(df: DataFrame, col: str = "text_clean", out: str = "words", drop_empty_tokens: bool = False) -> DataFrame:
    """Lower-case and split at every single whitespace character.

    Leading and inner empty tokens are kept and trailing ones dropped, so
    ' A  b ' gives ['', 'a', '', 'b'] and whitespace-only text gives [].
    ``drop_empty_tokens=True`` removes the empty tokens that runs of spaces
    leave. Empty text gives [] (the tokenizer alone would give ['']).
    NULL text must be filtered first.
    """
    words = Tokenizer(inputCol=col, outputCol=out).transform(df)
    words = words.withColumn(out, F.when(F.col(col) == "", F.array().cast("array<string>")).otherwise(F.col(out)))
    if drop_empty_tokens:
        words = words.withColumn(out, F.filter(out, lambda w: w != ""))
    return words


def english_stop_words() -> list[str]:
    """Spark's default English stop list (181 words, including not, no and don't)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(df: DataFrame, col: str = "words", out: str = "filtered_words", stop_words=None) -> DataFrame:
    """Drop stop words case-insensitively; other tokens keep order and repeats."""
    remover = StopWordsRemover(inputCol=col, outputCol=out, caseSensitive=False)
    if stop_words is not None:
        remover.setStopWords(list(stop_words))
    return remover.transform(df)


def vocabulary(docs: DataFrame, col: str = "filtered_words", vocab_size: int = 10_000) -> DataFrame:
    """The ``vocab_size`` most frequent terms: term, term_count, term_index (0-based rank)."""
    counts = docs.select(F.explode(col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("term_count"))
    top = counts.orderBy(F.desc("term_count"), F.asc("term")).limit(vocab_size)
    # At most vocab_size rows remain, so ranking them in one window is bounded.
    rank = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.withColumn("term_index", (F.row_number().over(rank) - 1).cast("int"))


def idf_weights(docs: DataFrame, col: str = "filtered_words", vocab_size: int = 10_000) -> DataFrame:
    """term, doc_freq and idf = ln((N + 1) / (doc_freq + 1)) of each :func:`vocabulary` term.

    Each document counts once for each distinct term. One pass over ``docs``
    counts its rows, N; another counts terms and their documents together.
    """
    n_docs = docs.count()
    marked = lambda words, first: F.transform(words, lambda w: F.struct(w.alias("term"), F.lit(first).alias("first")))
    terms = docs.select(F.explode(F.concat(marked(F.col(col), False), marked(F.array_distinct(col), True))).alias("t"))
    counts = terms.groupBy("t.term").agg(F.count_if(~F.col("t.first")).alias("term_count"), F.count_if("t.first").alias("doc_freq"))
    top = counts.orderBy(F.desc("term_count"), F.asc("term")).limit(vocab_size)
    return top.select("term", "doc_freq", F.log((F.lit(n_docs) + 1) / (F.col("doc_freq") + 1)).alias("idf"))


def tf_idf_rows(docs: DataFrame, idf: DataFrame, id_col: str, col: str = "filtered_words") -> DataFrame:
    """One row per (document, vocabulary term present): tf and weight = tf * idf, unnormalised."""
    terms = docs.select(id_col, F.explode(col).alias("term"))
    tf = terms.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    return tf.join(idf.select("term", "idf"), "term").select(
        id_col, "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )
