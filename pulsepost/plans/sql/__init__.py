"""Reference SQL (DuckDB dialect) stating what each query returns, for tests.

Each ``<name>.sql`` file is the expected result of the query function of the
same name, written over views named after the tables. Files that start with a
comma continue the CTE chain of ``_posts.sql`` (topic queries) or
``_corpus.sql`` (corpus queries).
"""

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text()


def english_stop_words() -> list[str] | None:
    """Spark's default English stop list, read from the MLlib jar (no JVM needed); None where there is no such jar."""
    import glob
    import os
    import zipfile

    import pyspark

    homes = (os.path.dirname(pyspark.__file__), os.environ.get("SPARK_HOME", ""))
    jars = [jar for home in homes for jar in glob.glob(os.path.join(home, "jars", "spark-mllib_*.jar"))]
    if not jars:
        return None
    with zipfile.ZipFile(jars[0]) as z:
        return z.read("org/apache/spark/ml/feature/stopwords/english.txt").decode("utf-8").split()


def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


def reference_sql(name: str) -> str | None:
    """The SQL of a query; None for text features where Spark's stop words can't be read."""
    body = _text(f"{name}.sql")
    if re.sub(r"(?m)^--.*\n", "", body).lstrip().startswith("WITH"):
        return body
    if name in BOTH_PREFIXES:
        corpus = _text("_corpus.sql")
        corpus = corpus[corpus.index("WITH") + len("WITH") :]
        return _text("_posts.sql") + "," + corpus + body
    if name in FEATURE_QUERIES:
        words = english_stop_words()
        if words is None:
            return None
        stop = _sql_list(words)
        return (_text("_features.sql") + body).replace("{stop_words}", stop)
    prefix_name = "_corpus.sql" if name in CORPUS_QUERIES else "_posts.sql"
    return _text(prefix_name) + body


# Queries whose SQL continues the corpus or the text-feature prefix rather than the topic prefix.
CORPUS_QUERIES = {"binary_labels", "label_distribution", "cleaned_text", "clean_rows", "sampled_rows", "split_rows"}
FEATURE_QUERIES = {"token_rows", "stop_word_rows", "vocabulary_rows", "idf_rows", "probe_tf_idf"}
BOTH_PREFIXES = {"stage_counts"}


def available() -> list[str]:
    return sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
