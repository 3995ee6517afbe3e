"""Schemas of the messages, tables and stored series.

Each schema is declared once here and applied on read: undeclared JSON fields
are ignored and missing ones become NULL.
"""

from pyspark.sql import types as T

_S = T.StringType()

# The four fields the streaming aggregates read from a post message.
POST = T.StructType([T.StructField(n, _S) for n in ("username", "content", "lang", "created_at")])

# The seven-field inspection schema: counters and hashtags, no lang or time.
WIDE = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("timestamp", _S),
        T.StructField("username", _S),
        T.StructField("content", _S),
        T.StructField("hashtags", T.ArrayType(_S)),
        T.StructField("favourites", _S),
        T.StructField("reblogs", _S),
    ]
)

# The full post message as the publisher writes it.
MESSAGE = T.StructType(
    [
        T.StructField("username", _S),
        T.StructField("content", _S),
        T.StructField("lang", _S),
        T.StructField("created_at", _S),
        T.StructField("hashtags", T.ArrayType(_S)),
    ]
)

# The fields of a raw timeline status that the jobs read.
STATUS = T.StructType(
    [
        T.StructField("id", _S),
        T.StructField("account", T.StructType([T.StructField("username", _S)])),
        T.StructField("content", _S),
        T.StructField("language", _S),
        T.StructField("created_at", _S),
        T.StructField("tags", T.ArrayType(T.StructType([T.StructField("name", _S)]))),
    ]
)

# Records as a topic source delivers them.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# Posts that a stream has decoded and landed, with the key and broker time of their record.
LANDED_POST = T.StructType(
    [
        T.StructField("topic", _S),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("lang", _S),
        T.StructField("username", _S),
        T.StructField("content", _S),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# The header-less labelled corpus, named by position.
CORPUS = T.StructType(
    [
        T.StructField("target", T.IntegerType()),
        T.StructField("ids", T.LongType()),
        T.StructField("date", _S),
        T.StructField("flag", _S),
        T.StructField("user", _S),
        T.StructField("text", _S),
    ]
)

# Stored series written by the streaming job; natural key (window_start, key).
COUNT_SERIES = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("lang", _S),
        T.StructField("count", T.LongType()),
    ]
)
LENGTH_SERIES = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("username", _S),
        T.StructField("avg_len", T.DoubleType()),
    ]
)

# JSON reader options: strict JSON, so Python-style literals and NaN are malformed.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

RECORD_KEY = ("topic", "partition", "offset")
