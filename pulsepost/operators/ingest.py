"""Ingest: flatten statuses, encode and decode post messages, event time, language filter.

All of these are row-wise projections and filters over built-in JSON and
string expressions, so they run inside whole-stage codegen and apply equally
to a batch table or a stream.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulsepost.functions.payload import one_object, payload_problem, payload_text
from pulsepost.functions.time import format_utc_created_at, parse_event_time, utc_date
from pulsepost.schemas import MESSAGE, POST, RECORD_KEY, STATUS

MESSAGE_FIELDS = [f.name for f in MESSAGE.fields]


def _record_key(df: DataFrame) -> list[str]:
    return [c for c in RECORD_KEY if c in df.columns]


def _materialise(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a Generate node so that later references reuse the value.

    Expressions referenced more than once inside CASE branches are not
    shared by Spark's common-subexpression elimination; a one-row ``inline``
    computes them once per row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))


def decode_posts(
    records: DataFrame, schema: T.StructType = POST, value_col: str = "value", carry: Sequence[str] = (), drop_bad: bool = False
) -> DataFrame:
    """Decode message bytes under ``schema``, keeping the record key and ``carry`` columns.

    The bytes are read as UTF-8 and parsed as strict JSON: a missing key gives
    NULL, a number in a string field gives its JSON text, undeclared keys are
    ignored. A NULL, empty or malformed payload, or JSON that is not an object,
    gives NULL in every field, or no row with ``drop_bad``. Pass
    :data:`pulsepost.schemas.WIDE` for the seven-field inspection schema.

    The parsed struct is expanded with ``inline``: the Generate node keeps
    later filters on decoded fields (language, time) above the parse, so each
    payload is parsed once instead of once per filter reference.
    """
    keep = _record_key(records) + [c for c in carry if c not in RECORD_KEY]
    decoded = _parsed(records.select(*keep, payload_text(value_col).alias("_text")), schema)
    return (decoded.where("parsed") if drop_bad else decoded).select(*keep, *schema.names)


def _parsed(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """Replace ``_text`` by the fields of its JSON object and ``parsed``; all NULL and false if it isn't exactly one."""
    others = [c for c in rows.columns if c != "_text"]
    # An object of unknown keys only is an object too, but a plain value is not.
    text = F.col("_text")
    found = _materialise(rows, _found=one_object(text, schema), _braced=text.rlike(r"^[ \t\n\r]*\{"))
    sound = (F.size("_found") == 2) & (F.get("_found", F.lit(1))["_end"] == 1) & F.get("_found", F.lit(0)).isNotNull()
    sound = F.coalesce(sound & F.col("_braced"), F.lit(False))
    first = F.get("_found", F.lit(0))
    fields = F.struct(F.lit(True).alias("parsed"), *[first[n].alias(n) for n in schema.names])
    nothing = F.struct(F.lit(False).alias("parsed"), *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
    return found.select(*others, F.inline(F.array(F.when(sound, fields).otherwise(nothing))))


def with_event_time(posts: DataFrame, text_col: str = "created_at", out_col: str = "event_time") -> DataFrame:
    """Add the parsed event time; bad or missing text gives NULL, never an error.

    Like the decode, the parsed column is produced by a Generate node, so a
    filter on it does not repeat the parse.
    """
    return _materialise(posts, **{out_col: parse_event_time(text_col)})


def with_event_date(posts: DataFrame, ts_col: str = "event_time", out_col: str = "event_date") -> DataFrame:
    """Add the UTC calendar date of an event time."""
    return posts.withColumn(out_col, utc_date(ts_col))


def filter_language(posts: DataFrame, langs: Sequence[str] | None = ("en",), lang_col: str = "lang") -> DataFrame:
    """Keep rows whose language equals one of ``langs`` exactly; ``None`` keeps all.

    Case and region matter, so 'EN', 'en-GB', 'unknown' and NULL are dropped
    under the English default.
    """
    if langs is None:
        return posts
    return posts.filter(F.col(lang_col).isin(list(langs)))


def naming_language(records: DataFrame, langs: Sequence[str] | None = ("en",), value_col: str = "value") -> DataFrame:
    """Leave out records whose payload can't decode to a post in ``langs``, before they are decoded.

    JSON writes a code such as ``en`` as ``"en"`` or with some letters as ``\\u`` escapes, so a payload
    with neither can't hold it. The others may be in any language; :func:`filter_language` decides
    once they are decoded. Nothing is left out for ``None``, for codes of other characters than
    ASCII letters, or for ``true`` and ``false``, which JSON also writes without quotes.
    """
    if langs is None or not all(code.isascii() and code.isalpha() and code not in ("true", "false") for code in langs):
        return records
    # Codes of ASCII letters differ in their last hexadecimal digit, whose case may vary.
    escapes = {f"\\u{ord(letter):04x}"[:-1] for code in langs for letter in code}
    marks = [f'"{code}"' for code in langs] + sorted(escapes)
    text = payload_text(value_col)
    return records.filter(reduce(Column.__or__, [text.contains(mark) for mark in marks], F.lit(False)))


def quarantine_records(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Records whose payload is not one JSON object, with the reason and the raw bytes."""
    keep = _record_key(records)
    checked = _materialise(records.select(*keep, F.col(value_col).alias("value")), reason=payload_problem("value"))
    return checked.filter(F.col("reason").isNotNull()).select(*keep, "reason", "value")


def flatten_statuses(statuses: DataFrame, json_col: str = "status_json", keep: Sequence[str] = (), id_col: str | None = None) -> DataFrame:
    """Raw timeline statuses to the five fields of a post message.

    The status is parsed once under the status schema. ``lang`` is 'unknown' only
    when the ``language`` key is absent; an explicit null stays NULL.
    ``created_at`` is re-rendered in UTC the way the publisher prints a time.
    Hashtags keep their order, case and repeats. A status that is not one JSON
    object gives NULL in all five fields and ``parsed = false``. ``id_col`` names a column
    for the status's id, which is left out by default.
    """
    text = F.col(json_col)
    rows = statuses.select(F.struct(*keep).alias("_kept") if keep else F.lit(None).alias("_kept"), text.alias("_text"), F.array_contains(F.json_object_keys(text), "language").alias("_has_language"))
    parsed = _materialise(_parsed(rows, STATUS), _time=parse_event_time("created_at"))
    values = {id_col: F.col("id")} if id_col else {}
    values |= {
        "username": F.col("account.username"),
        "content": F.col("content"),
        "lang": F.when(F.col("language").isNotNull() | F.col("_has_language"), F.col("language")).otherwise(F.lit("unknown")),
        "created_at": format_utc_created_at("_time"),
        "hashtags": F.col("tags.name"),
    }
    return parsed.select(
        *[F.col("_kept")[c].alias(c) for c in keep],
        "parsed",
        *[F.when(F.col("parsed"), c).alias(name) for name, c in values.items()],
    )


def encode_posts(posts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One UTF-8 JSON message per post with exactly the five message keys.

    NULL fields are written out as ``null`` rather than dropped, so a decoder
    sees every key.
    """
    msg = F.to_json(F.struct(*[F.col(c) for c in MESSAGE_FIELDS]), {"ignoreNullFields": "false"})
    return posts.select(*keep, F.encode(msg, "UTF-8").alias("value"))
