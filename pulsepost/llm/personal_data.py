"""Find personal data in texts by weak supervision.

Four kinds follow fixed rules: e-mail addresses, IP addresses, card numbers and
phone numbers. Other spans are only suspected. Simple labelers vote on each of
them by its pattern, by word lists and by the words around it. Expectation
maximisation finds from the votes alone how far each labeler can be trusted, and
what it concludes trains a classifier that decides about every suspected span.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from pulsepost.llm.words import blocks

#: Kinds found by rule, then kinds found by vote; spans are listed in this order.
RULED, VOTED = ("email", "ip", "card", "phone"), ("name", "local_phone", "secret")
KINDS = RULED + VOTED

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

TITLES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "Herr", "Frau", "Mme", "Señor", "Señora")
GIVEN_NAMES = frozenset(
    "Alice Anna Antonio Carlos Carmen Claire David Elena Emma Hans Ingrid Isabel James Jean Jose Juan Julia Karl Klaus Laura "
    "Louis Luis Maria Marie Mary Michael Miguel Monique Paul Peter Pierre Robert Sarah Sofia Sophie Thomas Ursula William".split()
)
CUES = {
    "name": frozenset("name named signed dear from contact author by".split()),
    "local_phone": frozenset("phone tel telephone call mobile fax contact".split()),
    "secret": frozenset("token key secret password passwd pwd auth credential bearer apikey api_key".split()),
}
#: Words before a span that speak for something public.
OTHER_CUES = frozenset("isbn issn doi version order invoice commit sha md5 checksum hash page figure chapter street hotel".split())
SECRET_STARTS = ("AKIA", "ghp_", "sk-", "sk_", "xox", "eyJ", "AIza")

NAME_LIKE = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\.? [^\W\d_a-z]\w+|(?:{'|'.join(sorted(GIVEN_NAMES))}) [^\W\d_a-z][a-z]\w*)")
#: Capitalised words that follow such cues without being names.
NO_NAMES = (
    "Us|Me|Your?|Our|My|The|This|That|An?|All|Any|It|He|She|We|They|Sirs?|Madam|Customers?|Client|Friends?|Colleagues?|Members?|Readers?|Users?|Team|Service|Support|"
    "Sales|Info\\w*|Details|Form|Page|Center|Centre|Office|Department|Phone|Tel|Telephone|Email|Mail|Address|Lenses?|Person|Privacy|About|Home|Terms|For|With|At|On|In|Or|And|To|By|From|"
    "Monday|Tuesday|Wednesday|Thursday|Friday|Saturday|Sunday"
)
_CAPITALISED = rf"(?!(?:{NO_NAMES})\b)[^\W\d_a-z][a-z][\w'’-]*"
NAME_CUED = re.compile(rf"\b(?:[Nn]ame is|[Nn]ame:|[Nn]amed|[Cc]ontact|[Dd]ear|[Ss]igned)[:,]? ((?:(?:{'|'.join(TITLES)})\.? )?{_CAPITALISED}(?: {_CAPITALISED}){{0,2}})")
PHONE_LIKE = re.compile(r"(?<![\w+.-])\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![\w-])")
SECRET_LIKE = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+={0,2}")
WORD = re.compile(r"\w+")

LABELERS = ("shape", "list", "cue", "other_cue", "variety")
#: Most passes of expectation maximisation, and of the classifier's fit.
PASSES = 50

_SPANS = StructType().add(
    "spans", ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))
)


def _passes_luhn(digits: str) -> bool:
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def ruled_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of each e-mail address, IP address, card and phone number, by kind, then start."""
    out, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            out.append((0, start, found.end()))
        # What lies before this sign can't begin a later address.
        free = found.end() if found else at + 1
        at = text.find("@", free)
    if not re.search("[0-9]", text):
        return out
    for found in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in found[0].split(".")):
            out.append((1, *found.span()))
    for found in CARD.finditer(text):
        digits = re.sub("[ -]", "", found[0])
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            out.append((2, *found.span()))
    for found in PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in found[0]) <= 15:
            out.append((3, *found.span()))
    return out


def _votes(kind: str, text: str, start: int, end: int) -> list[int]:
    """For each labeler 1 (personal), -1 (not) or 0 (no opinion)."""
    span = text[start:end]
    before = [word.lower() for word in WORD.findall(text[max(0, start - 40) : start])[-4:]]
    cue = 1 if CUES[kind].intersection(before) else 0
    other = -1 if OTHER_CUES.intersection(before) else 0
    if kind == "name":
        words = span.split()
        # Beside a cue, a name that the short list lacks is nothing unusual.
        return [1 if words[0].rstrip(".") in TITLES else 0, 1 if GIVEN_NAMES.intersection(words) else 0 if cue else -1, cue, other, 1 if span != span.upper() else -1]
    if kind == "local_phone":
        digits = re.sub("[^0-9]", "", span)
        return [1 if 9 <= len(digits) <= 11 else -1, 1 if digits.startswith(("0", "1")) or digits[3:6] == "555" else 0, cue, other, 1 if len(set(digits)) > 3 else -1]
    figures = sum(c.isdigit() for c in span) / len(span)
    return [1 if 0.1 < figures < 0.9 else -1, 1 if span.startswith(SECRET_STARTS) else 0, cue, other, 1 if len(set(span.lower())) >= 10 and figures else -1]


def _traits(span: str) -> list[int]:
    """What the final classifier sees besides the votes: steps of length, figures and capitals."""
    size = len(span)
    return [min(5, size // 8), round(4 * sum("0" <= c <= "9" for c in span) / size), round(4 * sum(c.isupper() for c in span) / size)]


def _name_spans(text: str) -> list[tuple[int, int]]:
    """Where names may stand by their first word or by the words before them; what overlaps is one span."""
    out: list[tuple[int, int]] = []
    for start, end in sorted([found.span() for found in NAME_LIKE.finditer(text)] + [found.span(1) for found in NAME_CUED.finditer(text)]):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def suspected_spans(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int, list[int], list[int]]]:
    """(kind, start, end, votes, traits) of spans that may be personal and don't overlap those ``taken``."""
    out, suspects = [], [("name", _name_spans(text))]
    if re.search("[0-9]", text):
        suspects += [(kind, [found.span() for found in rule.finditer(text)]) for kind, rule in (("local_phone", PHONE_LIKE), ("secret", SECRET_LIKE))]
    taken = sorted((start, end) for _, start, end in taken)
    ends = np.maximum.accumulate([end for _, end in taken]) if taken else []
    for kind, spans in suspects:
        for start, end in spans:
            earlier = int(np.searchsorted([s for s, _ in taken], end)) if taken else 0
            if (kind != "secret" or re.search("[0-9]", text[start:end])) and not (earlier and ends[earlier - 1] > start):
                out.append((KINDS.index(kind), start, end, _votes(kind, text, start, end), _traits(text[start:end])))
    return out


def _suspected(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks(batches):
        spans = [span for text in rows.column("text").to_pylist() if text for span in suspected_spans(text, ruled_spans(text))]
        kind, _, _, votes, traits = zip(*spans) if spans else [[]] * 5
        yield pa.record_batch([pa.array(kind, pa.int32()), pa.array(votes, pa.list_(pa.int32())), pa.array(traits, pa.list_(pa.int32()))], names=["kind", "votes", "traits"])


def _classes(votes: np.ndarray) -> np.ndarray:
    return (votes[:, :, None] == np.array([-1, 0, 1])).astype(float)


def agreed(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation maximisation over rows of votes seen ``counts`` times.

    Returns the chance that each row is personal, and how often each labeler
    gives each vote for spans that are not and that are.
    """
    seen = _classes(votes)
    chance = 1 / (1 + np.exp(-2.0 * votes.sum(axis=1) + 1.0))
    for _ in range(PASSES):
        share = np.array([((1 - chance) * counts).sum(), (chance * counts).sum()]) + 1.0
        # A few imagined votes keep a labeler that always agrees from being trusted without limit.
        rates = np.stack([np.einsum("n,nlv->lv", w * counts, seen) for w in (1 - chance, chance)]) + np.array([[[2, 1, 0.5]], [[0.5, 1, 2]]])
        rates /= rates.sum(axis=2, keepdims=True)
        score = np.einsum("nlv,clv->nc", seen, np.log(rates)) + np.log(share / share.sum())
        new = 1 / (1 + np.exp(np.clip(score[:, 0] - score[:, 1], -50, 50)))
        if np.abs(new - chance).max() < 1e-6:
            break
        chance = new
    return chance, rates


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the suspected kinds, votes and traits; ``rates`` are the labelers' reliabilities."""

    weights: np.ndarray
    rates: dict[str, np.ndarray]

    @staticmethod
    def features(kinds: np.ndarray, votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
        kind = (kinds[:, None] == np.arange(len(RULED), len(KINDS))).astype(float)
        return np.column_stack((kind, _classes(votes)[:, :, ::2].reshape(len(votes), -1), traits / 4))

    def chances(self, kinds: np.ndarray, votes: np.ndarray, traits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(kinds, votes, traits) @ self.weights, -50, 50)))


def trained(documents: DataFrame) -> SpanClassifier:
    """Train on the suspected spans of every ``text``, which Spark first counts by kind, votes and traits.

    That table has at most a few thousand rows however many texts there are.
    """
    rows = (
        documents.select(F.col("text").cast("string").alias("text")).mapInArrow(_suspected, "kind int, votes array<int>, traits array<int>")
        .groupBy("kind", "votes", "traits").count().orderBy("kind", "votes", "traits").collect()
    )
    size = len(VOTED) + 2 * len(LABELERS) + 3
    if not rows:
        return SpanClassifier(np.zeros(size), {})
    kinds, votes, traits, counts = (np.array(x) for x in zip(*rows))
    chance, rates = np.zeros(len(rows)), {}
    for kind in np.unique(kinds):
        of = kinds == kind
        chance[of], rates[KINDS[kind]] = agreed(votes[of], counts[of].astype(float))
    x, weights = SpanClassifier.features(kinds, votes, traits), np.zeros(size)
    for _ in range(PASSES):  # Newton's method for ridge logistic regression
        fit = 1 / (1 + np.exp(-np.clip(x @ weights, -50, 50)))
        slope = x.T @ (counts * (chance - fit)) - weights
        step = np.linalg.solve((x * (counts * fit * (1 - fit))[:, None]).T @ x + np.eye(size), slope)
        weights = weights + step
        if np.abs(step).max() < 1e-8:
            break
    return SpanClassifier(weights, rates)


def found_spans(text: str, model: SpanClassifier, least: float) -> list[tuple[int, int, int]]:
    """(kind, start, end) of all personal data in a text, by kind, then start."""
    ruled = ruled_spans(text)
    suspected = suspected_spans(text, ruled)
    if suspected:
        kinds, _, _, votes, traits = (np.array(x) for x in zip(*suspected))
        ruled += sorted(span[:3] for span, chance in zip(suspected, model.chances(kinds, votes, traits)) if chance >= least)
    return ruled


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each span, or group of overlapping spans, replaced by the name of its first kind."""
    out, at = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end in spans):
        if start >= at:
            out += [text[at:start], f"[{KINDS[kind].upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]])


def personal_data(documents: DataFrame, least: float = 0.5, mask: bool = False) -> DataFrame:
    """Find personal data in every whole text.

    Returns the columns of ``documents`` and ``spans``: an array of (``kind``,
    ``start``, ``end``) by the order of KINDS, then start, in code points with
    the end exclusive. Suspected spans count from a chance of ``least``. With
    ``mask`` the names of their kinds stand in place of the spans in ``text``. An
    input column named ``spans`` is replaced.

    Null texts stay null and have no spans, as empty ones; each row is taken by
    itself, so repeated rows and missing ids do no harm. An empty table gives an
    empty result.
    """
    rows = documents.select(*(F.col(f"`{c}`").cast("string").alias(c) if c == "text" else F.col(f"`{c}`") for c in documents.columns if c != "spans"))
    model = trained(documents)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind_of = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for part in blocks(batches):
            texts = part.column("text").to_pylist()
            found = [found_spans(text, model, least) if text else [] for text in texts]
            if mask:
                texts = pa.array([masked(text, spans) if spans else text for text, spans in zip(texts, found)], pa.string())
                part = part.set_column(part.schema.get_field_index("text"), "text", texts)
            yield part.append_column("spans", pa.array([[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in spans] for spans in found], kind_of))

    return rows.mapInArrow(find, StructType([*rows.schema.fields, *_SPANS.fields]))
