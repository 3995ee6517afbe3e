"""Score texts with a Katz back-off model of word pairs.

The chance of a word after another is its discounted pair count, if the pair was
learned, and else the word's own chance times a weight of the context. Discounts
follow Good and Turing. The weight of a context is what its discounts leave over,
divided by the chances of the words not seen in it, so the chances after any
context sum to 1. One more count is set aside in every context, so that contexts
whose pairs are all frequent can back off too. Words that were never learned count
as one, which gets what the discounts of single words leave over.

Words are counted first. Then all occurrences of a pair meet in one partition, one
row for each text that has it. Pairs that end in the same word go together, which
gives the word's count, but for frequent words: their counts are few and go to all
tasks, so their pairs spread. What texts and contexts need from there depends on the
discounts only through how many counts of each small size took part. So one pass
over the partitions stores those numbers, and discounts, weights and scores follow
from the stored tables.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import partitions, stored
from pulsepost.llm.words import Words, blocks, mix

#: Counts up to this size are discounted.
SMALL = 5
#: About how many words are counted at a time. A partition's words are dealt into slices of that size.
SLICE = 1 << 19
#: How many sums a task gathers before it hands them on, and the most texts in a row of its result.
GATHERED, ROW = 1 << 20, 1 << 14
#: Words with more than one in FREQUENT of all tokens count as frequent, so there are fewer than that.
FREQUENT = 4096
#: Codes of the end of a text as a word, and of its beginning as a context.
END, BEGIN = np.uint64(1), np.uint64(2)


def _narrow(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the smallest type that holds them."""
    return numbers.astype(np.min_scalar_type(int(numbers.max()))) if numbers.size else numbers


def _dealt(part: np.ndarray, parts: int, *columns: np.ndarray) -> Iterator[tuple[int, tuple[np.ndarray, ...]]]:
    """The rows of ``columns`` for each partition, in their order."""
    order = np.argsort(part, kind="stable")
    cut = np.searchsorted(part[order], np.arange(parts + 1))
    columns = tuple(c[order] for c in columns)
    for k in np.flatnonzero(np.diff(cut)):
        yield int(k), tuple(c[cut[k] : cut[k + 1]] for c in columns)


def _dumped(*columns) -> bytes:
    """Columns as compressed bytes, after their length."""
    data = pickle.dumps(columns)
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _loaded(row: bytes) -> tuple:
    return pickle.loads(pa.decompress(row[8:], int.from_bytes(row[:8], "little"), codec="zstd", asbytes=True))


def _unpacked(rows: Iterable[bytes]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*map(_loaded, rows))]


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)


def _vocabulary(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often a block of texts has each word or end, and how many of these are learned."""
    for rows in blocks(batches):
        words, learns = Words(rows.column("text")), rows.column("learns").to_numpy(zero_copy_only=False)
        word = np.append(words.codes(lower=True), np.full(len(learns), END))
        word, n, learned = _sums(word, np.ones(len(word), bool), np.append(np.repeat(learns, words.counts()), learns))
        yield pa.record_batch({"word": word.view(np.int64), "n": n.astype(np.int64), "learned": learned.astype(np.int64)})


def _packed(word: np.ndarray, context: np.ndarray, doc: np.ndarray, learns: np.ndarray, times: np.ndarray) -> bytes:
    first, least = _starts(word), doc.min()
    repeats = _narrow(np.diff(np.append(first, len(word))))
    return _dumped(word[first], repeats, context, least, _narrow((doc - least).view(np.uint64)), learns, _narrow(times))


def _pairs_of(rows: Iterable[bytes]) -> list[np.ndarray]:
    """What :func:`_packed` took, from several rows."""
    found = []
    for word, repeats, context, least, doc, learns, times in map(_loaded, rows):
        found.append((np.repeat(word, repeats), context, doc.astype(np.int64) + least, learns, times))
    return [np.concatenate(column) for column in zip(*found)]


def _occurrences(parts: int, slices: int, frequent: np.ndarray):
    """Every word and end of a text with the word before it and how often the text has both, dealt by word, or by pair if the word is frequent."""

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            words = Words(rows.column("text"))
            n, counts = rows.num_rows, words.counts()
            ends = words.bounds[1:] + np.arange(n)
            word = np.empty(len(words) + n, np.uint64)
            is_end = np.zeros(len(word), bool)
            is_end[ends] = True
            word[~is_end], word[is_end] = words.codes(lower=True), END
            context = np.append(BEGIN, word[:-1])
            context[context == END] = BEGIN
            text = np.repeat(np.arange(n, dtype=np.int32), counts + 1)
            order = np.lexsort((text, context, word))
            word, context, text = word[order], context[order], text[order]
            first = _starts(word, context, text)
            times = np.diff(np.append(first, len(word)))
            word, context, text = word[first], context[first], text[first]
            part = (mix(np.where(np.isin(word, frequent), word ^ mix(context), word)) % np.uint64(parts * slices)).astype(np.int32)
            ids, learns = rows.column("doc_id").to_numpy(), rows.column("learns").to_numpy(zero_copy_only=False)
            found = [(k, _packed(*columns)) for k, columns in _dealt(part, parts * slices, word, context, ids[text], learns[text], times)]
            part, piece = (pa.array([f(k) for k, _ in found], pa.int32()) for f in (lambda k: k % parts, lambda k: k // parts))
            yield pa.record_batch([part, piece, pa.array([d for _, d in found], pa.binary())], names=["part", "slice", "data"])

    return emit


def _sizes(counts: np.ndarray) -> np.ndarray:
    """A column for each size up to SMALL: 1 where the count has it."""
    return np.column_stack([counts == size for size in range(1, SMALL + 1)]).view(np.uint8)


def _sums(group: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct values of ``group`` and the sums of each column for them."""
    order = np.argsort(group, kind="stable")
    group = group[order]
    first = _starts(group)
    if not len(first):
        return group, *columns
    summed = (np.add.reduceat(c[order], first, axis=0, dtype=np.float64 if c.dtype.kind == "f" else np.int64) for c in columns)
    return group[first], *(c if c.dtype.kind == "f" else _narrow(c) for c in summed)


def _counts(frequent: np.ndarray, learned_of: np.ndarray, word: np.ndarray, context: np.ndarray, doc: np.ndarray, learns: np.ndarray, times: np.ndarray) -> tuple[tuple, tuple, tuple, np.ndarray]:
    """Count some words and the pairs that end in them, from all their occurrences.

    ``learned_of`` has the counts of the words in ``frequent``, of which only some
    pairs are here. Gives what each document gathers from the pairs, what each context
    learned, the (context, document) of pairs that must back off, and how many pairs
    have each small count.
    """
    order = np.lexsort((context, word))
    word, context, doc, learns, times = word[order], context[order], doc[order], learns[order], times[order].astype(np.int64)
    first_word, first_pair = _starts(word), _starts(word, context)
    of_word = np.add.reduceat(learns * times, first_word)
    of_pair = np.add.reduceat(learns * times, first_pair)
    at = np.minimum(np.searchsorted(frequent, word[first_word]), len(frequent) - 1)
    of_word = np.where(frequent[at] == word[first_word], learned_of[at], of_word)
    each = lambda values, first: np.repeat(values, np.diff(np.append(first, len(word))))
    singles, pairs = each(of_word, first_word), each(of_pair, first_pair)

    log = lambda x: np.log10(np.maximum(x, 1))
    backs = pairs == 0
    score = log(np.where(backs, singles, pairs)) - np.where(singles > 0, log(singles + 1), 0)
    events = np.column_stack((np.ones(len(word), bool), singles > 0, backs, backs & (singles == 0))).view(np.uint8)
    events = np.column_stack((events, _sizes(pairs), _sizes(np.where(backs, singles, 0))))
    texts = _sums(doc, score * times, np.log10(singles + 0.5) * times, events * _narrow(times)[:, None])

    known = of_pair > 0
    at = first_pair[known]
    learned = _sums(context[at], singles[at], np.column_stack((_sizes(of_pair[known]), _sizes(singles[at]))))
    tally = np.bincount(np.minimum(of_pair, SMALL + 2), minlength=SMALL + 3)[: SMALL + 2]
    return texts, learned, (np.repeat(context[backs], times[backs]), np.repeat(doc[backs], times[backs])), tally


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """The packed rows of one slice after another, from rows sorted by slice."""
    held, last = [], None
    for rows in batches:
        for piece, data in zip(rows.column("slice").to_pylist(), rows.column("data")):
            if held and piece != last:
                yield held
                held = []
            held.append(data.as_py())
            last = piece
    if held:
        yield held


def _counted(parts: int, frequent: np.ndarray, learned_of: np.ndarray):
    """Count the pairs of a partition, a slice at a time.

    Gives packed rows of three kinds: ``text`` (dealt by text), ``learned`` and ``asked``
    (both dealt by context), as :func:`_counts` finds them. Rows of a fourth kind have ``sizes``.
    """

    def packed(texts: tuple, learned: tuple, asked: tuple, sizes: np.ndarray) -> pa.RecordBatch:
        found = []
        for part, (doc, *sums) in _dealt((mix(texts[0].view(np.uint64)) % np.uint64(parts)).astype(np.int64), parts, *texts):
            step = np.diff(doc, prepend=doc[:1]).view(np.uint64)
            found += [("text", part, None, _dumped(doc[k], _narrow(step[k + 1 : k + ROW]), *(c[k : k + ROW] for c in sums))) for k in range(0, len(doc), ROW)]
        found.append(("sizes", 0, sizes.tolist(), None))
        for kind, rows in (("learned", learned), ("asked", asked)):
            found += [(kind, k, None, _dumped(*columns)) for k, columns in _dealt((mix(rows[0]) % np.uint64(parts)).astype(np.int64), parts, *rows)]
        types = pa.string(), pa.int32(), pa.list_(pa.int64()), pa.binary()
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["kind", "part", "sizes", "data"])

    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for rows in _slices(batches):
            some = _counts(frequent, learned_of, *_pairs_of(rows))
            if held:
                texts, learned = (_sums(*map(np.concatenate, zip(*both))) for both in zip(held[:2], some[:2]))
                some = texts, learned, tuple(map(np.concatenate, zip(held[2], some[2]))), held[3] + some[3]
            held = some
            if sum(len(columns[0]) for columns in held[:3]) > GATHERED:
                yield packed(*held)
                held = None
        if held:
            yield packed(*held)

    return emit


def discounts(sizes: np.ndarray) -> np.ndarray:
    """The share that counts of 1 to SMALL keep, from how many counts have each size (from 0 to SMALL + 1).

    Where too few counts make Good and Turing's estimate useless, half a count is taken off.
    """
    r = np.arange(1, SMALL + 1)
    n = sizes.astype(float)
    with np.errstate(divide="ignore", invalid="ignore"):
        top = (SMALL + 1) * n[SMALL + 1] / n[1]
        keep = ((r + 1) * n[2:] / n[1:-1] / r - top) / (1 - top)
    return np.where((keep > 0) & (keep < 1), keep, (r - 0.5) / r)


@dataclass(frozen=True)
class Discounts:
    """Learned tokens, distinct words, the shares kept of small word and pair counts, and the counts left for unknown words."""

    tokens: int
    words: int
    of_word: np.ndarray
    of_pair: np.ndarray
    unknown: float

    def weights(self, seen: np.ndarray, small: np.ndarray) -> np.ndarray:
        """log10 of the back-off weight times the context's count plus 1, from its learned pairs: the sum of their words' counts, and how many pairs and words have each small count."""
        r = np.arange(1, SMALL + 1)
        left = 1 + small[:, :SMALL] @ (r * (1 - self.of_pair))
        seen = seen - small[:, SMALL:] @ (r * (1 - self.of_word))
        return np.log10(left / np.maximum(1 - seen / (self.tokens + 1), self.unknown / (self.tokens + 1)))


def katz_scores(documents: DataFrame, learns: Column) -> DataFrame:
    """Score every whole text, learning from the rows where ``learns`` holds.

    Takes integer ``doc_id`` and ``text``; case is ignored for A to Z. Returns for
    each distinct id ``n_tokens`` (words and ends), ``n_known`` (those learned),
    ``train_tokens``, ``base_score`` (log10, single words with half a count
    added to each) and ``score`` (log10, this model).

    Null texts count as empty: an end after a beginning. Rows without an id are
    left out, and rows that share one are scored together. If nothing is learned,
    every token is unknown and has chance 1. An empty table gives an empty result.
    """
    parts = partitions(documents)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(learns, F.lit(False)).alias("learns")
    ).where("doc_id IS NOT NULL")
    words = texts.mapInArrow(_vocabulary, "word long, n long, learned long").groupBy("word").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned"))
    words = stored(words, "words")
    total, tokens, distinct, *of_word = words.agg(
        *(F.coalesce(F.sum(c), F.lit(0)) for c in ("n", "learned")), F.count_if(F.col("learned") > 0), *(F.count_if(F.col("learned") == size) for size in range(SMALL + 2))
    ).first()
    often = words.where((F.col("n") * FREQUENT > total) | (F.col("word") == int(END))).collect()
    often = sorted((row.word % 2**64, row.learned) for row in often)
    frequent, learned_of = np.array([w for w, _ in often], np.uint64), np.array([n for _, n in often], np.int64)

    slices = max(1, round(total / parts / SLICE))
    dealt = texts.mapInArrow(_occurrences(parts, slices, frequent), "part int, slice int, data binary").repartitionById(parts, "part").sortWithinPartitions("slice")
    counted = stored(dealt.mapInArrow(_counted(parts, frequent, learned_of), "kind string, part int, sizes array<long>, data binary"), "counts")

    of_word = np.array(of_word, np.int64)
    of_pair = np.array(counted.agg(*(F.coalesce(F.sum(F.col("sizes")[size]), F.lit(0)) for size in range(SMALL + 2))).first(), np.int64)
    keep = discounts(of_word)
    left = 1 + float(np.sum(np.arange(1, SMALL + 1) * (1 - keep) * of_word[1:-1]))
    model = Discounts(tokens, distinct, keep, discounts(of_pair), left)

    def text_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, waiting = [], 0
        for rows in batches:
            for data in rows.column("data").to_pylist():
                doc, step, score, base, n = _loaded(data)
                doc = np.cumsum(np.append(doc, step.astype(np.int64)))
                score = score + n[:, 4 : 4 + SMALL] @ np.log10(model.of_pair) + n[:, 4 + SMALL :] @ np.log10(model.of_word)
                score += n[:, 3] * np.log10(model.unknown) - n[:, 2] * np.log10(model.tokens + 1)
                held.append((doc, n[:, 0], n[:, 1], base, score))
                waiting += len(doc)
                if waiting > GATHERED:
                    held, waiting = [_sums(*map(np.concatenate, zip(*held)))], 0
        if held:
            doc, n_tokens, n_known, base, score = _sums(*map(np.concatenate, zip(*held)))
            yield pa.record_batch({"doc_id": doc, "n_tokens": n_tokens.astype(np.int64), "n_known": n_known.astype(np.int64), "base": base, "score": score})

    def backed_off(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learned, asked = [], []
        for rows in batches:
            for kind, data in zip(rows.column("kind").to_pylist(), rows.column("data").to_pylist()):
                (learned if kind == "learned" else asked).append(data)
        if learned and asked:
            context, *stats = _sums(*_unpacked(learned))
            wanted, doc = _unpacked(asked)
            at = np.minimum(np.searchsorted(context, wanted), len(context) - 1)
            # Spark sums them: a sum for each document and task would be as many rows on many tasks.
            yield pa.record_batch({"doc_id": doc, "score": np.where(context[at] == wanted, model.weights(*stats)[at], 0.0)})

    schema = "doc_id long, n_tokens long, n_known long, base double, score double"
    # All sums of a text meet in one task, which gives one row for it.
    sums = counted.where("kind = 'text'").repartitionById(parts, "part").select("data").mapInArrow(text_sums, schema)
    weights = counted.where("kind IN ('learned', 'asked')").repartitionById(parts, "part").select("kind", "data").mapInArrow(backed_off, "doc_id long, score double")
    zero = F.lit(0).cast("long")
    weights = weights.select("doc_id", zero.alias("n_tokens"), zero.alias("n_known"), F.lit(0.0).alias("base"), "score")
    share = float(np.log10(model.tokens + 0.5 * (model.words + 1)))
    return (
        sums.unionByName(weights)
        .groupBy("doc_id")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"), F.sum("base").alias("base"), F.sum("score").alias("score"))
        .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), (F.col("base") - F.col("n_tokens") * share).alias("base_score"), "score")
    )
