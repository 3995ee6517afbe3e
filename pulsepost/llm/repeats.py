"""Remove passages that an earlier document has too, found with suffix trees.

Every word begins a suffix of its document, and what matters is the first LENGTH
words: suffixes that share them repeat a passage. The suffixes are dealt into
groups that fit in memory, each with a tree of its own. A group is chosen by the
suffix's seed, the least of the short word runs within its first LENGTH words:
equal passages have equal seeds, and neighbouring suffixes mostly share one, so
they travel as one piece of text instead of LENGTH words each. Seeds that occur in
one document only are dropped first.

A tree grows from its root, word by word. A branch with suffixes of one document
only ends there, so branches have different lengths. Nodes that still branch at
depth LENGTH are the repeats, and runs of them make up the longest ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import partitions, stored
from pulsepost.llm.words import Words, blocks, mix, runs

#: Words of the shortest repeat, and of a seed.
LENGTH, SEED = 13, 5


class _Pieces:
    """Runs of neighbouring suffixes with one seed: where their texts begin and end, by word number."""

    def __init__(self, words: Words):
        self.codes = words.codes()
        grams = runs(self.codes, SEED)
        heads = max(0, len(self.codes) - LENGTH + 1)
        least, at = grams[:heads].copy(), np.arange(heads)
        for k in range(1, LENGTH - SEED + 1):
            lower = grams[k : k + heads] < least
            least[lower] = grams[k : k + heads][lower]
            at[lower] = np.flatnonzero(lower) + k
        text = np.repeat(np.arange(len(words.bounds) - 1), words.counts())
        whole = np.flatnonzero(text[:heads] == text[LENGTH - 1 :]) if heads else np.zeros(0, int)
        new = np.ones(len(whole), bool)
        new[1:] = (at[whole[1:]] != at[whole[:-1]]) | (text[whole[1:]] != text[whole[:-1]])
        first = np.flatnonzero(new)
        self.begin = whole[first]
        self.end = whole[np.append(first[1:], len(whole)) - 1] + LENGTH if len(whole) else whole
        self.seed, self.text = least[self.begin], text[self.begin]


def _planes(values: np.ndarray) -> bytes:
    """The bytes of whole numbers, highest bytes of all first, which compress well when they are alike."""
    return values.astype(">i8").view(np.uint8).reshape(-1, 8).T.tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(">i8").reshape(-1).astype(np.int64)


def _seeds(parts: int):
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in blocks(batches):
            pieces, ids = _Pieces(Words(rows.column("text"))), rows.column("doc_id").to_numpy()
            part = (pieces.seed % np.uint64(parts)).astype(np.int64)
            order = np.lexsort((pieces.seed, part))
            seed, doc = pieces.seed[order].view(np.int64), ids[pieces.text[order]]
            cut = np.searchsorted(part[order], np.arange(parts + 1))
            some = [k for k in range(parts) if cut[k] < cut[k + 1]]
            yield pa.record_batch(
                [pa.array(some, pa.int32()), *(pa.array([_planes(v[cut[k] : cut[k + 1]]) for k in some], pa.binary()) for v in (seed, doc))], names=["part", "seeds", "docs"]
            )

    return emit


def _shared_seeds(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, seed) for seeds that several documents have; a partition holds all occurrences of its seeds."""
    packed = [[_numbers(x) for x in rows.column(name).to_pylist()] for rows in batches for name in ("seeds", "docs")]
    if any(packed):
        seed, doc = (np.concatenate([x for part in packed[k::2] for x in part]) for k in (0, 1))
        order = np.lexsort((doc, seed))
        seed, doc = seed[order], doc[order]
        first = np.flatnonzero(np.append(True, seed[1:] != seed[:-1]))
        last = np.append(first[1:], len(seed)) - 1
        shared = np.repeat(doc[first] != doc[last], last - first + 1)
        shared[1:] &= (seed[1:] != seed[:-1]) | (doc[1:] != doc[:-1])
        yield pa.record_batch({"doc_id": doc[shared], "seed": seed[shared]})


def _stretches(doc: np.ndarray, begin: np.ndarray) -> pa.RecordBatch:
    """Join the repeated windows that begin at ``begin``, in order within a document, to stretches of words."""
    order = np.lexsort((begin, doc))
    doc, begin = doc[order], begin[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (begin[1:] > begin[:-1] + LENGTH))) if len(doc) else np.zeros(0, int)
    end = begin[np.append(new[1:], len(doc)) - 1] + LENGTH if len(doc) else begin
    return pa.record_batch({"doc_id": doc[new].astype(np.int64), "start": begin[new].astype(np.int32), "end": end.astype(np.int32)})


PIECE = "doc_id long, seed long, start int, end int, words binary"


def _shared_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces with shared seeds. Of equal pieces within a block only the first document's goes on.

    The others are repeats for certain, and are given as finished stretches
    (without words).
    """
    for rows in blocks(batches):
        words, ids = Words(rows.column("text")), rows.column("doc_id").to_numpy()
        pieces = _Pieces(words)
        wanted = rows.column("seeds")
        of = np.repeat(np.arange(len(ids)), np.diff(wanted.offsets.to_numpy()))
        wanted = mix(wanted.flatten().to_numpy().view(np.uint64) + mix(of.astype(np.uint64)))
        keep = np.flatnonzero(np.isin(mix(pieces.seed + mix(pieces.text.astype(np.uint64))), wanted))
        keep = keep[np.argsort(ids[pieces.text[keep]], kind="stable")]
        begin, end, doc = pieces.begin[keep], pieces.end[keep], ids[pieces.text[keep]]
        # Two codes of the whole piece, so that only equal ones are taken for equal.
        total = [np.append(np.uint64(0), np.cumsum(mix(pieces.codes, k))) for k in (0, 1)]
        sums = [t[end] - t[begin] for t in total]
        heads = [pieces.codes[begin + k] for k in range(3)]
        order = np.lexsort((np.arange(len(keep)), *heads, *sums, end - begin))
        same = np.zeros(len(keep), bool)
        if len(keep):
            alike = np.logical_and.reduce([x[order][1:] == x[order][:-1] for x in (*heads, *sums, end - begin)])
            alike &= np.array([np.array_equal(pieces.codes[begin[a] : end[a]], pieces.codes[begin[b] : end[b]]) if yes else False for a, b, yes in zip(order[:-1], order[1:], alike)], bool)
            group = np.append(0, np.cumsum(~alike))
            first = order[np.append(True, ~alike)]
            same[order] = doc[order] != doc[first][group]
        base = words.bounds[:-1][pieces.text[keep]]
        text = words.data.tobytes()
        sent = [None if gone else text[words.begin[a] : words.end[b - 1]] for a, b, gone in zip(begin, end, same)]
        yield pa.record_batch(
            [pa.array(doc, pa.int64()), pa.array(pieces.seed[keep].view(np.int64)), pa.array(begin - base, pa.int32()), pa.array(end - base, pa.int32()), pa.array(sent, pa.binary())],
            names=["doc_id", "seed", "start", "end", "words"],
        )


def _repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grow the tree of a partition's suffixes; give the stretches that repeat a smaller document."""
    filled = [rows for rows in batches if rows.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled).combine_chunks()
    words = Words(table.column("words").combine_chunks().cast(pa.large_binary()).view(pa.large_string()))
    codes, counts = words.codes(), words.counts()
    heads = counts - LENGTH + 1
    piece = np.repeat(np.arange(len(counts)), heads)
    offset = np.arange(len(piece)) - np.repeat(np.cumsum(heads) - heads, heads)
    at, doc = words.bounds[:-1][piece] + offset, table.column("doc_id").to_numpy()[piece]
    begin = table.column("start").to_numpy()[piece] + offset
    node = np.zeros(len(at), np.int64)
    for depth in range(LENGTH):
        order = np.lexsort((codes[at + depth], node))
        at, doc, begin, node = at[order], doc[order], begin[order], node[order]
        word = codes[at + depth]
        new = np.append(True, (node[1:] != node[:-1]) | (word[1:] != word[:-1])) if len(at) else np.zeros(0, bool)
        node = np.cumsum(new) - 1
        first = np.flatnonzero(new)
        if not len(first):
            return
        smallest, largest = np.minimum.reduceat(doc, first), np.maximum.reduceat(doc, first)
        branches = (smallest < largest)[node]
        smallest = smallest[node][branches]
        at, doc, begin, node = at[branches], doc[branches], begin[branches], node[branches]
    later = doc > smallest
    yield _stretches(doc[later], begin[later])


def repeated_stretches(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``repeats``: an array of (``start``, ``end``), by word number, covered by windows of LENGTH words that a document with a smaller id also has."""
    parts = partitions(documents)
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL AND text IS NOT NULL")
    seeds = texts.mapInArrow(_seeds(parts), "part int, seeds binary, docs binary").repartition(parts, "part").mapInArrow(_shared_seeds, "doc_id long, seed long")
    shared = stored(seeds, "seeds").groupBy("doc_id").agg(F.collect_list("seed").alias("seeds"))
    pieces = stored(texts.join(shared, "doc_id").mapInArrow(_shared_pieces, PIECE), "pieces")
    trees = pieces.where("words IS NOT NULL").select("doc_id", "seed", "start", "words").repartition(parts, "seed").drop("seed").mapInArrow(_repeats, "doc_id long, start int, end int")
    found = trees.unionByName(pieces.where("words IS NULL").select("doc_id", "start", "end"))
    return stored(found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("repeats")), "repeats")


def _kept(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in batches:
        kept, words, removed = [], [], []
        for text, repeats in zip(rows.column("text").to_pylist(), rows.column("repeats").to_pylist()):
            own = (text or "").encode().split()
            stays = np.ones(len(own), bool)
            for stretch in repeats or []:
                stays[stretch["start"] : stretch["end"]] = False
            words.append(len(own))
            removed.append(int(len(own) - stays.sum()))
            kept.append(b" ".join(own if not removed[-1] else [own[k] for k in np.flatnonzero(stays)]).decode())
        yield pa.record_batch({"doc_id": rows.column("doc_id"), "text": kept, "n_words": words, "n_removed": removed})


def without_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the words of passages that a document with a smaller id also has.

    Takes integer ``doc_id`` and ``text``; returns ``doc_id``, ``text`` (the
    words that stay, one space between them), ``n_words`` and ``n_removed``.
    Passages are LENGTH words or longer, and are judged on the texts as given.

    Null texts count as empty. Repeats within one document stay. Rows that share
    an id are compared with others as one document would be; what is repeated in
    either goes from both. Rows without an id stay whole. An empty table gives an
    empty result.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.join(repeated_stretches(documents), "doc_id", "left").mapInArrow(_kept, "doc_id long, text string, n_words long, n_removed long")
