"""Align the tokens that two tokenizers make of the same texts.

A document's byte offsets where tokens of both end cut it into groups. All pairs of
tokens in a group are linked, and in how many documents a pair of ids is linked says
which ids of one vocabulary stand for which of the other.

Documents are shuffled by their full text first, so each distinct text is tokenised
and aligned once and counts as often as it occurs. Texts are aligned in blocks.
Each block lists its distinct pairs, gets back the corpus-wide counts of those
alone, and so finishes the measures of its texts.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import stored
from pulsepost.llm.words import blocks

#: The most text aligned at a time; a longer text is aligned alone.
BLOCK = 4 << 20
#: Groups with more links than this are counted by distinct ids instead of link by link.
WIDE = 1024
MEASURES = ("n_a", "n_b", "n_groups", "n_links")
#: A text with more than this share of all rows is joined to its documents by broadcast: at most a thousand texts.
COMMON = 1000

ALIGNED = (
    "block long, digests array<binary>, copies array<long>, " + ", ".join(f"{m} array<long>" for m in MEASURES)
    + ", groups_sha256 array<string>, pairs array<long>, documents array<long>, bounds array<long>, link array<int>, times array<int>"
)
SCORED = "digest binary, copies long, " + ", ".join(f"{m} long" for m in (*MEASURES, "n_best", "count_sum")) + ", groups_sha256 string"

#: How byte-level vocabularies split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_level(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The encoder of a byte-level BPE vocabulary (``tokenizer.json``) and the bytes of each id.

    Special tokens are left out, so their strings in a text are ordinary text. The
    encoder applies merges in the order of ids, which is how such files number them.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        told = json.load(file)
    special = {t["id"] for t in told["added_tokens"]}
    # Printable bytes stand for themselves, the others for the characters from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in told["model"]["vocab"].items() if i not in special}
    merged = [told["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in told["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of ids")
    pieces = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        pieces[i] = piece
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda texts: [encoding.encode_ordinary(" " + t) for t in texts], pieces


def sentence_pieces(path: str) -> tuple[Callable[[list[str]], list[list[int]]], list[bytes]]:
    """The encoder of a SentencePiece model, which puts a space before each text, and the bytes of each id."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    written = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(written)]
    return lambda texts: model.encode(texts, num_threads=1), pieces


def _firsts(counts: np.ndarray) -> np.ndarray:
    """Where each run begins if runs of these lengths follow each other, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts)))


def _links(a: np.ndarray, b: np.ndarray, in_a: np.ndarray, in_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The links of each group as (group, pair of ids, times), where ``in_a`` and ``in_b`` count its tokens."""
    a_at, b_at, groups = _firsts(in_a), _firsts(in_b), np.arange(len(in_a))
    wide = in_a * in_b > WIDE
    each = np.repeat(np.where(wide, 0, in_b), in_a)
    group = np.repeat(np.repeat(groups, in_a), each)
    partner = np.arange(len(group)) - np.repeat(_firsts(each)[:-1], each) + b_at[group]
    found = [(group, np.repeat(a, each) << 32 | b[partner], np.ones(len(group), np.int64))]
    for g in np.flatnonzero(wide):
        (x, nx), (y, ny) = (np.unique(ids[at[g] : at[g + 1]], return_counts=True) for ids, at in ((a, a_at), (b, b_at)))
        found.append((np.full(len(x) * len(y), g), (x[:, None] << 32 | y).ravel(), np.outer(nx, ny).ravel()))
    return tuple(np.concatenate(column) for column in zip(*found))


class Aligner:
    """Aligns blocks of texts under two tokenizers."""

    def __init__(self, first, second):
        (self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b) = first, second
        self.lengths = [np.array([len(p) for p in pieces]) for pieces in (self.bytes_a, self.bytes_b)]
        listed = lambda pieces, ends: [b"%d%s" % (i, end) for end in ends for i in range(len(pieces))]
        # An id within a group, then one that ends its part of the group.
        self.written = np.array(listed(self.bytes_a, (b",", b"|")) + listed(self.bytes_b, (b",", b";")), object)

    def align(self, texts: list[str], copies: np.ndarray) -> dict:
        n = len(texts)
        ids_a, ids_b = self.encode_a(texts), self.encode_b(texts)
        for at, text in enumerate(texts):
            whole = b" " + text.encode()
            if not text or b"".join(map(self.bytes_a.__getitem__, ids_a[at])) != whole or b"".join(map(self.bytes_b.__getitem__, ids_b[at])) != whole:
                ids_a[at], ids_b[at] = [], []
        n_a, n_b = (np.array([len(i) for i in ids], np.int64) for ids in (ids_a, ids_b))
        a, b = (np.fromiter((i for ids in lists for i in ids), np.int64, total.sum()) for lists, total in ((ids_a, n_a), (ids_b, n_b)))
        del ids_a, ids_b

        end_a, end_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        ends = np.zeros((end_a[-1] if len(a) else 0) + 1, bool)
        ends[end_a] = True
        last_b = ends[end_b]
        ends[:] = False
        ends[end_b] = True
        last_a = ends[end_a]
        in_a, in_b = (np.diff(np.flatnonzero(last) + 1, prepend=0) for last in (last_a, last_b))
        # Each text ends a group, so groups never reach from one text into the next.
        up_to = np.concatenate(([0], np.cumsum(last_a)))[_firsts(n_a)]

        group, pair, times = _links(a, b, in_a, in_b)
        text = np.repeat(np.arange(n), np.diff(up_to))[group]
        n_links = np.bincount(text, times, n).astype(np.int64)
        pairs, which = np.unique(pair, return_inverse=True)
        links, at = np.unique(text * max(1, len(pairs)) + which, return_inverse=True)
        text, link = np.divmod(links, max(1, len(pairs)))
        return {
            "copies": copies, "n_a": n_a, "n_b": n_b, "n_groups": np.diff(up_to), "n_links": n_links,
            "groups_sha256": self.digests(a, b, last_a, last_b, in_a, in_b, n_a + n_b),
            "pairs": pairs, "documents": np.bincount(link, copies[text], len(pairs)).astype(np.int64),
            "bounds": np.searchsorted(text, np.arange(n + 1)), "link": link.astype(np.int32), "times": np.bincount(at, times, len(links)).astype(np.int32),
        }

    def digests(self, a, b, last_a, last_b, in_a, in_b, tokens) -> list[str]:
        """A digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        order = np.empty(len(a) + len(b), np.int64)
        order[np.arange(len(a)) + np.repeat(_firsts(in_b)[:-1], in_a)] = a + last_a * len(self.bytes_a)
        order[np.arange(len(b)) + np.repeat(_firsts(in_a)[1:], in_b)] = b + last_b * len(self.bytes_b) + 2 * len(self.bytes_a)
        at, out = _firsts(tokens), []
        for k in range(len(tokens)):
            groups = b"".join(self.written[order[at[k] : at[k + 1]]].tolist())
            out.append(hashlib.sha256(groups[:-1]).hexdigest() if groups else "")
        return out


def _aligned(batches: Iterable[pa.RecordBatch], first, second) -> Iterator[pa.RecordBatch]:
    """One row for each block of texts."""
    aligner = None
    for part in blocks(batches, "text", BLOCK):
        aligner = aligner or Aligner(first(), second())
        digests = part.column("digest").to_pylist()
        found = aligner.align(part.column("text").to_pylist(), part.column("copies").to_numpy())
        # Texts are distinct, so the first one names the block.
        row = {"block": int.from_bytes(digests[0][:8], "little", signed=True), "digests": digests} | found
        yield pa.record_batch({name: pa.array([value]) for name, value in row.items()})


def _scored(key, block: pa.Table, counts: pa.Table) -> pa.Table:
    """The measures of a block's texts, given the count of each of its pairs and whether it is its first id's best."""
    rows = []
    count, best = (np.zeros(counts.num_rows, np.int64) for _ in range(2))
    at = counts.column("at").to_numpy()
    count[at], best[at] = counts.column("count").to_numpy(), counts.column("best").to_numpy()
    for row in range(block.num_rows):
        values = {name: block.column(name)[row].values for name in block.column_names if name != "block"}
        link, times, bounds = (values[name].to_numpy() for name in ("link", "times", "bounds"))
        summed = lambda worth: np.diff(np.concatenate(([0], np.cumsum(worth[link] * times)))[bounds])
        kept = {"digest": values["digests"]} | {name: values[name] for name in ("copies", *MEASURES)}
        rows.append(pa.table(kept | {"n_best": summed(best), "count_sum": summed(count), "groups_sha256": values["groups_sha256"]}))
    return pa.concat_tables(rows) if rows else None


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair`` (first id, then second id in 32 bits), its ``count`` of documents, and ``best``: 1 if no other pair of the first id has more."""
    counts = aligned.select(F.inline(F.arrays_zip("pairs", "documents"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("documents").alias("count"))
    counts = stored(counts, "pair_counts")
    # No larger than the first vocabulary.
    most = counts.groupBy(F.shiftright("pair", 32).alias("id")).agg(F.max("count").alias("most"))
    return counts.join(F.broadcast(most), F.shiftright("pair", 32) == F.col("id")).select("pair", "count", (F.col("count") == F.col("most")).cast("long").alias("best"))


def token_alignment(documents: DataFrame, first: Callable, second: Callable) -> DataFrame:
    """Measure how the tokens of two tokenizers align in each document.

    ``first`` and ``second`` return an encoder and the bytes of each id, such as
    ``partial(byte_level, path)``; they are called in Spark tasks, where the path must exist.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is linked in more documents than any other
    pair of its first id, or in as many), ``count_sum`` (those numbers of documents,
    over all links) and ``groups_sha256``.

    Null and empty texts, and those that either tokenizer can't give back, have no
    tokens: zeros and an empty digest. Repeated rows count as documents of their own.
    Other columns are ignored, and an empty table gives no rows.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    texts = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    digest = F.unhex(F.sha2("text", 256))
    align = partial(_aligned, first=first, second=second)
    aligned = stored(texts.select(digest.alias("digest"), "copies", "text").mapInArrow(align, ALIGNED), "aligned")

    wanted = aligned.select(F.col("block").alias("for_block"), F.posexplode("pairs").alias("at", "pair"))
    counted = wanted.join(pair_counts(aligned), "pair").select("for_block", "at", "count", "best")
    kept = aligned.drop("pairs", "documents")
    scored = stored(kept.groupBy("block").cogroup(counted.groupBy("for_block")).applyInArrow(_scored, SCORED), "scored")

    total = rows.count()
    common = scored.where(F.col("copies") * COMMON > total)
    names = [c for c in scored.columns if c not in ("digest", "copies")]
    found = lambda df, name: df.select(F.col("digest").alias(f"{name}_of"), F.struct(*names).alias(name))
    told = rows.select("doc_id", digest.alias("digest")).join(F.broadcast(found(common, "usual")), F.col("digest") == F.col("usual_of"), "left")
    # Documents that have found their text are spread by their id, which matches no digest.
    key = F.when(F.col("usual_of").isNull(), F.col("digest")).otherwise(F.col("doc_id").cast("string").cast("binary"))
    told = told.withColumn("key", F.coalesce(key, F.col("doc_id").cast("string").cast("binary"))).join(found(scored, "own"), F.col("key") == F.col("own_of"), "left")
    value = lambda name: F.coalesce(F.col(f"usual.{name}"), F.col(f"own.{name}"), F.lit("" if name == "groups_sha256" else 0)).alias(name)
    return told.select("doc_id", *(value(name) for name in names))
