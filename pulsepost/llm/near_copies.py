"""Group documents that are near copies of each other, by SuperMinHash.

The signature of a document is a SuperMinHash: each word shingle visits the
slots in an order of its own and offers its n-th slot a value between n and
n + 1. A slot keeps the least value, and a shingle stops once it can no longer
lower any slot, so long documents need little more than one visit a shingle.
Runs of slots (bands) that agree make documents candidates; candidates are
compared on their full shingle sets, and union-find joins the confirmed links.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.groups import connected, local_groups
from pulsepost.llm.tables import columns, stored
from pulsepost.llm.words import Words, blocks, mix, runs

SHINGLE = 5
#: Two documents are linked if 100 * common shingles >= LEAST * all their shingles.
LEAST = 75
#: Bands of ROWS slots. At the least similarity one pair in 280,000 shares no band.
BANDS, ROWS = 64, 6
#: A prime of at least BANDS * ROWS slots, so that every step visits all of them.
SLOTS = 389
#: The slots of each band in turn. A shingle visits slots at a fixed step, so in texts of
#: few shingles neighbouring slots depend on each other; slots dealt at random don't.
DEALT = np.random.default_rng(389).permutation(SLOTS)[: BANDS * ROWS]
#: The most documents and shingles, on average, in one block of a comparison.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 400, 400_000
#: Bits that mark candidates before their texts are shuffled: 8 MB.
FILTER_BITS = 1 << 26


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle codes of each text in turn, and where each text's codes begin (and the last end).

    A text of fewer than SHINGLE words has its whole word sequence as its only
    shingle; a text without words has none.
    """
    words = Words(texts)
    codes = words.codes(lower=True)
    shingles = runs(codes, SHINGLE)
    sets, bounds = [], words.bounds
    for begin, end in zip(bounds[:-1], bounds[1:]):
        if end - begin >= SHINGLE:
            sets.append(np.unique(shingles[begin : end - SHINGLE + 1]))
        else:
            sets.append(runs(codes[begin:end], end - begin) if end > begin else codes[:0])
    return np.concatenate([*sets, codes[:0]]), np.cumsum([0, *map(len, sets)])


def super_min_hash(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of SLOTS values for each set of shingles; a set without any keeps the largest value throughout."""
    sets = len(begin) - 1
    flat = np.full(sets * SLOTS, np.iinfo(np.uint64).max)
    least = flat.reshape(sets, SLOTS)
    of = np.repeat(np.arange(sets), np.diff(begin))
    slots = np.uint64(SLOTS)
    slot = (mix(shingles, 1) % slots).astype(np.int64)
    step = (mix(shingles, 2) % (slots - np.uint64(1))).astype(np.int64) + 1
    busy = np.flatnonzero(np.diff(begin))
    for visit in range(SLOTS):
        rank = (mix(shingles, 3 + visit) >> np.uint64(9)) | np.uint64(visit << 55)
        np.minimum.at(flat, of * SLOTS + slot, rank)
        busy = busy[least[busy].max(axis=1) >= np.uint64((visit + 1) << 55)]
        if not len(busy):
            break
        still = np.zeros(sets, bool)
        still[busy] = True
        still = still[of]
        shingles, of, slot, step = shingles[still], of[still], slot[still], step[still]
        slot = (slot + step) % SLOTS
    return least


def band_codes(shingles: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """One row of BANDS codes for each set of shingles; sets that agree in all slots of a band share its code."""
    ranks = super_min_hash(shingles, begin)[:, DEALT].reshape(-1, BANDS, ROWS)
    bands = ranks[:, :, 0].copy()
    for k in range(1, ROWS):
        bands = mix(bands) ^ ranks[:, :, k]
    return mix(mix(bands) + np.arange(BANDS, dtype=np.uint64))


def _signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in blocks(batches):
        shingles, begin = shingle_sets(rows.column("text"))
        bands = band_codes(shingles, begin)
        total = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles, salt)))) for salt in (400, 401)]
        yield pa.record_batch(
            {
                "doc_id": rows.column("doc_id"),
                "n_shingles": np.diff(begin),
                "set_a": (total[0][begin[1:]] - total[0][begin[:-1]]).view(np.int64),
                "set_b": (total[1][begin[1:]] - total[1][begin[:-1]]).view(np.int64),
                "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(pa.list_(pa.int64())),
            }
        )


def _links(group: pa.Table) -> pa.Table:
    """Links that join up all documents of the group that are connected within it."""
    group = group.combine_chunks()
    ids = group.column("doc_id").to_numpy()
    shingles, begin = shingle_sets(group.column("text").combine_chunks())
    n = len(ids)
    size, of = np.diff(begin), np.repeat(np.arange(n), np.diff(begin))
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    shared = times > 1
    rank = np.cumsum(shared) - 1
    keep = shared[column]
    column, of = rank[column[keep]], of[keep]
    order = np.argsort(column, kind="stable")
    column, of = column[order], of[order]
    common = np.zeros((n, n), np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((n, min(4096, int(shared.sum()) - low)), np.float32)
        has[of[a:b], column[a:b] - low] = 1
        common += has @ has.T
    x, y = np.nonzero(np.triu(100 * common >= LEAST * (size[:, None] + size[None, :] - common), 1))
    node, least = local_groups(ids[x], ids[y])
    return pa.table({"a": node[node != least], "b": least[node != least]})


def _compared(placed: DataFrame) -> DataFrame:
    return placed.groupBy("cluster", "task").applyInArrow(_links, "a long, b long")


def _likely(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose id is in ``ids``, and a few more.

    The ids are marked in a bitmap of FILTER_BITS bits, whose size does not depend on
    their number. So it can go to every task and keep most other texts out of the
    shuffle of the join that follows. The fuller it is, the more texts pass.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS)) + 1
    marked = ids.groupBy(F.bitmap_bucket_number(bit).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("marks"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring(F.col("marks"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    placed = documents.withColumn("bucket", F.bitmap_bucket_number(bit)).join(F.broadcast(marked), "bucket")
    return placed.where(F.getbit(byte, (at % 8).cast("int")) == 1).select(documents.columns)


def _confirmed(candidates: DataFrame, documents: DataFrame) -> DataFrame:
    """Links of at least the similarity LEAST, enough to connect all that such links connect.

    Large clusters are cut into blocks. First each block meets the first block
    of its cluster, which mostly joins the cluster up. Then only documents
    outside the cluster's largest group still meet every block.
    """
    sizes = candidates.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")
    )
    members = stored(
        _likely(documents, candidates).join(candidates.join(sizes, "cluster"), "doc_id").select(
            "doc_id", "text", "cluster", "blocks", F.expr("CAST(pmod(xxhash64(doc_id), blocks) AS INT)").alias("block")
        ),
        "candidates",
    )
    met = F.when(F.col("block") == 0, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array("block"))
    first = stored(_compared(members.select("doc_id", "text", "cluster", F.explode(met).alias("task"))), "links")

    large = members.where("blocks > 1")
    if large.isEmpty():
        return first
    joined = large.select("cluster", "doc_id").join(connected(first).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "least", F.coalesce("least", "doc_id")
    )
    main = joined.groupBy("cluster", "least").count().groupBy("cluster").agg(F.max(F.struct("count", "least")).least.alias("main"))
    rest = stored(joined.join(main, "cluster").where("least != main").select("cluster", "doc_id"), "rest")
    shares = rest.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("shares"))
    seekers = large.join(rest, ["cluster", "doc_id"]).join(shares, "cluster").select(
        "doc_id", "text", "cluster", F.expr("CAST(pmod(xxhash64(doc_id, 1), shares) AS INT)").alias("share"), F.explode(F.expr("sequence(0, blocks - 1)")).alias("block")
    )
    others = large.join(shares, "cluster").select("doc_id", "text", "cluster", F.explode(F.expr("sequence(0, shares - 1)")).alias("share"), "block")
    again = seekers.unionByName(others).select("doc_id", "text", "cluster", F.struct("share", "block").alias("task"))
    return first.unionByName(stored(_compared(again), "links"))


def near_copies(documents: DataFrame) -> DataFrame:
    """Group the documents whose word shingles agree to at least 75 %, directly or through others.

    Takes integer ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each distinct id: ``n_shingles``, ``component_id`` (the smallest id
    of its group, itself included) and ``kept``, true for that one document.

    Null and empty texts have no shingles and are never linked. Rows without an
    id are left out. Rows that share an id are one document, linked with all
    that any of them is linked with; ``n_shingles`` is the largest. An empty
    table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    signed = stored(documents.mapInArrow(_signatures, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "signatures")
    some = signed.where("n_shingles > 0")
    # Equal shingle sets are linked by their fingerprint; one document of each goes on.
    least = some.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("first"))
    same = some.select("doc_id", "set_a", "set_b").join(least, ["set_a", "set_b"]).select("doc_id", "first", "set_a", "set_b")
    copies = stored(same.where("doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b")), "copies")
    firsts = some.join(least.select(F.col("first").alias("doc_id"), "set_a", "set_b"), ["doc_id", "set_a", "set_b"])

    banded = firsts.select("doc_id", F.explode("bands").alias("band"))
    leads = banded.groupBy("band").agg(F.min("doc_id").alias("lead"), F.max("doc_id").alias("last")).where("lead != last").select("band", "lead")
    maybe = connected(banded.join(leads, "band").where("doc_id != lead").select("doc_id", "lead").distinct())
    candidates = maybe.withColumnsRenamed({"node": "doc_id", "least": "cluster"}).join(
        signed.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles")), "doc_id"
    )
    groups = connected(copies.unionByName(_confirmed(stored(candidates, "clusters"), documents)))
    return (
        signed.groupBy("doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
        .join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"), (F.coalesce("least", "doc_id") == F.col("doc_id")).alias("kept"))
    )


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` without near copies: of each group the document with the smallest id.

    One row stays of those that share an id; rows without an id all stay.
    """
    copies = stored(near_copies(documents).where("NOT kept").select("doc_id"), "copies")
    repeated = stored(documents.groupBy("doc_id").count().where("doc_id IS NOT NULL AND count > 1").select("doc_id"), "repeated")
    kept = documents.join(copies, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(columns(documents))
