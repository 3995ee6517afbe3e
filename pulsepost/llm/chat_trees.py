"""Format conversations as prefix trees, so that shared opening turns appear once.

Conversations are sorted by their turns. In that order each one differs from the
one before only from some turn on, so writing just the new turns walks the tree
depth first. The tree is cut into sequences of bounded length; a cut repeats the
turns that lead to it. Each written turn (a node) says where its text stands, at
which position it continues its conversation, and which stretches of the sequence
it may attend to: its ancestors, where turns in a row make one stretch. Lengths and places count code points.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.tables import partitions

#: A sequence takes no further conversation at this length, or with so many conversations.
LENGTH, CONVERSATIONS = 65_536, 4_096
#: A turn is ``<|role|>text<|end|>`` and a line break; "<|" never stands inside a role or text.
OPEN, CLOSE, END = "<|", "|>", "<|end|>\n"
TRAINED = "assistant"

SEQUENCE = """
    text string,
    nodes array<struct<parent:int,start:int,end:int,text_start:int,text_end:int,position:int,trained:boolean,attends:array<struct<start:int,end:int>>>>,
    conversations array<struct<conv_id:bigint,node:int>>
"""
_STRETCH = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_NODE = pa.struct(
    [(k, pa.int32()) for k in ("parent", "start", "end", "text_start", "text_end", "position")] + [("trained", pa.bool_()), ("attends", pa.list_(_STRETCH))]
)
_CONVERSATION = pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])


def escaped(text: str) -> str:
    return text.replace("\\", "\\\\").replace("<|", "<\\|").replace("|>", "|\\>")


def plain(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def _with_ancestor(node: dict) -> list[dict]:
    """The stretches that a child of ``node`` attends to; those that touch are one."""
    *others, last = node["attends"] or [{"start": node["start"], "end": node["start"]}]
    if last["end"] == node["start"]:
        return [*others, {"start": last["start"], "end": node["end"]}]
    return [*others, last, {"start": node["start"], "end": node["end"]}]


class _Sequence:
    def __init__(self):
        self.parts, self.length, self.nodes, self.conversations = [], 0, [], []

    def add(self, parent: int, role: str, text: str) -> int:
        opening, body = f"{OPEN}{escaped(role)}{CLOSE}", escaped(text)
        above = self.nodes[parent] if parent >= 0 else None
        start, inner = self.length, self.length + len(opening)
        self.length = inner + len(body) + len(END)
        self.parts += [opening, body, END]
        attends = _with_ancestor(above) if above else []
        position = above["position"] + above["end"] - above["start"] if above else 0
        self.nodes.append(
            {"parent": parent, "start": start, "end": self.length, "text_start": inner, "text_end": inner + len(body), "position": position, "trained": role == TRAINED, "attends": attends}
        )
        return len(self.nodes) - 1

    def batch(self) -> pa.RecordBatch:
        return pa.record_batch(
            [pa.array(["".join(self.parts)]), pa.array([self.nodes], pa.list_(_NODE)), pa.array([self.conversations], pa.list_(_CONVERSATION))],
            names=["text", "nodes", "conversations"],
        )


def _written(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequence, path = _Sequence(), []
    for rows in batches:
        for conv_id, turns in zip(rows.column("conv_id").to_pylist(), rows.column("turns").to_pylist()):
            turns = [(turn["role"], turn["text"]) for turn in turns]
            if sequence.length >= LENGTH or len(sequence.conversations) >= CONVERSATIONS:
                yield sequence.batch()
                sequence, path = _Sequence(), []
            same = 0
            while same < min(len(path), len(turns)) and path[same][0] == turns[same]:
                same += 1
            del path[same:]
            for turn in turns[same:]:
                path.append((turn, sequence.add(path[-1][1] if path else -1, *turn)))
            sequence.conversations.append({"conv_id": conv_id, "node": path[-1][1]})
    if sequence.conversations:
        yield sequence.batch()


def chat_trees(conversations: DataFrame) -> DataFrame:
    """Write ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as sequences.

    Returns ``text``, ``nodes`` and ``conversations`` for each sequence; the
    latter has the last node of each conversation. Null roles and texts count
    as empty. Turns go by number, null first, and turns of one number by role and
    text, repeated rows included. Rows without a conv_id are left out. An empty
    table gives no sequences.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = (
        conversations.where("conv_id IS NOT NULL")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list(F.struct("turn", filled("role"), filled("text")))).alias("turns"))
        .select("conv_id", F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))
        # Equal openings have equal codes, which sort faster than texts.
        .withColumn("path", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
    )
    order = [F.get("path", F.lit(k)) for k in range(3)] + ["conv_id"]
    return turns.repartitionByRange(partitions(turns), *order).sortWithinPartitions("path", "conv_id").select("conv_id", "turns").mapInArrow(_written, SEQUENCE)


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string()), ("trained", pa.bool_())]))
    for rows in batches:
        for sequence in rows.to_pylist():
            text, nodes, ids, turns, lengths = sequence["text"], sequence["nodes"], [], [], []
            for conversation in sequence["conversations"]:
                last, at, read = nodes[conversation["node"]], conversation["node"], []
                while at >= 0:
                    node = nodes[at]
                    role = text[node["start"] + len(OPEN) : node["text_start"] - len(CLOSE)]
                    read.append({"role": plain(role), "text": plain(text[node["text_start"] : node["text_end"]]), "trained": node["trained"]})
                    at = node["parent"]
                read.reverse()
                ids.append(conversation["conv_id"])
                turns.append(read)
                lengths.append(last["position"] + last["end"] - last["start"])
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(turns, kind), pa.array(lengths, pa.int64())], names=["conv_id", "turns", "length"])


def read_back(sequences: DataFrame) -> DataFrame:
    """The conversations in ``sequences``: ``conv_id``, ``turns`` (``role``, ``text``, ``trained``) and ``length`` as formatted."""
    return sequences.select("text", "nodes", "conversations").mapInArrow(_read, "conv_id long, turns array<struct<role:string,text:string,trained:boolean>>, length long")
