"""The filter audit against a plain simulation of every order, on made-up texts."""

import re
from itertools import permutations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsepost.llm import byte_scan
from pulsepost.llm.filter_audit import filter_audit

WORDS = " ".join(f"word{k}" for k in range(60))
# Made-up documents: doc_id, text, source, a column that clashes with one of the audit's own.
DOCUMENTS = [
    (1, WORDS, "a", "x"), (2, WORDS, "a", "x"), (3, WORDS + " $5", "a", "x"), (4, "Too SHORT", "a", None), (5, None, "b", None), (6, "", None, None),
    (7, "the same " * 40, "b", None), (8, WORDS.upper(), "b", None), (9, WORDS.upper() + " |", "b", None), (9, WORDS.upper() + " |", "b", None),
    (10, "ä\x0bö ü " * 30, None, None), (None, WORDS, "a", None),
]
LABELS = [(1, 1, 0), (2, 1, 1), (3, None, 1), (4, 0, 1), (8, 1, 0), (8, 0, None), (None, 1, 1), (99, 1, 1)]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def failed(row, rows):
    text, w = row[1] or "", words(row[1] or "")
    number = lambda r: 2**63 if r[0] is None else r[0]
    fails = {"A": len(w) < 50, "B": 100 * len(set(w)) < 65 * len(w), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    fails["E"] = any((r[1] or "") == text and number(r) < number(row) for r in rows)
    return {name for name, fail in fails.items() if fail}


def simulated(rows, labels):
    """Run every order of the filters over every source."""
    out = {}
    good, toxic = ({d for d, *marks in labels if marks[k] == 1 and d is not None} for k in (0, 1))
    for part in {r[2] or "" for r in rows}:
        docs = [(r[0], failed(r, rows)) for r in rows if (r[2] or "") == part]
        share = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, name in enumerate(order, 1):
                gone, kept = [d for d in left if name in d[1]], [d for d in left if name not in d[1]]
                share[name] += len(gone)
                out[part, order, step] = [
                    len(kept), len(gone), sum(name in d[1] for d in docs) - len(gone), sum(d[1] == {name} for d in docs),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone),
                ]
                left = kept
        for (p, order, step), row in out.items():
            if p == part:
                row.append(share[order[step - 1]])
    return out


def test_audit_agrees_with_a_simulation(spark):
    documents = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, source string, failed string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = {tuple(r[:3]): list(r[3:]) for r in filter_audit(documents, labels).collect()}
    assert found == simulated(DOCUMENTS, LABELS)
    assert len(found) == 3 * 120 * 5


def test_empty_tables_give_no_rows(spark):
    documents = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit(documents, spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("aAb \n\x0b$|é€😀") | st.characters(exclude_categories=["Cs"]), max_size=80)))
def test_one_pass_counts_as_regular_expressions_do(texts):
    counts = byte_scan.scan(pa.array(texts, pa.string()))
    for at, text in enumerate(texts):
        text = text or ""
        w = words(text)
        want = len(text), len(re.findall("[A-Z]", text)), len(w), len(re.findall(r"[#$%&*|]", text)), len(set(w))
        assert tuple(int(counts[name][at]) for name in byte_scan.COUNTS) == want


def test_long_words_and_colliding_hashes(monkeypatch):
    # Words over 64 bytes, and hashes that are all equal, must not be mixed up.
    text = " ".join(["x" * 70, "x" * 70, "x" * 69 + "y", "abcdefgh", "abcdefghi", "abcdefgh", "abcdefgH"])
    assert byte_scan.scan(pa.array([text, text]))["n_distinct"].tolist() == [5, 5]
    monkeypatch.setattr(byte_scan.Spans, "hashes", lambda self: self.text.astype("uint64") * 0)
    assert byte_scan.scan(pa.array([text, text]))["n_distinct"].tolist() == [5, 5]
