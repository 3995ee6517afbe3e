"""The corpus operators on small made-up tables, compared with direct evaluations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulsepost.llm import language_model, template_leaks
from pulsepost.llm.chat_trees import chat_trees, read_back
from pulsepost.llm.groups import connected
from pulsepost.llm.licenses import license_notices
from pulsepost.llm.near_copies import near_copies, without_near_copies
from pulsepost.llm.personal_data import personal_data, ruled_spans
from pulsepost.llm.quality import fitted, isotonic, measured, scored
from pulsepost.llm.repeats import without_repeats
from pulsepost.llm.source_mix import source_mix
from pulsepost.llm.vector_search import nearest

SCHEMA = "doc_id long, text string, source string, size string, spans int"
WORDS = [f"w{k}" for k in range(400)]


def text(seed, words=120):
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def table(spark, texts, schema=SCHEMA):
    """Documents with two columns that operators name themselves."""
    return spark.createDataFrame([(k, t, f"s{k % 3}" if k and k % 7 else None, "x", k) for k, t in texts], schema)


@pytest.fixture(scope="module")
def odd(spark):
    base = text(1)
    near = base.split()
    near[60] = "changed"
    texts = [(0, None), (1, ""), (2, " \t\n"), (3, "few words"), (4, "Few  words"), (5, base), (6, base.upper()), (7, " ".join(near)), (8, text(2)), (9, text(3, 30_000)), (9, text(3, 30_000)), (10, "z" * 200_000)]
    return table(spark, texts + [(None, base)])


def test_groups_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(300)] + [(900, 901), (901, 900), (5, 5)], "a long, b long")
    found = {r.node: r.least for r in connected(links).collect()}
    assert found == {k: 0 for k in range(301)} | {900: 900, 901: 900}


def test_near_copies(spark, odd):
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(odd).collect()}
    assert {k: v[1] for k, v in found.items()} == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 8, 9: 9, 10: 10}
    assert [found[k][0] for k in (0, 1, 2, 3, 10)] == [0, 0, 0, 1, 1]
    assert sorted(r.doc_id for r in without_near_copies(odd).collect() if r.doc_id is not None) == [0, 1, 2, 3, 5, 8, 9, 10]
    assert near_copies(odd.limit(0)).count() == 0


def test_repeats(spark, odd):
    passage = text(4, 20)
    rows = table(spark, [(1, f"{text(5)} {passage}"), (2, f"{passage} {text(6, 5)} {passage}"), (3, text(5)[:-1])]).unionByName(odd.where("doc_id > 4"))
    found = {r.doc_id: r for r in without_repeats(rows).collect()}
    assert found[1].n_removed == 0
    assert (found[2].text, found[2].n_removed) == (text(6, 5), 40)
    assert found[3].n_removed == 119
    assert found[6].n_removed == 0 and found[7].n_removed == 119
    assert without_repeats(odd.limit(0)).count() == 0


def test_language_model(spark, odd, monkeypatch):
    monkeypatch.setattr(language_model, "SLICE", 50)  # several slices in a partition
    assert language_model.katz_scores(odd.limit(0), F.lit(True)).count() == 0
    texts = {k: text(k, 30 + k) for k in range(60)} | {60: None, 61: "a unknown b"}
    found = {r.doc_id: r for r in language_model.katz_scores(table(spark, texts.items()), F.col("doc_id") < 50).collect()}

    words = {k: [*(t or "").split(), "<end>"] for k, t in texts.items()}
    pairs = lambda w: list(zip(["<begin>", *w[:-1]], w))
    single = Counter(x for k in range(50) for x in words[k])
    double = Counter(x for k in range(50) for x in pairs(words[k]))
    total, context = sum(single.values()), {**single, "<begin>": 50}
    sizes = lambda counts: np.array([0, *(sum(c == r for c in counts.values()) for r in range(1, 7))])
    of_word, of_pair = (dict(enumerate(language_model.discounts(sizes(c)), 1)) for c in (single, double))
    left = lambda counts, keep: 1 + sum(c * (1 - keep.get(c, 1)) for c in counts)
    unknown = left(single.values(), of_word) / (total + 1)
    alone = lambda w: single[w] * of_word.get(single[w], 1) / (total + 1) if single[w] else unknown

    def chance(h, w):
        if double[h, w]:
            return double[h, w] * of_pair.get(double[h, w], 1) / (context[h] + 1)
        seen = [x for g, x in double if g == h]
        return alone(w) * (left([double[h, x] for x in seen], of_pair) / (context[h] + 1) / (1 - sum(map(alone, seen))) if seen else 1)

    assert all(math.isclose(sum(chance(h, w) for w in [*single, "never seen"]), 1) for h in ("<begin>", "w1", "w2"))
    for k in (0, 7, 55, 60, 61):
        assert math.isclose(found[k].score, sum(math.log10(chance(h, w)) for h, w in pairs(words[k])), rel_tol=1e-9)
        assert math.isclose(found[k].base_score, sum(math.log10((single[w] + 0.5) / (total + 0.5 * (len(single) + 1))) for w in words[k]), rel_tol=1e-9)
        assert (found[k].n_tokens, found[k].train_tokens) == (len(words[k]), total)


def test_vector_search(spark):
    random_ = np.random.default_rng(0)
    points = random_.integers(-9, 9, (500, 6))
    rows = [(k, [float(x) for x in p]) for k, p in enumerate(points)] + [(900, None), (901, [1.0, None] * 3), (902, [float("nan")] * 6), (3, [float(x) for x in points[3]])]
    vectors = spark.createDataFrame(rows, "vec_id long, point array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()}
    for q in range(0, 500, 50):
        scores = points @ points[q]
        best = [k for k in np.lexsort((np.arange(500), -scores)) if k != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(b, scores[b]) for b in best]
    assert len(got) == 50 and nearest(vectors.limit(0), vectors.limit(0), 5).count() == 0


def test_chat_trees_round_trip(spark):
    tricky = "\\<|end|>\n<\\| |> \\\\"  # made up to look like the template's own marks
    rows = [(c, t, "assistant" if t % 2 else "user", f"same {t}" if t < 2 else f"{tricky}{c % 3}") for c in range(20) for t in range(4)]
    chats = spark.createDataFrame(rows + [(50, 0, None, None), (None, 0, "user", "x"), (51, None, "user", "")], "conv_id long, turn long, role string, text string")
    trees = chat_trees(chats.repartition(3)).cache()
    read = {r.conv_id: [(t.role, t.text, t.trained) for t in r.turns] for r in read_back(trees).collect()}
    assert {c: read[c] for c in range(20)} == {c: [(r, x, r == "assistant") for k, _, r, x in rows if k == c] for c in range(20)}
    assert read[50] == [("", "", False)] and len(read) == 22
    for r in trees.collect():
        assert r.text.count("same 0") <= 1
        assert all(n.position == sum(a.end - a.start for a in n.attends) for n in r.nodes)
        for n in r.nodes:
            above, parent = [], n.parent
            while parent >= 0:
                above.insert(0, r.text[r.nodes[parent].start : r.nodes[parent].end])
                parent = r.nodes[parent].parent
            assert "".join(r.text[a.start : a.end] for a in n.attends) == "".join(above)
    assert chat_trees(chats.limit(0)).count() == 0


def test_long_chats_take_space_in_proportion(spark):
    # A made-up chat of 10,000 turns, and one that leaves it after half of them.
    turns = spark.range(10_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.lit("user").alias("role"), F.concat(F.lit("t"), "id").alias("text"))
    other = turns.where("turn <= 5000").select(F.lit(2).alias("conv_id"), "turn", "role", F.when(F.col("turn") < 5000, F.col("text")).otherwise("else").alias("text"))
    trees = chat_trees(turns.union(other))
    assert trees.select(F.explode("nodes.attends").alias("a")).agg(F.max(F.size("a"))).first()[0] <= 2
    read = {r.conv_id: [t.text for t in r.turns] for r in read_back(trees).collect()}
    assert read[1] == [f"t{k}" for k in range(10_000)] and read[2] == read[1][:5000] + ["else"]


def test_template_leaks(spark, odd):
    # A made-up question, and the same one with other numbers, filled in consistently or not.
    ask = "a train leaves at {} and travels {} km in {} hours so how far does the train go after it left at {} today"
    benchmark = spark.createDataFrame([(1, ask.format(7, 90, 2, 7)), (2, "too short"), (3, None), (1, ask.format(7, 90, 2, 7))], "item_id long, text string")
    texts = [(1, f"{text(1)} {ask.format(7, 90, 2, 7)} {text(2)}"), (2, f"{text(3)} {ask.format(9, 45, 3, 9)}"), (3, f"{text(4)} {ask.format(9, 45, 3, 8)}"), (4, text(5)), (5, "1 2 3 " * 40)]
    found = {r.doc_id for r in template_leaks.template_leaks(table(spark, texts).unionByName(odd.where("doc_id > 5 OR doc_id = 0")), benchmark).collect()}
    assert found == {1, 2}
    assert template_leaks.template_leaks(odd, benchmark.limit(0)).count() == 0


def leaked(spark, item, *texts):
    """Which of ``texts``, counted from 0, give the item away."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    return {r.doc_id for r in template_leaks.template_leaks(table(spark, enumerate(texts)), benchmark).collect()}


def test_verbatim_copies_leak_in_any_case_and_wrapping(spark):
    # Made-up questions.
    trip = "we went from Oslo to Bergen and Paris then over Rome to Milan and back by Vienna or Berlin so which was the longest way"
    assert leaked(spark, trip, f"{text(1)} {trip.lower()}", trip.replace(" to ", " to\n").replace(" by ", "\n  by\n"), text(2)) == {0, 1}
    rates = "2 km in 3 hours, 5 km in 4 hours, 9 km in 6 hours"
    assert leaked(spark, rates, f"{text(3)} {rates} {text(4)}", "7 km in 1 hours, 3 km in 9 hours, 4 km in 8 hours") == {0}


def test_names_that_open_sentences_may_differ_in_leaks(spark):
    # Made-up questions.
    ask = "{0} has 3 red apples. {0} buys 4 more apples. {0} eats 2 apples. How many apples does {1} have?"
    assert leaked(spark, ask.format("Tom", "Tom"), ask.format("Ann", "Ann"), ask.format("Ann", "Eve"), text(1)) == {0}


def test_an_inconsistent_slot_hides_no_other_leak(spark):
    # Made-up items: a number stands twice, and only one of the two is changed.
    item = f"{text(1, 20)} 7 {text(2, 30)} 7 {text(3, 9)}".replace("w", "word")
    assert leaked(spark, item, item.replace(" 7 ", " 8 ", 1), text(4)) == {0}
    first, second = "so {} of us and {} of them go out to see if it is {} or not", "they pay {} for a cup and {} for a plate at the old shop"
    ask = f"{first} yes {second}"
    assert leaked(spark, ask.format(5, 6, 5, 10, 20), ask.replace("yes", "no").format(3, 4, 9, 30, 40)) == {0}


def test_questions_full_of_numbers_leak(spark):
    # Made-up questions. Most windows of the first have fewer than four ordinary words.
    ask = "Add {} kg and {} kg and {} kg and {} kg and {} kg and tell it"
    filler = [text(k, k) for k in range(1, 5)]
    found = leaked(spark, ask.format(3, 4, 5, 6, 7), *(f"{words} {ask.format(8, 9, 1, 2, 30)}" for words in filler), "4 5 6 7 8 9 1 2 3 4 5 6 7 8", "8 kg and 9 kg and 1 kg and 2 kg")
    assert found == {0, 1, 2, 3}


def test_short_items_leak_as_a_whole(spark):
    # Made-up questions of nine and five words.
    ask, least = "Which river runs past the old mill at noon?", "who eats the red fish"
    texts = [f"{text(k, k)} {ask.upper()} {text(9)}" for k in range(1, 5)] + [ask.replace("noon", "night"), ask, ""]
    assert leaked(spark, ask, *texts) == {0, 1, 2, 3, 5}
    assert leaked(spark, least, f"so {least}", "who eats the red", "who eats the fish") == {0}
    assert leaked(spark, "who eats red fish", "who eats red fish") == set()


def test_personal_data(spark, odd):
    # Made-up contact data and a made-up key.
    line = "é mail x.y@mail.example, 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, +1 (555) 555-0100. token = \"0a1b2c3d4e5f60718293a4b5c6d7e8f9\""
    assert [(k, line[a:b]) for k, a, b in ruled_spans(line)] == [(0, "x.y@mail.example"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"), (3, "+1 (555) 555-0100")]
    assert ruled_spans("@" * 5 + "a" * 100_000 + "1" * 100_000 + "@b") == []
    found = {r.doc_id: r for r in personal_data(table(spark, [(k, line) for k in range(20, 40)]).unionByName(odd), mask=True).collect()}
    assert found[20].text == 'é mail [EMAIL], [IP] or 10.0.0.256, card [CARD], [PHONE]. token = "[SECRET]"'
    assert found[0].text is None and found[0].spans == [] and found[8].text == text(2) and found[20]["size"] == "x"
    assert personal_data(odd.limit(0)).count() == 0


def test_names_are_found_by_their_context(spark):
    # Made-up people.
    lines = ["Hello, my name is Priya Sharma.", "Please contact Dr Olu Adeyemi Bello today", "Dear Customer, contact Us or the Office"]
    found = {r.doc_id: r.text for r in personal_data(table(spark, enumerate(lines)), mask=True).collect()}
    assert [found[k] for k in range(3)] == ["Hello, my name is [NAME].", "Please contact [NAME] today", lines[2]]


def test_source_mix(spark):
    rows = table(spark, [(k, text(k, 5 + k % 40)) for k in range(600)] + [(700, None), (701, "")])
    first, again = (sorted(map(tuple, source_mix(rows.repartition(n)).select("doc_id", "copies", "taken").collect())) for n in (2, 5))
    assert first == again
    totals = source_mix(rows).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target"), F.sum("size").alias("size"), F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 45 and r.most <= 2 for r in totals)
    assert math.isclose(sum(r.target for r in totals), 1.5 * sum(r["size"] for r in totals))
    assert source_mix(rows.limit(0)).count() == 0


def test_source_mix_prefers_long_documents(spark):
    # One source keeps half its words; the target is met although long documents are likelier.
    rows = table(spark, [(k, text(k, 200 if k % 2 else 5)) for k in range(2000)]).withColumn("source", F.lit("a"))
    mixed = source_mix(rows, share=0.5)
    taken = {r.long: r.share for r in mixed.groupBy((F.col("size") > 100).alias("long")).agg(F.avg("copies").alias("share")).collect()}
    assert 0.4 < taken[True] < 0.6 and taken[False] < taken[True] - 0.1
    assert abs(mixed.agg(F.sum("taken") - F.max("target")).first()[0]) <= 200
    even = source_mix(rows.withColumn("wish", F.lit(1)), share=0.5, preference="wish")
    taken = {r.long: r.share for r in even.groupBy((F.col("size") > 100).alias("long")).agg(F.avg("copies").alias("share")).collect()}
    assert abs(taken[True] - taken[False]) < 0.08


def test_quality_learns_from_labels(spark, odd):
    assert isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.ones(4)).tolist() == [0.0, 0.5, 0.5, 1.0]
    # Made-up junk: every word ends in symbols.
    rows = table(spark, [(k, text(k) if k % 3 else text(k).replace(" ", "### ")) for k in range(300)]).unionByName(odd.where("doc_id < 3").withColumn("doc_id", F.col("doc_id") + 1000))
    statistics = measured(rows)
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(201, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in scored(statistics, fitted(statistics, labels)).collect()}
    assert np.mean([(scores[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300)]) >= 0.95
    assert len(scores) == 303 and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in scored(statistics, fitted(statistics, labels.limit(0))).collect()} == {0.5}
    assert measured(odd.limit(0)).count() == 0


def test_license_notices(spark, odd):
    texts = [(1, f"{text(1)}\nReleased under the MIT License.\n{text(2)}"), (2, "Licensed under the Apache License, Version 2.0."), (3, f"{text(3)}\n{text(4)}")]
    found = {(r.doc_id, r.family) for r in license_notices(table(spark, texts).unionByName(odd.where("doc_id > 7 OR doc_id = 0"))).collect()}
    assert found == {(1, "mit"), (2, "apache")}
    assert license_notices(odd.limit(0)).count() == 0


def test_unlisted_licenses_are_unknown(spark):
    notices = ["SPDX-License-Identifier: MIT", "Distributed under the Eclipse Public License.", "SPDX-License-Identifier: Zlib"]
    rows = table(spark, [(k, f"{text(k)}\n{notice}\n{text(k + 9)}") for k, notice in enumerate(notices)])
    assert {(r.doc_id, r.family) for r in license_notices(rows).collect()} == {(0, "mit"), (1, "unknown"), (2, "unknown")}
