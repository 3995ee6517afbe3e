"""Find licence notices in documents with a trained paragraph classifier.

A sparse logistic regression over words and word pairs says to which family of
licences a paragraph belongs, or that it is none. It is trained on the
notices below and on ordinary paragraphs of the corpus. A paragraph counts if its
calibrated chance is high enough. It belongs to a family if it also shares enough
word pairs with a notice of that family, one of them found in no other; a likely
notice that matches no known text is reported as unknown.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsepost.llm.words import Words, blocks, mix

#: Usual short notices of each family.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "cc-by-nc": [
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "Released under the GNU GPL v2 or later.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "SPDX-License-Identifier: GPL-2.0-only",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "This project is licensed under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Released under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "reserved": ["All rights reserved.", "Copyright by the author. All rights reserved. No part may be reproduced without written permission."],
}
FAMILIES = tuple(NOTICES)
#: Licences of no family above, and words that surround licence names everywhere; they train the class of unknown licences.
OTHER_NOTICES = [
    "Released under the terms of the license.",
    "Licensed under the Example License, Version 1.0.",
    "This work is licensed under a custom license.",
    "See the license file for terms.",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the ISC License.",
    "This software is provided under the zlib license.",
    "This is free and unencumbered software released into the public domain.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: ISC",
    "SPDX-License-Identifier: Unlicense",
]

#: Weights of the classifier, and ordinary paragraphs that it is trained on at most.
SLOTS, ORDINARY = 1 << 16, 1_000
#: The least chance of a notice, and the least share of a notice's or paragraph's word pairs that agree.
LEAST_CHANCE, LEAST_SHARED = 0.5, 0.6
PASSES, STEP, PENALTY = 100, 4.0, 1e-5


def _grams(codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A code for each word and for each word with the one before it; 0 marks the lack of one at ``first``."""
    before = np.concatenate((np.zeros(1, np.uint64), codes[:-1]))
    before[first] = 0
    return mix(codes, 1), mix(before * np.uint64(3) + codes, 2)


def _paragraphs(words: Words) -> np.ndarray:
    """The number of each first word of a paragraph: of a text or after a line break."""
    breaks = np.concatenate(([0], np.cumsum(words.data == 10)))
    new = np.ones(len(words), bool)
    new[1:] = breaks[words.begin[1:]] > breaks[words.begin[:-1]]
    new[words.bounds[:-1][words.bounds[:-1] < len(words)]] = True
    return np.flatnonzero(new)


@dataclass(frozen=True)
class LicenseModel:
    """Weights by slot and class (the families, unknown, none), and the word pairs of the notices."""

    weights: np.ndarray
    bias: np.ndarray
    heat: float
    pairs: np.ndarray
    owners: np.ndarray
    sizes: np.ndarray
    families: np.ndarray
    telling: np.ndarray

    def chances(self, single: np.ndarray, double: np.ndarray, first: np.ndarray) -> np.ndarray:
        length = np.diff(np.append(first, len(single)))
        total = np.zeros((len(first), len(self.bias)))
        for codes in (single, double):
            total += np.add.reduceat(self.weights[(codes % np.uint64(SLOTS)).astype(np.int64)], first, axis=0)
        score = (total / np.sqrt(2 * length)[:, None] + self.bias) / self.heat
        score = np.exp(score - score.max(axis=1, keepdims=True))
        return score / score.sum(axis=1, keepdims=True)

    def closest(self, double: np.ndarray) -> tuple[int, float, bool]:
        """The family of the notice that shares most of its word pairs with a paragraph, that share, and whether one of these pairs tells the family."""
        mine = np.unique(double)
        at = np.minimum(np.searchsorted(self.pairs, mine), len(self.pairs) - 1)
        at = at[self.pairs[at] == mine]
        shared = self.owners[at].sum(axis=0) / np.minimum(self.sizes, len(mine))
        best = int(np.argmax(shared))
        return int(self.families[best]), float(shared[best]), bool((self.owners[at, best] * self.telling[at]).any())


def _coded(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = Words(pa.array([" ".join(text.split()) for text in texts]))
    first = words.bounds[:-1]
    return *_grams(words.codes(lower=True), first), first


def trained(documents: DataFrame) -> LicenseModel:
    """Fit on the notices and on up to ORDINARY paragraphs, chosen by their hash, that don't mention licences."""
    paragraphs = documents.select(F.explode(F.split(F.col("text").cast("string"), "\n")).alias("p")).where("p RLIKE '[^ ]' AND NOT lower(p) RLIKE 'licen[sc]|copyright|rights reserved'")
    ordinary = [row.p for row in paragraphs.orderBy(F.xxhash64("p")).limit(ORDINARY).select("p").collect()]
    ordinary += ["the and of to", "1 2 3"]
    notices = [(text, k) for k, family in enumerate(FAMILIES) for text in NOTICES[family]]
    kinds = np.array([k for _, k in notices] + [len(FAMILIES)] * len(OTHER_NOTICES) + [len(FAMILIES) + 1] * len(ordinary))
    single, double, first = _coded([text for text, _ in notices] + OTHER_NOTICES + ordinary)
    length = np.diff(np.append(first, len(single)))
    row = np.tile(np.repeat(np.arange(len(first)), length), 2)
    slots, slot = np.unique((np.concatenate((single, double)) % np.uint64(SLOTS)).astype(np.int64), return_inverse=True)
    value = 1 / np.sqrt(2 * length)[row]
    classes = len(FAMILIES) + 2
    # Every fourth ordinary paragraph only serves to calibrate.
    fits = (kinds <= len(FAMILIES)) | (np.arange(len(kinds)) % 4 > 0)
    goal, share = np.eye(classes)[kinds], fits / np.bincount(kinds, minlength=classes)[kinds]
    weights, bias = np.zeros((len(slots), classes)), np.zeros(classes)
    for _ in range(PASSES):  # gradient descent with each class weighing the same
        score = np.stack([np.bincount(row, value * weights[slot, c], len(first)) for c in range(classes)], axis=1) + bias
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (goal - chance / chance.sum(axis=1, keepdims=True)) * share[:, None]
        weights += STEP * np.stack([np.bincount(slot, value * error[row, c], len(slots)) for c in range(classes)], axis=1) - PENALTY * weights
        bias += STEP / 10 * error.sum(axis=0)
    full = np.zeros((SLOTS, classes), np.float32)
    full[slots] = weights
    checks = ~fits | (kinds < len(FAMILIES) + 1)
    score = np.stack([np.bincount(row, value * weights[slot, c], len(first)) for c in range(classes)], axis=1) + bias
    # The heat that makes the chances most honest, each class weighing the same.
    honest = lambda heat: -np.sum((score[range(len(kinds)), kinds] / heat - np.log(np.exp((score - score.max(axis=1, keepdims=True)) / heat).sum(axis=1)) - score.max(axis=1) / heat)[checks] / np.bincount(kinds[checks], minlength=classes)[kinds[checks]])
    heat = min((0.25, 0.5, 1.0, 2.0, 4.0), key=honest)
    bounds = np.append(first, len(double))
    pairs = [np.unique(double[bounds[k] : bounds[k + 1]]) for k in range(len(notices))]
    known = np.unique(np.concatenate(pairs))
    owners, families = np.stack([np.isin(known, p) for p in pairs], axis=1).astype(np.int64), kinds[: len(notices)]
    owning = sum((owners[:, families == k].any(axis=1)).astype(int) for k in range(len(FAMILIES)))
    telling = (owning == 1) & ~np.isin(known, double[bounds[len(notices)] : bounds[len(notices) + len(OTHER_NOTICES)]])
    return LicenseModel(full, bias, heat, known, owners, np.array([len(p) for p in pairs]), families, telling)


def license_notices(documents: DataFrame) -> DataFrame:
    """The licence notices in every whole text.

    Returns a row for each notice: ``doc_id``, ``family`` (one of FAMILIES, or
    unknown), ``chance``, ``shared`` (the share of word pairs in common with the
    closest known notice) and ``notice``, the paragraph. A paragraph is what
    stands between line breaks. Documents without notices, null and empty texts
    have no row; repeated rows are each reported. An empty table gives an empty
    result.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    model = trained(rows)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in blocks(batches):
            words, found, ids = Words(part.column("text")), [], part.column("doc_id").to_pylist()
            if len(words):
                first = _paragraphs(words)
                single, double = _grams(words.codes(lower=True), first)
                chances = model.chances(single, double, first)
                ends = np.append(first[1:], len(words))
                for at in np.flatnonzero(1 - chances[:, -1] >= LEAST_CHANCE):
                    a, b = first[at], ends[at]
                    family, shared, told = model.closest(double[a:b])
                    likely = int(np.argmax(chances[at, :-1]))
                    sure = shared >= LEAST_SHARED and told and family == likely
                    if not sure:
                        # A word said over and over is no more evidence than one said once.
                        once = a + np.unique(double[a:b], return_index=True)[1]
                        chances[at] = model.chances(single[once], double[once], np.zeros(1, np.int64))[0]
                        if 1 - chances[at, -1] < LEAST_CHANCE:
                            continue
                    doc = int(np.searchsorted(words.bounds, a, side="right")) - 1
                    text = words.data[words.begin[a] : words.end[b - 1]].tobytes().decode("utf-8", "replace")
                    found.append((ids[doc], FAMILIES[family] if sure else "unknown", float(1 - chances[at, -1]), shared, text))
            columns = zip(*found) if found else [[]] * 5
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string())
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["doc_id", "family", "chance", "shared", "notice"])

    return rows.mapInArrow(scan, "doc_id long, family string, chance double, shared double, notice string")
