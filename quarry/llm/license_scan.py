"""Find licence notices in texts by patience alignment.

A notice is aligned with a stretch of text on words that occur once in both, in the longest
order that both share; matches grow from there, and the gaps between them are aligned in the
same way. The part of the notice's words that find a place is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from quarry.llm.storage import read_documents
from quarry.llm.words import find_words, small_batches

#: Wordings by which texts state their licence, by SPDX identifier, or that they give none.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License. You may obtain a copy of the License at"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "GPL-3.0": ["licensed under the GNU General Public License, version 3",
                "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "GPL-2.0": ["licensed under the GNU General Public License, version 2",
                "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "LGPL-3.0": ["licensed under the GNU Lesser General Public License, version 3",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["licensed under the GNU Lesser General Public License, version 2.1",
                 "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-2.0": ["licensed under the GNU Library General Public License, version 2",
                 "licensed under the GNU Lesser General Public License, version 2",
                 "under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "AGPL-3.0": ["licensed under the GNU Affero General Public License, version 3",
                 "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "CC0-1.0": ["Licensed under CC0 1.0", "the person who associated a work with this deed has dedicated the work to the public domain"],
    "ISC": ["Licensed under the ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "EPL-2.0": ["made available under the terms of the Eclipse Public License 2.0", "made available under the terms of the Eclipse Public License v. 2.0"],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0"],
    "Zlib": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "All rights reserved": ["All rights reserved."],
}
#: Creative Commons licences by their short names, and the versions that they came in.
COMMONS = {"BY": "Attribution", "BY-NC": "Attribution-NonCommercial", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
           "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NOTICES |= {f"CC-{short}-{version}": [f"Licensed under CC {short} {version}",
                                      f"licensed under a Creative Commons {name} {version} {'International' if version == '4.0' else 'Unported'} License"]
            for short, name in COMMONS.items() for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}
#: The least coverage that counts as a notice.
COVERAGE = 0.85


def shared_order(notice: list[int], text: list[int]) -> list[tuple[int, int]]:
    """Positions of the words that occur once in both, for the longest choice that is in the same order in both."""
    places, in_notice, in_text = {w: k for k, w in enumerate(notice)}, Counter(notice), Counter(text)
    common = [(places[w], k) for k, w in enumerate(text) if in_text[w] == 1 and in_notice[w] == 1]
    tops: list[int] = []  # the smallest last position of a choice of each length
    piles: list[int] = []
    before = []
    for k, (place, _) in enumerate(common):
        at = bisect_left(tops, place)
        before.append(piles[at - 1] if at else -1)
        tops[at:at + 1], piles[at:at + 1] = [place], [k]
    found, k = [], piles[-1] if piles else -1
    while k >= 0:
        found.append(common[k])
        k = before[k]
    return found[::-1]


def align(notice: list[int], text: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions at which the notice's words stand in the text, in order."""
    most = min(len(notice), len(text))
    head = next((k for k in range(most) if notice[k] != text[k]), most)
    tail = next((k for k in range(most - head) if notice[-1 - k] != text[-1 - k]), most - head)
    n_end, t_end = len(notice) - tail, len(text) - tail
    found = [(k, k) for k in range(head)]
    anchors = [(head + a, head + b) for a, b in shared_order(notice[head:n_end], text[head:t_end])]
    n, t = head, head
    for a, b in [*anchors, (n_end, t_end)] if anchors else []:
        found += [(n + x, t + y) for x, y in align(notice[n:a], text[t:b])]
        found += [(a, b)] * (a < n_end)
        n, t = a + 1, b + 1
    return found + [(n_end + k, t_end + k) for k in range(tail)]


def tighten(pairs: list[tuple[int, int]], text: list[int]) -> list[tuple[int, int]]:
    """The same words of the notice at places in the text that lie closer together, where it repeats some."""
    places = [t for _, t in pairs]
    for k in range(len(places) - 2, -1, -1):
        places[k] = next(t for t in range(places[k + 1] - 1, -1, -1) if text[t] == text[places[k]])
    for k in range(1, len(places)):
        places[k] = next(t for t in range(places[k - 1] + 1, len(text)) if text[t] == text[places[k]])
    return [(n, t) for (n, _), t in zip(pairs, places)]


def stretches(words: np.ndarray, notice: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
    """Stretches of a text of three times the notice's length that hold enough of its words. They overlap by two thirds."""
    size = len(notice)
    if not len(words):
        return
    sums = np.append(0, np.cumsum(np.isin(words, notice)))
    starts = np.arange(0, max(1, len(words) - size), size)
    ends = np.minimum(starts + 3 * size, len(words))
    for k in np.flatnonzero(sums[ends] - sums[starts] >= least * size).tolist():
        yield int(starts[k]), int(ends[k])


def fullest(found: dict[tuple[int, str], tuple]) -> Iterator[tuple]:
    """Of notices that overlap in a text, only the one with most words there: "CC BY-NC 4.0" doesn't state "CC BY 4.0"."""
    taken: dict[int, list[tuple[int, int]]] = {}
    for (text, name), value in sorted(found.items(), key=lambda x: (x[0][0], -x[1][0], -x[1][1], x[0][1])):
        *_, start, end = value
        if all(end <= a or start >= b for a, b in taken.setdefault(text, [])):
            taken[text].append((start, end))
            yield (text, name), value


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """The licences that each document states: ``doc_id``, ``license``, ``coverage``, ``start`` and ``end``.

    One row for each licence in a document, for its best covered notice; ``start`` and ``end``
    are its place in bytes of UTF-8. Case and punctuation don't count. Words of the notice with
    a digit, such as a version, must be there. Other words between those of the notice lower the
    coverage. Documents without a notice, NULL and empty texts give no row. Repeated rows give
    their rows each.
    """
    known = []
    for name, texts in (NOTICES if notices is None else notices).items():
        for text in texts:
            words = find_words(pa.array([text]), caseless=True, plain=True)
            numbers = {k for k, (a, b) in enumerate(zip(words.starts, words.ends)) if any(48 <= c <= 57 for c in words.data[a:b])}
            known.append((name, words.hashes, numbers))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            words = find_words(batch.column("text"), caseless=True, plain=True)
            best: dict[tuple[int, str], tuple] = {}
            for name, notice, numbers in known:
                for low, high in stretches(words.hashes, notice, coverage):
                    first, last = np.searchsorted(words.first, [low, high - 1], "right") - 1
                    for text in range(first, last + 1):
                        a, b = max(low, words.first[text]), min(high, words.first[text + 1])
                        there = words.hashes[a:b].tolist()
                        pairs = align(notice.tolist(), there)
                        if len(pairs) < coverage * len(notice):
                            continue
                        pairs = tighten(pairs, there)
                        part = len(pairs) / (len(notice) + pairs[-1][1] - pairs[0][1] + 1 - len(pairs))
                        if part >= coverage and numbers <= {k for k, _ in pairs} and (len(pairs), part) > best.get((text, name), (0, 0))[:2]:
                            best[text, name] = (len(pairs), part, int(words.starts[a + pairs[0][1]] - words.bounds[text]),
                                                int(words.ends[a + pairs[-1][1]] - words.bounds[text]))
            best = dict(fullest(best))
            ids = batch.column("doc_id").take(pa.array([t for t, _ in best], pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([n for _, n in best], pa.string()), *(pa.array([v[k + 1] for v in best.values()], kind)
                 for k, kind in enumerate((pa.float64(), pa.int64(), pa.int64())))], ["doc_id", "license", "coverage", "start", "end"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, license string, coverage double, start long, end long")


def stated_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that all documents state."""
    return scan_licenses(read_documents(spark, data_dir))
