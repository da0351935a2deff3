"""Find license texts and notices in documents by patience alignment with templates.

Words that occur once in both texts anchor the alignment, the longest increasing run of anchors is
kept, and the gaps between them are aligned in the same way.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.seeds import Passages, filter_table, joined, matches, passages_of, runs_of, windows, words_of
from tallyframe.llm.textarrays import chunks

MIN_COVERAGE = 0.8

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.")
_BSD_BINARY = (" Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
               "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = (" All advertising materials mentioning features or use of this software must display the following "
                    "acknowledgement: This product includes software developed by the organization.")
_BSD_NAMES = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
              "products derived from this software without specific prior written permission.")


def _gnu() -> Iterator[tuple[str, ...]]:
    for short, kind, version in (("GPL", "", "2"), ("GPL", "", "3"), ("LGPL", "Library", "2"), ("LGPL", "Lesser", "2.1"),
                                 ("LGPL", "Lesser", "3"), ("AGPL", "Affero", "3")):
        name = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        title, own = f"GNU {kind} General Public License", (kind, version)
        program = "This program is free software: you can redistribute it and/or modify it under the terms of the"
        yield name, f"This work is licensed under the {title}, version {version}.", *own
        yield f"{name}-or-later", f"This work is licensed under the {title}, version {version} or later.", *own, "or later"
        yield f"{name}-or-later", f"This work is licensed under the {title}, version {version} or any later version.", *own, "later"
        yield name, f"{program} {title} version {version} as published by the Free Software Foundation.", *own
        yield name, f"{program} {title} as published by the Free Software Foundation, version {version} of the License.", *own
        yield (f"{name}-or-later", f"{program} {title} as published by the Free Software Foundation, either version {version} of the "
                                   "License, or (at your option) any later version.", *own, "later")


def _creative_commons() -> Iterator[tuple[str, ...]]:
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    for kind in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        parts = kind.split("-")
        titles = ["-".join(words[p] for p in parts)]
        if "NC" in parts:
            titles.append(titles[0].replace("NonCommercial", "Non-Commercial"))
        for version, area in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
            yield f"CC-{kind}-{version}", f"Licensed under CC {kind} {version}.", kind, version
            for title in titles:
                yield (f"CC-{kind}-{version}", f"This work is licensed under a Creative Commons {title} {version} {area} License.",
                       title, version)


# Public license notices and texts, by SPDX identifier where there is one. Words after the text tell the
# license apart from others with a like text: without them a match does not count.
TEMPLATES: tuple[tuple[str, ...], ...] = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "Apache", "2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
     "Apache", "2.0"),
    ("MIT", "Released under the MIT License.", "MIT"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
            "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Released under the ISC License.", "ISC"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.", "provided"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License.", "BSD 2"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License.", "BSD 3"),
    ("BSD-1-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_BINARY, "reproduce"),
    ("BSD-3-Clause", _BSD + _BSD_BINARY + _BSD_NAMES, "reproduce", "endorse"),
    ("BSD-4-Clause", _BSD + _BSD_BINARY + _BSD_ADVERTISING + _BSD_NAMES, "reproduce", "advertising", "endorse"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Mozilla", "2.0"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0.", "Mozilla", "2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
     "Eclipse", "2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *_gnu(),
    *_creative_commons(),
)


def places_of(template: list[int], parts: list[list[int]]) -> set[int]:
    """Positions in the template of the words of each part, at the first place where it stands whole."""
    found: set[int] = set()
    for part in parts:
        first = next(k for k in range(len(template)) if template[k:k + len(part)] == part)
        found.update(range(first, first + len(part)))
    return found


def _increasing(places: list[int]) -> list[int]:
    """Indexes of a longest increasing subsequence, by patience sorting."""
    tops: list[int] = []
    pile_tops: list[int] = []
    before = [-1] * len(places)
    for k, place in enumerate(places):
        pile = bisect_left(tops, place)
        before[k] = pile_tops[pile - 1] if pile else -1
        tops[pile:pile + 1], pile_tops[pile:pile + 1] = [place], [k]
    chain, k = [], pile_tops[-1] if pile_tops else -1
    while k >= 0:
        chain.append(k)
        k = before[k]
    return chain[::-1]


def patience(template: list[int], text: list[int]) -> list[tuple[int, int]]:
    """Pairs of positions at which the two word lists agree, in order in both."""
    pairs: list[tuple[int, int]] = []
    gaps = [(0, len(template), 0, len(text))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and template[a] == text[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == text[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        in_template, in_text = Counter(template[a:b]), Counter(text[c:d])
        place = {w: k for k, w in enumerate(text[c:d], c) if in_text[w] == 1 and in_template.get(w) == 1}
        common = [(k, place[w]) for k, w in enumerate(template[a:b], a) if w in place]
        anchors = [common[k] for k in _increasing([y for _, y in common])]
        pairs += anchors
        if anchors:
            edges = [(a - 1, c - 1), *anchors, (b, d)]
            gaps += [(p + 1, q, r + 1, s) for (p, r), (q, s) in zip(edges, edges[1:])]
    return sorted(pairs)


def without_overlaps(found: list[tuple]) -> list[tuple]:
    """The matches, each beginning with row, first and end word, that share no word with an earlier one."""
    taken: list[tuple[int, int, int]] = []
    best = []
    for match in found:
        row, first, end = match[:3]
        k = bisect_left(taken, (row, end))
        if not k or taken[k - 1][0] != row or taken[k - 1][2] <= first:
            taken.insert(k, (row, first, end))
            best.append(match)
    return best


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, ...], ...] = TEMPLATES,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Licenses that documents name or quote, one row for each document and license.

    Returns ``doc_id``, ``license``, ``coverage`` (the share of a template's words found in order) and
    the place of the best match as UTF-8 bytes ``first_byte`` to ``end_byte``. Capital letters and
    ASCII punctuation don't matter. Of templates that match the same words, the one with the most
    matched words counts. A template is a license and its text, and may name parts of the text that have
    to be there, such as a version. A license without a template is not found. Null and empty texts have no license; repeated rows count once.
    """
    names, passages = [t[0] for t in templates], passages_of([t[1] for t in templates])
    needed = []
    for k, (_, _, *parts) in enumerate(templates):
        own = passages_of(parts)
        needed.append(places_of(passages[k].tolist(), [own[i].tolist() for i in range(len(parts))]))
    runs = runs_of(passages)
    shared = docs.sparkSession.sparkContext.broadcast((tuple(passages), runs, filter_table(runs.hashes)))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seeds, table = Passages(*shared.value[0]), *shared.value[1:]
        for batch, text in chunks(batches):
            words, found = words_of(text), set()
            near = windows(words, matches(words, table, seeds.hashes), seeds, known, np.diff(known.offsets) // 4 + 1)
            # A joined window holds copies with much text in between; in a single one, a repeated notice has words of its own.
            for row, k, first, end in {*joined(near), *zip(*(part.tolist() for part in near), strict=True)}:
                template = known[k].tolist()
                pairs = patience(template, words.hashes[first:end].tolist())
                if len(pairs) >= min_coverage * len(template) and needed[k] <= {x for x, _ in pairs}:
                    found.add((row, first + pairs[0][1], first + pairs[-1][1] + 1, len(pairs), k, len(pairs) / len(template)))
            best = without_overlaps(sorted(found, key=lambda m: (-m[3], -m[5], m[1], m[4])))
            rows = [(batch.column("doc_id")[r].as_py(), names[k], coverage, int(words.starts[a] - text.offsets[r]),
                     int(words.ends[b - 1] - text.offsets[r])) for r, a, b, _, k, coverage in best]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, type=t) for c, t in zip(list(zip(*rows, strict=True)) or [()] * 5, kinds, strict=True)],
                names=["doc_id", "license", "coverage", "first_byte", "end_byte"])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = texts.mapInArrow(find, "doc_id long, license string, coverage double, first_byte long, end_byte long")
    best = F.max(F.struct("coverage", (-F.col("first_byte")).alias("before"), "end_byte")).alias("best")
    return found.groupBy("doc_id", "license").agg(best).select(
        "doc_id", "license", "best.coverage", (-F.col("best.before")).alias("first_byte"), "best.end_byte")
