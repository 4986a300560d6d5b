"""License notices in documents, found by MinHash over overlapping windows.

A document is cut into overlapping windows sized to a template, so that every copy
of a notice lies whole in one of them.  Windows and templates are compared by bands
of minimum hashes.  With at most a quarter of a template's length between windows
and up to a fifth of its shingles edited, a window shares over half of its shingles
with the template, and 16 bands of 2 hashes meet in over 99 of 100 cases; unedited
short notices always do.  What meets is verified by the exact share of the
template's shingles that the window contains.

Licenses of one family share most of their wording.  Where several templates match
at one place, the one that shares most shingles with it names the license.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.words import LOWER_ASCII, NOT_ALNUM, Words, mix, steps

SHINGLE, BANDS = 5, 16
_SALTS = mix(np.arange(1, 2 * BANDS + 1, dtype=np.uint64)) | np.uint64(1)

#: Notices by SPDX identifier, or by their words if there is none: one-line statements and the opening of full texts.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    *((name, f"{words} the {title}") for words in ("licensed under", "under the terms of", "distributed under")
      for name, title in [
          ("MIT", "MIT License"), ("Apache-2.0", "Apache License"), ("BSD", "BSD License"), ("ISC", "ISC License"),
          ("GPL", "GNU General Public License"), ("MPL-2.0", "Mozilla Public License")]),
    *((name, f"SPDX-License-Identifier: {name}") for name in [
        "MIT", "Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0", "ISC", "CC0-1.0",
        "CC-BY-4.0", "CC-BY-SA-4.0", "BSD-2-Clause", "BSD-3-Clause"]),
    ("BSD", "governed by a BSD-style license"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the \"Software\"), to deal in the Software "
            "without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a "
                   "copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    *((name, f"under the terms of the GNU {title} as published by the Free Software Foundation, either "
             f"version {version} of the License, or (at your option) any later version")
      for name, title, version in [
          ("GPL-3.0", "General Public License", "3"), ("GPL-2.0", "General Public License", "2"),
          ("LGPL-3.0", "Lesser General Public License", "3"),
          ("LGPL-2.1", "Lesser General Public License", "2.1"),
          ("LGPL-2.0", "Library General Public License", "2"),
          ("AGPL-3.0", "Affero General Public License", "3")]),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("ISC", "Released under the ISC License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                     "International License."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", "waived all copyright and related or neighboring rights to this work"),
    ("All-Rights-Reserved", "All rights reserved."),
]
FOUND = T.ArrayType(T.StructType([
    T.StructField("license", T.StringType()), T.StructField("containment", T.DoubleType()),
    T.StructField("start_word", T.LongType())]))


@dataclass
class Template:
    """One notice: words a shingle, distinct shingles, window size, distance of windows, band keys."""

    license: str
    words: int
    shingles: np.ndarray
    window: int
    stride: int
    bands: np.ndarray


def _keys(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return low * np.uint64(0x9E3779B97F4A7C15) + high


def templates(notices: list[tuple[str, str]]) -> list[Template]:
    """Templates of (license, text) notices; notices without words are left out."""
    out = []
    for name, text in notices:
        words = Words(pa.array([text]), NOT_ALNUM, LOWER_ASCII)
        # A notice shorter than a shingle is one shingle of all its words.
        size = min(SHINGLE, len(words.starts))
        if size:
            _, hashes = words.grams(size)
            own = (hashes * _SALTS[:, None]).min(axis=1)
            stride = max(1, len(hashes) // 4)
            out.append(Template(name, size, np.unique(hashes), len(hashes) + stride - 1, stride,
                                _keys(own[::2], own[1::2])))
    return out


def _window_minima(values: np.ndarray, sizes: set[int]) -> dict[int, np.ndarray]:
    """Minimum of each run of ``size`` values, from minima of runs twice as long each time."""
    out, length, runs = {}, 1, values
    for size in sorted(sizes):
        while 2 * length <= size:
            runs = np.minimum(runs[:-length], runs[length:])
            length *= 2
        out[size] = np.minimum(runs[:len(values) - size + 1], runs[size - length:])
    return out


def _alike(words: Words, known: list[Template], size: int, least: float) -> Iterator[tuple]:
    """(text, license, containment, first word, word after the last, shared shingles) of each match
    with a template of ``size`` words a shingle; words count over all texts."""
    begin, hashes = words.grams(size)
    owner = words.text_of(begin)
    sizes = {t.window for t in known}
    # Room for a last window that reaches over the end.
    values = np.append(hashes, np.full(max(sizes, default=0), 2**64 - 1, np.uint64))
    places = [set() for _ in known]
    for band in range(BANDS):
        low, high = (_window_minima(values * salt, sizes) for salt in _SALTS[2 * band:2 * band + 2])
        keys = {size: _keys(low[size], high[size]) for size in sizes}
        for template, at in zip(known, places):
            at.update((np.flatnonzero(keys[template.window][::template.stride] == template.bands[band])
                       * template.stride).tolist())
    for template, at in zip(known, places):
        for i in sorted(at):
            part = slice(i, i + template.window)
            hit = np.flatnonzero(np.isin(hashes[part], template.shingles)) + i
            for text in np.unique(owner[hit]).tolist():
                own = hit[owner[hit] == text]
                shared = len(np.unique(hashes[own]))
                if shared >= least * len(template.shingles):
                    yield (text, template.license, shared / len(template.shingles),
                           int(begin[own[0]]), int(begin[own[-1]]) + size, shared)


def _matches(words: Words, known: list[Template], least: float) -> list[tuple[int, str, float, int]]:
    """(text, license, containment, first word), the best place of each license in each text."""
    found = [match for size in sorted({t.words for t in known})
             for match in _alike(words, [t for t in known if t.words == size], size, least)]
    most = np.zeros(len(words.starts), np.int64)
    for *_, start, end, shared in found:
        most[start:end] = np.maximum(most[start:end], shared)
    best: dict[tuple[int, str], tuple[float, int]] = {}
    for text, name, share, start, end, shared in found:
        word = start - int(words.first[text])
        if shared == most[(start + end) // 2] and (share, -word) > best.get((text, name), (0.0, 0)):
            best[text, name] = share, -word
    return sorted((text, name, share, -word) for (text, name), (share, word) in best.items())


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, least: float = 0.8,
                  into: str = "licenses") -> DataFrame:
    """The documents with a column of the licenses whose notices each contains.

    ``into`` is added or replaced: an array of (license, containment, start_word),
    with the best place of each license, the first one of equals.  Words are runs
    of letters and digits in lower case, counted from 0.  Null and empty texts have
    none.  ``notices`` is a list that is sent to every task, so it must be short.
    """
    docs = docs.drop(into).withColumn("text", F.col("text").cast("string"))
    known = templates(notices)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in steps(batches):
            lists = [[] for _ in range(batch.num_rows)]
            for text, *found in _matches(Words(batch["text"], NOT_ALNUM, LOWER_ASCII), known, least):
                lists[text].append(dict(zip(("license", "containment", "start_word"), found)))
            kind = pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()),
                                       ("start_word", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, kind)],
                                             [*batch.schema.names, into])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(into, FOUND)]))
