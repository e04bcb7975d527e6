"""Licence notices and texts in documents, by similarity to known templates.

A text is lower-cased and stripped of punctuation and line breaks.  Windows
slide over its words and are compared with each template by the Dice
coefficient of their sets of word pairs.  Two sets can only reach a
coefficient if they share enough pairs, so templates that have too few of
theirs in the text are ruled out at once, and windows begin and end only at a
template's pairs.  Where windows of several licences meet, the one that shares
the most pairs with its template stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from importlib.resources import files
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.common import small_batches
from stationflow.session import read_table

DICE = 0.8

_BSD = (
    """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
        of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
        notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
        with the distribution. """,
    """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission. """,
    """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
        INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
        DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
        SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
        SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
        WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE
        USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
)
_GNU_HEADER = """This {what} is free software{colon} you can redistribute it and/or modify it under the terms of the GNU {kind}
        Public License as published by the Free Software Foundation; either version {version} of the License, or (at your
        option) any later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;
        without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} Public
        License for more details."""

#: Licence texts, standard headers and common one-line notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS
        OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
        AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
        OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION
        WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies. THE
        SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
        ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
        DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See
        the License for the specific language governing permissions and limitations under the License."""),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GNU GPL version 2."),
    ("GPL-2.0", _GNU_HEADER.format(what="program", colon=";", kind="General", version="2")),
    ("LGPL-2.1", _GNU_HEADER.format(what="library", colon=";", kind="Lesser General", version="2.1")),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", _GNU_HEADER.format(what="program", colon=":", kind="Lesser General", version="3")),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", _GNU_HEADER.format(what="program", colon=":", kind="Affero General", version="3")),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU GPL version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY
        WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU
        General Public License for more details."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."""),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", _BSD[0] + _BSD[2]),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "".join(_BSD)),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for
        any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the
        author or authors of this software dedicate any and all copyright interest in the software to the public domain. We
        make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We
        intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this
        software under copyright law. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
        INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN
        ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE."""),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    *(
        (name, files(__package__).joinpath("licenses", f"{name}.txt").read_text("utf-8"))
        for name in ("AGPL-3.0", "Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")
    ),
]

_APART = re.compile(r"[\W_]+")


def plain_words(text: str) -> list[str]:
    return _APART.sub(" ", text.lower()).split()


def similar_windows(known: np.ndarray, before: np.ndarray, size: int, reach: int, dice: float) -> list[tuple[int, float, int, int]]:
    """The windows most similar to a template, best first and none overlapping
    another: shared pairs, coefficient, start and end.

    ``known`` marks the text's word pairs that the template has, ``before``
    gives where each pair last stood.  The template has ``size`` distinct pairs;
    windows hold at most ``reach`` pairs.
    """
    at = np.flatnonzero(known)
    # The distinct known pairs within reach of a start bound what it can attain.
    count = len(known) + 1
    shared = np.cumsum(np.bincount(np.maximum(before[at], at - reach) + 1, minlength=count) - np.bincount(at + 1, minlength=count))[at]
    bounds = 2 * shared / (shared + size)
    heap = [(-bound, start, 0, 0) for bound, start in zip(bounds.tolist(), at.tolist()) if bound >= dice]
    heapify(heap)
    taken, windows = np.zeros(len(known), bool), []
    while heap:
        value, start, end, hits = heappop(heap)
        if taken[start]:
            continue
        if end and not taken[start:end].any():
            taken[start:end] = True
            windows.append((hits, -value, start, end))
            continue
        rest = taken[start : start + reach]
        stop = start + (int(rest.argmax()) if rest.any() else len(rest))
        new = before[start:stop] < start
        found = np.cumsum(new & known[start:stop])
        values = 2 * found / (np.cumsum(new) + size)
        best = int(values.argmax())
        if values[best] >= dice:
            heappush(heap, (-float(values[best]), start, start + best + 1, int(found[best])))
    return windows


class LicenseMatcher:
    """Compares texts with templates, given as (licence, text)."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, dice: float = DICE):
        self.dice = dice
        split = [(name, words) for name, text in templates if len(words := plain_words(text)) > 1]
        self.names = [name for name, _ in split]
        self.numbers: dict[str, int] = {}
        for _, words in split:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        own = [np.unique(self.codes(words)) for _, words in split]
        self.pairs = np.unique(np.concatenate([*own, np.zeros(1, np.int64)]))  # 0 stands for every unknown pair
        self.has = np.stack([np.isin(self.pairs, codes) for codes in own], 1) if own else np.zeros((1, 0), bool)
        self.sizes = self.has.sum(0)
        self.needed = self.sizes * dice / (2 - dice) - 1e-9
        self.reach = [int(np.ceil((len(words) - 1) * (2 - dice) / dice)) for _, words in split]

    def codes(self, words: list[str]) -> np.ndarray:
        """A number for each pair of neighbouring words, 0 if one is unknown."""
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        return ((numbers[:-1] << 32) | numbers[1:]) * ((numbers[:-1] > 0) & (numbers[1:] > 0))

    def scan(self, text: str | None) -> dict[str, tuple[float, int]]:
        """By licence, its best coefficient in the text and the first line (from
        0) where that occurs."""
        words = plain_words(text or "")
        codes = self.codes(words)
        places = np.flatnonzero(codes)
        rows = np.searchsorted(self.pairs, codes[places])
        rows[rows == len(self.pairs)] = 0
        rows[self.pairs[rows] != codes[places]] = 0
        likely = np.flatnonzero(self.has[np.unique(rows)].sum(0) >= self.needed)
        if not len(likely):
            return {}
        of_pair = np.zeros(len(codes), np.int64)
        of_pair[places] = rows
        last: dict[tuple[str, str], int] = {}
        before = np.empty(len(codes), np.int64)
        for at, pair in enumerate(zip(words, words[1:])):
            before[at] = last.get(pair, -1)
            last[pair] = at
        windows = [
            (*window, self.names[k])
            for k in likely.tolist()
            for window in similar_windows(self.has[of_pair, k], before, int(self.sizes[k]), self.reach[k], self.dice)
        ]
        owners, best = np.zeros(len(codes), np.int64), {}
        owner = {name: number for number, name in enumerate(self.names, 1)}
        for _, value, start, end, name in sorted(windows, key=lambda w: (-w[0], -w[1], w[2], w[4])):
            held = owners[start:end]
            if 2 * np.count_nonzero((held > 0) & (held != owner[name])) > end - start:
                continue
            held[held == 0] = owner[name]
            best[name] = max(best.get(name, (0.0, 0)), (value, -start))
        if not best:
            return {}
        ends = np.cumsum([len(plain_words(line)) for line in text.splitlines()])
        return {name: (value, int(np.searchsorted(ends, -start, "right"))) for name, (value, start) in best.items()}


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: list[tuple[str, str]] | None = None, dice: float = DICE) -> DataFrame:
    """Licences found in each text: doc_id, license, dice, line.

    One row per row of ``docs`` and licence; null and empty texts give none.
    """
    small_batches(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LicenseMatcher(TEMPLATES if templates is None else templates, dice)
        for batch in batches:
            hits = [(row, name, *at) for row, text in enumerate(batch["text"].to_pylist()) for name, at in sorted(matcher.scan(text).items())]
            rows, names, scores, lines = zip(*hits) if hits else ((),) * 4
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(lines, pa.int32())],
                ["doc_id", "license", "dice", "line"],
            )

    schema = texts.select("doc_id").schema.add("license", "string").add("dice", "double").add("line", "integer")
    return texts.mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts found in the documents."""
    return find_licenses(read_table(spark, data_dir, "documents"))
