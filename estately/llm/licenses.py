"""Licence notices and texts within documents.

Texts and licence templates are normalised to lower-case words without punctuation, and compared by the Dice
coefficient over their word bigrams: twice the common ones over the sum of both. A template can
only reach the wanted coefficient against a passage of two thirds to one and a half times its size (at 0.8), and
the best passage starts and ends with a bigram of the template. All such passages are compared, so shortened
notices and those with insertions are found within longer texts too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from estately.llm.words import Words, mix, slices, text_bytes, texts_of, words_in

MIN_DICE = 0.8

#: Bigrams up to which a template is a mere statement, told from others by its licence's name alone.
STATEMENT_BIGRAMS = 20


def _gnu_notice(what: str, name: str, version: float) -> str:
    return f"""This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}
        as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
        later version. This {what} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name}
        for more details."""


def _stated(name: str, version: float) -> str:
    return f"This work is licensed under the GNU {name}, version {version}."


def _creative_commons(short: str, name: str) -> list[str]:
    return [f"Licensed under CC {short} 4.0.", f"This work is licensed under a Creative Commons {name} 4.0 International License."]


_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above
        copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
        documentation and/or other materials provided with the distribution."""

#: Licence statements, notices and texts in common use, by SPDX identifier.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all
        copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY
        KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR
        ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License.""",
    ],
    "GPL-3.0": [_stated("General Public License", 3), _gnu_notice("program", "General Public License", 3)],
    "GPL-2.0": [_stated("General Public License", 2), _gnu_notice("program", "General Public License", 2)],
    "LGPL-3.0": [_stated("Lesser General Public License", 3), _gnu_notice("library", "Lesser General Public License", 3)],
    "LGPL-2.1": [_stated("Lesser General Public License", 2.1), _gnu_notice("library", "Lesser General Public License", 2.1)],
    "AGPL-3.0": [_stated("Affero General Public License", 3), _gnu_notice("program", "Affero General Public License", 3)],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": _creative_commons("BY-SA", "Attribution-ShareAlike"),
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    "BSD-2-Clause": [_BSD_CONDITIONS],
    "BSD-3-Clause": [
        _BSD_CONDITIONS + """ 3. Neither the name of the copyright holder nor the names of its contributors may be used
        to endorse or promote products derived from this software without specific prior written permission.""",
    ],
    "ISC": [
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
        is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies.""",
    ],
}

#: Bytes of a normalised text: A-Z in lower case, and a space for every ASCII sign but digits and letters.
_NORMAL = np.arange(256, dtype=np.uint8)
_NORMAL[65:91] += 32
_NORMAL[[c for c in range(128) if not chr(c).isalnum()]] = 32


def _normalised(texts: pa.Array) -> tuple[Words, np.ndarray]:
    data, bounds = text_bytes(texts)
    words = words_in(_NORMAL[data], bounds)
    return words, words.hashes()


def _bigrams(hashes: np.ndarray) -> np.ndarray:
    return mix(hashes[:-1] * np.uint64(0xD1342543DE82EF95) + hashes[1:])


def _least(size: int, wanted: float) -> int:
    """The fewest bigrams that a passage can share with a template of ``size`` and reach the coefficient."""
    return int(np.ceil(size * wanted / (2 - wanted) - 1e-9))


def _best_passage(bigrams: np.ndarray, template: np.ndarray, wanted: float) -> tuple[float, int, int]:
    """The passage most like the template: (coefficient, first bigram, bigrams); all 0 if none can reach ``wanted``."""
    size = len(template)
    least, most = _least(size, wanted), int(size * (2 - wanted) / wanted + 1e-9)
    hits = np.flatnonzero(np.isin(bigrams, template))
    if len(hits) < least:
        return 0.0, 0, 0
    starts = np.flatnonzero(hits[least - 1:] - hits[:len(hits) - least + 1] < most)
    if not len(starts):
        return 0.0, 0, 0
    # A hit counts in a passage unless the template's number of this bigram is used up by hits before it.
    keys, number = np.unique(template, return_counts=True)
    key = np.searchsorted(keys, bigrams[hits])
    order = np.argsort(key, kind="stable")
    before = np.arange(len(hits)) - number[key[order]]
    same = (before >= 0) & (key[order[before]] == key[order])
    used = np.full(len(hits) + most, -1)
    used[order[same]] = order[before[same]]
    ends = np.concatenate([hits, np.full(most, 1 << 60)])
    best = (0.0, 0, 0)
    for part in np.split(starts, range(2048, len(starts), 2048)):
        place = part[:, None] + np.arange(most)
        common = np.cumsum(used[place] < part[:, None], axis=1)
        length = ends[place] - hits[part][:, None] + 1
        dice = 2 * common / (length + size)
        i, j = np.unravel_index(dice.argmax(), dice.shape)
        if dice[i, j] > best[0]:
            best = float(dice[i, j]), int(hits[part[i]]), int(length[i, j])
    return best


class _Templates:
    def __init__(self, templates: dict[str, list[str]]):
        self.names = [name for name, texts in templates.items() for _ in texts]
        texts = [text for texts in templates.values() for text in texts]
        words, hashes = _normalised(pa.array(texts, pa.string()))
        self.bigrams = [_bigrams(hashes[a:b]) for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
        self.every = np.unique(np.concatenate(self.bigrams))
        self.holds = np.stack([np.isin(self.every, b) for b in self.bigrams], axis=1)
        # What a statement shares with no other licence's statements is its name, which a passage must have in full.
        short = [len(b) < STATEMENT_BIGRAMS for b in self.bigrams]
        self.names_of = [np.setdiff1d(own, np.concatenate([b for b, other, s in zip(self.bigrams, self.names, short, strict=True)
                                                           if s and other != name] or [own[:0]])) if is_short else own[:0]
                         for own, name, is_short in zip(self.bigrams, self.names, short, strict=True)]

    def possible(self, words: Words, bigrams: np.ndarray, wanted: float) -> Iterator[tuple[int, np.ndarray]]:
        """The texts with enough of a template's bigrams to be like it, and the numbers of these templates."""
        hit = np.flatnonzero(np.isin(bigrams, self.every))
        if len(hit):
            docs, first = np.unique(np.searchsorted(words.first, hit, "right") - 1, return_index=True)
            counts = np.add.reduceat(self.holds[np.searchsorted(self.every, bigrams[hit])], first, axis=0, dtype=np.int64)
            enough = counts >= np.array([_least(len(b), wanted) for b in self.bigrams])
            for i in np.flatnonzero(enough.any(axis=1)):
                yield int(docs[i]), np.flatnonzero(enough[i])

    def found(self, bigrams: np.ndarray, which: np.ndarray, wanted: float) -> Iterator[tuple[str, int, int, float]]:
        """The passages most like the templates: (name, first word, words, coefficient).

        Where passages of several licences overlap, the one that shares most with its template stays.
        """
        rated = []
        for name, template, decisive in ((self.names[i], self.bigrams[i], self.names_of[i]) for i in which):
            if np.isin(decisive, bigrams).all():
                dice, at, length = _best_passage(bigrams, template, wanted)
                if dice >= wanted and np.isin(decisive, bigrams[at:at + length]).all():
                    rated.append((round(dice * (length + len(template)) / 2), dice, name, at, length + 1))
        kept: list[tuple[str, int, int, float]] = []
        for _, dice, name, at, size in sorted(rated, reverse=True):
            if all(name != other and (at + size <= start or start + n <= at) for other, start, n, _ in kept):
                kept.append((name, at, size, dice))
        yield from kept


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per document and licence found in it.

    Columns: ``doc_id``, ``license``, ``first_word`` and ``n_words`` (the passage, in normalised words) and ``dice``.
    The passage is the one that shares most with a template of the licence; passages of different licences don't
    overlap. Null and empty texts have none. Each row of ``docs`` is scanned by itself, and other columns are not read.
    """
    known = _Templates(TEMPLATES if templates is None else templates)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words, hashes = _normalised(texts_of(batch.column("text")))
                rows = []
                if len(hashes) > 1:
                    for i, which in known.possible(words, _bigrams(hashes), min_dice):
                        bigrams = _bigrams(hashes[words.first[i]:words.first[i + 1]])
                        rows += [(i, *found) for found in known.found(bigrams, which, min_dice)] if len(bigrams) else []
                at, name, first, n, dice = zip(*rows, strict=True) if rows else ([], [], [], [], [])
                yield pa.record_batch([batch.column("doc_id").take(pa.array(at, pa.int64())), pa.array(name, pa.string()),
                                       pa.array(first, pa.int64()), pa.array(n, pa.int64()), pa.array(dice, pa.float64())],
                                      ["doc_id", "license", "first_word", "n_words", "dice"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, license string, first_word long, n_words long, dice double")
