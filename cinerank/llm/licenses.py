"""Licence detection over a tree of files.

Notices in a file are compared with known licence texts by the cosine of
sparse TF-IDF vectors of their words. The whole file comes first, then its
comment blocks, its paragraphs, and last single lines and sentences: the
longer a text that is near enough, the surer its licence. A file that states SPDX
identifiers has these, whatever else it says. Lines of one text
are joined, without comment marks, so it doesn't matter where they break. A
file with no notice of its own has the licence of the nearest directory above
it that holds a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm import arrow

_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, "
    "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. "
    "IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_ISC = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. "
    "IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.")
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. ")
_BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
_BSD_END = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. "
    "IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_GPL = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version {0} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details. "
    "You should have received a copy of the GNU General Public License along with this program. If not, see <https://www.gnu.org/licenses/>.")

# Whole notices, the titles of long licences, and usual short notices, by SPDX identifier.
TEMPLATES = [
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD + _BSD_END),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_END),
    ("GPL-2.0-or-later", _GPL.format(2)),
    ("GPL-3.0-or-later", _GPL.format(3)),
    ("LGPL-2.1-or-later", _GPL.format(2.1).replace("GNU General", "GNU Lesser General").replace("program", "library")),
    ("LGPL-3.0-or-later", _GPL.format(3).replace("GNU General", "GNU Lesser General").replace("program", "library")),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("GPL-1.0-only", "GNU General Public License Version 1, February 1989"),
    ("LGPL-2.0-only", "GNU Library General Public License Version 2, June 1991"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("AGPL-3.0-or-later", _GPL.format(3).replace("GNU General", "GNU Affero General")),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"),
    ("LGPL-3.0-only", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work under CC0 1.0"),
]

LICENSE_FILE = r"(?i)^(LICEN[CS]E|COPYING|UNLICENSE|NOTICE)([.-][^/]*)?$"
MIN_COSINE = 0.7

_words = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*").findall
# Texts without any of these words hold no notice.
_hint = re.compile(r"(?i)licen[cs]e|permission|redistribution|\bcc0?\b|copyright|unencumbered").search
_stated = re.compile(r"SPDX-License-Identifier:[ \t]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*|\([\w.+() \t-]+\))").findall
_mark = re.compile(r"\s*(?:/\*+|\*+/|\*+|//+!?|#+|--+|;+|%+|<!--+|\"{3}|'{3}|(?i:rem|dnl)\b)")
_end = re.compile(r"\s*(?:\*+/|--+>|\*+|#+)?\s*$")
_sentences = re.compile(r"(?<=[.;:]) +(?=[A-Z])").split


def _joined(lines: list[str], apart: list[bool]) -> list[str]:
    # Runs of lines that no line set apart interrupts.
    out, held = [], []
    for line, ends in zip([*lines, ""], [*apart, True]):
        if not ends:
            held.append(line)
        elif held:
            out.append(" ".join(held))
            held = []
    return out


def passages(text: str) -> Iterator[list[str]]:
    """What may be a notice, longest first: the file, comment blocks, paragraphs, lines and sentences."""
    raw = text.splitlines()
    marks = [_mark.match(line) for line in raw]
    lines = [_end.sub("", line[mark.end() if mark else 0 :]).strip() for line, mark in zip(raw, marks)]
    yield [" ".join(lines)]
    # Lines between the marks of a block comment need none of their own.
    inside, plain = False, []
    for line, mark in zip(raw, marks):
        inside = inside or "/*" in line or "<!--" in line
        plain.append(not (mark or inside))
        inside = inside and "*/" not in line and "-->" not in line
    yield _joined(lines, plain)
    paragraphs = _joined(lines, [not line for line in lines])
    yield paragraphs
    yield [*lines, *(s for p in [*lines, *paragraphs] if _hint(p) for s in _sentences(p))]


class Matcher:
    """The nearest template of a notice."""

    def __init__(self, templates: list[tuple[str, str]]):
        counts = [Counter(_words(text.lower())) for _, text in templates]
        held = Counter(word for c in counts for word in c)
        self.rare = {word: math.log((1 + len(counts)) / (1 + n)) + 1 for word, n in held.items()}
        self.unseen = math.log(1 + len(counts)) + 1
        self.templates = [(name, self._vector(c)) for (name, _), c in zip(templates, counts)]

    def _vector(self, counts: Counter) -> dict[str, float]:
        raw = {word: n * self.rare.get(word, self.unseen) for word, n in counts.items()}
        norm = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {word: x / norm for word, x in raw.items()}

    def nearest(self, notice: str) -> tuple[float, str]:
        own = self._vector(Counter(_words(notice.lower())))
        return max((sum(x * own.get(word, 0.0) for word, x in vector.items()), name) for name, vector in self.templates)

    def scan(self, text: str) -> tuple[str | None, float]:
        """The best match among the longest passages that have one near enough, or all stated identifiers."""
        if stated := _stated(text):
            return " AND ".join(sorted(s if len(set(stated)) == 1 or " " not in s else f"({s})" for s in set(stated))), 1.0
        best = (0.0, None)
        for parts in passages(text) if _hint(text) else ():
            # The first of equal matches counts: a licence's title comes before the notices it suggests.
            found = ((round(score, 9), name) for score, name in (self.nearest(p) for p in dict.fromkeys(parts) if _hint(p)))
            best = max([best, *found], key=lambda x: x[0])
            if best[0] >= MIN_COSINE:
                return best[1], best[0]
        return None, best[0]


def scan(files: DataFrame, path: str = "path", text: str = "text", templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``path, license, score`` from each row's whole text.

    ``license`` is an SPDX expression, which names several licences where the file
    states them, and null where nothing is near enough.
    """
    rows = files.select(F.col(path).alias("path"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in arrow.pieces(batches):
            found = [matcher.scan(t) for t in arrow.strings(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
                ["path", "license", "score"])

    return rows.mapInArrow(run, "path string, license string, score double")


def inherit(scanned: DataFrame) -> DataFrame:
    """Add ``from_path``, and the nearest directory's licence where a file has none of its own.

    ``scanned`` comes from :func:`scan`. A directory's licence is that of its
    licence file (``LICENSE``, ``COPYING`` and the like); among several, of
    the smallest path. Files are joined with the directories above them by
    path, so work grows with the depth of the tree and not with its width.
    Null paths inherit nothing, and repeated rows stay.
    """
    name, folder = F.regexp_extract("path", "[^/]*$", 0), F.regexp_replace("path", "/?[^/]*$", "")
    scanned = scanned.checkpoint()
    held = scanned.where(F.col("license").isNotNull() & name.rlike(LICENSE_FILE)).groupBy(folder.alias("folder")).agg(
        F.min(F.struct("path", "license")).alias("given"))
    # Distinct directories: one with very many files is looked up once.
    folders = scanned.where("license IS NULL AND path IS NOT NULL").select(folder.alias("own")).distinct()
    parts = F.split("own", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    climbed = folders.select("own", F.explode(F.array_distinct(above)).alias("folder"))
    nearest = climbed.join(held, "folder").groupBy("own").agg(F.max_by("given", F.length("folder")).alias("given"))
    found = scanned.withColumn("own", F.when(F.col("license").isNull(), folder)).join(nearest, "own", "left")
    return found.select(
        "path", F.coalesce("license", "given.license").alias("license"), "score",
        F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("from_path"))
