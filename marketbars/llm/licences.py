"""Licences of files: notices matched to templates, and inheritance down directories.

A file's SPDX tag is taken at its word.  Else the comments at its head, or the
whole text of a licence file, are compared with full licence texts and standard
headers by the cosine of their sparse TF-IDF vectors.  Where neither tells, the
file's lines that speak of a licence are compared with template notices in the
same way; each distinct line is scored once, however many files repeat it.  A file without a notice of its own takes the licence of
the licence file in its nearest ancestor directory, found by joins on paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from importlib.resources import files as package_files

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.shared import store
from marketbars.llm.worker import slices

#: Common notices of each licence.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This software is licensed under the MIT license."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Released into the public domain under the CC0 1.0 Universal license."),
    ("MIT", "MIT License"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("Unlicense", "This is free and unencumbered software released into the public domain, see the Unlicense."),
]
#: Lines compared with the templates.
NOTICE = r"(?i)\b(un)?licen[cs]e[ds]?\b|\bpublic domain\b|\bspdx\b"
LEAST_COSINE = 0.7
#: File names whose licence holds for the directory.
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"

_GNU_HEADER = """This {0} is free software: you can redistribute it and/or modify it under the terms of the
GNU {1} as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later version."""
_GNU_REST = """ This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details.
You should have received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."""
_GNU = [
    ("GPL-2.0", "program", "General Public License", "2"),
    ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]
#: Standard headers of source files.
HEADERS = [
    *((name, text.format(*words)) for name, *words in _GNU for text in (_GNU_HEADER, _GNU_HEADER + _GNU_REST)),
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
]
#: A run of line comments, a block comment or a paragraph, each with the blanks before it.
_LINES = re.compile(r"\s*+((?:[ \t]*+(?:#|//|--|;|%|!|\.\.|\*)[^\n]*(?:\n|$))+)")
_BLOCK = re.compile(r"""\s*+(/\*.*?\*/|<!--.*?-->|\"{3}.*?\"{3}|'{3}.*?'{3}|\(\*.*?\*\)|\{-.*?-\})""", re.S)
_PARAGRAPH = re.compile(r"\s*+((?:[^\n]*\S[^\n]*(?:\n|$))+)")
#: Every licence text and header has one of these.
_TELLING = re.compile(r"licen[cs]|public domain|permission|permitted|redistribut", re.I)
_ID = r"\(*[a-z0-9.-]*[a-z0-9]\+?\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:OR|AND|WITH)[ \t]+{_ID})*)", re.I)


def _counted(text: str) -> Counter:
    return Counter(re.findall(r"[^\W_]+", text.lower()))


class Texts:
    """Full licence texts and standard headers as unit TF-IDF vectors, looked up by word."""

    def __init__(self) -> None:
        folder = package_files("marketbars.llm") / "licence_texts"
        full = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
        known = [(name, _counted(text)) for name, text in sorted(full) + HEADERS]
        self.names = [name for name, _ in known]
        used = Counter(word for _, counts in known for word in counts)
        self.rare = math.log(len(known) + 1) + 1
        self.idf = {word: math.log((len(known) + 1) / (n + 1)) + 1 for word, n in used.items()}
        self.by_word: dict[str, list[tuple[int, float]]] = {}
        for i, (_, counts) in enumerate(known):
            for word, weight in self._unit(counts).items():
                self.by_word.setdefault(word, []).append((i, weight))

    def _unit(self, counts: Counter) -> dict[str, float]:
        weights = {word: n * self.idf.get(word, self.rare) for word, n in counts.items()}
        norm = math.sqrt(sum(w * w for w in weights.values())) or 1.0
        return {word: w / norm for word, w in weights.items()}

    def closest(self, text: str) -> tuple[float, str]:
        """The highest cosine with a licence's text or header, and that licence."""
        cosines = [0.0] * len(self.names)
        for word, weight in self._unit(_counted(text)).items():
            for i, other in self.by_word.get(word, ()):
                cosines[i] += weight * other
        return max(zip(cosines, self.names, strict=True))


def head_blocks(text: str) -> list[str]:
    """The comments before a file's first other line, and the paragraph that begins there."""
    blocks, at = [], 0
    while found := _BLOCK.match(text, at) or _LINES.match(text, at):
        blocks.append(found[1])
        at = found.end()
    paragraph = _PARAGRAPH.match(text, at)
    return [*blocks, paragraph[1]] if paragraph else blocks


def stated_licence(text: str) -> str | None:
    """The licence or licence expression of a file's SPDX tag, without "only" and "or later"."""
    found = _SPDX.search(text) if "spdx" in text.lower() else None
    return re.sub(r"-only\b|-or-later\b|\+", "", found[1]).strip("()") if found else None


def _match_texts(batches: Iterator[pa.RecordBatch], texts: Texts) -> Iterator[pa.RecordBatch]:
    """Adds the licence that a file's tag, head or whole text gives, and its cosine."""
    for batch in slices(batches):
        seen: dict[str, tuple[float, str]] = {}
        out = []
        for path, text in zip(batch.column("path").to_pylist(), batch.column("text").to_pylist(), strict=True):
            best = (1.0, stated) if (stated := stated_licence(text or "")) else (0.0, None)
            if not stated and text and _TELLING.search(text):
                whole = [text] if re.search(LICENCE_FILE, path or "") else []
                for block in filter(_TELLING.search, whole + head_blocks(text)):
                    if block not in seen:
                        seen[block] = texts.closest(block)
                    best = max(best, seen[block], key=lambda b: b[0])
            out.append(best if best[0] >= LEAST_COSINE else (None, None))
        found = [pa.array([o[0] for o in out], pa.float64()), pa.array([o[1] for o in out], pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=["doc_id", "path", "text", "text_cosine", "text_licence"])


def _weighted(words: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Unit TF-IDF vectors: (key, word, weight)."""
    counts = words.groupBy(key, "word").agg(F.count("*").alias("n")).join(idf, "word")
    counts = counts.withColumn("weight", F.col("n") * F.col("idf"))
    norms = counts.groupBy(key).agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"))
    return counts.join(norms, key).select(key, "word", (F.col("weight") / F.col("norm")).alias("weight"))


def _words(df: DataFrame, key: str) -> DataFrame:
    return df.select(key, F.explode(F.regexp_extract_all(F.lower(key), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))).alias("word"))


def match_notices(lines: DataFrame) -> DataFrame:
    """(line, licence, cosine) for every row of ``lines`` (line: distinct texts) that is close to a template."""
    templates = lines.sparkSession.createDataFrame(TEMPLATES, "licence string, notice string")
    line_words, notice_words = _words(lines, "line"), _words(templates.select("notice"), "notice")
    seen = line_words.distinct().select("word").unionAll(notice_words.distinct().select("word"))
    n = lines.count() + len(TEMPLATES)
    idf = seen.groupBy("word").agg((F.log(F.lit(n + 1.0) / (F.count("*") + 1)) + 1).alias("idf"))
    ours = _weighted(line_words, "line", idf)
    theirs = _weighted(notice_words, "notice", idf).withColumnRenamed("weight", "other")
    cosines = ours.join(theirs, "word").groupBy("line", "notice").agg(F.sum(F.col("weight") * F.col("other")).alias("cosine"))
    close = cosines.where(F.col("cosine") >= LEAST_COSINE).join(templates, "notice")
    best = F.max(F.struct("cosine", "licence")).alias("best")
    return close.groupBy("line").agg(best).select("line", "best.licence", "best.cosine")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licences(files: DataFrame) -> DataFrame:
    """The licence of every row of ``files`` (path, text, doc_id).

    Returns doc_id, path, own_licence (of the file's tag, text or closest notice), cosine,
    inherited_from (the nearest ancestor directory with a licensed licence
    file, its own directory included) and licence: the file's own, else the
    inherited one, else null.  If a directory has several licence files the
    closest match counts.  Null texts have no notice and null paths inherit
    nothing; rows may repeat; an empty table gives an empty result.  Other
    columns are ignored.
    """
    files = files.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text"))
    texts = Texts()
    files = files.mapInArrow(
        lambda batches: _match_texts(batches, texts), "doc_id long, path string, text string, text_cosine double, text_licence string"
    )
    given = F.when(F.col("text_licence").isNotNull(), F.struct(F.col("text_cosine").alias("cosine"), F.col("text_licence").alias("licence")))
    notices = F.array_distinct(F.filter(F.split("text", "\n"), lambda line: line.rlike(NOTICE)))
    noted = store(files.select("doc_id", "path", given.alias("given"), F.coalesce(notices, F.array().cast("array<string>")).alias("lines")), "notices")

    matched = store(match_notices(noted.select(F.explode("lines").alias("line")).distinct()), "notice-matches")
    row = F.monotonically_increasing_id()
    numbered = store(noted.withColumn("row", row), "numbered")
    closest = (
        numbered.select("row", F.explode("lines").alias("line"))
        .join(matched, "line")
        .groupBy("row")
        .agg(F.max(F.struct("cosine", "licence")).alias("own"))
    )
    judged = numbered.drop("lines").join(closest, "row", "left").withColumn("own", F.coalesce("given", "own")).drop("given")
    owned = store(judged.withColumn("directory", _directory(F.col("path"))), "owned")

    licensed = (
        owned.where(F.col("path").rlike(LICENCE_FILE) & F.col("own").isNotNull())
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.max("own").alias("given"))
    )
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = (
        owned.select("directory")
        .where("directory is not null")
        .distinct()
        .select("directory", F.explode(F.array_distinct(ancestors)).alias("ancestor"))
        .join(licensed, "ancestor")
        .groupBy("directory")
        .agg(F.max_by(F.struct("ancestor", "given.licence"), F.length("ancestor")).alias("inherited"))
    )
    return owned.join(nearest, "directory", "left").select(
        "doc_id",
        "path",
        F.col("own.licence").alias("own_licence"),
        F.col("own.cosine").alias("cosine"),
        F.when(F.col("own").isNull(), F.col("inherited.ancestor")).alias("inherited_from"),
        F.coalesce("own.licence", "inherited.licence").alias("licence"),
    )
