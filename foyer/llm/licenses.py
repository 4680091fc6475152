"""Licence of every file in a source tree: its own notice, or the nearest folder's.

Files are compared with known licences by the cosine of TF-IDF vectors. The header of
every file and the whole text of licence files meet full licence texts and the usual
file headers; every single line meets short notices. Only words of the known texts can
contribute, so a small table of them meets the files' words, and few rows remain to be
added up. An SPDX identifier counts as it stands. A licence file speaks for its folder
and everything below; a file without a notice of its own takes the licence of the
nearest folder above that has one. Everything runs as DataFrame operations.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Short notices by which files name their licence, with the licence's SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "You may not use this file except in compliance with the Apache License 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the Software), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("BSD-3-Clause", "Released under the 3-clause BSD License"),
    ("BSD-2-Clause", "Released under the 2-clause BSD License"),
    ("ISC", "Released under the ISC License"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
]
# The GNU licences' file header, in its first paragraph and in full.
GNU_TERMS = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
             "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
GNU_HEADER = GNU_TERMS + (
    " This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty "
    "of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. You should have received a copy "
    "of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>.")
GNU_LICENSES = [
    ("GPL-2.0", "program", "General Public License", "2"), ("GPL-3.0", "program", "General Public License", "3"),
    ("LGPL-2.1", "library", "Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "Lesser General Public License", "3"),
    ("AGPL-3.0", "program", "Affero General Public License", "3"),
]
HEADERS = [(name, text.format(*of)) for name, *of in GNU_LICENSES for text in (GNU_TERMS, GNU_HEADER)] + [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
     "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT "
     "WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
     "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
]
# Words too common to tell licences apart.
STOP_WORDS = "a and any except form from in into is may not of or that the this to under use was with you".split()
SIMILAR = 0.75  # least cosine of a line and a notice
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense|notice)([.-][a-z0-9.-]*)?$"
# The comments a file starts with; without any, its first paragraph after blank and copyright lines.
COMMENTS = (r"(?s)\A(?:\s++|/\*.*?\*/|<!--.*?-->|\x22{3}.*?\x22{3}|'{3}.*?'{3}|<\?(?:php|xml)[^\n]*+"
            r"|(?:#|//|--|;|%|\.\. |dnl |rem )[^\n]*+)*+")
PARAGRAPH = r"\A(?:[^\S\n]*+\n|[^\S\n]*+copyright[^\n]*+\n)*+(?:[^\S\n]*+[^\s][^\n]*+\n?)*+"
COPYRIGHT = r"(?s)\A.*copyright (?:\(c\)|©|[0-9])[^\n]*\n"  # up to the last such line
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*([a-z0-9(][a-z0-9.+():-]*(?: +(?:and|or|with) +[a-z0-9.+():-]+)*)"
_BETWEEN = r"(?:[^a-z0-9.-]|\.(?![a-z0-9]))++"  # what stands between two words, however long


def notice_words(notices: list[tuple[str, str]]) -> tuple[list[tuple[str, float, int, float]], float]:
    """TF-IDF of the notices: (word, its idf, notice, its share in the notice's unit vector), and the idf of other words."""
    sets = [set(re.split(_BETWEEN, text.lower())) - {""} - set(STOP_WORDS) for _, text in notices]
    idf = {w: 1 + math.log((1 + len(sets)) / (1 + sum(w in s for s in sets))) for w in set().union(*sets)}
    rows = []
    for number, words in enumerate(sets):
        length = math.sqrt(sum(idf[w] ** 2 for w in words))
        rows += [(w, idf[w], number, idf[w] / length) for w in sorted(words)]
    return rows, 1 + math.log(1 + len(sets))


@lru_cache(maxsize=1)
def license_texts() -> list[tuple[str, str]]:
    """The full licence texts of this package, each with its SPDX identifier."""
    files = (f for f in resources.files(__package__).joinpath("license_texts").iterdir() if f.name.endswith(".txt"))
    return [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files, key=lambda f: f.name)]


def _alike(parts: DataFrame, notices: list[tuple[str, str]], similar: float) -> DataFrame:
    """The notices that each part of a file (``path``, ``line``, ``content`` in lower case) resembles."""
    spark = parts.sparkSession
    rows, other = notice_words(notices)
    known = spark.createDataFrame(rows, "word string, idf double, notice int, share double")
    known = known.groupBy("word", "idf").agg(F.collect_list(F.struct("notice", "share")).alias("notices"))
    names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(notices)], "notice int, own_license string")
    stop = F.array(*[F.lit(w) for w in ["", *STOP_WORDS]])
    words = parts.select("path", "line", F.monotonically_increasing_id().alias("part"),
                         F.array_except(F.split("content", _BETWEEN), stop).alias("words"))
    met = words.select("path", "line", "part", F.size("words").alias("n"), F.explode("words").alias("word")).join(
        F.broadcast(known), "word")  # a few thousand rows, set by the notices
    # Squared length of the part's vector: words outside the notices all have the same idf.
    length = F.first("n") * other ** 2 - F.sum(other ** 2 - F.col("idf") ** 2)
    by_part = met.groupBy("path", "line", "part").agg(length.alias("square"), F.flatten(F.collect_list(F.transform(
        "notices", lambda x: F.struct(x["notice"].alias("notice"), (x["share"] * F.col("idf")).alias("dot"))))).alias("dots"))
    return by_part.select("path", "line", "part", "square", F.explode("dots").alias("d")).groupBy(
        "path", "line", "part", "square", "d.notice").agg(F.sum("d.dot").alias("dot")).withColumn(
        "similarity", F.round(F.col("dot") / F.sqrt("square"), 9)).filter(F.col("similarity") >= similar).join(
        F.broadcast(names), "notice").select("path", "line", "notice", "similarity", "own_license")


def _line_of(before: Column) -> Column:
    """Number of the line that follows a text."""
    return F.length(before) - F.length(F.replace(before, F.lit("\n"), F.lit("")))


def _blocks(files: DataFrame) -> DataFrame:
    """Header of each file and whole text of licence files, both also without what precedes the licence's terms."""
    text = F.lower("text")
    comments = F.regexp_extract(text, COMMENTS, 0)
    header = F.when(F.trim(F.replace(comments, F.lit("\n"), F.lit(""))) != "", comments).otherwise(
        F.regexp_extract(text, PARAGRAPH, 0))
    whole = F.when(_is_license_file(), text)
    blocks = files.select("path", F.explode(F.array_distinct(F.array_compact(F.array(header, whole)))).alias("block"))
    opening = F.regexp_extract("block", COPYRIGHT, 0)
    parts = F.array(F.struct(F.lit(0).alias("line"), F.col("block").alias("content")), F.struct(
        _line_of(opening).alias("line"), F.substr("block", F.length(opening) + 1).alias("content")))
    return blocks.select("path", F.explode(F.array_distinct(parts)).alias("part")).select("path", "part.*")


def own_licenses(files: DataFrame, notices: list[tuple[str, str]] = NOTICES, similar: float = SIMILAR) -> DataFrame:
    """The licence of each ``path`` whose ``text`` names one: ``path``, ``own_license``, ``similarity``, ``line``.

    An SPDX identifier comes first, then the best match of the header or whole text, then that of a line.
    """
    files = files.filter(F.col("path").isNotNull())
    lines = files.select("path", F.posexplode(F.split(F.lower("text"), "\n")).alias("line", "content"))
    stated = F.regexp_extract("text", SPDX, 1)
    spdx = files.filter(F.lower("text").contains("spdx-license-identifier:")).filter(stated != "").select(
        "path", _line_of(F.substring_index(F.lower("text"), "spdx-license-identifier:", 1)).alias("line"), F.lit(0).alias("notice"),
        F.lit(1.0).alias("similarity"), stated.alias("own_license"))
    found = [spdx, _alike(_blocks(files), [*notices, *HEADERS, *license_texts()], similar), _alike(lines, notices, similar)]
    ranked = [matches.withColumn("rank", F.lit(-rank)) for rank, matches in enumerate(found)]
    best = ranked[0].unionByName(ranked[1]).unionByName(ranked[2]).groupBy("path").agg(F.max(F.struct(
        "rank", "similarity", (-F.col("line")).alias("line"), (-F.col("notice")).alias("notice"), "own_license")).alias("best"))
    return best.select("path", "best.own_license", "best.similarity", (-F.col("best.line")).alias("line"))


def _is_license_file() -> Column:
    return F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENSE_FILE)


def _folder(path: str = "path"):
    """Folder of a path, without its last part; the top folder is empty."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text",
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per file: ``path``, ``license``, ``own_license``, ``similarity``, ``line`` and ``inherited_from``.

    ``license`` is the file's own, else that of the nearest folder above (or
    around) it whose licence file names one; ``inherited_from`` is that folder,
    empty for the top. A path names one file: rows that repeat a path get the same
    answer, from the best match of all of them. Of equally good matches the first
    counts. Files without a path, with null or empty text, or without any licence
    around them have a null ``license``. An empty table gives an empty result.
    """
    files = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).alias("text"))
    own = own_licenses(files, notices)
    paths = files.select("path", _folder().alias("folder"))
    found = paths.join(own, "path", "left")
    declared = own.filter(_is_license_file()).groupBy(
        _folder().alias("above")).agg(F.max(F.struct("similarity", "own_license")).alias("best")).select(
        "above", F.col("best.own_license").alias("folder_license"))
    # Every folder once, with itself and all folders above it.
    parts = F.split("folder", "/")
    above = paths.select("folder").distinct().filter("folder IS NOT NULL").select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))).alias("above"))
    nearest = above.distinct().join(declared, "above").groupBy("folder").agg(
        F.max(F.struct(F.length("above").alias("depth"), "above", "folder_license")).alias("near")).select(
        "folder", F.col("near.above").alias("above"), F.col("near.folder_license").alias("folder_license"))
    inherits = F.col("own_license").isNull()
    return found.join(nearest, "folder", "left").select(
        "path", F.coalesce("own_license", "folder_license").alias("license"), "own_license", "similarity", "line",
        F.when(inherits, F.col("above")).alias("inherited_from"))
