"""Licence scan of a file tree: texts and notices matched by TF-IDF cosine, inherited from the nearest directory.

A whole file is compared with full licence texts, a comment or paragraph with standard
headers, and a line with short notices and titles; each of them with all templates. Only
DataFrame expressions and joins: the templates' terms and weights are a small table.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Sequence
from importlib.resources import files as package_files
from math import log, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU_HEADER = """{program} is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_REST = """
{program} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details.
You should have received a copy of the {name} along with this program. If not, see <https://www.gnu.org/licenses/>."""

#: Standard headers, titles and short notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
        an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-2.1-only", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "MIT License"),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions:"""),
    ("MPL-2.0", "This file is subject to the terms of the Mozilla Public License, version 2.0."),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((f"{spdx}-or-later", text.format(program="This program", name=name, version=version))
      for spdx, name, version in (("GPL-2.0", "GNU General Public License", "2"), ("GPL-3.0", "GNU General Public License", "3"),
                                  ("LGPL-2.1", "GNU Lesser General Public License", "2.1"), ("LGPL-3.0", "GNU Lesser General Public License", "3"))
      for text in (_GNU_HEADER, _GNU_HEADER + _GNU_REST)),
]
TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*+"
#: Only texts with one of these can hold a notice.
NOTICE = r"(?i)licen[sc]e|redistribution|creative commons"
#: Lines that name the holder, which differ from file to file.
HOLDER = r"(?im)^[^a-z0-9\n]*(?:copyright\b[^\n]*(?:\(c\)|\u00a9|\d{4})|\(c\) |\u00a9)[^\n]*$"
#: Comments of the usual languages: lines that begin with a mark, or all between /* and */.
COMMENT = r"(?m)((?:^[ \t]*(?:#|//|\*|;|--|%)[^\n]*(?:\n|\z))++|/\*(?s:.*?)\*/)"
#: An identifier stands for itself.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*\(?([a-z0-9][a-z0-9.+-]*)"


def full_texts() -> list[tuple[str, str]]:
    """The full licence texts that come with this package, by SPDX identifier."""
    folder = package_files("wattrail.llm") / "license_texts"
    return sorted((f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt"))


def terms_of(text: str) -> list[str]:
    return re.findall(TERM, re.sub(HOLDER, "", text).lower())


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.regexp_replace(text, HOLDER, "")), F.lit(f"({TERM})"))


def notices(files: DataFrame) -> DataFrame:
    """``path``, ``rank`` and ``part`` of all that may be a licence: whole texts (2), comments and paragraphs (1), lines (0)."""
    text = F.col("text")
    some = lambda parts, rank: F.transform(F.filter(parts, lambda x: x.rlike(NOTICE)), lambda x: F.struct(F.lit(rank).alias("rank"), x.alias("part")))
    parts = F.concat(some(F.array(text), 2), some(F.regexp_extract_all(text, F.lit(COMMENT)), 1),
                     some(F.split(text, r"\n[ \t\r]*\n"), 1), some(F.split(text, "\n"), 0))
    return files.where(text.rlike(NOTICE)).select("path", F.explode(F.array_distinct(parts)).alias("found")).select("path", "found.*")


def cosines(parts: DataFrame, templates: Sequence[tuple[str, str]]) -> DataFrame:
    """``id`` and ``best``, a struct of cosine and licence, for every ``id`` and ``part``.

    A term's inverse document frequency is ln((1 + templates) / (1 + those with it)) + 1.
    """
    counts = [Counter(terms_of(text)) for _, text in templates]
    seen = Counter(t for own in counts for t in own)
    idf = {t: log((1 + len(templates)) / (1 + n)) + 1 for t, n in seen.items()}
    sizes = [sqrt(sum((n * idf[t]) ** 2 for t, n in own.items())) for own in counts]
    table = [{"term": t, "idf": w, "shares": [own[t] * w * w / size for own, size in zip(counts, sizes, strict=True)]} for t, w in idf.items()]
    weights = parts.sparkSession.range(1).select(F.inline(F.from_json(F.lit(json.dumps(table)), "array<struct<term:string,idf:double,shares:array<double>>>")))
    terms = parts.select("id", F.explode(_terms(F.col("part"))).alias("term")).groupBy("id", "term").agg(F.count("*").alias("n"))
    sums = terms.join(F.broadcast(weights), "term", "left").groupBy("id").agg(
        F.sum(F.pow(F.col("n") * F.coalesce("idf", F.lit(log(1 + len(templates)) + 1)), F.lit(2.0))).alias("square"),
        *(F.sum(F.col("n") * F.get("shares", F.lit(i))).alias(f"dot{i}") for i in range(len(templates))))
    found = [F.struct((F.coalesce(f"dot{i}", F.lit(0.0)) / F.sqrt("square")).alias("score"), F.lit(name).alias("license")) for i, (name, _) in enumerate(templates)]
    return sums.select("id", F.array_max(F.array(*found)).alias("best"))


def directories(path: Column) -> Column:
    """All directories above a path, the nearest first; the root is an empty string."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, templates: Sequence[tuple[str, str]] | None = None, threshold: float = 0.8,
                  licence_file: str = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$") -> DataFrame:
    """The licence of every file of a tree.

    ``files`` has ``path`` and ``text``. A file's own notice counts first: its whole text, else
    a comment or paragraph, else a line, whichever is first similar to a template, from
    ``threshold`` on. An SPDX identifier counts as it stands, unless the whole text is a
    licence. ``templates`` are pairs of licence and text. Otherwise the licence file in
    the nearest directory above decides. Returns ``path, license, score`` (of the notice
    that decided) and ``found_in``: ``notice``, the directory it is inherited from, or
    null with no licence. Of equal scores the last licence by name counts. A null text
    has no notice; a null path no directory. Rows with equal paths count as one file with
    several parts.
    """
    parts = notices(files).withColumn("id", F.xxhash64("part"))
    stated = F.regexp_extract("part", SPDX, 1)
    # Equal parts are scored once.
    scored = cosines(parts.select("id", "part").dropDuplicates(["id"]), full_texts() + NOTICES if templates is None else templates)
    similar = parts.select("path", "rank", "id").join(scored.where(F.col("best.score") >= threshold), "id").select("path", "rank", "best.*")
    named = parts.where((F.col("rank") == 0) & (stated != "")).select("path", F.lit(1).alias("rank"), F.lit(1.1).cast("double").alias("score"), stated.alias("license"))
    own = (similar.unionByName(named).groupBy("path").agg(F.max(F.struct("rank", "score", "license")).alias("own"))
           .select("path", F.struct(F.least("own.score", F.lit(1.0)).alias("score"), "own.license").alias("own")))

    folder = F.regexp_replace("path", "/?[^/]*$", "")
    stated = (own.where(F.col("path").rlike(licence_file)).groupBy(folder.alias("above"))
              .agg(F.max("own").alias("inherited")))
    paths = files.select("path").distinct()
    above = F.posexplode(directories(F.concat(F.col("folder"), F.lit("/-")))).alias("distance", "above")
    nearest = (paths.select(folder.alias("folder")).where("folder is not null").distinct().select("folder", above)
               .join(stated, "above").groupBy("folder")
               .agg(F.min(F.struct("distance", "above", "inherited")).alias("from")))
    return (paths.withColumn("folder", folder).join(own, "path", "left").join(nearest, "folder", "left")
            .select("path", F.coalesce("own.license", "from.inherited.license").alias("license"),
                    F.coalesce("own.score", "from.inherited.score").alias("score"),
                    F.when(F.col("own").isNotNull(), "notice").otherwise(F.col("from.above")).alias("found_in")))
