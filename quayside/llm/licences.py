"""Find licence notices in documents.

Every line and the whole text of a document are compared with licence notices
by the Dice coefficient of their word pairs. A notice whose number of pairs is
too far from the text's can't reach the wanted similarity, so the sizes rule
out nearly all comparisons before any pair is looked up.

A notice may also be wrapped over lines or share its line with other words. So
stretches of a notice's length are compared as well, wherever one of its anchors
occurs: pairs of long words, so many that a similar stretch can't lack them all.

Licences that are near relatives share nearly all words of their notices. So the
numbers in a notice must be in the text too, and of related notices only the one
counts that is nearest to the text, or that holds the other in full.

Cases: a null, empty or one-word text has no word pairs and matches nothing.
A document may match several notices; the best match leads, ties go to the
longer notice, then to the first name. Repeated documents match alike. An empty table gives an empty
result. Columns other than the key and the text are not read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.stages import bind, table

def _gnu(version: str, kind: str = "General", what: str = "program") -> str:
    return (
        f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as published "
        f"by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    )


_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution."
)
_ANY_PURPOSE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
#: Creative Commons licences: the end of their short name, and their full name after "Attribution".
_COMMONS = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
_IDENTIFIERS = "Apache-2.0 MIT BSD-2-Clause BSD-3-Clause ISC 0BSD Unlicense CC0-1.0 MPL-2.0 GPL-2.0 GPL-3.0 LGPL-2.1 LGPL-3.0 AGPL-3.0".split()

#: Notices as their licences ask authors to state them, and how their full texts begin, by SPDX name.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 (notice)": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in "
        'writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."
    ),
    "Apache-2.0 (text)": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
    "MIT": "Released under the MIT License.",
    "MIT (grant)": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ),
    "MPL-2.0 (text)": "Mozilla Public License Version 2.0 1. Definitions",
    "BSD": "Released under the BSD License.",
    "BSD-2-Clause": _BSD,
    "BSD-3-Clause": (
        f"{_BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission."
    ),
    "0BSD": f"{_ANY_PURPOSE}.",
    "ISC": f"{_ANY_PURPOSE}, provided that the above copyright notice and this permission notice appear in all copies.",
    "Unlicense": (
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or "
        "distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."
    ),
    "CC0-1.0": "This work is marked with CC0 1.0 Universal.",
    "CC0-1.0 (notice)": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
        "public domain worldwide. This software is distributed without any warranty."
    ),
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-2.0 (notice)": _gnu("2"),
    "GPL-2.0 (text)": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 (notice)": _gnu("3"),
    "GPL-3.0 (text)": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "LGPL-2.1 (notice)": _gnu("2.1", "Lesser General", "library"),
    "LGPL-2.1 (text)": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "LGPL-3.0 (notice)": _gnu("3", "Lesser General"),
    "LGPL-3.0 (text)": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "AGPL-3.0 (notice)": _gnu("3", "Affero General"),
    "AGPL-3.0 (text)": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
}
NOTICES |= {f"CC-BY{end}-4.0": f"This work is licensed under a Creative Commons Attribution{name} 4.0 International License." for end, name in _COMMONS.items()}
NOTICES |= {f"CC-BY{end}-4.0 (short)": f"Licensed under CC BY{end} 4.0." for end in _COMMONS}
NOTICES |= {f"{name} (identifier)": f"SPDX-License-Identifier: {name}" for name in _IDENTIFIERS}


def normalised(text: Column) -> Column:
    """Lower case, with every run of other characters than letters, digits and line feeds as one blank."""
    return F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}\n]+", " ")


def _words(text: Column) -> Column:
    return F.split(F.btrim(text, F.lit(" \n")), r"[ \n]+", -1)


def _pairs(words: Column) -> Column:
    """The pairs of adjacent words in order, hashed."""
    return F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1)))


def notice_pairs(spark: SparkSession, notices: Mapping[str, str]) -> list[tuple[str, list[int], list[int]]]:
    """The hashed word pairs of each notice in order, and their letters. Notices are few and fixed, so they may pass through the driver."""
    one = spark.range(1)
    letters = lambda words: F.transform(F.sequence(F.lit(0), F.size(words) - 2), lambda i: F.length(F.get(words, i)) + F.length(F.get(words, i + 1)))
    both = lambda words: F.struct(_pairs(words), letters(words))
    return [(name, *one.select(bind(_words(normalised(F.lit(text))), both)).first()[0]) for name, text in sorted(notices.items())]


def numbered_pairs(notice: str) -> list[int]:
    """Places of the notice's word pairs that end in a number."""
    return [i for i, word in enumerate(re.sub(r"[\W_]+", " ", notice).split()[1:]) if word.isdigit()]


def outdone_by(known: list[tuple[str, list[int], list[int]]]) -> tuple[dict[str, list[str]], dict[str, list[str]]]:
    """For each notice, those of other licences that outdo it when they are nearer to a text, and when they are as near."""
    pairs = {name: set(p) for name, p, _ in known}
    other = lambda a, b: a.split(" (")[0] != b.split(" (")[0]
    related = lambda a, b: other(a, b) and 4 * len(pairs[a] & pairs[b]) >= len(pairs[a]) + len(pairs[b])
    return {a: [b for b in pairs if related(a, b)] for a in pairs}, {a: [b for b in pairs if other(a, b) and pairs[a] < pairs[b]] for a in pairs}


def anchors(pairs: list[int], letters: list[int], similarity: float) -> list[tuple[int, int]]:
    """Pairs of a notice and their places; a stretch of the wanted similarity has one of them."""
    place = {p: i for i, p in reversed([*enumerate(pairs)])}
    longest = sorted(place.items(), key=lambda x: (-letters[x[1]], x[1]))
    return longest[: int((1 - similarity) * len(place)) + 1]


def scan_licences(docs: DataFrame, notices: Mapping[str, str] = NOTICES, similarity: float = 0.85) -> DataFrame:
    """One row per document with its best notice, similarity and all matches."""
    known = notice_pairs(docs.sparkSession, notices)
    smallest = min(len(set(p)) for _, p, _ in known)
    numbers = {name: sorted({p[i] for i in numbered_pairs(notices[name])}) for name, p, _ in known}
    longs = lambda values: F.lit(values) if values else F.array().cast("array<bigint>")
    entry = lambda name, p: F.struct(F.lit(name).alias("licence"), longs(list(dict.fromkeys(p))).cast("array<bigint>").alias("pairs"), F.lit(len(p)).alias("length"), longs(numbers[name]).cast("array<bigint>").alias("numbers"))
    catalogue = F.array(*[entry(name, p) for name, p, _ in known])
    found_by = [(pair, n, place) for n, (_, p, letters) in enumerate(known) for pair, place in anchors(p, letters, similarity)]
    anchored = F.array(*[F.struct(F.lit(pair).cast("long").alias("pair"), F.lit(n).alias("notice"), F.lit(place).alias("place")) for pair, n, place in found_by])
    is_anchor = lambda pair: pair.isin(sorted({a[0] for a in found_by}))
    reach = similarity / (2 - similarity)
    none = F.array().cast("array<struct<similarity:double,licence:string>>")

    def scored(pairs: Column, c: Column) -> Column:
        dice = 2.0 * F.size(F.array_intersect(pairs, c["pairs"])) / (F.size(pairs) + F.size(c["pairs"]))
        has_numbers = F.forall(c["numbers"], lambda n: F.array_contains(pairs, n))
        return F.struct(F.when(has_numbers, dice).otherwise(0.0).alias("similarity"), c["licence"].alias("licence"))

    def matches(pairs: Column) -> Column:
        n = F.size(pairs)
        near = F.filter(catalogue, lambda c: (F.size(c["pairs"]) >= reach * n) & (F.size(c["pairs"]) <= n / reach))
        return F.filter(F.transform(near, lambda c: scored(pairs, c)), lambda m: m["similarity"] >= similarity)

    def stretches(pairs: Column) -> Column:
        spots = F.filter(F.transform(pairs, lambda p, i: F.struct(p.alias("pair"), i.alias("at"))), lambda s: is_anchor(s["pair"]))
        begins = lambda s: F.transform(F.filter(anchored, lambda a: a["pair"] == s["pair"]), lambda a: F.struct(a["notice"].alias("notice"), F.greatest(s["at"] - a["place"], F.lit(0)).alias("at")))
        starts = F.array_distinct(F.flatten(F.transform(spots, begins)))
        compared = lambda w: bind(F.get(catalogue, w["notice"]), lambda c: scored(F.array_distinct(F.slice(pairs, w["at"] + 1, c["length"])), c))
        return F.when(F.exists(pairs, is_anchor), F.filter(F.transform(starts, compared), lambda m: m["similarity"] >= similarity)).otherwise(none)

    def of_part(part: Column, found) -> Column:
        # Pairs are at most one fewer than words: shorter parts can't match.
        return bind(_words(part), lambda words: F.when(F.size(words) - 1 >= max(1, reach * smallest), bind(_pairs(words), found)).otherwise(none))

    of_line = lambda pairs: bind(F.array_distinct(pairs), matches)
    of_text = lambda pairs: F.concat(of_line(pairs), stretches(pairs))
    lines = lambda text: F.when(F.contains(text, F.lit("\n")), F.array_distinct(F.split(text, "\n", -1))).otherwise(F.array().cast("array<string>"))
    found = bind(normalised(F.col("text")), lambda text: F.concat(of_part(text, of_text), F.flatten(F.transform(lines(text), lambda line: of_part(line, of_line)))))
    constant = lambda values: F.create_map(*[F.lit(x) for item in values.items() for x in item])
    length = constant({name: -len(p) for name, p, _ in known})
    when_nearer, when_as_near = (F.create_map(*[c for a, b in names.items() for c in (F.lit(a), F.array(*map(F.lit, b)).cast("array<string>"))]) for names in outdone_by(known))
    outdoes = lambda n, m: ((n["similarity"] > m["similarity"]) & F.array_contains(when_nearer[m["licence"]], n["licence"])) | ((n["similarity"] == m["similarity"]) & F.array_contains(when_as_near[m["licence"]], n["licence"]))
    alone = lambda found: F.filter(found, lambda m: ~F.exists(found, lambda n: outdoes(n, m)))
    # Sorted by falling similarity, then by falling length.
    order = lambda m: F.struct((-m["similarity"]).alias("s"), length[m["licence"]].alias("l"), m["licence"].alias("licence"))
    ranked = lambda found: F.transform(F.array_sort(F.transform(found, order)), lambda o: F.struct((-o["s"]).alias("similarity"), o["licence"].alias("licence")))
    # The best match of each notice.
    single = lambda r: F.filter(r, lambda m, i: F.array_position(r["licence"], m["licence"]) == i + 1)
    best = bind(found, lambda f: F.when(F.size(f) == 0, f).otherwise(bind(bind(bind(f, alone), ranked), single)))
    rows = docs.select("doc_id", F.explode(F.array(best)).alias("matches"))
    return rows.select("doc_id", F.get("matches", F.lit(0))["licence"].alias("licence"), F.get("matches", F.lit(0))["similarity"].alias("similarity"), "matches")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licences(table(spark, tables_dir, "documents"))
