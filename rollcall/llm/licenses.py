"""Find licence notices and licence texts inside documents.

A document's lines and its paragraphs of several lines are normalised to lower-case words and
compared with licence templates by the Dice coefficient of their sets of word pairs. If a passage doesn't
match as a whole, its windows of template length are compared, so a notice after other words is found too;
of overlapping windows the best is reported, in normalised words, and a paragraph reports only those that
run over the end of a line. A coefficient t needs t / (2 - t) of a template's pairs, so passages with fewer
are skipped unseen. Null texts have no passages, ties go to the first template by name, and a passage that
occurs twice is reported twice.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.plan import fence

# Common notices and short licence texts, in the words of their licences.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "MIT": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
            "substantial portions of the Software."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}

# How licences are named in notices; with the phrases below each name makes a template.
NAMES = {
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPL-3.0 License"],
    "Apache-2.0": ["Apache License 2.0", "Apache License, Version 2.0", "Apache-2.0 License", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License", "Modified BSD License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPL-2.0 License"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPL-3.0 License"],
    "ISC": ["ISC License"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPLv2.1", "LGPL-2.1 License"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPLv3", "LGPL-3.0 License"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "MPL-2.0 License"],
}
PHRASES = ["this work is licensed under the {}", "licensed under the {}", "released under the {}", "distributed under the {}", "available under the {}", "under the terms of the {}"]
FREE = ("{} is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by "
        "the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
       "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
       "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
       "in the documentation and/or other materials provided with the distribution.")
# Standard notices, conditions, and the titles that the full texts begin with.
NOTICES = {
    "AGPL-3.0": [FREE.format("This program", "Affero ", "3"), "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "Apache-2.0": ["Apache License Version 2.0, January 2004"],
    "BSD-2-Clause": [BSD],
    "BSD-3-Clause": [BSD + " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
                     "derived from this software without specific prior written permission."],
    "GPL-2.0": [FREE.format("This program", "", "2"), "GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "GPL-3.0": [FREE.format("This program", "", "3"), "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "LGPL-2.1": [FREE.format("This library", "Lesser ", "2.1"), "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "LGPL-3.0": [FREE.format("This library", "Lesser ", "3"), "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
for _license in {*NAMES, *NOTICES}:
    TEMPLATES[_license] = [*TEMPLATES.get(_license, []), *NOTICES.get(_license, []), *(p.format(n) for n in NAMES.get(_license, []) for p in PHRASES)]


def words(text: Column) -> Column:
    """Lower-case words without punctuation; a version number such as 2.0 is one word."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\p{N})", " ")
    return F.split(F.trim(plain), " +")


def pairs(column: str) -> Column:
    """The hashed pairs of neighbouring words, in order."""
    return F.transform(F.sequence(F.lit(1), F.size(column) - 1), lambda i: F.xxhash64(F.get(column, i - 1), F.get(column, i)))


def unlike(own: Column, template: Column) -> Column:
    """The Dice coefficient with a template, negative so that the best sorts first; 0 if one of its numbers, such as a version, is missing."""
    dice = -2.0 * F.size(F.array_intersect(own, template["p"])) / (F.size(F.array_distinct(own)) + F.size(template["p"]))
    return F.when(F.size(F.array_except(template["numbers"], own)) == 0, dice).otherwise(0.0)


def line_ends(passage: Column) -> Column:
    """The number of words up to the end of each line."""
    counts = F.transform(F.split(passage, "\n"), lambda line: F.size(F.array_remove(words(line), "")))
    return F.transform(counts, lambda _, i: F.aggregate(F.slice(counts, 1, i + 1), F.lit(0), lambda a, b: a + b))


def scan(docs: DataFrame, doc: str = "doc_id", text: str = "text", least: float = 0.8, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """(doc, kind, place, passage, license, dice) for each line or paragraph, or window in one, that a template matches."""
    spark = docs.sparkSession
    known = fence(spark.createDataFrame([(n, t) for n, own in sorted(templates.items()) for t in own], "name string, t string").select("name", words(F.col("t")).alias("w")))
    known = [(r["name"], r["p"], [x for x, word in zip(r["p"], r["w"][1:]) if any(map(str.isdigit, word))])
             for r in known.select("name", "w", pairs("w").alias("p")).collect()]  # a few fixed templates
    low = least / (2 - least)
    fewest = min(len(set(p)) for _, p, _ in known) * low
    some = sorted({x for _, p, _ in known for x in p})
    given = F.from_json(F.lit(json.dumps([{"name": n, "n": len(p), "p": list(dict.fromkeys(p)), "numbers": numbers} for n, p, numbers in known])), "array<struct<name:string,n:int,p:array<bigint>,numbers:array<bigint>>>")

    lines = F.transform(F.split(text, "\r?\n"), lambda line, i: F.struct(F.lit("line").alias("kind"), i.alias("place"), line.alias("passage")))
    several = F.filter(F.split(text, r"\r?\n[ \t]*\r?\n"), lambda p: p.contains("\n"))
    paragraphs = F.transform(several, lambda p, i: F.struct(F.lit("paragraph").alias("kind"), i.alias("place"), p.alias("passage")))
    passages = docs.select(F.col(doc).alias("doc"), F.inline(F.concat(lines, paragraphs)))
    passages = fence(passages.withColumn("w", words(F.col("passage")))).where(F.size("w") > fewest)
    passages = fence(passages.withColumn("p", pairs("w")))
    hits = F.filter(F.transform("p", lambda x, i: F.when(x.isin(some), i)), lambda i: i.isNotNull())
    passages = fence(passages.withColumn("hits", hits)).where(F.size("hits") >= fewest)
    shared = F.array_distinct(F.transform("hits", lambda i: F.get("p", i)))
    passages = fence(passages.withColumn("shared", shared))
    near = F.filter(given, lambda t: F.size(F.array_intersect(F.col("shared"), t["p"])) >= low * F.size(t["p"]))
    passages = fence(passages.withColumn("near", near)).where(F.size("near") > 0)

    whole = F.array_min(F.transform("near", lambda t: F.struct(unlike(F.col("p"), t).alias("minus"), t["name"].alias("name"))))
    windows = F.flatten(F.transform("near", lambda t: F.transform("hits", lambda i: F.struct(
        unlike(F.slice("p", i + 1, t["n"]), t).alias("minus"), (-t["n"]).alias("longest"), i.alias("start"), t["name"].alias("name")))))
    passages = fence(passages.withColumn("whole", whole))
    passages = fence(passages.withColumn("windows", F.when(F.col("whole.minus") > -least, F.array_sort(F.filter(windows, lambda x: x["minus"] <= -least)))))
    apart = F.aggregate("windows", F.slice("windows", 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: (x["start"] <= k["start"] - k["longest"]) & (k["start"] <= x["start"] - x["longest"])), kept).otherwise(F.concat(kept, F.array(x))))
    passages = fence(passages.withColumn("apart", apart).withColumn("ends", F.when(F.col("kind") == "paragraph", line_ends(F.col("passage")))))
    over = F.filter("apart", lambda x: F.col("ends").isNull() | F.exists("ends", lambda e: (x["start"] < e) & (e <= x["start"] - x["longest"]) & (e < F.size("w"))))
    parts = F.transform(over, lambda x: F.struct(
        F.array_join(F.slice("w", x["start"] + 1, 1 - x["longest"]), " ").alias("passage"), x["name"].alias("license"), (-x["minus"]).alias("dice")))
    all_of_it = F.array(F.struct("passage", F.col("whole.name").alias("license"), (-F.col("whole.minus")).alias("dice")))
    return passages.select("doc", "kind", "place", F.inline(F.when(F.col("whole.minus") <= -least, all_of_it).otherwise(parts)))
