"""Recognition of licence statements in documents, sentence by sentence.

Each known sentence of a licence has an identifier.  The identifiers found in a document,
in order, are matched against the licences' rules, so a licence counts only if its
sentences follow each other in their order.  All of it is one projection over the table.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def gnu_notices(license: str, version: str) -> list[str]:
    """The notice that GNU licences ask for in each file, in its older and newer punctuation."""
    return [f"This {work} is free software{mark} you can redistribute it and/or modify it under the terms of the GNU "
            f"{license} as published by the Free Software Foundation{pause} either version {version} of the License, or "
            "(at your option) any later version."
            for work in ("program", "library", "software") for mark, pause in ((":", ","), (";", ";"))]


# Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "agpl3-free": gnu_notices("Affero General Public License", "3"),
    "gpl2-free": gnu_notices("General Public License", "2"),
    "gpl3-free": gnu_notices("General Public License", "3"),
    "lgpl21-free": gnu_notices("Lesser General Public License", "2.1"),
    "lgpl3-free": gnu_notices("Lesser General Public License", "3"),
    "agpl3-title": ["GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"],
    "gpl2-title": ["GNU GENERAL PUBLIC LICENSE Version 2, June 1991"],
    "gpl3-title": ["GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "lgpl21-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999"],
    "lgpl3-title": ["GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"],
    "gnu-copies": ["Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is "
                   "not allowed."],
    "apache-title": ["Apache License Version 2.0, January 2004"],
    "apache-terms": ["TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"],
    "boost-named": ["Distributed under the Boost Software License, Version 1.0."],
    "epl2-named": ["This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "epl2-terms": ["THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE (\"AGREEMENT\")."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies.",
                  "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "isc-free": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted."],
    "mpl2-named": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
    "zlib-grant": ["Permission is granted to anyone to use this software for any purpose, including commercial applications, "
                   "and to alter it and redistribute it freely, subject to the following restrictions:"],
    "apache-named": ["Licensed under the Apache License, Version 2.0.",
                     "Licensed under the Apache License, Version 2.0 (the \"License\");",
                     "This project is licensed under the Apache License 2.0."],
    "apache-comply": ["you may not use this file except in compliance with the License."],
    "bsd-use": ["Redistribution and use in source and binary forms, with or without modification, "
                "are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, "
                   "this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl3-named": ["This work is licensed under the GNU General Public License, version 3.",
                   "This program is licensed under the GNU General Public License v3.0."],
    "mit-named": ["Released under the MIT License.", "Licensed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
                  "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
                  "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
                  "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial "
                   "portions of the Software."],
    "reserved": ["All rights reserved."],
}
# Licence, and the sentences it takes one after the other.
RULES = [
    ("BSD-3-Clause", ["bsd-use", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-use", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-named"]),
    ("Apache-2.0", ["apache-named"]),
    ("Apache-2.0", ["apache-title", "apache-terms"]),
    ("AGPL-3.0-or-later", ["agpl3-free"]),
    ("AGPL-3.0-only", ["agpl3-title", "gnu-copies"]),
    ("GPL-2.0-or-later", ["gpl2-free"]),
    ("GPL-2.0-only", ["gpl2-title", "gnu-copies"]),
    ("GPL-3.0-or-later", ["gpl3-free"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("GPL-3.0-only", ["gpl3-title", "gnu-copies"]),
    ("LGPL-2.1-or-later", ["lgpl21-free"]),
    ("LGPL-2.1-only", ["lgpl21-title", "gnu-copies"]),
    ("LGPL-3.0-or-later", ["lgpl3-free"]),
    ("LGPL-3.0-only", ["lgpl3-title", "gnu-copies"]),
    ("MPL-2.0", ["mpl2-named"]),
    ("EPL-2.0", ["epl2-named"]),
    ("EPL-2.0", ["epl2-terms"]),
    ("BSL-1.0", ["boost-named"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["isc-free"]),
    ("Zlib", ["zlib-grant"]),
    ("Unlicense", ["public-domain"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("All-Rights-Reserved", ["reserved"]),
]
# Every licence but the last can also be named by a tag in the file.
for tagged in dict.fromkeys(name for name, _ in RULES[:-1]):
    SENTENCES[f"tag-{tagged}"] = [f"SPDX-License-Identifier: {tagged}"]
    RULES.append((tagged, [f"tag-{tagged}"]))
# Sentences of one licence have at most this many characters between them.
MAX_GAP = 300
# Every known sentence has one of these; other documents need no closer look.
CUES = "(?i)licen[cs]e|copyright|permission|permitted|all\\s+rights|public\\s+domain|distribution"


def plain(sentence: str) -> str:
    """Lower-case letters and digits with single spaces, as documents are compared."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


def sentence_pattern(form: str) -> str:
    """Pattern of a known sentence in a text that ``known_sentences`` has marked.

    Lines may end between any two words, and sentences only where the form has a mark.
    """
    parts = [plain(part).replace(" ", " (?:L )?") for part in re.split(r"(?<=[.;:!?])\s+", form)]
    return " (?:[SL] )*".join(parts)


def known_sentences(text: Column) -> Column:
    """Known sentences of a text in order: ``name``, and ``apart`` if much other text stands before it.

    A sentence ends with a mark and white space or with a line that has no letters or
    digits.  A line end may end it too or stand inside it, so each known sentence may fill
    one line or several.
    """
    names = {plain(form): name for name, forms in SENTENCES.items() for form in forms}
    names = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    patterns = dict.fromkeys(sentence_pattern(form) for forms in SENTENCES.values() for form in forms)
    # Lower-case text has no capitals, so S can stand for a sentence end and L for a line end.
    ended = F.regexp_replace(F.lower(text), r"[.;:!?]\s+|(?>\r\n|[\r\n])[^\p{L}\p{N}\r\n]*[\r\n]", " S ")
    lines = F.concat(F.lit("S "), F.regexp_replace(ended, r"[\r\n]+", " L "), F.lit(" S"))
    marked = F.regexp_replace(lines, "[^a-z0-9SL]+", " ")
    pattern = f"(?<=[SL] )(?:{'|'.join(patterns)})(?= [SL])"
    found = F.regexp_extract_all(marked, F.lit(pattern), F.lit(0))
    # The text before each sentence; what follows the last one has no partner.
    between = F.split(marked, pattern, -1)
    steps = F.zip_with(found, between, lambda sentence, before: F.when(sentence.isNotNull(), F.struct(
        F.element_at(names, F.regexp_replace(sentence, "[ SL]+", " ")).alias("name"),
        (F.length(before) > MAX_GAP).alias("apart"))))
    return F.array_compact(steps)


def fitting_notices(steps: Column) -> Column:
    """Licence of each run of sentences that fits a rule, in order; longer rules come first."""
    sequence = F.array_join(F.transform(steps, lambda s: F.concat(
        F.when(s["apart"], F.lit("| ")).otherwise(F.lit("")), s["name"], F.lit(" "))), "")
    rules = {"".join(f"{name} " for name in names): license for license, names in RULES}
    longest_first = sorted(rules, key=lambda rule: -rule.count(" "))
    found = F.regexp_extract_all(sequence, F.lit(f"(?<![^ ])(?:{'|'.join(map(re.escape, longest_first))})"), F.lit(0))
    licenses = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    return F.transform(found, lambda rule: F.element_at(licenses, rule))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Licences named or quoted in each document, as doc_id, sentences, licenses and notices.

    ``sentences`` has the identifiers of all known sentences in order, ``notices`` the
    licence of every notice in order, repeated ones included, and ``licenses`` each of these
    once.  All are empty for a text without any, and for a null text.  Every row gives a
    row; other columns are ignored.
    """
    steps = docs.select("doc_id", F.when(F.col("text").rlike(CUES), known_sentences(F.col("text"))).alias("steps"))
    found = steps.select("doc_id", F.coalesce("steps.name", F.array().cast("array<string>")).alias("sentences"),
                         F.when(F.size("steps") > 0, fitting_notices(F.col("steps")))
                         .otherwise(F.array().cast("array<string>")).alias("notices"))
    return found.select("doc_id", "sentences", F.array_distinct("notices").alias("licenses"), "notices")


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
