import re
import textwrap

from tillcast.llm.licenses import CUES, RULES, SENTENCES, find_licenses


def licenses(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, sentences string")
    return [r["licenses"] for r in find_licenses(docs).orderBy("doc_id").collect()]


def test_every_known_sentence_has_a_cue_and_a_rule():
    assert all(re.search(CUES, form) for forms in SENTENCES.values() for form in forms)
    used = {n for _, names in RULES for n in names}
    assert used == set(SENTENCES) - {"apache-comply"}


def test_statements_and_full_texts(spark):
    bsd = [SENTENCES[k][0] for k in ("bsd-use", "bsd-source", "bsd-binary", "bsd-endorse")]
    mit = "\n\n".join(SENTENCES[k][0] for k in ("mit-grant", "mit-notice"))
    wrapped = re.sub(r"((?:\S+ ){6})", r"\1\n  ", " ".join(bsd))
    assert licenses(spark, [
        "Some text\nLicensed under CC BY-NC 4.0.\nmore text",
        "Text. RELEASED UNDER THE  MIT LICENSE. More. This work is licensed under the GNU General Public License, version 3.",
        "\n* ".join(bsd), " ".join(bsd[:3]), " ".join(reversed(bsd)), wrapped, mit,
        "The license of a driver is no software licence.", "Licensed under the Apache License, Version 2.0. " * 3,
    ]) == [["CC-BY-NC-4.0"], ["MIT", "GPL-3.0-only"], ["BSD-3-Clause"], ["BSD-2-Clause"], [], ["BSD-3-Clause"], ["MIT"],
           [], ["Apache-2.0"]]


def test_every_form_is_found(spark):
    forms = [(name, form) for name, forms in SENTENCES.items() for form in forms]
    texts = [t for _, form in forms for t in (f"Some text. {form}\nMore text.", f"some text\n# {form}\nmore text")]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r["sentences"] for r in find_licenses(docs).orderBy("doc_id").collect()]
    assert found == [[name] for name, _ in forms for _ in range(2)]


def test_notices_wrapped_as_in_files(spark):
    mit = "\n\n".join(["MIT License", "Copyright (c) 2020 The Authors"] + [
        textwrap.fill(SENTENCES[k][0], 78) for k in ("mit-grant", "mit-notice")])
    gpl = textwrap.indent(textwrap.fill(SENTENCES["gpl3-free"][0], 70), "# ")
    header = f"# A tool\n# Copyright (C) 2020 The Authors\n#\n{gpl}\n#\n# This program is distributed in the hope"
    assert licenses(spark, [
        mit, mit.replace("\n", "\r\n"), header, f"SPDX-License-Identifier: MIT\n{gpl}\nAll rights reserved",
        "Released under the\n\nMIT License.", "It was released under the MIT License.",
    ]) == [["MIT"], ["MIT"], ["GPL-3.0-or-later"], ["MIT", "GPL-3.0-or-later", "All-Rights-Reserved"], [], []]


def test_notices_stand_for_themselves(spark):
    """Two notices in one document both count; sentences of unrelated places make none."""
    bsd = [SENTENCES[k][0] for k in ("bsd-use", "bsd-source", "bsd-binary", "bsd-endorse")]
    other = "The next chapter deals with something else. " * 20
    both = "\n".join(bsd) + "\n" + other + "\n" + "\n".join(bsd[:3])
    docs = spark.createDataFrame([
        (0, both), (1, f"{bsd[0]} {other} {bsd[1]} {bsd[2]}"), (2, "Licensed under the MIT License. " * 2),
        (3, " ".join(bsd[:3]) + " " + " ".join(bsd))], "doc_id long, text string")
    assert [r["notices"] for r in find_licenses(docs).orderBy("doc_id").collect()] == [
        ["BSD-3-Clause", "BSD-2-Clause"], [], ["MIT", "MIT"], ["BSD-2-Clause", "BSD-3-Clause"]]


def test_file_headers_and_titles(spark):
    lgpl = textwrap.indent(textwrap.fill(SENTENCES["lgpl21-free"][3], 70), " * ")
    mpl = ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL "
           "was not distributed with this\n * file, You can obtain one at https://mozilla.org/MPL/2.0/. */")
    gpl = ("                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright (C) 2007 "
           "Free Software Foundation, Inc. <https://fsf.org/>\n Everyone is permitted to copy and distribute verbatim copies\n"
           " of this license document, but changing it is not allowed.\n\n                            Preamble")
    assert licenses(spark, [f"/*\n{lgpl}\n */", mpl, gpl, "// SPDX-License-Identifier: ISC\nint main", "# SPDX-License-Identifier: GPL-2.0-only",
                            SENTENCES["isc-grant"][1], SENTENCES["isc-free"][0]]) == [
        ["LGPL-2.1-or-later"], ["MPL-2.0"], ["GPL-3.0-only"], ["ISC"], ["GPL-2.0-only"], ["ISC"], ["0BSD"]]


def test_odd_rows(spark):
    long = "license of the house " * 60_000 + ". Released under the MIT License."
    assert licenses(spark, [None, "", " ", ".;:", long]) == [[], [], [], [], ["MIT"]]
    assert licenses(spark, []) == []
    docs = spark.createDataFrame([(1, "All rights reserved.")] * 2 + [(None, "All rights reserved.")], "doc_id long, text string")
    assert [r["licenses"] for r in find_licenses(docs).collect()] == [["All-Rights-Reserved"]] * 3
