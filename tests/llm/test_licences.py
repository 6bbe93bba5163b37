"""Licence lookup on reworded and reformatted texts."""

from __future__ import annotations

import random
import re
import textwrap

from ledgerline.llm.licence_texts import KNOWN_TEXTS, full_texts
from ledgerline.llm.licences import find_licences
from ledgerline.sources import read_table

MIT = KNOWN_TEXTS[0][1]


def test_lookup(spark):
    known = spark.createDataFrame(KNOWN_TEXTS + [("none", "..."), (None, "x")], "license_id string, text string")
    rows = [(1, "Copyright (c) 1999 Someone\n\n  " + MIT.upper().replace("SUBLICENSE", "SUB-LICENSE").replace("\n", "\n * ")),
            (2, MIT + " And one more rule."), (3, "Some text.\nreleased under the MIT licence\nLicensed under CC BY-NC 4.0."),
            (4, None), (5, ""), (6, "..."), (7, "released under the MIT License!"), (7, "x"), (8, "a b\n" * 50000),
            (9, "The MIT License (MIT)\n© 2001 A\n© 2002 B\n" + MIT)]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, license_id string")
    got = {r.doc_id: (r.license_id, r.notices) for r in find_licences(docs, known).collect()}
    assert got == {1: ("MIT", []), 2: (None, []), 3: (None, ["CC-BY-NC-4.0", "MIT"]), 4: (None, []), 5: (None, []),
                   6: (None, []), 7: ("MIT", ["MIT"]), 8: (None, []), 9: ("MIT", [])}
    assert find_licences(docs.limit(0), known).collect() == []


def test_lookup_ignores_wrapping(spark):
    """Every known text with made-up copyright statements, wrapped anew and on one line."""
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    heads = ["", "Copyright (c) 2020 Jo Doe\n\n", "Copyright 2019-2021, Foo Inc. All rights reserved.\n© 2022 B. Bar <b@bar.example>\n",
             "Copyright The Foo Authors.\n"]
    rows, want = [], {}
    for licence, text in full_texts():
        for head in heads:
            whole = " ".join((head + text).split())
            for form in (head + text, whole, *(textwrap.fill(whole, width) for width in (50, 72))):
                want[len(rows)] = licence
                rows.append((len(rows), form))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in find_licences(docs, known).collect()}
    assert [rows[i] for i in want if got[i] != want[i]] == []


def test_only_copyright_statements_are_ignored(spark):
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    rows = [(1, "Copyright 2020 X. Released under the MIT License."), (2, "Released under the MIT License. © 2020 X"),
            (3, "Copyright 2020 Foo. Commercial use is forbidden. Released under the MIT License."),
            (4, MIT + "\n(c) Commercial use is forbidden."), (5, "Copyright holders decide.\n" + MIT), (6, "© 2020 a " * 20000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in find_licences(docs, known).collect()}
    assert got == {1: "MIT", 2: "MIT", 3: None, 4: None, 5: None, 6: None}


def test_common_licences_are_known(spark):
    """Whole texts, the headers of source files and notices in several wordings."""
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    whole = {i: t for i, t in reversed(full_texts())}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "Unlicense", "CC0-1.0"} <= set(whole)
    header = """# Copyright 2021 Foo Inc.
        #
        # Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        # with the License. You may obtain a copy of the License at
        #     https://www.apache.org/licenses/LICENSE-2.0
        # Unless required by applicable law or agreed to in writing, software distributed under the License is
        # distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        # See the License for the specific language governing permissions and limitations under the License."""
    texts = [*whole.items(), ("Apache-2.0", header), ("Apache-2.0", "Released under the Apache License, Version 2.0."),
             ("Apache-2.0", whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Foo Inc.")),
             ("GPL-3.0-or-later", "This program is licensed under the GNU GPL v3 or later."), ("GPL-3.0-only", "Released under GPLv3"),
             ("AGPL-3.0-only", "Distributed under the terms of the GNU Affero General Public License, version 3."),
             ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
             ("MIT", "Copyright 2020 Foo\nThis project is released under the MIT license"), (None, "Released under the Foo License.")]
    docs = spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in find_licences(docs, known).collect()}
    assert [(got[i], texts[i][0]) for i in got if got[i] != texts[i][0]] == []


def test_long_lists_of_holders(spark):
    """Made-up holders; a sentence of its own after them still counts."""
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    names = lambda n: ", ".join(f"Jo{i} Doe{i}" for i in range(n))
    rows = [(n, f"Copyright (c) 2020 {names(n)}\n\n{MIT}") for n in (1, 12, 100, 5000)]
    rows += [(-n, f"Copyright (c) 2020 {names(n)}. Only for use at home.\n\n{MIT}") for n in (1, 12, 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.license_id for r in find_licences(docs, known).collect()}
    assert got == {n: "MIT" if n > 0 else None for n, _ in rows}


def test_given_documents_equal_a_plain_lookup(spark, data_root):
    """Lines of the given documents that are a known notice, word for word."""
    notices = {" ".join(t.lower().split()).rstrip(".!"): i for i, t in reversed(KNOWN_TEXTS) if "\n" not in t.strip()}
    docs = read_table(spark, f"{data_root}/sf0.01", "documents")
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    got = {r.doc_id: r.notices for r in find_licences(docs, known).collect()}
    found = 0
    for r in docs.collect():
        lines = {" ".join(line.lower().split()).rstrip(".!") for line in (r.text or "").split("\n")}
        want = {notices[line] for line in lines & notices.keys()}
        assert want <= set(got[r.doc_id])
        found += len(want)
    assert found


def test_equals_a_plain_lookup(spark):
    """Texts without copyright statements, in other spellings of case, punctuation and lines."""
    rng = random.Random(6)
    words = ["permission", "is", "granted", "to", "any", "person", "use", "copy", "this", "work"]
    known = {f"K{i}": " ".join(rng.choices(words, k=rng.randint(3, 6))) for i in range(12)}
    texts = []
    for text in [*known.values()] * 4:
        parts = text.split()
        if rng.random() < 0.4:
            parts[rng.randrange(len(parts))] = rng.choice(words)
        texts.append("".join(rng.choice([w, w.upper()]) + rng.choice([" ", ", ", "  ", "; "]) for w in parts))
    canonical = lambda text: " ".join(re.findall(r"\w+", text.lower()))
    ids = {}
    for name, text in sorted(known.items()):
        ids.setdefault(canonical(text), name)
    got = find_licences(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"),
                        spark.createDataFrame([*known.items()], "license_id string, text string"))
    assert {r.doc_id: r.license_id for r in got.collect()} == {i: ids.get(canonical(t)) for i, t in enumerate(texts)}
