"""Held-out notices are named, other talk of licences is unknown, and plain text is left alone."""

from __future__ import annotations

import random
import re

from sparkfold.llm import license_scan


def test_families_of_notices_and_plain_text(spark):
    rng = random.Random(6)
    plain = lambda: " ".join(rng.choice("the of river stone under version free use work software public green".split()) for _ in range(20))
    # made-up documents around notices that are not worded quite like those in training
    rows = [
        (1, plain() + "\nThis code is released under the MIT License.\n" + plain()),
        (2, "Licensed under the Apache License, Version 2.0, by its authors."),
        (3, "This manual is licensed under the GNU General Public License, version 3.\n\n" + plain()),
        (4, "Licensed under CC BY-NC 4.0\nReleased under the MIT License"),
        (5, "Licensed under the Zebra Stripe License of the northern herd."),
        (6, None), (7, ""), (8, " \n\t\n"), (None, plain()), (5, plain()),
    ] + [(100 + i, "\n".join(plain() for _ in range(5))) for i in range(60)]
    got = {r.doc_id: r for r in license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].families for i in (1, 2, 3, 4, 5)] == [["MIT"], ["Apache-2.0"], ["GPL-3.0"], ["CC-BY-NC", "MIT"], ["unknown"]]
    assert got[1].n_paragraphs == 3 and got[1].n_licence_paragraphs == 1
    assert all((got[i].n_paragraphs, got[i].families) == (0, []) for i in (6, 7, 8))
    assert all(got[i].families == [] for i in [None, *range(100, 160)])


def test_empty_table(spark):
    assert license_scan.licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0


#: Notices and file headers as projects print them, wrapped and commented, and what they grant.
PRINTED = [
    ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License v. 2.0 which is available at\nhttp://www.eclipse.org/legal/epl-2.0.", ["EPL-2.0"]),
    ("You can use it under the GNU Affero General Public License, version 3.", ["AGPL-3.0"]),
    ("ISC License\n\nPermission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
    (
        "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\n"
        "# This program is distributed in the hope that it will be useful,\n# but WITHOUT ANY WARRANTY; without even the implied warranty of\n"
        "# MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the\n# GNU General Public License for more details.\n#\n"
        "# You should have received a copy of the GNU General Public License\n# along with this program.  If not, see <https://www.gnu.org/licenses/>.",
        ["GPL-3.0"],
    ),
    (
        "MIT License\n\nCopyright (c) 2020 A. Writer\n\nPermission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\n"
        "in the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\n"
        "furnished to do so, subject to the following conditions:\n\nThe above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software.",
        ["MIT"],
    ),
    (
        " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in compliance with the License.\n * You may obtain a copy of the License at\n *\n"
        " *     http://www.apache.org/licenses/LICENSE-2.0\n *\n * Unless required by applicable law or agreed to in writing, software\n * distributed under the License is distributed on an \"AS IS\" BASIS,\n"
        " * WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.\n * See the License for the specific language governing permissions and\n * limitations under the License.",
        ["Apache-2.0"],
    ),
    ("// SPDX-License-Identifier: MIT", ["MIT"]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["GPL-2.0"]),
    ("Licensed under either of Apache License, Version 2.0 or MIT license at your option.", ["Apache-2.0", "MIT"]),
    ("The photographs are licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA"]),
    ("Distributed under the Boost Software License, Version 1.0.", ["unknown"]),
    ("This font is licensed under the SIL Open Font License, Version 1.1.", ["unknown"]),
    ("The software is released under the CeCILL licence.", ["unknown"]),
    ("She renewed her driving licence in spring.", []),
    ("The city gave him a license to sell fruit.", []),
    ("They asked for permission to leave early.", []),
]


def test_notices_that_are_wrapped_or_worded_otherwise(spark):
    rng = random.Random(8)
    words = "the old river ran past green stone houses while people walked home under trees and talked about bread".split()
    plain = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = [(t, want) for t, want in PRINTED]
    texts += [(plain(2000) + " this copy is licensed under the terms of the Mozilla Public License 2.0 " + plain(2000), ["MPL-2.0"])]
    rows = [(i, t) for i, (t, _) in enumerate(texts)] + [(1000 + i, plain(40) + ".\n" + plain(30) + ".") for i in range(200)]
    got = {r.doc_id: r.families for r in license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    wrong = [(text[:80], got[i]) for i, (text, want) in enumerate(texts) if got[i] != want]
    assert not wrong
    assert all(got[i] == [] for i in range(1000, 1200))


def test_clashing_names_and_null_columns(spark):
    frame = spark.createDataFrame([(1, "Released under the MIT License.", None, "a", 2.0), (1, None, "x", "b", None)], "doc_id long, text string, words string, families string, probability double")
    (row,) = license_scan.licences(frame).collect()
    assert (row.doc_id, row.families, row.n_paragraphs, row.n_licence_paragraphs) == (1, ["MIT"], 1, 1)


def test_notices_that_do_not_speak_of_licences(spark):
    # made-up notices that give only a licence's name, also far inside a long passage
    filler = "the old river ran past green stone houses while people walked home " * 20
    texts = [
        ("Released under the MIT.", ["MIT"]), ("The code is available under the BSD-3-Clause.", ["BSD"]), ("This project is distributed under the MPL-2.0.", ["MPL-2.0"]),
        (filler + "this work is available under CC BY 4.0 " + filler, ["CC-BY"]), ("The book was published under another name.", []),
    ]
    rows = [(i, t) for i, (t, _) in enumerate(texts)] + [(100 + i, f"{filler[i:]}.") for i in range(50)]
    got = {r.doc_id: r.families for r in license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i] for i in range(len(texts))] == [want for _, want in texts]
    assert all(got[100 + i] == [] for i in range(50))


def test_every_known_notice_is_looked_at():
    notices = [phrase.format(name) for names in license_scan.NAMES.values() for name in names for phrase in license_scan.PHRASES]
    notices += [text for texts in license_scan.OPENINGS.values() for text in texts]
    assert [n for n in notices if not re.search(license_scan.TOPIC, n)] == []
