"""Licence notices in made-up documents, and the pruned search against one that tries every template."""

import random
import textwrap

import pytest

from storelens.llm import licenses


def test_notices_are_found_and_other_text_is_not(spark):
    mit = licenses.TEMPLATES["MIT"][2].replace("of charge, ", "of charge,\n")
    texts = ["Some text.\nLicensed under CC BY-NC 4.0.\nMore.", "A tool. Released under the MIT licence, no: MIT License.",
             "Foo\n\n" + mit + "\n\nbar", "this work is LICENSED under the GNU general public license version 3", None, "",
             "He has a license to drive under the bridge.", "word " * 50000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, license int")
    got = {r.doc_id: r.license for r in licenses.find_licenses(docs).collect()}
    assert got == {0: "CC-BY-NC-4.0", 1: None, 2: "MIT", 3: "GPL-3.0", 4: None, 5: None, 6: None, 7: None}
    assert licenses.find_licenses(docs.limit(0)).count() == 0


def test_pruning_loses_no_match():
    rng = random.Random(3)
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.6)
    for _ in range(500):
        words = rng.choice(matcher.templates)[1]
        passage = " ".join(a for a, _ in words if rng.random() < 0.9) + rng.choice(["", " extra", " licensed under the"])
        found = licenses.bigrams(passage)
        scores = [(2 * (found & known).total() / (found.total() + size), name)
                  for (name, known, size), named in zip(matcher.templates, matcher.told) if named <= licenses.told(passage)]
        best = min(((-s, n) for s, n in scores), default=(0, ""))
        got = matcher.best(passage)
        assert got == ((-best[0], best[1]) if -best[0] >= 0.6 else None)


@pytest.mark.parametrize("start, end", [("        ", "\n"), ("", "\r\n"), ("# ", "\n"), (" * ", "\r\n")])
def test_layout_hides_no_notice(start, end):
    lines = ["Some tool", "", *textwrap.wrap(licenses.TEMPLATES["MIT"][2], 70), "", "More of it, and much more than that"]
    text = end.join((start + line).rstrip() for line in lines)
    assert licenses.Matcher(licenses.TEMPLATES, 0.8).scan(text) == [(1.0, "MIT")]


BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
"""


@pytest.mark.parametrize("name, text", [
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   'compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("BSD-2-Clause", BSD),
    ("BSD-3-Clause", BSD + "3. Neither the name of Foo Inc. nor the names of its contributors may be used to\n   endorse or "
                           "promote products derived from this software without\n   specific prior written permission.\n"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or\nmodify it under the terms of the GNU General Public "
                "License\nas published by the Free Software Foundation; either version 2\nof the License, or (at your option) any later version."),
    ("GPL-3.0", "Foo is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
                 "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) "
                 "any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not "
                "distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
            "provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ("MIT", "The above copyright notice and this permission notice shall be included in all\ncopies or substantial portions of the Software."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-3.0", "This work is licensed under a Creative Commons Attribution 3.0 International License."),
    ("ECL-2.0", 'Licensed under the Educational Community License, Version 2.0 (the "License"); you may not use this file except '
                'in compliance with the License.'),
    ("GPL-1.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
                "License as published by the Free Software Foundation; either version 1, or (at your option) any later version."),
    ("BSD-4-Clause", BSD + "3. All advertising materials mentioning features or use of this software\n   must display the following "
                           "acknowledgement:\n   This product includes software developed by Foo.\n4. Neither the name of Foo nor the "
                           "names of its contributors may be used to\n   endorse or promote products derived from this software "
                           "without\n   specific prior written permission.\n"),
    ("MIT", "This project is licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License 2.0."),
    ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "# SPDX-License-Identifier: GPL-2.0-or-later"),
    ("LGPL-2.1", "The library is released under the GNU Lesser General Public License v2.1."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications, and to alter "
             "it and redistribute it\nfreely, subject to the following restrictions:"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
])
def test_customary_wording(name, text):
    assert {n for _, n in licenses.Matcher(licenses.TEMPLATES, 0.8).scan(text)} == {name}


@pytest.mark.parametrize("text", [
    "SPDX-License-Identifier: OSL-3.0", "Licensed under the Academic Free License, Version 3.0.",
    "This work is licensed under a Creative Commons Attribution 2.5 License."])
def test_licences_without_a_template_get_no_other_name(text):
    assert not licenses.Matcher(licenses.TEMPLATES, 0.8).scan(text)


def test_full_texts_are_told_apart():
    matcher = licenses.Matcher(licenses.TEMPLATES, 0.8)
    for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"):
        paragraphs = licenses.TEMPLATES[name]
        assert len(paragraphs) > 8 and {n for _, n in matcher.scan("\n\n".join(paragraphs))} == {name}
