"""Find licence notices and texts inside documents.

Lines, sentences and paragraphs are reduced to lower-case words and compared to templates by the Dice coefficient over their word
bigrams: twice the shared bigrams over the sum of both counts. The coefficient bounds the sizes that can reach a threshold,
and how many bigrams of a template must be there, so a passage meets only templates of a fitting size that share a rare one.

A close match is not enough where licences differ in a name or a version number alone: whatever a template names, the passage
must name too.

The folder ``license_texts`` holds the paragraphs of long licences that tell them from the others.

Null and empty texts hold no licence.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from importlib.resources import files

import pyarrow as pa
from pyspark.sql import DataFrame

# Usual notices by SPDX identifier, and short licences in full.
GNU = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the GNU {2} as published by the "
       "Free Software Foundation{3} either version {4} of the License, or (at your option) any later version.")
ECLIPSE = ("This program and the accompanying materials are made available under the terms of the Eclipse Public License {} is "
           "available at")
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of "
            "the Software."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies.",
            "Licensed under the ISC License."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License.",
                     "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                     "that the following conditions are met:"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License.",
                     "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                     "promote products derived from this software without specific prior written permission."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2.",
                GNU.format("program", ";", "General Public License", ";", 2),
                "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License version 2 as published by the Free Software Foundation."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                GNU.format("program", ":", "General Public License", ",", 3)],
    "AGPL-3.0": [GNU.format("program", ":", "Affero General Public License", ",", 3)],
    "LGPL-2.0": [GNU.format("library", ";", "Library General Public License", ";", 2)],
    "LGPL-2.1": [GNU.format("library", ";", "Lesser General Public License", ";", "2.1")],
    "LGPL-3.0": [GNU.format("library", ":", "Lesser General Public License", ",", 3)],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "CC0-1.0": ["Released into the public domain under CC0 1.0."],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following "
                     "acknowledgement:"],
    "GPL-1.0": [GNU.format("program", ";", "General Public License", ";", 1)],
    "ECL-2.0": ["Licensed under the Educational Community License, Version 2.0 (the \"License\"); you may not use this file "
                "except in compliance with the License."],
    "EPL-1.0": [ECLIPSE.format("v1.0 which accompanies this distribution, and")],
    "EPL-2.0": [ECLIPSE.format("2.0 which")],
    "BSL-1.0": ["Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
                "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
                "distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit "
                "third-parties to whom the Software is furnished to do so, all subject to the following:"],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software.",
             "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
             "alter it and redistribute it freely, subject to the following restrictions:"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
} | {f"CC-{short}-{version}": [f"Licensed under CC {short} {version}.",
                               f"This work is licensed under a Creative Commons {name} {version} {scope} License.",
                               f"This work is licensed under a Creative Commons {name} {version} License."]
     for version, scope in (("3.0", "Unported"), ("4.0", "International"))
     for short, name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                         "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                         "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()}
# What notices call a licence: "licensed under the ...".
NAMES = {
    "MIT": ["MIT License"], "ISC": ["ISC License"], "Zlib": ["zlib License"], "Unlicense": ["Unlicense"],
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0 License", "Apache License, Version 2.0"],
    "ECL-2.0": ["Educational Community License, Version 2.0"], "BSL-1.0": ["Boost Software License, Version 1.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
} | {f"BSD-{n}-Clause": [f"BSD {n}-Clause License", f"{n}-Clause BSD License"] for n in (2, 3, 4)
} | {f"EPL-{v}": [f"Eclipse Public License {v}", f"Eclipse Public License, version {v}"] for v in ("1.0", "2.0")
} | {f"{short}GPL-{v}": [f"GNU {name}General Public License, version {v.removesuffix('.0')}",
                         f"GNU {name}General Public License v{v}", f"GNU {short}GPL v{v.removesuffix('.0')}"]
     for short, name, versions in (("", "", ("1.0", "2.0", "3.0")), ("L", "Lesser ", ("2.1", "3.0")), ("A", "Affero ", ("3.0",)))
     for v in versions}
for _id, _names in NAMES.items():
    TEMPLATES[_id] += [f"{verb} under the {name}." for name in _names for verb in ("Licensed", "Released", "Distributed")]
for _id in TEMPLATES:
    TEMPLATES[_id].append(f"SPDX-License-Identifier: {_id}")
for _text in files(__package__).joinpath("license_texts").iterdir():
    if _text.name.endswith(".txt"):
        TEMPLATES[_text.name[:-4]] += _text.read_text("utf-8").strip().split("\n\n")
CLAUSES = {"BSD-3-Clause": "endorse", "BSD-4-Clause": "advertising"}
PARAGRAPH = re.compile(r"\n[\W_]*\n")
SENTENCE = re.compile(r"(?<=[.!?:])\s+")
WORD = re.compile(r"[^\W_]+")
# Names and version numbers that tell licences apart, in the words of a passage.
TELLING = re.compile(
    r"\b(?:apache|mit|isc|mozilla|eclipse|boost|educational|general public|lesser|affero|library general|unlicense|zlib)\b"
    r"|\b(?:version|v|bsd|apache|attribution|sharealike|noncommercial|noderivatives|by|sa|nc|nd|[al]?gpl|[em]pl"
    r"|license(?= v?\d+ \d)) ?v?(\d+)(?: (\d+)\b)?|\b(\d) clause")


def words_of(text: str) -> list[str]:
    """The lower-case words of a passage. "This project is licensed ..." and the like begin with the verb."""
    words = WORD.findall(text.lower())
    if words[2:3] in (["is"], ["are"]) and words[0] in ("this", "the") and words[3:4] in (["licensed"], ["released"], ["distributed"]):
        return words[3:]
    return words


def bigrams(text: str) -> Counter:
    words = words_of(text)
    return Counter(zip(words, words[1:]))


def told(text: str) -> set[str]:
    """The licence names in a passage, and its version numbers as major.minor."""
    return {f"{m[1] or m[3]}.{m[2] or 0}" if m[1] or m[3] else m[0] for m in TELLING.finditer(" ".join(words_of(text)))}


class Matcher:
    def __init__(self, templates: Mapping[str, list[str]], threshold: float):
        self.templates = [(name, b := bigrams(text), b.total()) for name, texts in templates.items() for text in texts]
        self.told = [told(text) for texts in templates.values() for text in texts]
        self.threshold = threshold
        # 2 x shared / (a + b) >= t needs a <= b x (2 - t) / t, and the same with a and b exchanged.
        self.stretch = (2 - threshold) / threshold
        sizes = [size for _, _, size in self.templates]
        self.least, self.most = min(sizes) / self.stretch, max(sizes) * self.stretch
        # It also needs shared >= b / stretch, so one of any bigrams that make up more than the rest of b is there.
        common = Counter(pair for _, known, _ in self.templates for pair in known)
        self.by_bigram: dict[tuple[str, str], set[int]] = {}
        for i, (_, known, size) in enumerate(self.templates):
            spare = size - size / self.stretch + 1e-9
            for pair in sorted(known, key=lambda p: (common[p], p)):
                self.by_bigram.setdefault(pair, set()).add(i)
                spare -= known[pair]
                if spare < 0:
                    break

    def best(self, passage: str) -> tuple[float, str] | None:
        """The closest template that reaches the threshold and names nothing else; of equal ones the first by name."""
        words = words_of(passage)
        size, best = len(words) - 1, None
        if not self.least <= size <= self.most:
            return None
        near = set().union(*(self.by_bigram.get(pair, ()) for pair in zip(words, words[1:])))
        found = Counter(zip(words, words[1:])) if near else None
        for i in near:
            name, known, other = self.templates[i]
            if other / self.stretch <= size <= other * self.stretch:
                score = 2 * (found & known).total() / (size + other)
                if (score >= self.threshold and (best is None or (-score, name) < (-best[0], best[1]))
                        and self.told[i] <= told(passage)):
                    best = score, name
        return best

    def scan(self, text: str) -> list[tuple[float, str]]:
        """All notices in a text: lines, sentences over several lines, and paragraphs of several sentences."""
        hits = []
        for paragraph in map(str.strip, PARAGRAPH.split(text)):
            sentences = SENTENCE.split(paragraph)
            passages = [p for s in sentences for p in ([*s.split("\n"), s] if "\n" in s else [s])]
            for p in passages + [paragraph] * (len(sentences) > 1):
                if len(p) >= 2 * self.least and (hit := self.best(p)):
                    # All BSD licences begin alike; the clauses on advertising and endorsement tell that the last one begun
                    # is longer.
                    if hit[1] in CLAUSES and CLAUSES[hit[1]] in p.lower():
                        begun = [i for i, (_, name) in enumerate(hits) if name in ("BSD-2-Clause", "BSD-4-Clause")]
                        if begun and hits[begun[-1]][1] == "BSD-4-Clause":
                            continue
                        if begun:
                            del hits[begun[-1]]
                    hits.append(hit)
        return hits


def find_licenses(docs: DataFrame, templates: Mapping[str, list[str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, ``licenses`` (names found, sorted), ``license`` and ``score`` of the
    closest match (null, 0 if none) and ``n_notices``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates, threshold)
        for batch in batches:
            found = [matcher.scan(text.as_py() or "") for text in batch["text"]]
            best = [min(((-s, n) for s, n in hits), default=(0.0, None)) for hits in found]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch["doc_id"],
                "licenses": pa.array([sorted({n for _, n in hits}) for hits in found], pa.list_(pa.string())),
                "license": pa.array([n for _, n in best], pa.string()),
                "score": pa.array([abs(s) for s, _ in best], pa.float64()),
                "n_notices": pa.array([len(hits) for hits in found], pa.int64())})
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, licenses array<string>, license string, score double, n_notices long")
