"""Licences stated in documents, recognised sentence by sentence.

Known licence sentences are searched as sequences of words (ASCII letters and digits, in any case), whatever stands
between the words: line ends, comment signs or punctuation. Short notices must also begin and end with a sentence or line,
as their words can be part of a sentence that says something else. A document's identifiers, in order, are then matched
against rules: a licence is found when all sentences of one of its rules occur in the rule's order, with anything in
between. Sentences that make up a longer rule don't count for a shorter one within it. Wording that differs from the known
sentences isn't recognised.

An SPDX tag states its licences by name, whichever they are. GNU licences are named by version, without "or later".
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import slices
from tessera.sources.tables import read_table

#: Known sentences by identifier, as licences and their usual notices word them.
SENTENCES = {
    "mit-notice": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.",
                   "Distributed under the MIT License."],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-condition": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache-2-notice": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache License, Version 2.0.", "This project is licensed under the Apache License 2.0."],
    "apache-2-grant": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "apache-2-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "gpl-3-notice": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3.",
                     "Released under the GNU General Public License v3.0."],
    "lgpl-warranty": ["This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "gpl-warranty": ["This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE."],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."],
    "bsd-names": ["nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "cc-by-nc-4-notice": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa-4-notice": ["Licensed under CC BY-SA 4.0.", "This work is licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-4-notice": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "mpl-2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense-grant": ["This is free and unencumbered software released into the public domain."],
}
#: GNU licences: the words before "General Public License" and the version, as their notices have them.
GNU = {"GPL-2.0": ("", "2"), "GPL-3.0": ("", "3"), "LGPL-2.0": ("Library ", "2"), "LGPL-2.1": ("Lesser ", "2.1"), "LGPL-3.0": ("Lesser ", "3"), "AGPL-3.0": ("Affero ", "3")}
SENTENCES |= {f"{name.lower()}-grant": [
    f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
    for work in ("program", "library")] for name, (kind, version) in GNU.items()}

#: Licences (SPDX identifiers) and their rules: sentences that must occur in this order.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2-notice"]), ("Apache-2.0", ["apache-2-grant", "apache-2-copy"]),
    ("GPL-3.0", ["gpl-3-notice"]), *[(name, [f"{name.lower()}-grant", warranty]) for name in GNU for warranty in ("gpl-warranty", "lgpl-warranty")],
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("ISC", ["isc-grant"]), ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]), ("MPL-2.0", ["mpl-2-notice"]), ("Unlicense", ["unlicense-grant"]),
]

#: Every known sentence holds one of these; texts without one aren't searched.
CUES = ("licens", "permission", "copyright notice", "free software", "redistribut", "warranty", "public domain", "unencumbered", "contributors")

_GAP = "[^a-z0-9]"


def normal(sentence: str) -> str:
    """Lower case, with each run of other characters than ASCII letters and digits as one blank."""
    return re.sub(f"{_GAP}+", " ", sentence.lower()).strip()


_KNOWN = {normal(wording): name for name, wordings in SENTENCES.items() for wording in wordings}
_NAMES = {name.lower(): name for name, _ in RULES}
_TAG = "spdx:"


def _any_of(wordings: list[str]) -> str:
    """Pattern of the wordings with any gaps between words; longer ones first, as some begin with a shorter one."""
    return "|".join(w.replace(" ", f"{_GAP}+") for w in sorted(wordings, key=len, reverse=True))


def _search_pattern() -> re.Pattern:
    """Matches a gap and what follows it: a tag with its licence ids, a wording, or a notice that fills a sentence or line."""
    notices = [w for w in _KNOWN if _KNOWN[w].endswith("-notice")]
    end, one_id = r"(?:\n|[.:;!?]\s)", r"\(*[a-z0-9.+-]+\)*"
    tag = rf"{_GAP}*+spdx-license-identifier:[ \t]*(?P<ids>{one_id}(?:[ \t]+(?:or|and|with)[ \t]+{one_id})*)"
    wording = rf"{_GAP}*+(?P<wording>{_any_of([w for w in _KNOWN if w not in notices])})(?![a-z0-9])"
    notice = rf"(?:\A|(?={_GAP}*?{end})){_GAP}*+(?P<notice>{_any_of(notices)})(?={_GAP}*?(?:\Z|{end}))"
    return re.compile(rf"(?:\A|(?<=[a-z0-9])(?={_GAP}))(?:{tag}|{wording}|{notice})")


_SEARCH = _search_pattern()


def _tagged(ids: str) -> list[str]:
    """Identifiers of the licences that an SPDX tag names; exceptions to a licence aren't licences."""
    names = re.findall("[A-Za-z0-9.+-]+", re.sub(r"(?i)[ \t]with[ \t]+[(]*[a-z0-9.+-]+", "", ids))
    names = [re.sub(r"(?i)(-only|-or-later|\+)$", "", x.rstrip(".-")) for x in names if x.lower() not in ("or", "and", "none", "noassertion")]
    return [_TAG + _NAMES.get(x.lower(), x) for x in names if x]


def sentences_in(text: str) -> list[str]:
    """Identifiers of the known sentences in a text and of the licences that its tags name, in order."""
    text = text.replace("\u0130", "I")  # the only letter with a lower case of another length
    low = text.lower()
    if not any(cue in low for cue in CUES):
        return []
    found = []
    for m in _SEARCH.finditer(low):
        found += _tagged(text[m.start("ids"):m.end("ids")]) if m["ids"] else [_KNOWN[normal(m["wording"] or m["notice"])]]
    return found


def _followed(rule: list[str], sentences: list[str], free: list[int]) -> set[int]:
    """Places of all sentences that make up the rule, however often; each counts once, with the nearest one before it."""
    begun: list[list[list[int]]] = [[] for _ in rule]
    for k in free:
        if sentences[k] in rule:
            n = rule.index(sentences[k])
            if n == 0 or begun[n - 1]:
                begun[n].append([*(begun[n - 1].pop() if n else []), k])
    return {k for places in begun[-1] for k in places}


def licenses_of(sentences: list[str]) -> list[str]:
    """Names of the licences that tags name or that have a rule whose sentences occur in its order."""
    names = {s.removeprefix(_TAG) for s in sentences if s.startswith(_TAG)}
    known, used = set(sentences), []
    for name, rule in sorted(RULES, key=lambda r: -len(r[1])) if sentences else []:
        if known.issuperset(rule):
            taken = set().union(*(places for longer, places in used if longer > set(rule)))
            places = _followed(rule, sentences, [k for k in range(len(sentences)) if k not in taken])
            used.append((set(rule), places))
            names |= {name} if places else set()
    return sorted(names)


def scan(docs: DataFrame) -> DataFrame:
    """doc_id, licenses (sorted names) and sentences (identifiers in order) of every row; empty arrays for none or null."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.list_(pa.string())
        for batch in slices(batches):
            found = [sentences_in(text or "") for text in batch["text"].to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "licenses": pa.array(map(licenses_of, found), names), "sentences": pa.array(found, names)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        find, "doc_id long, licenses array<string>, sentences array<string>")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences stated in every document."""
    return scan(read_table(spark, root, "documents"))
