"""License detection by ordered signature rules.

Texts are reduced to lower-case words first.  Every rule is a regular
expression over them with a keyword, a priority and a confidence.  Only rules
whose keyword occurs in the text are tried.  Where detections overlap, one that
lies inside another of the same or a higher priority is dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecurate.llm.texts import plain, read_table

#: Phrases that always label a text.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: License label and the ways its name is written, as words.
NAMES = {
    "mit": "mit|expat|mit x11|x11",
    "apache": "apache(?: software)?|apache(?: version)? [12] [01]",
    "apache-1.1": "apache software license(?: version)? 1 1|apache 1 1",
    "apache-2.0": "apache license(?: version)? 2 0|apache 2(?: 0)?|asl 2 0",
    "bsd": "bsd|berkeley software distribution",
    "bsd-2-clause": "bsd 2 clause|simplified bsd|freebsd|2 clause bsd|two clause bsd",
    "bsd-3-clause": "bsd 3 clause|new bsd|modified bsd|revised bsd|3 clause bsd|three clause bsd",
    "bsd-4-clause": "bsd 4 clause|original bsd|4 clause bsd|four clause bsd",
    "0bsd": "0bsd|zero clause bsd|bsd zero clause",
    "gpl": "gpl|gnu gpl|gnu general public",
    "gpl-2.0": "gpl ?v?2(?: 0)?|gnu general public license(?: version| v)? ?2",
    "gpl-3.0": "gpl ?v?3(?: 0)?|gnu general public license(?: version| v)? ?3",
    "lgpl": "lgpl|gnu lgpl|(?:gnu )?(?:lesser|library) general public",
    "lgpl-2.1": "lgpl ?v?2 1|gnu lesser general public license(?: version| v)? ?2 1",
    "lgpl-3.0": "lgpl ?v?3(?: 0)?|gnu lesser general public license(?: version| v)? ?3",
    "agpl": "agpl|(?:gnu )?affero general public",
    "agpl-3.0": "agpl ?v?3(?: 0)?|gnu affero general public license(?: version| v)? ?3",
    "gfdl": "gfdl|gnu free documentation",
    "mpl": "mpl|mozilla public",
    "mpl-1.1": "mpl 1 1|mozilla public license(?: version| v)? ?1 1",
    "mpl-2.0": "mpl 2 0|mozilla public license(?: version| v)? ?2(?: 0)?",
    "epl": "epl|eclipse public",
    "epl-2.0": "epl 2 0|eclipse public license(?: version| v)? ?2 0",
    "cddl": "cddl|common development and distribution",
    "cpl": "common public",
    "ipl": "ibm public",
    "isc": "isc|internet systems consortium",
    "zlib": "zlib|zlib libpng|libpng",
    "boost": "boost|boost software|bsl 1 0",
    "unlicense": "unlicense",
    "wtfpl": "wtfpl|do what the fuck you want to public",
    "artistic": "artistic|perl artistic|artistic license 2 0",
    "python": "python software foundation|psf|python",
    "php": "php|php license(?: version)? 3 01",
    "ruby": "ruby",
    "openssl": "openssl|openssl ssleay",
    "postgresql": "postgresql|postgres",
    "eupl": "eupl|european union public",
    "cecill": "cecill|cecill b|cecill c",
    "ms-pl": "ms pl|microsoft public",
    "ms-rl": "ms rl|microsoft reciprocal",
    "osl": "osl 3 0|open software",
    "afl": "afl 3 0|academic free",
    "ofl": "ofl|ofl 1 1|sil open font|open font",
    "upl": "upl|universal permissive",
    "ncsa": "ncsa|university of illinois ncsa|illinois open source",
    "vim": "vim",
    "lppl": "lppl|latex project public",
    "ecl": "educational community",
    "odbl": "odbl|open database",
    "odc-by": "odc by|open data commons attribution",
    "pddl": "pddl|public domain dedication and",
    "cc0": "cc0|cc0 1 0|creative commons zero|creative commons cc0",
    "cc-by": "cc by|creative commons attribution",
    "cc-by-sa": "cc by sa|creative commons attribution share ?alike",
    "cc-by-nc": "cc by nc|creative commons attribution non ?commercial",
    "cc-by-nd": "cc by nd|creative commons attribution no ?deriv(?:s|atives)",
    "cc-by-nc-sa": "cc by nc sa|creative commons attribution non ?commercial share ?alike",
    "cc-by-nc-nd": "cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:s|atives)",
    "elastic": "elastic|elastic license(?: version)? 2",
    "sspl": "sspl|server side public",
    "busl": "busl|business source",
}

#: How a text refers to a license by name: pattern, keyword, priority, confidence.
MENTIONS = [
    (r"spdx license identifier (?:{name})", "spdx", 40, 1.0),
    (r"(?:licensed|released|distributed|available|published) under (?:the )?(?:terms of )?(?:the )?(?:{name})(?: licen[cs]e)?", "under", 30, 0.95),
    (r"licen[cs]e (?:is |type )?(?:{name})", "licen", 10, 0.7),
    (r"(?:{name})(?: (?:public|style|type))? licen[cs]e", "licen", 20, 0.8),
]

#: Sentences of the license texts themselves: label, pattern, keyword.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "permission"),
    ("mit", r"the software is provided as is without warranty of any kind express or implied", "warranty"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose with or without fee", "permission"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification are permitted", "redistribution"),
    ("bsd-3-clause", r"neither the name of .{1,200}? may be used to endorse or promote products", "endorse"),
    ("bsd-4-clause", r"all advertising materials mentioning features or use of this software must display", "advertising"),
    ("apache-2.0", r"you may not use this file except in compliance with the license", "compliance"),
    ("gpl", r"this program is free software you can redistribute it and or modify it", "redistribute"),
    ("lgpl", r"this library is free software you can redistribute it and or modify it", "redistribute"),
    ("gpl", r"everyone is permitted to copy and distribute verbatim copies of this license document", "verbatim"),
    ("mpl-2.0", r"this source code form is subject to the terms of the mozilla public license", "mozilla"),
    ("epl", r"this program and the accompanying materials are made available under the terms of the eclipse", "eclipse"),
    ("boost", r"permission is hereby granted free of charge to any person or organization obtaining a copy", "permission"),
    ("zlib", r"altered source versions must be plainly marked as such", "altered"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain", "domain"),
    ("cc0", r"waives? all copyright and related or neighboring rights", "neighboring"),
    ("proprietary", r"unauthori[sz]ed (?:copying|use|distribution) of this (?:file|software) .{0,60}?(?:is )?(?:strictly )?prohibited", "prohibited"),
    ("proprietary", r"all rights reserved", "reserved"),
]


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    priority: int
    confidence: float


@cache
def rules() -> dict[str, list[Rule]]:
    """All rules by keyword, in their order."""
    found: dict[str, list[Rule]] = {}
    for label, sentence, keyword in SENTENCES:
        weak = label in ("proprietary", "public-domain")
        found.setdefault(keyword, []).append(Rule(label, re.compile(rf" {sentence}(?= )"), 5 if weak else 50, 0.5 if weak else 1.0))
    for pattern, keyword, priority, confidence in MENTIONS:
        for label, name in NAMES.items():
            found.setdefault(keyword, []).append(
                Rule(label, re.compile(rf" {pattern.replace('{name}', name)}(?= )"), priority, confidence))
    return found


def detections(words: str) -> list[tuple[int, int, Rule]]:
    """Where licenses are named in space-padded, lower-case words: start, end and rule, overlaps resolved."""
    hits = [(m.start(), m.end(), rule) for keyword, own in rules().items() if keyword in words
            for rule in own for m in rule.pattern.finditer(words)]
    # an outer span comes before those inside it; of equal spans, the higher priority and the more specific label
    hits.sort(key=lambda h: (h[0], -h[1], -h[2].priority, -len(h[2].label), h[2].label))
    kept: list[tuple[int, int, Rule]] = []
    open_hits: list[tuple[int, int, Rule]] = []
    for hit in hits:
        open_hits = [o for o in open_hits if o[1] > hit[0]]
        if not any(o[1] >= hit[1] and o[2].priority >= hit[2].priority for o in open_hits):
            kept.append(hit)
            open_hits.append(hit)
    return kept


# A-Z become a-z; the other ASCII characters that are neither letters nor digits become blanks.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Word count, places of the base phrases, their first and last word, base labels, all labels, and a confidence."""
    words = text.encode("utf-8", "surrogatepass").translate(_WORDS).split()
    padded = b" " + b" ".join(words) + b" "
    places, base = [], set()
    for phrase, label in BASE_PHRASES.items():
        needle, at, word, counted = f" {phrase} ".encode(), padded.find(f" {phrase} ".encode()), 0, 0
        while at >= 0:
            word += padded.count(b" ", counted, at)
            counted = at
            places.append(word)
            base.add(label)
            at = padded.find(needle, at + 1)
    found = detections(padded.decode("utf-8", "surrogatepass"))
    labels = base | {rule.label for _, _, rule in found}
    score = max([rule.confidence for _, _, rule in found] + [0.8] * bool(base), default=0.0)
    return (len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), score)


RESULT = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def license_scan(text: Column | str) -> Column:
    """A struct of what ``scan`` finds.  Null and empty texts have no words and no labels."""
    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        rows = [scan(t) for t in plain(texts).to_pylist()]
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        columns = zip(*rows, strict=True) if rows else [[]] * 7
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                          names=[f.split()[0] for f in RESULT.split(", ")])

    return found(text)


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Find the licenses that every document names or quotes."""
    return read_table(spark, root, "documents").select("doc_id", license_scan("text").alias("f")).select("doc_id", "f.*")
