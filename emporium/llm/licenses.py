"""Find which licences a text says it is under.

Ordered signature rules: each is a regular expression over the text's words, tried only
where its keyword occurs. A detection inside the interval of another one goes, and of those
with the same interval the one of the rule with the highest priority stays, so "licensed
under the MIT No Attribution license" is not also under the MIT license.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

#: What may stand before a version number: "version 3", "v3", "as published by ..., either version 3".
V = "(?: as published by the free software foundation)?(?: either)?(?: version)?(?: v ?| )"
#: The same behind a short form, as in "gplv3" and "gpl 3 0 or later".
SHORT = "(?: version)?(?: ?v)? ?"
LATER = "(?: only| or later)?"

#: Label, keyword, and the licence's name as words; a later entry with equal priority yields.
NAMES = (
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("agpl-3", "affero", rf"gnu affero general public license{V}3(?: 0)?"),
    ("lgpl-3", "lesser", rf"gnu lesser general public license{V}3(?: 0)?"),
    ("lgpl-2.1", "lesser", rf"gnu lesser general public license{V}2 1"),
    ("lgpl-2", "library", rf"gnu library general public license{V}2(?: 0)?"),
    ("lgpl", "lesser", r"gnu lesser general public license"),
    ("gpl-3", "gnu", rf"gnu general public license{V}3(?: 0)?"),
    ("gpl-2", "gnu", rf"gnu general public license{V}2(?: 0)?"),
    ("gpl", "gnu", r"gnu general public license"),
    ("agpl", "affero", r"gnu affero general public license"),
    ("agpl-3", "agpl", rf"(?:gnu )?agpl{SHORT}3(?: 0)?{LATER}"),
    ("agpl", "agpl", r"(?:gnu )?agpl"),
    ("lgpl-3", "lgpl", rf"(?:gnu )?lgpl{SHORT}3(?: 0)?{LATER}"),
    ("lgpl-2.1", "lgpl", rf"(?:gnu )?lgpl{SHORT}2 1{LATER}"),
    ("lgpl-2", "lgpl", rf"(?:gnu )?lgpl{SHORT}2(?: 0)?{LATER}"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-3", "gpl", rf"(?:gnu )?gpl{SHORT}3(?: 0)?{LATER}"),
    ("gpl-2", "gpl", rf"(?:gnu )?gpl{SHORT}2(?: 0)?{LATER}"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "gfdl", r"gfdl(?: 1 [123])?"),
    ("gfdl", "documentation", rf"gnu free documentation license(?:{V}1 [123])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by-nc-nd", "noderivatives", r"creative commons attribution noncommercial noderivatives"),
    ("cc-by-nc-sa", "noncommercial", r"creative commons attribution noncommercial sharealike"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution noncommercial"),
    ("cc-by-sa", "sharealike", r"creative commons attribution sharealike"),
    ("cc-by", "creative", r"creative commons attribution"),
    ("mit", "mit", r"mit"),
    ("mit", "expat", r"expat"),
    ("mit-0", "mit", r"mit 0"),
    ("mit-0", "mit", r"mit no attribution"),
    ("bsd-2", "bsd", r"(?:bsd 2 clause|simplified bsd)"),
    ("bsd-2", "freebsd", r"freebsd"),
    ("0bsd", "0bsd", r"0bsd"),
    ("bsd-3", "bsd", r"(?:bsd 3 clause|new bsd|modified bsd|revised bsd)"),
    ("bsd-4", "bsd", r"(?:bsd 4 clause|original bsd)"),
    ("bsd", "bsd", r"bsd"),
    ("isc", "isc", r"isc"),
    ("mpl-2", "mozilla", rf"mozilla public license{V}2(?: 0)?"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{V}1 1"),
    ("epl-2", "eclipse", rf"eclipse public license{V}2(?: 0)?"),
    ("epl-1", "eclipse", rf"eclipse public license{V}1(?: 0)?"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("mpl-2", "mpl", rf"mpl{SHORT}2(?: 0)?"),
    ("mpl-1.1", "mpl", rf"mpl{SHORT}1 1"),
    ("mpl", "mpl", r"mpl"),
    ("epl", "eclipse", r"eclipse public license"),
    ("epl-2", "epl", rf"epl{SHORT}2(?: 0)?"),
    ("epl-1", "epl", rf"epl{SHORT}1(?: 0)?"),
    ("epl", "epl", r"epl"),
    ("eupl-1.2", "eupl", rf"eupl{SHORT}1 2"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("artistic-2", "artistic", r"artistic 2 0"),
    ("boost", "bsl", r"bsl 1 0"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("ofl", "ofl", r"ofl(?: 1 1)?"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("ms-pl", "ms", r"ms pl"),
    ("python", "psf", r"psf 2 0"),
    ("eupl-1.2", "european", rf"european union public licen[cs]e{V}1 2"),
    ("cddl", "common", rf"common development and distribution license(?:{V}1 [01])?"),
    ("artistic-2", "artistic", r"artistic license(?: version)? 2(?: 0)?"),
    ("boost", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "fuck", r"do what the fuck you want to public license"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("python", "python", r"python software foundation(?: license)?(?: version)?(?: 2)?"),
    ("ofl", "font", r"sil open font license(?: version)?(?: 1 1)?"),
    ("odbl", "database", r"open (?:data commons open )?database license"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("openrail", "openrail", r"(?:bigscience |creativeml )?openrail(?: m)?"),
)
#: How a name is stated, and how surely that grants the licence; most certain first.
STATEMENTS = (
    (1.0, r"spdx license identifier {}"),
    (0.95, r"(?:licen[cs]ed|released|distributed|available|published|provided)(?: to you)? under(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?"),
    (0.95, r"(?:redistribute|modify|use)(?: it| them)? under the terms of(?: the)? {}(?: licen[cs]e)?"),
    (0.9, r"(?:subject to|governed by|covered by) the(?: terms of the)? {}(?: licen[cs]e)?"),
    (0.7, r"(?:the )?{} licen[cs]e"),
    (0.5, r"licen[cs]e {}"),
)
#: Label, keyword, and a passage of the licence's own text; the longest one that fits counts.
GRANTED, REDISTRIBUTION = "permission is hereby granted free of charge", "redistribution and use in source and binary forms"
PASSAGES = (
    ("mit", "hereby", rf"{GRANTED}(?: to any person obtaining a copy of this software(?: and associated documentation files)?|(?! to any ))"),
    ("boost", "hereby", rf"{GRANTED} to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ofl", "hereby", rf"{GRANTED} to any person obtaining a copy of the font software"),
    ("bsd", "redistribution", REDISTRIBUTION),
    ("bsd-2", "redistribution", rf"{REDISTRIBUTION}(?: [^ ]+){{1,100}}? provided with the distribution this software is provided"),
    ("bsd-3", "redistribution", rf"{REDISTRIBUTION}(?: [^ ]+){{1,100}}? provided with the distribution (?:3 )?neither the name"),
    ("bsd-4", "redistribution", rf"{REDISTRIBUTION}(?: [^ ]+){{1,100}}? all advertising materials mentioning features"),
    ("isc", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "fee", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("zlib", "implied", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("apache-2", "apache", r"apache license version 2 0 january 2004"),
    ("gpl-3", "gnu", r"gnu general public license version 3 29 june 2007"),
    ("gpl-2", "gnu", r"gnu general public license version 2 june 1991"),
    ("lgpl-3", "lesser", r"gnu lesser general public license version 3 29 june 2007"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license version 2 1 february 1999"),
    ("agpl-3", "affero", r"gnu affero general public license version 3 19 november 2007"),
    ("apache-2", "apache", r"you may not use this file except in compliance with the license you may obtain a copy of the license at http(?:s)? www apache org licenses license 2 0"),
    ("gpl", "gnu", r"this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("epl-2", "eclipse", r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v| version)? 2 0"),
    ("epl-1", "eclipse", r"this program and the accompanying materials are made available under the terms of the eclipse public license(?: v| version)? 1 0"),
    ("wtfpl", "fuck", r"you just do what the fuck you want to"),
    ("beerware", "beer", r"if we meet some day and you think this stuff is worth it you can buy me a beer in return"),
    ("json", "evil", r"the software shall be used for good not evil"),
    ("openssl", "openssl", r"this product includes software developed by the openssl project for use in the openssl toolkit"),
    ("php", "php", r"this product includes php software freely available from"),
    ("postgresql", "fee", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "fee", r"permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted"),
    ("ncsa", "hereby", rf"{GRANTED} to any person obtaining a copy of this software and associated documentation files the software to deal with the software without restriction"),
    ("curl", "fee", r"permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies the software"),
    ("unicode", "unicode", rf"{GRANTED} to any person obtaining a copy of the unicode data files"),
    ("cc0", "waive", r"to the extent possible under law(?: [^ ]+){1,30}? waived all copyright and related or neighboring rights"),
    ("cc-by-sa", "sharealike", r"this work is licensed under(?: a| the)? creative commons attribution share ?alike"),
    ("cc-by", "creative", r"this work is licensed under(?: a| the)? creative commons attribution"),
    ("gfdl", "documentation", r"permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license"),
)
#: Phrases that always name a licence, wherever they stand.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))

_WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_STATES = re.compile(rb" licen[cs]| under | spdx | subject to | governed by | covered by | hereby granted | redistribution and use | free and unencumbered | held liable | is granted | what the fuck | me a beer | good not evil | this product includes | waived all ")


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: bytes
    pattern: re.Pattern[bytes]
    certainty: float


@cache
def rules() -> tuple[Rule, ...]:
    """Every way of stating every licence, and passages of their texts, in order of priority."""
    stated = tuple(
        Rule(label, f" {keyword}".encode(), re.compile(f"(?<= ){statement.format(name)}(?= )".encode()), certainty)
        for certainty, statement in STATEMENTS
        for label, keyword, name in NAMES
    )
    return stated + tuple(
        Rule(label, f" {keyword}".encode(), re.compile(f"(?<= ){passage}(?= )".encode()), 0.9) for label, keyword, passage in PASSAGES
    )


def detect(words: bytes) -> list[tuple[int, int, str, float]]:
    """(start, end, label, certainty) of the detections that stay, in words between single spaces."""
    if not _STATES.search(words):
        return []
    found = [
        (m.start(), -m.end(), -rule.certainty, priority, rule.label)
        for priority, rule in enumerate(rules())
        if rule.keyword in words
        for m in rule.pattern.finditer(words)
    ]
    kept: list[tuple[int, int, str, float]] = []
    for start, end, certainty, _, label in sorted(found):
        # Earlier ones start no later, and the last one kept reaches furthest.
        if not kept or -end > kept[-1][1]:
            kept.append((start, -end, label, -certainty))
    return kept


def with_licenses(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, places, detections) for every row of documents (doc_id, text).

    Words are runs of letters, digits and non-ASCII characters, in lower case. `places` lists
    (start, label) wherever the words of a phrase that always names a licence stand, counted
    in words from 0. `detections` lists (start, end, label, certainty) of the rules. A null
    text has no words.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_scan(text) for text in batch.column(1).cast(pa.large_binary()).to_pylist()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "places", "detections"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        scan,
        f"""doc_id {kind}, n_words long, places array<struct<start:long,label:string>>,
        detections array<struct<start:long,end:long,label:string,certainty:double>>""",
    )


_TYPES = (
    pa.int64(),
    pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())])),
    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("certainty", pa.float64())])),
)


def _scan(text: bytes | None) -> tuple[int, list[dict], list[dict]]:
    words = _WORDS.findall((text or b"").lower())
    line = b" " + b" ".join(words) + b" "
    starts = list(accumulate((len(word) + 1 for word in words), initial=1))
    places = []
    for label, phrase in PHRASES:
        sought, at = f" {phrase} ".encode(), -1
        while (at := line.find(sought, at + 1)) >= 0:
            places.append({"start": bisect_left(starts, at + 1), "label": label})
    found = [
        {"start": bisect_left(starts, a), "end": bisect_left(starts, b), "label": label, "certainty": sure}
        for a, b, label, sure in detect(line)
    ]
    return len(words), sorted(places, key=lambda p: p["start"]), found
