"""Licence statements by short form, identifier and passages of the licences' texts."""

import random
import time

import pytest

from emporium.llm.licenses import _scan, detect, rules

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions in binary form must
reproduce the above copyright notice in the documentation and/or other materials provided with the distribution. """


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("SPDX-License-Identifier: GPL-3.0", "gpl-3"), ("SPDX-License-Identifier: LGPL-2.1-or-later", "lgpl-2.1"),
        ("released under the GPLv2", "gpl-2"), ("licensed under the GNU AGPL v3", "agpl-3"), ("under the MPL 2.0 license", "mpl-2"),
        ("License: EPL-2.0", "epl-2"), ("License: Expat", "mit"), ("the FreeBSD license", "bsd-2"), ("SPDX-License-Identifier: 0BSD", "0bsd"),
        ("licensed under the GNU General Public License v3.0", "gpl-3"), ("licensed under the Eclipse Public License 2.0", "epl-2"),
        ("you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software"
         " Foundation, either version 3 of the License", "gpl-3"),
        ("Permission is hereby granted, free of charge", "mit"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files", "mit"),
        ("Redistribution and use in source and binary forms", "bsd"),
        (BSD + "THIS SOFTWARE IS PROVIDED", "bsd-2"), (BSD + "3. Neither the name of the author", "bsd-3"),
    ],
)
def test_licence_is_found(text, label):
    assert [d["label"] for d in _scan(text.encode())[2]] == [label]


def test_only_contained_detections_are_dropped():
    found = _scan(b"Released under the GPL license: MIT. Licensed under the MIT No Attribution license.")[2]
    assert [(d["start"], d["end"], d["label"]) for d in found] == [(0, 5, "gpl"), (4, 6, "mit"), (6, 13, "mit-0")]


def test_detections_equal_a_comparison_of_all_pairs():
    rng = random.Random(3)
    parts = "licensed under the|license|mit|gpl|gnu lesser general public license|version 3|cc by nc|no attribution|apache|2 0|spdx license identifier|x"
    for _ in range(200):
        words = f" {' '.join(rng.choices(parts.split('|'), k=12))} ".encode()
        found = [(m.start(), m.end(), -r.certainty, i, r.label) for i, r in enumerate(rules()) for m in r.pattern.finditer(words)]
        inside = lambda f, g: g[0] <= f[0] and f[1] <= g[1] and (f[:2] != g[:2] or g[2:] < f[2:])
        kept = sorted((f[0], f[1], f[4], -f[2]) for f in found if not any(inside(f, g) for g in found))
        assert detect(words) == kept


def test_a_text_of_very_many_statements_takes_seconds():
    begun = time.monotonic()
    words, places, found = _scan(b"It is under the MIT license. " * 100_000)
    assert (words, len(places), len(found)) == (600_000, 100_000, 100_000) and found[-1]["end"] == words
    assert time.monotonic() - begun < 60


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mpl-2"),
        ("The Software shall be used for Good, not Evil.", "json"),
        ("To the extent possible under law, the author has waived all copyright and related or neighboring rights", "cc0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"),
        ("you can buy me a beer in return", None),
    ],
)
def test_notices_of_single_licences(text, label):
    assert {d["label"] for d in _scan(text.encode())[2]} == ({label} if label else set())
