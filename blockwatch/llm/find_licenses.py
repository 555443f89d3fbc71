"""Find license notices in texts by conditional compression, confirmed by their exact wording."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from zstandard import DICT_TYPE_RAWCONTENT, STRATEGY_FAST, ZstdCompressionDict, ZstdCompressionParameters, ZstdCompressor

# Standard wordings of license notices, as their licenses publish them. A license may have several.
NOTICES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0-or-later", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("LGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("LGPL-2.1-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.0-or-later", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("AGPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so, all subject to the following:"),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
)
# What short notices call the licenses, after words like "Licensed under".
CALLED = (
    ("MIT", ("the MIT License", "the terms of the MIT License", "MIT License", "MIT")),
    ("Apache-2.0", ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache 2.0", "Apache-2.0")),
    ("BSD", ("the BSD License", "a BSD-style license", "the BSD 3-Clause License", "the 3-Clause BSD License", "the BSD 2-Clause License", "the 2-Clause BSD License")),
    ("MPL-2.0", ("the Mozilla Public License 2.0", "the Mozilla Public License, Version 2.0", "the Mozilla Public License, v. 2.0", "the MPL 2.0", "MPL 2.0")),
    ("EPL-2.0", ("the Eclipse Public License 2.0", "the Eclipse Public License, Version 2.0", "the Eclipse Public License v2.0", "EPL 2.0")),
    ("ISC", ("the ISC License", "ISC")),
    ("Unlicense", ("the Unlicense",)),
    ("Zlib", ("the zlib License",)),
    ("BSL-1.0", ("the Boost Software License, Version 1.0", "the Boost Software License 1.0")),
    ("CC0-1.0", ("CC0 1.0", "CC0")),
    *((f"CC-{kind}-4.0", (f"CC {kind} 4.0", f"CC-{kind}-4.0", f"a CC {kind} 4.0 license", f"the CC {kind} 4.0 license"))
      for kind in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")),
    *((f"{short}-{version}{later and '-or-later'}", tuple(
        f"{name}{mark}{number}{later}" for name in (f"the GNU {full}", f"the {full}", f"the GNU {short}", f"the {short}", short)
        for mark, number in ((" version ", version.removesuffix(".0")), (" v", version.removesuffix(".0")), (" v", version), (" ", version)))
       + tuple(f"{the}{short}v{version.removesuffix('.0')}{later}" for the in ("the ", "the GNU ", "")))
      for short, full, versions in (("GPL", "General Public License", ("2.0", "3.0")), ("LGPL", "Lesser General Public License", ("2.1", "3.0")),
                                    ("AGPL", "Affero General Public License", ("3.0",)))
      for version in versions for later in ("", " or later")),
)
IDENTIFIERS = {"MIT": "MIT", "Apache-2.0": "Apache-2.0", "BSD-2-Clause": "BSD", "BSD-3-Clause": "BSD", "0BSD": "0BSD", "ISC": "ISC",
               "MPL-2.0": "MPL-2.0", "EPL-2.0": "EPL-2.0", "Unlicense": "Unlicense", "Zlib": "Zlib", "BSL-1.0": "BSL-1.0", "CC0-1.0": "CC0-1.0",
               **{f"{name}{end}": name + end.replace("-only", "") for name in ("GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0")
                  for end in ("", "-only", "-or-later")}}
TEMPLATES = tuple(dict.fromkeys((
    *NOTICES,
    *((name, f"{lead} under {called}.") for name, forms in CALLED for called in forms for lead in ("Licensed", "Released", "Distributed", "Available")),
    *((name, f"SPDX-License-Identifier: {identifier}") for identifier, name in IDENTIFIERS.items()),
)))
# Words that make a notice one of another license, where they are added or missing.
NAMING = frozenset("lesser affero mozilla eclipse apache boost zlib unlicense sharealike noncommercial noderivatives noderivs".split())
# Every template holds one of these, and so does every notice close enough to one.
SIGNS = r"(?i)licen[sc]e|redistribut|hereby granted|waived all copyright|unencumbered|(?:released|distributed|available)\s+under"
SCHEMA = "doc_id long, license string, start long, end long, saved double, missing array<string>, added array<string>"
# Bytes by which a block's compressed size varies with how the encoder happens to cut its matches.
CLOSE = 8
_WORD = re.compile(r"[^\W_]+")
_SIGNS = re.compile(SIGNS)
# The same search for matches with and without a template. A target length with the fast strategy
# leaves unmatched text as it is, so that a block's size tells how much of it the template holds.
_SEARCH = ZstdCompressionParameters.from_level(1, source_size=1024, dict_size=1024, strategy=STRATEGY_FAST, target_length=1, min_match=4)
_PLAIN = ZstdCompressor(compression_params=_SEARCH)


class Template:
    def __init__(self, name: str, wording: str):
        self.name, self.words = name, [w.casefold() for w in _WORD.findall(wording)]
        text = " ".join(self.words).encode()
        known = ZstdCompressionDict(text, dict_type=DICT_TYPE_RAWCONTENT)
        known.precompute_compress(compression_params=_SEARCH)
        self.given = ZstdCompressor(compression_params=_SEARCH, dict_data=known)
        self.size = len(_PLAIN.compress(text))
        self.distinct = set(self.words)


def by_length(templates: list[Template], tolerance: float) -> dict[int, list[Template]]:
    """Templates by the words that their notices may have, rounded up to a power of two: a template only
    competes for blocks of about its own length, where other text does not drown what it saves."""
    groups: dict[int, list[Template]] = {}
    for t in templates:
        groups.setdefault(1 << int(len(t.words) * (1 + tolerance) - 1e-9).bit_length(), []).append(t)
    return groups


def windows(count: int, signs: set[int], step: int) -> list[tuple[int, int]]:
    """Windows of 2 * `step` words, one every `step` words, that hold license vocabulary. Any notice of
    at most `step` words lies whole in one of them, whatever stands around it."""
    return [(k * step, min((k + 2) * step, count)) for k in sorted({k for sign in signs for k in (sign // step - 1, sign // step) if k >= 0})]


def ranked(block: list[str], templates: list[Template], least_saved: float) -> list[tuple[int, Template]]:
    """Templates by the bytes that knowing them saves in compressing the block, the most first."""
    raw = " ".join(block).encode()
    plain = len(_PLAIN.compress(raw))
    saved = [(plain - len(t.given.compress(raw)), t) for t in templates]
    return sorted((s for s in saved if s[0] >= least_saved * s[1].size), key=lambda s: (s[0], len(s[1].words)), reverse=True)


def confirm(template: list[str], block: list[str], start: int, stop: int, tolerance: float) -> tuple[int, int, list[str], list[str]] | None:
    """Where `block[start:stop]` words the template: first and last word, and the differences.

    At most `tolerance` of the template's words may be missing, and as many added. A missing word
    that is short or a number (a version, "BY", "NC", "or") or names a license changes which license
    is meant, so there must be none.
    """
    matcher = SequenceMatcher(None, template, block[start:stop], autojunk=False)
    longest = matcher.find_longest_match()
    slack = int(len(template) * tolerance) + 1
    low = max(start, start + longest.b - longest.a - slack)
    window = block[low:min(stop, low + len(template) + 2 * slack)]
    same = [m for m in SequenceMatcher(None, template, window, autojunk=False).get_matching_blocks() if m.size]
    if not same:
        return None
    first, last = same[0].b, same[-1].b + same[-1].size
    kept = {k for m in same for k in range(m.a, m.a + m.size)}
    held = {k for m in same for k in range(m.b, m.b + m.size)}
    missing = [w for k, w in enumerate(template) if k not in kept]
    added = [window[k] for k in range(first, last) if k not in held]
    if max(len(missing), len(added)) > tolerance * len(template) or any(len(w) <= 3 or w.isdigit() or w in NAMING for w in missing + added):
        return None
    return low + first, low + last, missing, added


def winner(words: list[str], low: int, high: int, templates: list[Template], least_saved: float, tolerance: float) -> tuple | None:
    """The notice in words[low:high] whose template saves the most: the first in rank with its exact
    wording there. Savings within CLOSE bytes of it are a tie, which goes to the most words in common."""
    held, best, enough = set(words[low:high]), None, 0
    for saved, t in ranked(words[low:high], templates, least_saved):
        if saved < enough:
            break
        # With too many of its words nowhere in the block, the wording cannot be confirmed.
        hit = confirm(t.words, words, low, high, tolerance) if len(t.distinct - held) <= tolerance * len(t.words) else None
        if hit:
            first, last, missing, added = hit
            found = (len(t.words) - len(missing) - len(added), saved / t.size, first, last, t.name, missing, added)
            enough = enough or saved - CLOSE
            best = max(best or found, found, key=lambda f: f[0])
    return best


def notices(text: str, groups: dict[int, list[Template]], least_saved: float, tolerance: float) -> list[tuple]:
    """All license notices in a text: (license, start, end, saved, missing, added)."""
    at = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    words = [text[a:b].casefold() for a, b in at]
    starts = [a for a, _ in at]
    signs = {bisect_right(starts, m.start()) - 1 for m in _SIGNS.finditer(text)}
    hits = []
    for step, templates in groups.items():
        free = windows(len(words), signs, step)
        while free:
            low, high = free.pop()
            hit = winner(words, low, high, templates, least_saved, tolerance)
            if hit:
                hits.append(hit)
                free += [part for part in ((low, hit[2]), (hit[3], high)) if part[0] < part[1]]
    found, taken = [], set()
    for _, saved, first, last, name, missing, added in sorted(hits, key=lambda h: h[:2], reverse=True):
        if taken.isdisjoint(range(first, last)):
            taken.update(range(first, last))
            found.append((name, at[first][0], at[last - 1][1], saved, missing, added))
    return sorted(found, key=lambda f: f[1])


def find_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, least_saved: float = 0.05,
                  tolerance: float = 0.1, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find license notices in every whole text.

    Blocks around license vocabulary are compressed alone and with each template of about their length
    as a raw zstandard dictionary. The templates are ranked by the bytes saved, and the first whose exact
    words are confirmed wins the block; one that saves less than `least_saved` of its own compressed size
    is no candidate. What is left of the block on both sides is ranked anew. Where winners of overlapping
    blocks meet, the one with the most words in common stays. Whole texts are scanned, however long.

    Returns one row per notice: doc_id, license, start and end (code points, end exclusive), saved,
    and the template's words that are missing and the words added to it. Documents without a notice,
    null and empty texts give no row; a null or repeated doc_id is passed through.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = by_length([Template(name, wording) for name, wording in templates], tolerance)
        for batch in batches:
            rows = [(doc, *n) for doc, t in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist())
                    for n in notices(t, ready, least_saved, tolerance)]
            columns = list(zip(*rows)) or [()] * 7
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()), pa.list_(pa.string()))
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)],
                                  names=["doc_id", "license", "start", "end", "saved", "missing", "added"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return rows.filter(F.col("text").rlike(SIGNS)).mapInArrow(scan, SCHEMA)
