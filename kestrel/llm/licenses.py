"""Finding licence notices inside documents.

Overlapping windows of a text get MinHash values over their word shingles; a
window that shares a value with a notice is a candidate. Each notice has as
many values as make a miss rarer than one in ten thousand. The share of the
notice's shingles that the window holds then decides, and whether it holds the
passages that tell the notice from those of other versions and families.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from importlib.resources import files

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from kestrel.llm.shingles import mix, shingles
from kestrel.llm.texts import gather, map_texts

TEXTS = files("kestrel.llm") / "license_texts"
#: A tag is too short for shingles, so it is read as a sentence.
TAG, SENTENCE = r"SPDX-License-Identifier:", " the SPDX license identifier is "


def _whole(name: str, telling: str = "") -> str:
    """A licence's full text, with the passage that only this version of it has in braces."""
    text = " ".join(re.sub("[{}]", "", (TEXTS / f"{name}.txt").read_text()).split())
    return text.replace(telling, f"{{{telling}}}", 1) if telling else text


def _tag(name: str) -> str:
    return f"{{the SPDX license identifier is {name}}}"


def _named(*names: str) -> list[str]:
    """The short ways to put a work under a licence, by its names."""
    return [f"{{licensed under the {name}}}" for name in names]


def _gnu(family: str, version: str) -> list[str]:
    """The ways to put a work under one version of a GNU licence."""
    short = {"General": "GPL", "Lesser General": "LGPL", "Library General": "LGPL", "Affero General": "AGPL"}[family]
    return [
        _tag(f"{short}-{version if '.' in version else version + '.0'}"),
        *_named(f"GNU {family} Public License v{version}"),
        # "LGPL version 2" also begins the name of version 2.1.
        *(_named(f"GNU {short} version {version}", f"GNU {short} v{version}") if family != "Library General" else []),
        f"licensed under the {{GNU {family} Public License, version {version}}}",
        f"modify it under the {{terms of the GNU {family} Public License}} as published by the Free Software Foundation, {{either version {version} of the License}}, or (at your option) any later version",
        f"modify it under the {{terms of the GNU {family} Public License}} as published by the Free Software Foundation, {{version {version} of the License}}",
        f"modify it under the {{terms of the GNU {family} Public License version {version}}} as published by the Free Software Foundation",
    ]


def _creative_commons(short: str, long: str) -> list[str]:
    return [
        _tag(f"CC-{short}-4.0"),
        f"Licensed under CC {short} 4.0",
        f"licensed under a Creative Commons {long} 4.0 International License",
        f"You accept and agree to be bound by the terms and conditions of this {{Creative Commons {long} 4.0 International Public License}}",
    ]


#: Notices as licensors ask to put them into works, and full texts, by SPDX
#: identifier. A passage in braces, of five words or more, tells a licence from
#: its relatives and has to be there whole.
NOTICES = {
    "MIT": [
        _tag("MIT"),
        "Released under the MIT License.",
        *_named("MIT License"),
        "distributed under the MIT License",
        "available under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "Apache-2.0": [
        _tag("Apache-2.0"),
        "Licensed under the Apache License, Version 2.0",
        *_named("Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://{www.apache.org/licenses/LICENSE-2.0}",
        _whole("Apache-2.0"),
    ],
    "GPL-2.0": [*_gnu("General", "2"), _whole("GPL-2.0")],
    "GPL-3.0": [*_gnu("General", "3"), _whole("GPL-3.0", "Use with the GNU Affero General Public License")],
    "LGPL-2.0": [*_gnu("Library General", "2"), _whole("LGPL-2.0", "new versions of the Library General Public License")],
    "LGPL-2.1": [*_gnu("Lesser General", "2.1"), _whole("LGPL-2.1", "new versions of the Lesser General Public License")],
    "LGPL-3.0": [*_gnu("Lesser General", "3"), _whole("LGPL-3.0")],
    "AGPL-3.0": [
        *_gnu("Affero General", "3"),
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works, specifically designed to ensure cooperation with the community in the case of network server software",
    ],
    "BSD-2-Clause": [
        _tag("BSD-2-Clause"),
        *_named("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
        "and/or other materials {provided with the distribution. THIS SOFTWARE IS PROVIDED BY} THE COPYRIGHT HOLDERS AND CONTRIBUTORS",
    ],
    "BSD-3-Clause": [
        _tag("BSD-3-Clause"),
        *_named("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
        "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "ISC": [_tag("ISC"), "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Zlib": [_tag("Zlib"), "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"],
    "BSL-1.0": [_tag("BSL-1.0"), "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"],
    "EPL-2.0": [_tag("EPL-2.0"), "made available under the terms of the {Eclipse Public License 2.0}", "made available under the terms of the {Eclipse Public License v. 2.0}"],
    "MPL-1.1": [_tag("MPL-1.1"), "The contents of this file are subject to the {Mozilla Public License Version 1.1}", _whole("MPL-1.1")],
    "MPL-2.0": [_tag("MPL-2.0"), "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}", _whole("MPL-2.0")],
    "Unlicense": [_tag("Unlicense"), "This is free and unencumbered software released into the public domain", _whole("Unlicense")],
    "CC0-1.0": [_tag("CC0-1.0"), "Licensed under CC0 1.0 Universal", "has waived all copyright and related or neighboring rights to", _whole("CC0-1.0")],
    "CC-BY-4.0": _creative_commons("BY", "Attribution"),
    "CC-BY-SA-4.0": [*_creative_commons("BY-SA", "Attribution-ShareAlike"), _whole("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License")],
    "CC-BY-ND-4.0": _creative_commons("BY-ND", "Attribution-NoDerivatives"),
    "CC-BY-NC-4.0": _creative_commons("BY-NC", "Attribution-NonCommercial"),
    "CC-BY-NC-SA-4.0": _creative_commons("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    "CC-BY-NC-ND-4.0": _creative_commons("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
}
#: A notice that several versions share names the family, and gives way to a version found in the same text.
FAMILIES = {"BSD": {"BSD-2-Clause", "BSD-3-Clause"}}
CONTAINED = 0.8
MISSED = 1e-4


@dataclass
class Notice:
    """A notice's shingles, and the windows and MinHash values that find it."""

    license: str
    hashes: np.ndarray
    telling: np.ndarray
    step: int
    window: int
    values: np.ndarray


def _minhash(hashes: np.ndarray, turn: int) -> np.ndarray:
    return mix(hashes + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))


def prepare_notices(notices: dict[str, list[str]], contained: float) -> list[Notice]:
    """Windows reach over a notice wherever it starts, so their similarity with it has a lower bound."""
    found = []
    for name, texts in notices.items():
        hashes, bounds = shingles(pa.array(texts, pa.string()))
        for text, start, end in zip(texts, bounds, bounds[1:]):
            telling = shingles(pa.array(re.findall("{(.*?)}", text), pa.string()))[0]
            own = np.unique(hashes[start:end])
            step = max(1, (end - start) // 2)
            window = end - start + step - 1
            similarity = contained * len(own) / (window + (1 - contained) * len(own))
            turns = int(np.ceil(np.log(MISSED) / np.log(1 - min(similarity, 0.9999))))
            found.append(Notice(name, own, telling, int(step), int(window), np.array([_minhash(own, t).min() for t in range(turns)])))
    return found


def scan_licenses(rows: DataFrame, notices: dict[str, list[str]] = NOTICES, contained: float = CONTAINED, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """One row for each licence whose notice a text holds.

    ``license`` names it, ``containment`` is the largest share of a notice's
    five-word shingles in one window, at least ``contained``, and
    ``first_word`` the number of the word at which the first such window
    begins, where an SPDX tag before it counts as five words besides the
    identifier. Null and empty texts, and texts without a notice, have no row.
    """
    match = StructType([StructField("license", StringType()), StructField("containment", DoubleType()), StructField("first_word", LongType())])

    def prepare() -> Callable[[pa.Array], list]:
        wanted = prepare_notices(notices, contained)
        known = pa.array(np.unique(np.concatenate([n.hashes for n in wanted] or [np.zeros(0, np.uint64)])))

        def compute(texts: pa.Array) -> list:
            hashes, bounds = shingles(pc.replace_substring_regex(texts, TAG, SENTENCE))
            # A text without any shingle of a notice shares no value with one.
            shared = pc.is_in(pa.array(hashes), value_set=known).to_numpy(zero_copy_only=False)
            likely = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(shared)])[bounds]))
            at, ends = gather(bounds, likely)
            hashes, bounds = hashes[at], np.concatenate([[0], ends])
            found: dict[tuple[int, str], tuple[float, int]] = {}
            starts = {}
            for notice in wanted:
                if notice.step not in starts:
                    runs = -(-np.diff(bounds) // notice.step)
                    ends = np.cumsum(runs)
                    starts[notice.step] = np.repeat(np.arange(len(likely)), runs), (np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - runs, runs)) * notice.step + np.repeat(bounds[:-1], runs)
            hits = [np.zeros(len(starts[n.step][0]), bool) for n in wanted]
            for turn in range(max((len(n.values) for n in wanted), default=0) if len(hashes) else 0):
                values = np.append(_minhash(hashes, turn), np.uint64(2**64 - 1))
                for notice, hit in zip(wanted, hits):
                    if turn < len(notice.values):
                        document, start = starts[notice.step]
                        end = np.minimum(start + notice.window, bounds[document + 1])
                        hit |= np.minimum.reduceat(values, np.stack([start, end], 1).ravel())[::2] == notice.values[turn]
            for notice, hit in zip(wanted, hits):
                document, start = (x[hit] for x in starts[notice.step])
                for doc, at in zip(document.tolist(), start.tolist()):
                    inside = hashes[at : min(at + notice.window, bounds[doc + 1])]
                    held = np.isin(notice.hashes, inside).mean()
                    if held >= contained and np.isin(notice.telling, inside).all():
                        share, first = found.get((doc, notice.license), (0.0, at - bounds[doc]))
                        found[doc, notice.license] = max(share, float(held)), min(first, int(at - bounds[doc]))
            matches: list[list[dict]] = [[] for _ in range(len(texts))]
            for (doc, name), (share, first) in sorted(found.items()):
                if any((doc, version) in found for version in FAMILIES.get(name, ())):
                    continue
                matches[likely[doc]].append({"license": name, "containment": share, "first_word": int(first)})
            return [pa.array(matches, pa.list_(pa.struct([("license", pa.string()), ("containment", pa.float64()), ("first_word", pa.int64())])))]

        return compute

    kept = [c for c in (rows.columns if keep is None else keep) if c.lower() not in {*match.names, "matches"}]
    return map_texts(rows, text, prepare, [StructField("matches", ArrayType(match))], kept).select(*kept, F.inline("matches"))
