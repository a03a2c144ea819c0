"""Text templates used to detect licences."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

# After ASCII lowercasing, a word is a run of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A lowercase licence text template of at least two words.

    Mandatory key phrases are marked with [brackets]. The template must start with one.
    """

    label: str
    wording: str

    def __post_init__(self) -> None:
        if len(self.words) < 2 or not self.mandatory[0]:
            raise ValueError(
                f"{self.wording!r} needs two words, and a key phrase at its start"
            )

    @property
    def words(self) -> list[str]:
        """The words of the template, in order."""
        return re.findall(WORD_PATTERN, self.wording)

    @property
    def mandatory(self) -> list[bool]:
        """For each word, whether it is part of a key phrase."""
        return [segment_id % 2 == 1 for segment_id in self._stretches()]

    @property
    def gaps(self) -> list[bool]:
        """For each word, whether insertions are allowed before it."""
        return [False, *(a != b or b % 2 == 0 for a, b in pairwise(self._stretches()))]

    def _stretches(self) -> list[int]:
        segments = enumerate(re.split(r"[\[\]]", self.wording))
        return [
            index
            for index, segment in segments
            for _ in re.findall(WORD_PATTERN, segment)
        ]


# Names of the four most common licence families.
BASE_TEMPLATES = (
    Template("gpl", "[gnu general public license]"),
    Template("apache", "[apache license]"),
    Template("cc-by", "[cc by]"),
    Template("mit", "[mit license]"),
)

# Additional licence names, versions and restrictions.
NAME_TEMPLATES = (
    Template("gpl-2.0", "[gnu general public license, version 2]"),
    Template("gpl-3.0", "[gnu general public license, version 3]"),
    Template("lgpl", "[gnu lesser general public license]"),
    Template("agpl", "[gnu affero general public license]"),
    Template("apache-2.0", "[apache license, version 2.0]"),
    Template("mpl", "[mozilla public license]"),
    Template("epl", "[eclipse public license]"),
    Template("cc-by", "[creative commons attribution]"),
    Template("cc-by-nc", "[cc by-nc]"),
    Template("cc-by-nd", "[cc by-nd]"),
    Template("cc-by-sa", "[cc by-sa]"),
    Template("cc0", "[cc0 1.0]"),
    Template("all-rights-reserved", "[all rights reserved]"),
)

# Grant clauses of public licences whose text does not include the licence name.
GRANT_TEMPLATES = (
    Template(
        "mit",
        "[permission] is hereby granted, [free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the software), to deal in the software"
        " [without restriction]",
    ),
    Template(
        "bsd",
        "[redistribution and use] in source and binary forms, with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[permission to use], copy, modify, and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template(
        "zlib",
        "[permission] is [granted to anyone] to use this software for any purpose,"
        " [including commercial applications], and to alter it and redistribute it freely",
    ),
    Template(
        "unlicense",
        "[free and unencumbered] software released into the [public domain]",
    ),
    Template(
        "bsd-3-clause",
        "[used to endorse or promote] products derived from this software without specific prior"
        " [written permission]",
    ),
)

# Standard licence headers for source files.
_GNU_NOTICE = (
    "[gnu {} public license] as published by the free software foundation, either [version {}]"
    " of the license"
)
HEADER_TEMPLATES = (
    Template("gpl-2.0", _GNU_NOTICE.format("general", "2")),
    Template("gpl-3.0", _GNU_NOTICE.format("general", "3")),
    Template("lgpl-2.0", _GNU_NOTICE.format("library general", "2")),
    Template("lgpl-2.1", _GNU_NOTICE.format("lesser general", "2.1")),
    Template("lgpl-3.0", _GNU_NOTICE.format("lesser general", "3")),
    Template("agpl-3.0", _GNU_NOTICE.format("affero general", "3")),
    Template("apache-2.0", "[apache.org/licenses/license-2.0]"),
    Template(
        "bsl-1.0", "[distributed] under the [boost software license], version [1.0]"
    ),
    Template(
        "epl-2.0",
        "[made available] under the terms of the [eclipse public license] [2.0]",
    ),
    Template(
        "mpl-2.0",
        "[source code form] is subject to the terms of the [mozilla public license], v. [2.0]",
    ),
)

# SPDX License List identifiers, lowercased and without the -only and -or-later suffixes.
SPDX_IDENTIFIERS = """
    0bsd agpl-3.0 apache-2.0 artistic-2.0 bsd-2-clause bsd-3-clause bsl-1.0 cc-by-4.0 cc-by-nc-4.0
    cc-by-sa-4.0 cc0-1.0 epl-1.0 epl-2.0 eupl-1.2 gpl-2.0 gpl-3.0 isc lgpl-2.0 lgpl-2.1 lgpl-3.0 mit
    mpl-2.0 unlicense zlib
""".split()
TAG_TEMPLATES = tuple(
    Template(name, f"[spdx-license-identifier: {name}]") for name in SPDX_IDENTIFIERS
)

TEMPLATES = (
    BASE_TEMPLATES + NAME_TEMPLATES + GRANT_TEMPLATES + HEADER_TEMPLATES + TAG_TEMPLATES
)
