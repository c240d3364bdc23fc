"""Patterns for licence sentences, and rules that map sequences of those sentences to licences.

The wording comes from each licence's standard notice, and licences are named by their SPDX identifiers. Patterns
are matched against normalised sentences: lower case, words and version numbers separated by single spaces,
"licence" spelled "license", and "version 2.0", "v2" and "2.0" all written as "2".
"""

# Prefilter: only sentences containing one of these stems, or one of the phrases below, are scanned.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "©",
    "rights",
    "permission",
    "warrant",
    "distribut",
    "domain",
    "commons",
    "cc by",
    "cc-by",
    "cc0",
    "gpl",
    "bsd",
    "apache",
    "under mit",
    "endorse",
    "advertising",
    "liable",
    "proprietary",
)

# These cover every `SENTENCES` pattern that can match without a stem. A space matches any separator between words.
LEGAL_PHRASES = ("mpl", "under mit", "under the mit", "cc by", "as is", "a copy of the")

# An unrecognised sentence still counts as legal text if it contains one of these words.
LEGAL_WORDS = (
    "licens(e|es|ed|ing)|copyright(ed)?|warrant(y|ies)|redistribut(e|ion|ions)"
)

# A line with one of these prefixes starts a new sentence even if the previous line has no full stop.
LINE_OPENERS = (
    "Copyright",
    "©",
    "All rights",
    "SPDX",
    "Licensed",
    "Licenced",
    "Released",
    "Distributed",
    "Permission",
    "Redistribution",
    "This ",
)

_CREATIVE_COMMONS_TERMS = {
    "BY-NC-SA": "attribution non ?commercial share ?alike",
    "BY-NC-ND": "attribution non ?commercial no ?deriv(ative)?s",
    "BY-NC": "attribution non ?commercial",
    "BY-SA": "attribution share ?alike",
    "BY-ND": "attribution no ?deriv(ative)?s",
    "BY": "attribution",
}

# Name pattern and versions for each GNU licence family.
_GNU = {
    "AGPL": ("affero general public license|agpl", ["3.0"]),
    "LGPL": ("(lesser|library) general public license|lgpl", ["2.1", "2.0", "3.0"]),
    "GPL": ("gnu general public license|gpl", ["2.0", "3.0"]),
}


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", r"\.")


_GNU_NAMES = {
    f"{family}-{version}": f"({name_pattern}) (as published by the free software foundation )?(either )?"
    + _version_pattern(version)
    for family, (name_pattern, versions) in _GNU.items()
    for version in versions
}

# Licences that can be identified by name in a single sentence.
_NAMES = {
    "Apache-2.0": "apache (software )?(license )?2",
    "MIT-0": "mit (0|no attribution) license",
    "MIT": "mit license",
    "ISC": "isc license",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(new|modified) bsd license",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd license",
    "MPL-2.0": "(mozilla public license|mpl) 2",
    "EPL-2.0": "eclipse public license 2",
    "BSL-1.0": "boost software license",
    "CC0-1.0": "cc0|creative commons zero",
    "Unlicense": "the unlicense|free and unencumbered software released into the public domain",
} | {
    f"CC-{code}-{version}": f"(cc {code.lower().replace('-', ' ')}|creative commons {terms}) (license )?"
    + _version_pattern(version)
    for code, terms in _CREATIVE_COMMONS_TERMS.items()
    for version in ("1.0", "2.0", "2.5", "3.0", "4.0")
}
NAMES = _NAMES | _GNU_NAMES

# Short names that are also ordinary words. They match only after one of `BEFORE_SHORT_NAMES`.
SHORT_NAMES = {
    "MIT-0": "mit 0",
    "MIT": "mit",
    "ISC": "isc",
    "EPL-2.0": "epl 2",
    "Unlicense": "unlicense",
}
BEFORE_SHORT_NAMES = "under|the|or|and|license|is"

# Patterns by sentence ID. Capitalised IDs are licence names. IDs are emitted in the order they occur in the sentence.
SENTENCES = {
    "copyright": r"(copyright|©) (c |© )?[0-9]{4}",
    **NAMES,
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc-permission": "use copy modify and (or )?distribute this software for any purpose with or without fee",
    "bsd-permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "public-domain": "(released|dedicated|placed) (in|into|to) the public domain",
    "all-rights-reserved": "all rights reserved",
    "proprietary": "this (file|work|software|code|document) is proprietary|proprietary and confidential",
    "no-warranty": "provided (by .{1,80} )?as is|without any warranty|as is basis|in no event shall .{1,80} be liable",
    "see-license": "except in compliance with the license|(obtain|received) a copy of the|see the .{0,40}license for",
}

# Filler words that can surround a licence name without changing the meaning.
FILLER = "the|a|an|gnu|terms|conditions|of|either|both|and|or|only|license|licenses|international|unported|work"

# Phrases that grant the licences named after them. `^` matches the start of the sentence.
GRANT = (
    "((re)?licensed|released|(re)?distributed|published|available|provided|shared|offered|used) (under|as)"
    "|(is|are|it) under|under the terms|subject to|(governed|covered) by|^((or|and) )?under|^license|license is"
)

# Cue phrases that negate the licences named after them, end the scope of a grant, or allow later GNU versions.
CUES = {
    "denial": "(not|never|no longer|isn t) (be |been )?((re)?licensed|released|(re)?distributed|published|available"
    "|provided|used|governed|covered|subject) (under|by|to)|(but|and) not|(not|nor) under",
    "but": "but|whereas|while|although|unlike",
    "or-later": "or later|any later version",
}

_BSD = ["all-rights-reserved?", "bsd-permission", "bsd-source", "bsd-binary"]

# Each rule pairs a licence with consecutive sentence IDs, where "?" marks an optional ID. Rules run in order and
# consume their matches, so a longer licence is not also reported as a shorter one that it contains.
RULES = (
    ("BSD-4-Clause", [*_BSD, "bsd-advertising", "bsd-endorsement"]),
    ("BSD-3-Clause", [*_BSD, "bsd-endorsement"]),
    ("BSD-2-Clause", _BSD),
    ("MIT", ["all-rights-reserved?", "mit-permission", "mit-notice"]),
    ("MIT-0", ["mit-permission", "no-warranty"]),
    ("ISC", ["isc-permission"]),
    *((f"{name}-or-later", [name, "or-later"]) for name in _GNU_NAMES),
    *((f"{name}-only", [name]) for name in _GNU_NAMES),
    *((name, [name]) for name in _NAMES),
    ("LicenseRef-Public-Domain", ["public-domain"]),
    ("LicenseRef-All-Rights-Reserved", ["all-rights-reserved"]),
    ("LicenseRef-All-Rights-Reserved", ["proprietary"]),
)

# Map lowercase SPDX tag identifiers, including the deprecated GNU forms, to canonical licence names.
UNKNOWN_LICENSE = "LicenseRef-Unknown"
TAGS = {name.lower(): name for name, _ in RULES} | {
    name.lower() + suffix: f"{name}-{scope}"
    for name in _GNU_NAMES
    for suffix, scope in (("", "only"), ("+", "or-later"))
}

# A text gets the first usage class that any of its licences matches. A grant takes priority over "all rights reserved".
USAGE_CLASSES = {
    "restricted": "-NC-|-ND-",
    "copyleft": "GPL|MPL|EPL|-SA-",
    "unknown": UNKNOWN_LICENSE,
    "permissive": "^(?!LicenseRef-All-Rights-Reserved)",
    "reserved": "All-Rights-Reserved",
}
