"""Patterns for known licence sentences, and rules that map sentence sequences to licences.

Patterns are matched against normalised sentences: lower-cased, with "licence" spelled "license" and
each run of non-alphanumeric characters replaced by one space, so "2.0" becomes "2 0".
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence and its ordered, space-separated sentence ids. A trailing "?" marks a sentence as optional."""

    license: str
    sentences: str


# Grant phrases that precede a licence name, such as "licensed under".
_GRANT_VERBS = "licensed|released|distributed|published|available|provided|covered|governed|modify it|subject"
_GRANT_PREFIX = (
    r"(?:(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    rf"\b(?:{_GRANT_VERBS})"
    r" (?:\w+ ){0,2}?(?:under|by|to) (?:\w+ ){0,8}?"
    r"|\blicenses this file to you under the |\bspdx license identifier (?:\w+ ){0,6}?|^license )"
)
_VERSION = r"(?: license)? ?(?:version |v ?)?"
_OR_LATER = r".{0,60}\bor (?:at your option )?(?:any )?later\b"

# Name patterns for licences that can be granted in a single sentence, keyed by SPDX identifier.
_LICENSE_NAME_PATTERNS = {
    "MIT": r"(?:mit|expat)(?: style)?(?: licenses?\b| or\b| and\b| copyright\b|$)",
    "Apache-2.0": rf"apache(?: software)?{_VERSION}2\b",
    "Apache-1.1": rf"apache(?: software)?{_VERSION}1 1\b",
    "BSD-3-Clause": r"(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)\b",
    "BSD-2-Clause": r"(?:bsd 2 clause|(?:2 clause|simplified) bsd)\b",
    "ISC": r"isc(?: license\b|$)",
    "MPL-2.0": rf"(?:mozilla public|mpl){_VERSION}2\b",
    "EPL-2.0": rf"(?:eclipse public|epl){_VERSION}2\b",
    "EPL-1.0": rf"(?:eclipse public|epl){_VERSION}1\b",
    "BSL-1.0": rf"(?:boost software|bsl){_VERSION}1 0\b",
    "CC0-1.0": r"(?:cc0|creative commons zero)\b",
    "Unlicense": r"unlicense\b",
}

# Name pattern and versions for each GNU licence family.
_GNU_FAMILIES = {
    "AGPL": (r"(?:affero general public|agpl)", ("3.0",)),
    "LGPL": (r"(?:(?:lesser|library) general public|lgpl)", ("2.0", "2.1", "3.0")),
    "GPL": (
        r"(?<!affero )(?<!lesser )(?<!library )(?:general public|gpl)",
        ("2.0", "3.0"),
    ),
    "GFDL": (r"(?:free documentation|gfdl)", ("1.2", "1.3")),
}

# Creative Commons licence terms, their valid combinations, and versions.
_CC_TERMS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": r"no ?deriv\w*(?: works)?",
    "SA": "share ?alike",
}
_CC_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("2.0", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}\b(?! [1-9]\b)" if minor == "0" else rf"{major} {minor}\b"


_GNU_NAME_PATTERNS = {
    f"{family}-{version}": rf"{pattern}(?:{_VERSION}| license .{{0,80}}?\bversion ){_version_pattern(version)}"
    for family, (pattern, versions) in _GNU_FAMILIES.items()
    for version in versions
}
_GRANT_PATTERNS = {
    **_LICENSE_NAME_PATTERNS,
    **{
        f"{license}-only": rf"{pattern}(?!{_OR_LATER})"
        for license, pattern in _GNU_NAME_PATTERNS.items()
    },
    **{
        f"{license}-or-later": pattern + _OR_LATER
        for license, pattern in _GNU_NAME_PATTERNS.items()
    },
    **{
        f"CC-{kind}-{version}": "(?:cc|creative commons) "
        + " ".join(f"(?:{term.lower()}|{_CC_TERMS[term]})" for term in kind.split("-"))
        + _VERSION
        + _version_pattern(version)
        for kind in _CC_KINDS
        for version in _CC_VERSIONS
    },
}

# Patterns keyed by sentence id. Entries after the grants match wording from the licence texts themselves.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?\d{4}\b",
    "rights-reserved": r"\ball rights reserved\b",
    **{
        f"grant:{license}": _GRANT_PREFIX + pattern
        for license, pattern in _GRANT_PATTERNS.items()
    },
    "public-domain": r"(?<!not )\b(?:released|placed|dedicated|is) (?:in|into|to) the public domain\b",
    "unencumbered": r"\bfree and unencumbered software released into the public domain\b",
    "mit-permission": r"\bpermission is hereby granted free of charge to any person obtaining a copy\b",
    "mit-notice": r"\bcopyright notice and this permission notice .{0,40}shall be included in all copies\b",
    "isc-permission": r"\bpermission to use copy modify and (?:or )?distribute this software for any purpose with or",
    "bsd-permission": r"\bredistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"\bredistributions of source code must retain the (?:above )?copyright notice\b",
    "bsd-binary": r"\bredistributions in binary form must reproduce the (?:above )?copyright notice\b",
    "bsd-advertising": r"\badvertising materials mentioning features or use of this software must display\b",
    "bsd-endorsement": r"\bused to endorse or promote products derived from this software without\b",
    "as-is": r"\bsoftware is provided .{0,80}?\bas is\b",
}

# Rules are applied in order and consume the sentences they match, so longer rules must precede those they contain.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause", "bsd-permission bsd-source bsd-binary bsd-endorsement as-is?"
    ),
    LicenseRule("BSD-2-Clause", "bsd-permission bsd-source bsd-binary as-is"),
    LicenseRule("MIT", "mit-permission mit-notice as-is?"),
    LicenseRule("MIT-0", "mit-permission as-is"),
    LicenseRule("ISC", "isc-permission as-is?"),
    LicenseRule("Unlicense", "public-domain unencumbered"),
    *(LicenseRule(license, f"grant:{license}") for license in _GRANT_PATTERNS),
    LicenseRule("LicenseRef-Public-Domain", "public-domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "copyright? rights-reserved"),
)

# Case-insensitive prefilter: every known sentence contains one of these, so others skip normalisation and matching.
# Keywords must not span words, because any run of punctuation can separate words in the raw text.
KEYWORDS = (
    *(verb.split()[0] for verb in _GRANT_VERBS.split("|")),
    *"licen copyright reserved domain permission redistribut advertising endorse".split(),
)

# Detects legal wording before normalisation. Matching sentences are reported even if no known pattern matches.
LEGAL_CUE = (
    r"(?i)licen[sc]|copyright|rights\W+reserved|redistribut|permission|warrant|public\W+domain|creative\W+commons"
    r"|advertising\W+materials|cc[ -]by\b|cc0\b|gpl|(?:released|distributed|published|available)\W+under"
)
