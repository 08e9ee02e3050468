"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lower-cased, with punctuation replaced by single spaces and
`NORMALISATION_RULES` applied. For example, "Released under the terms of the GPLv3." becomes
"licensed under gpl 3".
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its usage category, and the consecutive sentence ids that identify it."""

    license: str
    usage: str
    sentences: tuple[str, ...]


# In order of precedence: the most restrictive grant applies, and "reserved" only if there is none.
USAGE_CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "permissive",
    "public_domain",
    "reserved",
)

# A sentence counts as legal text, recognised or not, if it matches one of these patterns when
# lower-cased. Each pattern is keyed by a literal substring used as a much cheaper prefilter.
LEGAL_KEYWORDS = {
    "licen": "licen[cs]",
    "right": r"copyright|rights\W+reserved",
    "\u00a9": "\u00a9",
    "redistribut": "redistribut",
    "warrant": "warrant(?:y|ies)",
    "liable": r"\bliable",
    "endorse": r"endorse\W+or",
    "advertising": r"advertising\W+materials",
    "permission": r"permission\W+(?:is|to\W+use)",
    "domain": r"public\W+domain",
    "under": r"(?:released|distributed|published|available|provided|modify\W+it)\W+under",
}

_GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!n t )(?<!no longer )\b(?:licensed|modify it) under "
)
_GNU_VERSIONS = {"AGPL": ("3.0",), "LGPL": ("2.0", "2.1", "3.0"), "GPL": ("2.0", "3.0")}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")
_CC_USAGE_BY_TERMS = {
    "BY-NC-SA": "noncommercial",
    "BY-NC-ND": "noncommercial",
    "BY-NC": "noncommercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{major}(?: 0)?+(?! \d\b)" if minor == "0" else f"{major} {minor}"


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return (identifier, usage, name pattern) for licences a single sentence can grant by name."""
    licenses = [
        ("MIT", "permissive", "(?:mit|expat)"),
        (
            "Apache-2.0",
            "permissive",
            f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
        ),
        (
            "BSD-3-Clause",
            "permissive",
            "(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
        ),
        ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
        ("ISC", "permissive", "isc"),
        ("Zlib", "permissive", "zlib"),
        ("BSL-1.0", "permissive", "(?:boost software license|bsl 1 0)"),
        (
            "MPL-2.0",
            "copyleft",
            f"(?:mozilla public license|mpl) {_version_pattern('2.0')}",
        ),
        (
            "EPL-2.0",
            "copyleft",
            f"(?:eclipse public license|epl) {_version_pattern('2.0')}",
        ),
        ("GFDL", "copyleft", "(?:gnu free documentation license|gfdl)"),
        ("CC0-1.0", "public_domain", "(?:(?:cc )?cc0|cc zero)"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    for family, versions in _GNU_VERSIONS.items():
        name = family.lower()
        licenses += [
            (f"{family}-{v}", "copyleft", f"{name} {_version_pattern(v)}")
            for v in versions
        ]
        licenses.append((family, "copyleft", f"{name}(?! [23]\\b)"))
    for terms, usage in _CC_USAGE_BY_TERMS.items():
        name = f"cc {terms.lower().replace('-', ' ')}"
        licenses += [
            (f"CC-{terms}-{v}", usage, f"{name} {_version_pattern(v)}")
            for v in _CC_VERSIONS
        ]
        licenses.append((f"CC-{terms}", usage, f"{name}(?! (?:nc|nd|sa|[234])\\b)"))
    return licenses


_LICENSE_NAME_PATTERN = (
    rf"(?:{'|'.join(pattern for _, _, pattern in _named_licenses())})\b"
)

# Regex substitutions that normalise equivalent wordings, applied in order.
NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(?:the|an?) ", ""),
    (
        r"\b(?:released|distributed|published|available|provided) under\b",
        "licensed under",
    ),
    (r"\bunder terms (?:and conditions )?of\b", "under"),
    (r"\bspdx license identifier\b|^ ?license\b", "licensed under"),
    (r"\b(?:gnu )?affero general public license\b", "agpl"),
    (r"\b(?:gnu )?(?:lesser|library) general public license\b", "lgpl"),
    (r"\b(?:gnu )?general public license\b", "gpl"),
    (r"\bgnu (?=[al]?gpl)| as published by free software foundation(?: either)?", ""),
    (r"(?:(?<=gpl)| )(?:version |v ?)(?=\d)", " "),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"\bunder (?:either (?:of )?|both )", "under "),
    # When a grant lists several licences, repeat "licensed under" before each one.
    (
        rf" (?:(?:and|or|under) ){{1,3}}(?={_LICENSE_NAME_PATTERN})(?<={_GRANT_PATTERN}.{{1,120}})",
        " licensed under ",
    ),
)

# Patterns that identify each sentence of the standard licence texts and notices.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c |copyright )?\d{4}\b",
    "rights_reserved": r"\ball rights reserved\b",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining copy",
    "mit_notice": "above copyright notice and this permission notice .{0,40}shall be included",
    "mit_as_is": "software is provided as is without warranty of any kind",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc_as_is": "software is provided as is and .{1,60} disclaims? all warranties",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_as_is": "this software is provided by .{1,100} as is and any express",
    "no_liability": "in no event shall .{1,100} be liable",
    "apache_compliance": "may not use this file except in compliance with license",
    "apache_copy": "you may obtain copy of license at",
    "apache_as_is": "is distributed on as is basis without warranties",
    "apache_see": "see license for specific language governing",
    "gnu_later": r"\bor (?:at your option )?(?:any )?later\b",
    "gnu_no_warranty": "is distributed in hope that it will be useful but without any warranty",
    "gnu_see": r"\bsee [al]?gpl for more details",
    "gnu_copy": r"you should have received copy of [al]?gpl\b",
    "mpl_subject": "this source code form is subject to terms of mozilla public license 2 0",
    "unlicense_grant": "this is free and unencumbered software released into public domain",
    "public_domain": r"(?<!not )\b(?:dedicated to|placed in|is in) public domain\b",
    **{
        f"names_{name}": rf"{_GRANT_PATTERN}{pattern}\b"
        for name, _, pattern in _named_licenses()
    },
}

_BSD_BASE_CLAUSES = ("bsd_grant", "bsd_source", "bsd_binary")

# Evaluated in order. A match consumes its sentences, so longer sequences precede their subsequences.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_BASE_CLAUSES, "bsd_advertising", "bsd_no_endorsement"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd_no_endorsement")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_BASE_CLAUSES, "bsd_as_is")),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_notice")),
    LicenseRule("ISC", "permissive", ("isc_grant", "isc_as_is")),
    LicenseRule("MPL-2.0", "copyleft", ("mpl_subject",)),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant",)),
    *(
        LicenseRule(
            f"{family}-{v}-or-later", "copyleft", (f"names_{family}-{v}", "gnu_later")
        )
        for family, versions in _GNU_VERSIONS.items()
        for v in versions
    ),
    *(
        LicenseRule(name, usage, (f"names_{name}",))
        for name, usage, _ in _named_licenses()
    ),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "reserved", ("rights_reserved",)),
)
