"""Sentence patterns and sequence-matching rules for the licence scanner.

Patterns are Java regular expressions over a normalised sentence: lower case, American spelling,
and only letters, digits and version numbers separated by single spaces. Licences are named by
their SPDX identifiers where available.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A sequence of sentence ids that identifies a licence. A "?" suffix marks an optional id."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public-domain")

# Prefilter: only sentences containing one of these substrings are scanned.
LEGAL_FRAGMENTS = (
    "licen",
    "copyright",
    "©",
    "reserved",
    "reservados",
    "réservés",
    "vorbehalten",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "commons",
    "domain",
    "gpl",
    "cc0",
    "cc by",
    "cc-by",
    "acknowledgement",
    "acknowledgment",
    "misrepresented",
)

_WORD_GAP_PATTERN = r"(?:\S+ ){0,14}?"
_NO_VERSION_PATTERN = rf"(?! {_WORD_GAP_PATTERN}(?:version |v ?)[1-3]\b| [1-3]\b)"

# GNU licence families, mapped to their full-name pattern and versions.
_GNU_LICENSES = {
    "GPL": ("(?<!lesser |library |affero )general public license", ("2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license", ("3.0",)),
}

# Creative Commons licences: conditions beyond attribution, categories and versions.
_CC_TERMS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:s|atives|ative works))",
}
_CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "restricted",
    ("NC",): "restricted",
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _version_pattern(version: str) -> str:
    return version.replace(".0", "(?:.0)?").replace(".", r"\.") + r"(?![.\d])"


def _build_named_licenses() -> dict[str, tuple[str, str]]:
    """Map each licence identifiable from a single sentence to its category and pattern."""
    licenses = {
        "Apache-2.0": (
            "permissive",
            r"apache (?:software )?(?:license )?(?:version |v ?)?2",
        ),
        "MIT": (
            "permissive",
            r"mit licensed?|(?:license|licensed under|identifier) (?:the )?mit",
        ),
        "ISC": ("permissive", r"isc license|(?:license|identifier) isc"),
        "BSD-2-Clause": ("permissive", r"bsd 2 clause|(?:2 clause|simplified) bsd"),
        "BSD-3-Clause": ("permissive", r"bsd 3 clause|(?:3 clause|new|modified) bsd"),
        "BSD-4-Clause": ("permissive", r"bsd 4 clause|(?:4 clause|original) bsd"),
        "0BSD": ("permissive", r"0bsd|bsd zero clause|zero clause bsd"),
        "Zlib": ("permissive", r"zlib (?:libpng )?license|(?:license|identifier) zlib"),
        "Artistic-2.0": ("permissive", r"artistic (?:license )?(?:version |v ?)?2"),
        "BSL-1.0": ("permissive", r"boost software license|bsl 1\.0"),
        "MPL-2.0": ("copyleft", r"(?:mozilla public license|mpl) (?:version |v ?)?2"),
        "EPL-2.0": ("copyleft", r"(?:eclipse public license|epl) (?:version |v ?)?2"),
        "MPL-1.1": (
            "copyleft",
            r"(?:mozilla public license|mpl) (?:version |v ?)?1\.1",
        ),
        "EPL-1.0": ("copyleft", r"(?:eclipse public license|epl) (?:version |v ?)?1"),
        "EUPL": ("copyleft", r"european union public license|eupl"),
        "CDDL": ("copyleft", r"common development and distribution license|cddl"),
        "ODbL-1.0": ("copyleft", r"open database license|odbl"),
        "SSPL-1.0": ("restricted", r"server side public license|sspl"),
        "BUSL-1.1": ("restricted", r"business source license|busl"),
        "GFDL": ("copyleft", r"gnu free documentation license"),
        "CC0-1.0": ("public-domain", r"cc0|creative commons zero"),
        "Unlicense": (
            "public-domain",
            r"free and unencumbered software|(?:the|identifier) unlicense",
        ),
        "Public-Domain": (
            "public-domain",
            r"(?:dedicated to|(?<!software )released into|placed in|work is in) the public domain",
        ),
    }
    for family, (name_pattern, versions) in _GNU_LICENSES.items():
        licenses[family] = "copyleft", name_pattern + _NO_VERSION_PATTERN
        for version in versions:
            prefix = rf"(?:{name_pattern} (?:{_WORD_GAP_PATTERN}(?:version |v ?))?|{family.lower()} ?(?:version |v ?)?)"
            licenses[f"{family}-{version}"] = "copyleft", prefix + _version_pattern(
                version
            )
    for terms, category in _CC_CATEGORIES.items():
        family = "-".join(("CC-BY", *terms))
        prefix = "(?:cc by|creative commons (?:attribution|by)|creativecommons org licenses by)"
        name_pattern = " ".join((prefix, *(_CC_TERMS[term] for term in terms)))
        suffix_pattern = "|".join(
            (*_CC_TERMS.values(), *map(_version_pattern, _CC_VERSIONS))
        )
        licenses[family] = category, rf"{name_pattern}(?! (?:{suffix_pattern})\b)"
        licenses |= {
            f"{family}-{v}": (category, f"{name_pattern} {_version_pattern(v)}")
            for v in _CC_VERSIONS
        }
    return licenses


_NAMED_LICENSES = _build_named_licenses()

SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?(?:19|20)\d\d",
    "RightsReserved": (
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados"
    ),
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "copyright notice and this permission notice shall be included in all copies",
    "IscGrant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose"
    ),
    "IscNotice": "copyright notice and this permission notice appear in all copies",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "ZlibThanks": "in the product documentation would be appreciated",
    "ZlibChanges": "altered source versions must be plainly marked as such",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the (?:above )?copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BsdAdvertising": "advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "ApacheCopy": "you may obtain a copy of the license at",
    "GnuFreedom": "is free software you can redistribute it and or modify it",
    "GnuWarranty": "is distributed in the hope that it will be useful but without any warranty",
    "AsIs": "(?:is provided|distributed on an) (?:by (?:\\S+ ){1,8})?as is",
    **{f"Names:{name}": pattern for name, (_, pattern) in _NAMED_LICENSES.items()},
}

# Negated sentences, such as "not licensed under ...", do not count as licence matches.
NEGATION_PATTERN = r"\b(?:not|never|no longer) (?:be |been )?(?:licensed|released|distributed|covered)\b"

_COPYRIGHT_SENTENCES = ("Copyright?", "RightsReserved?")
_BSD_SENTENCES = (*_COPYRIGHT_SENTENCES, "BsdGrant", "BsdSource", "BsdBinary")

# Order matters: each rule consumes the sentences it matches. A longer licence must precede any
# licence it contains, and "all rights reserved" counts only when no grant follows it.
# A grant truncated before its conditions is classified as the variant that has conditions.
LICENSE_RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        (*_BSD_SENTENCES, "BsdAdvertising", "BsdEndorsement", "AsIs?"),
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", (*_BSD_SENTENCES, "BsdEndorsement", "AsIs?")
    ),
    LicenseRule("BSD-2-Clause", "permissive", (*_BSD_SENTENCES, "AsIs?")),
    LicenseRule(
        "MIT", "permissive", (*_COPYRIGHT_SENTENCES, "MitGrant", "MitNotice", "AsIs?")
    ),
    LicenseRule("MIT-0", "permissive", (*_COPYRIGHT_SENTENCES, "MitGrant", "AsIs")),
    LicenseRule(
        "ISC", "permissive", (*_COPYRIGHT_SENTENCES, "IscGrant", "IscNotice", "AsIs?")
    ),
    LicenseRule("0BSD", "permissive", (*_COPYRIGHT_SENTENCES, "IscGrant", "AsIs")),
    LicenseRule("ISC", "permissive", (*_COPYRIGHT_SENTENCES, "IscGrant")),
    LicenseRule(
        "Zlib",
        "permissive",
        (
            *_COPYRIGHT_SENTENCES,
            "AsIs?",
            "ZlibGrant",
            "ZlibOrigin",
            "ZlibThanks?",
            "ZlibChanges",
        ),
    ),
    *(
        LicenseRule(
            f"{family}-{v}",
            "copyleft",
            (
                *_COPYRIGHT_SENTENCES,
                "GnuFreedom",
                f"Names:{family}-{v}",
                "GnuWarranty?",
                f"Names:{family}?",
            ),
        )
        for family, (_, versions) in _GNU_LICENSES.items()
        for v in versions
    ),
    *(
        LicenseRule(name, category, (*_COPYRIGHT_SENTENCES, f"Names:{name}"))
        for name, (category, _) in _NAMED_LICENSES.items()
    ),
    LicenseRule("All-Rights-Reserved", "proprietary", ("Copyright?", "RightsReserved")),
)
