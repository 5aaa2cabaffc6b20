"""Sentence patterns for public licenses and notices, and the rules that identify each license.

Patterns apply to normalised sentences: lower case, with one space between runs of letters and
digits, and "licence" spelt "license". Licenses are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Prefilter: sentences that contain none of these stems are irrelevant to licensing.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "warrant",
    "redistribut",
    "liable",
    "public domain",
    "creative commons",
    "released under",
    "distributed under",
    "available under",
    "published under",
    "acknowledgement",
    "misrepresented",
    "notice",
)

_VERB = "(?:licensed|released|distributed|available|published|provided|modify it)"
_SUBJECT = "subject to the terms of|file (?:is|are) subject to"
_GRANT = rf"(?:{_VERB} under|{_SUBJECT}|^license|license identifier)\b.{{0,120}}? "
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"
_LATER = r"(?:(?!license).){0,80}?"
_MONTH = "(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"


def _title_pattern(name: str, version: str) -> str:
    """Build the regex for a license title: its name, its version and an optional date."""
    return rf"^{name} license (?:version|v) {version}(?:$| (?:\d+ )?{_MONTH} \d{{4}})"


def _gnu_pattern(variant: str, acronym: str, version: str = "") -> str:
    name = f"{_GRANT}(?:gnu {variant}general public license|{acronym})"
    return (
        rf"{name}(?:{_LATER} version | ?v| ){version}"
        if version
        else rf"{name}(?:v\d)?"
    )


# Sentences that mention a license without granting it. These take precedence over other matches.
NON_GRANT_PATTERNS = {
    "denial": f"(?:not|never|no longer) (?:be |been )?{_VERB} under",
    "other_work": f"with (?:a|any|other) works? {_VERB} under",
}

SENTENCE_PATTERNS = {
    # Notices that name a license.
    "names_agpl3": _gnu_pattern("affero ", "agpl"),
    "names_lgpl3": _gnu_pattern("lesser ", "lgpl", "3"),
    "names_lgpl21": _gnu_pattern("lesser ", "lgpl", "2 1"),
    "names_lgpl": _gnu_pattern("(?:lesser|library) ", "lgpl"),
    "names_gpl3": _gnu_pattern("", "gpl", "3"),
    "names_gpl2": _gnu_pattern("", "gpl", "2"),
    "names_gpl": _gnu_pattern("", "gpl"),
    "names_gfdl": f"{_GRANT}(?:gnu free documentation license|gfdl)",
    "names_apache2": f"{_GRANT}apache (?:software )?(?:license )?(?:version |v)?2",
    "names_mpl2": f"{_GRANT}(?:mozilla public license|mpl) (?:version |v ?)?2",
    "names_mpl11": f"{_GRANT}(?:mozilla public license|mpl) (?:version |v ?)?1 1",
    "names_epl1": f"{_GRANT}(?:eclipse public license|epl) (?:version |v ?)?1",
    "names_epl2": f"{_GRANT}(?:eclipse public license|epl) (?:version |v ?)?2",
    "names_artistic": f"{_GRANT}artistic (?:license|[12] 0)",
    "names_mit": f"{_GRANT}mit",
    "names_isc": f"{_GRANT}isc",
    "names_bsd3": f"{_GRANT}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "names_bsd2": f"{_GRANT}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "names_cc_by_nc_nd": f"{_GRANT}{_CC_BY} {_NC} {_ND}",
    "names_cc_by_nc_sa": f"{_GRANT}{_CC_BY} {_NC} {_SA}",
    "names_cc_by_nc": rf"{_GRANT}{_CC_BY} {_NC}(?! (?:{_SA}|{_ND})\b)",
    "names_cc_by_nd": f"{_GRANT}{_CC_BY} {_ND}",
    "names_cc_by_sa": f"{_GRANT}{_CC_BY} {_SA}",
    "names_cc_by": rf"{_GRANT}{_CC_BY}(?! (?:{_NC}|{_SA}|{_ND})\b)",
    "names_cc0": f"{_GRANT}(?:cc0|creative commons zero)",
    # Titles of license texts.
    "title_agpl3": _title_pattern("gnu affero general public", "3"),
    "title_lgpl3": _title_pattern("gnu lesser general public", "3"),
    "title_lgpl21": _title_pattern("gnu lesser general public", "2 1"),
    "title_gpl3": _title_pattern("gnu general public", "3"),
    "title_gpl2": _title_pattern("gnu general public", "2"),
    "title_gfdl": _title_pattern("gnu free documentation", "1 [123]"),
    "title_apache2": _title_pattern("apache", "2 0"),
    "title_mpl2": _title_pattern("mozilla public", "2 0"),
    "title_mpl11": _title_pattern("mozilla public", "1 1"),
    "title_epl1": _title_pattern("eclipse public", "1 0"),
    "title_epl2": _title_pattern("eclipse public", "2 0"),
    "title_artistic": "^the artistic license(?: 2 0)?$",
    # Clauses from license texts.
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "copyright notice and this permission notice .{0,40}shall be included",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "public_domain": "(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    "obtain_copy": "you may obtain a copy of the license",
    "see_license": "see the license for the specific language governing",
    "as_is": "is (?:provided|distributed) .{0,80}as is",
    "no_liability": "in no event (?:shall|will) .{0,120}be (?:held )?liable",
    # Copyright notices.
    "copyright": r"copyright (?:c|\d{4})",
    "rights_reserved": "all rights reserved",
}

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A rule that detects a license when the IDs in ``sentences`` occur consecutively.

    ``|`` separates alternatives, and ``?`` marks an optional sentence.
    """

    license: str
    category: str
    sentences: str


# Order matters: a rule consumes the sentences it matches, so longer variants must come first.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "bsd_grant bsd_source bsd_binary bsd_endorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd_grant bsd_source bsd_binary"),
    LicenseRule("MIT", "permissive", "mit_grant mit_condition"),
    LicenseRule("MIT-0", "permissive", "mit_grant as_is"),
    LicenseRule("ISC", "permissive", "isc_grant as_is"),
    LicenseRule("Zlib", "permissive", "zlib_grant zlib_origin"),
    LicenseRule("Unlicense", "public_domain", "unlicense_grant public_domain"),
    LicenseRule(
        "MPL-1.1",
        "copyleft",
        "names_mpl11 obtain_copy as_is see_license copyright rights_reserved",
    ),
    LicenseRule("AGPL-3.0", "copyleft", "names_agpl3|title_agpl3"),
    LicenseRule("LGPL-3.0", "copyleft", "names_lgpl3|title_lgpl3 names_lgpl?"),
    LicenseRule("LGPL-2.1", "copyleft", "names_lgpl21|title_lgpl21 names_lgpl?"),
    LicenseRule("LGPL", "copyleft", "names_lgpl"),
    LicenseRule("GPL-3.0", "copyleft", "names_gpl3|title_gpl3 names_gpl?"),
    LicenseRule("GPL-2.0", "copyleft", "names_gpl2|title_gpl2 names_gpl?"),
    LicenseRule("GPL", "copyleft", "names_gpl"),
    LicenseRule("GFDL", "copyleft", "names_gfdl|title_gfdl"),
    LicenseRule("Apache-2.0", "permissive", "names_apache2|title_apache2"),
    LicenseRule("MPL-2.0", "copyleft", "names_mpl2|title_mpl2"),
    LicenseRule("MPL-1.1", "copyleft", "names_mpl11|title_mpl11"),
    LicenseRule("EPL-1.0", "copyleft", "names_epl1|title_epl1"),
    LicenseRule("EPL-2.0", "copyleft", "names_epl2|title_epl2"),
    LicenseRule("Artistic", "copyleft", "names_artistic|title_artistic"),
    LicenseRule("MIT", "permissive", "names_mit"),
    LicenseRule("ISC", "permissive", "names_isc"),
    LicenseRule("BSD-3-Clause", "permissive", "names_bsd3"),
    LicenseRule("BSD-2-Clause", "permissive", "names_bsd2"),
    LicenseRule("CC-BY-NC-ND", "noncommercial", "names_cc_by_nc_nd"),
    LicenseRule("CC-BY-NC-SA", "noncommercial", "names_cc_by_nc_sa"),
    LicenseRule("CC-BY-NC", "noncommercial", "names_cc_by_nc"),
    LicenseRule("CC-BY-ND", "no_derivatives", "names_cc_by_nd"),
    LicenseRule("CC-BY-SA", "copyleft", "names_cc_by_sa"),
    LicenseRule("CC-BY", "permissive", "names_cc_by"),
    LicenseRule("CC0-1.0", "public_domain", "names_cc0"),
    LicenseRule("Public-Domain", "public_domain", "public_domain"),
    LicenseRule("All-Rights-Reserved", "reserved", "rights_reserved"),
)
