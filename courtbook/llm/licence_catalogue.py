"""Normalisation rules, sentence patterns and matching rules used by the licence scanner."""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES

# Prefilter: every known sentence contains one of these, so all other sentences can be skipped.
KEYWORDS = (
    "copyright",
    "domain",
    "endorse",
    "liable",
    "licen",
    "misrepresented",
    "notice",
    "permission",
    "redistribut",
    "reserved",
    "software",
    "under",
    "warrant",
)

# An unrecognised sentence that matches this pattern may modify the surrounding licence terms.
LEGAL_WORDING_PATTERN = (
    r"\b(GRANT|DENIAL|license[ds]?|permission|redistribut\w*|warrant\w*|the software)\b"
)

# Applied in order to a lower-cased sentence. The GRANT token replaces variants of "licensed under".
NORMALISATION_RULES = (
    (r"(?m)^[^a-z\n]{0,8}(spdx-)?licen[cs]e(-identifier)?:", " licensed under "),
    (r"(?<=\d)\+", " or later"),
    (r"[^a-z0-9]+", " "),
    (r"licenc", "licens"),
    (r"\b(version|ver|v) ?(?=\d)", ""),
    (r"general public license", "gpl"),
    (r"\b(lesser|library) gpl", "lgpl"),
    (r"\baffero gpl", "agpl"),
    (r"gplv?(?=\d)", "gpl "),
    (r"\bgnu ", ""),
    (r"free documentation license", "gfdl"),
    (r"mozilla public license", "mpl"),
    (r"creative commons", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(atives|ative works|s)\b", "nd"),
    (
        r"\b(licensed|released|distributed|published|available|provided|modify it) under"
        r"( the terms( and conditions)? of)?( either( of)?)?( the| an?)?\b",
        "GRANT",
    ),
    (r"\b(not|never|no longer|isn t)( be| been)? GRANT", "DENIAL"),
)

# Licences that can be granted by name: (SPDX identifier, category, normalised name pattern).
_NAMED_LICENCES = (
    ("Apache-2.0", PERMISSIVE, r"apache( software)?( license)? 2"),
    ("BSD-2-Clause", PERMISSIVE, r"bsd 2 clause|2 clause bsd|simplified bsd"),
    (
        "BSD-3-Clause",
        PERMISSIVE,
        r"bsd 3 clause|3 clause bsd|(new|modified|revised) bsd",
    ),
    ("BSL-1.0", PERMISSIVE, r"boost software license|bsl 1 0"),
    ("CC0-1.0", PUBLIC_DOMAIN, r"(cc )?cc0|cc zero"),
    ("EPL-2.0", COPYLEFT, r"(eclipse public license|epl) 2"),
    ("GFDL", COPYLEFT, r"gfdl"),
    ("ISC", PERMISSIVE, r"isc"),
    ("MIT", PERMISSIVE, r"mit"),
    ("MPL-2.0", COPYLEFT, r"mpl 2"),
    ("Unlicense", PUBLIC_DOMAIN, r"unlicense"),
    ("Zlib", PERMISSIVE, r"zlib"),
)
_GNU_LICENCES = (
    ("GPL", "1.0"),
    ("GPL", "2.0"),
    ("GPL", "3.0"),
    ("LGPL", "2.0"),
    ("LGPL", "2.1"),
    ("LGPL", "3.0"),
    ("AGPL", "3.0"),
)
_GNU_TEXTS = (*_GNU_LICENCES, ("GFDL", "1.1"), ("GFDL", "1.2"), ("GFDL", "1.3"))
_CREATIVE_COMMONS = (
    ("CC-BY", PERMISSIVE),
    ("CC-BY-SA", COPYLEFT),
    ("CC-BY-ND", RESTRICTED),
    ("CC-BY-NC", RESTRICTED),
    ("CC-BY-NC-SA", RESTRICTED),
    ("CC-BY-NC-ND", RESTRICTED),
)
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _grant_pattern(name_pattern: str) -> str:
    """Build a regex for a licence name that follows GRANT, directly or later in an and/or list."""
    return rf"(?=({name_pattern})\b)(?<=GRANT |GRANT .{{1,80}} (or|and) |GRANT .{{1,80}} (or|and) the )"


def _normalise_name(name: str) -> str:
    return name.lower().replace("-", " ").replace(".", " ")


def _version_pattern(version: str) -> str:
    """Build a regex for a version with an optional ".0" that does not match its ".1" release."""
    return rf"{_normalise_name(version.removesuffix('.0'))}(?! 1\b)( 0)?"


# Maps each sentence ID to a regex for the normalised sentence.
SENTENCE_PATTERNS = {
    **{
        f"grant:{licence}": _grant_pattern(name_pattern)
        for licence, _, name_pattern in _NAMED_LICENCES
    },
    **{
        f"grant:{family}-{version}": _grant_pattern(
            rf"({_normalise_name(family)} ){{1,2}}(as published by the free software foundation )?"
            rf"(either )?{_version_pattern(version)}"
        )
        for family, version in _GNU_LICENCES
    },
    **{
        f"title:{family}-{version}": (
            rf"\b{_normalise_name(family)} {_version_pattern(version)} (\d+ )?[a-z]+ \d{{4}}\b"
        )
        for family, version in _GNU_TEXTS
    },
    "gnu_verbatim": r"permitted to copy and distribute verbatim copies of this license document",
    "or_later": r"(?=or (at your option )?(any )?later\b)(?<=gpl.{1,90})",
    **{
        f"grant:{licence}": _grant_pattern(
            rf"{_normalise_name(licence)}(?! (sa|nd|nc)\b)"
        )
        for licence, _ in _CREATIVE_COMMONS
    },
    **{
        f"cc_version:{version}": rf"(?={_normalise_name(version)}\b)(?<=cc by[a-z ]{{1,16}})"
        for version in _CREATIVE_COMMONS_VERSIONS
    },
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"copyright notice and this permission notice.{0,40} shall be included in all",
    "good_not_evil": r"the software shall be used for good not evil",
    "mit_as_is": r"the software is provided as is without warranty of any kind",
    "bsd_permission": r"redistribution and use in source and binary forms.{0,40} are permitted",
    "bsd_source": r"redistributions of source code must retain the (above )?copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the (above )?copyright notice",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"be used to endorse or promote products derived from this software",
    "bsd_as_is": r"this software is provided (by .{1,100} )?as is and any express(ed)? or implied",
    "no_liability": r"in no event (shall|will) .{1,100} be (held )?liable for any",
    "isc_permission": r"permission to use copy modify and (or )?distribute this software for any",
    "isc_notice": r"copyright notice and this permission notice appear in all copies",
    "isc_as_is": r"the software is provided as is and .{1,60} disclaims? all warranties",
    "hpnd_permission": r"distribute this software and its (associated )?documentation for any",
    "boost_permission": r"granted free of charge to any person or organization obtaining a copy",
    "boost_notice": r"the copyright notices in the software and this entire statement",
    "psf_parties": r"this license agreement is between the python software foundation",
    "psf_permission": r"psf hereby grants licensee a nonexclusive royalty free",
    "artistic_intent": r"state the conditions under which a package may be copied",
    "zlib_as_is": r"this software is provided as is without any express or implied warranty",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "zlib_origin": r"the origin of this software must not be misrepresented",
    "apache_title": r"apache license 2 0 january 2004",
    "apache_terms": r"license shall mean the terms and conditions for use reproduction",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"unless required by applicable law or agreed to in writing",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_as_is": r"distributed in the hope that it will be useful but without any warranty",
    "mpl_subject": r"this source code form is subject to the terms of the mpl 2",
    "mpl_contents": r"the contents of this file are subject to the mpl 1 1",
    "mpl_as_is": r"is distributed on an as is basis without warranty of any kind",
    "mpl_see": r"see the license for the specific language governing rights",
    "unlicense_release": r"free and unencumbered software released into the public domain",
    "public_domain": (
        r"(?<!not |unencumbered software )(dedicated to|released into|placed in) the public domain"
    ),
    "all_rights_reserved": r"all rights reserved(?! are retained)",
}


class Rule(NamedTuple):
    """A sequence of consecutive sentence IDs that identifies a licence."""

    licence: str
    category: str
    sentences: tuple[str, ...]


_BSD_SENTENCES = ("bsd_permission", "bsd_source", "bsd_binary")
_MPL_NOTICE = ("mpl_contents", "apache_copy", "mpl_as_is", "mpl_see")

_GRANT_RULES = (
    Rule(
        "JSON",
        RESTRICTED,
        ("mit_permission", "mit_notice", "good_not_evil", "mit_as_is"),
    ),
    Rule("MIT", PERMISSIVE, ("mit_permission", "mit_notice", "mit_as_is")),
    Rule("MIT-0", PERMISSIVE, ("mit_permission", "mit_as_is")),
    Rule(
        "BSD-4-Clause",
        PERMISSIVE,
        (*_BSD_SENTENCES, "bsd_advertising", "bsd_endorsement", "bsd_as_is"),
    ),
    Rule("BSD-3-Clause", PERMISSIVE, (*_BSD_SENTENCES, "bsd_endorsement", "bsd_as_is")),
    Rule("BSD-2-Clause", PERMISSIVE, (*_BSD_SENTENCES, "bsd_as_is")),
    Rule("ISC", PERMISSIVE, ("isc_permission", "isc_notice", "isc_as_is")),
    Rule("0BSD", PERMISSIVE, ("isc_permission", "isc_as_is")),
    Rule("HPND", PERMISSIVE, ("hpnd_permission",)),
    Rule("BSL-1.0", PERMISSIVE, ("boost_permission", "boost_notice", "mit_as_is")),
    Rule("PSF-2.0", PERMISSIVE, ("psf_parties", "psf_permission")),
    Rule("Apache-2.0", PERMISSIVE, ("apache_title", "apache_terms")),
    Rule("Artistic-1.0", COPYLEFT, ("artistic_intent",)),
    Rule(
        "Zlib",
        PERMISSIVE,
        ("zlib_as_is", "no_liability", "zlib_permission", "zlib_origin"),
    ),
    Rule("MPL-2.0", COPYLEFT, ("mpl_subject",)),
    Rule("MPL-1.1", COPYLEFT, (*_MPL_NOTICE, "all_rights_reserved")),
    Rule("MPL-1.1", COPYLEFT, _MPL_NOTICE),
    Rule("Unlicense", PUBLIC_DOMAIN, ("unlicense_release",)),
    # The text of a GNU licence does not say whether later versions apply; only a notice does.
    *(
        Rule(
            f"{family}-{version}",
            COPYLEFT,
            (f"title:{family}-{version}", "gnu_verbatim"),
        )
        for family, version in _GNU_TEXTS
    ),
    *(
        Rule(
            f"{family}-{version}-{suffix}",
            COPYLEFT,
            (f"grant:{family}-{version}", *extra_ids),
        )
        for suffix, extra_ids in (("or-later", ["or_later"]), ("only", []))
        for family, version in _GNU_LICENCES
    ),
    *(
        Rule(
            f"{licence}-{version}",
            category,
            (f"grant:{licence}", f"cc_version:{version}"),
        )
        for licence, category in _CREATIVE_COMMONS
        for version in _CREATIVE_COMMONS_VERSIONS
    ),
    *(
        Rule(licence, category, (f"grant:{licence}",))
        for licence, category, *_ in (*_CREATIVE_COMMONS, *_NAMED_LICENCES)
    ),
    Rule("LicenseRef-public-domain", PUBLIC_DOMAIN, ("public_domain",)),
)

# Rules are applied in order, and each consumes the sentences it matches. "All rights reserved"
# directly before a licence is part of its copyright line, not a separate restriction.
RULES = (
    *(
        rule._replace(sentences=(*prefix, *rule.sentences))
        for rule in _GRANT_RULES
        for prefix in (["all_rights_reserved"], [])
    ),
    Rule("LicenseRef-all-rights-reserved", PROPRIETARY, ("all_rights_reserved",)),
)
