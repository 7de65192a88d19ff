"""License detection rules, with ``RULES`` ordered from highest to lowest priority.

Patterns are matched against lowercased words joined by single spaces, so "GPL-2.0+" is normalized to ``gpl 2 0``.
A pattern must start and end on word boundaries, and every match must contain one of the rule's keywords as a word.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A detection rule. ``keywords`` is ``|``-separated; ``confidence`` is the probability that a match is correct."""

    label: str
    keywords: str
    pattern: str
    priority: int
    confidence: float


def _make_rules(
    priority: int, confidence: float, *signatures: tuple[str, str, str]
) -> tuple[LicenseRule, ...]:
    return tuple(
        LicenseRule(*signature, priority, confidence) for signature in signatures
    )


_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_OR_LATER = "(?:of the license )?or (?:at your option )?(?:any )?later(?: version)?"
_BY_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"general public {_LICENSE} {_BY_FSF}{_VERSION_PREFIX}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_SPDX = "spdx license identifier"

# Every match of these phrases is reported, regardless of overlapping detections.
BASE_RULES = _make_rules(
    0,
    0.6,
    ("mit", "mit", "mit license"),
    ("apache", "apache", "apache license"),
    ("gpl", "general", "general public license"),
)

# Machine-readable SPDX tags.
_SPDX_TAG_RULES = _make_rules(
    50,
    0.99,
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause(?! patent)"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause(?! clear)"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("postgresql", "spdx", f"{_SPDX} postgresql"),
    ("openssl", "spdx", f"{_SPDX} openssl"),
    ("curl", "spdx", f"{_SPDX} curl"),
    ("ncsa", "spdx", f"{_SPDX} ncsa"),
    ("x11", "spdx", f"{_SPDX} x11"),
    ("psf-2.0", "spdx", f"{_SPDX} (?:psf|python) 2 0"),
    ("ruby", "spdx", f"{_SPDX} ruby"),
)

# Excerpts from license texts and their standard notices.
_LICENSE_TEXT_RULES = _make_rules(
    40,
    0.95,
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that the above copyright",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "documentation",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "(?:may|may not) be used to endorse or promote products derived from this software",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "is a free copyleft license for software and other kinds of works(?! specifically)",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "ensure cooperation with the community in the case of network server software",
    ),
    (
        "lgpl-3.0",
        "incorporates",
        "incorporates the terms and conditions of version 3 of the gnu",
    ),
    ("gfdl", "invariant", "with (?:no|the) invariant sections"),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    (
        "epl",
        "accompanying",
        "this program and the accompanying materials are made available under the terms",
    ),
    (
        "bsl-1.0",
        "organization",
        "free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    ("zlib", "plainly", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    (
        "postgresql",
        "agreement",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("php", "php", "this product includes php software freely available from"),
    (
        "artistic-or-gpl",
        "perl",
        "under the same terms as (?:the )?perl(?: 5)?(?: programming language system)? itself",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "blessing",
        "forgiveness",
        "may you find forgiveness for yourself and forgive others",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "fsful",
        "unlimited",
        "the free software foundation gives unlimited permission to copy",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    (
        "elastic-2.0",
        "hosted",
        "you may not provide the software to third parties as a hosted or managed service",
    ),
    ("ogl-uk", "sector", "contains public sector information licensed under"),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
)

# License URLs.
_URL_RULES = _make_rules(
    30,
    0.9,
    ("cc-by", "creativecommons", "creativecommons org licenses by"),
    ("cc-by-sa", "creativecommons", "creativecommons org licenses by sa"),
    ("cc-by-nd", "creativecommons", "creativecommons org licenses by nd"),
    ("cc-by-nc", "creativecommons", "creativecommons org licenses by nc"),
    ("cc-by-nc-sa", "creativecommons", "creativecommons org licenses by nc sa"),
    (
        "cc-by-nc-nd",
        "creativecommons",
        "creativecommons org licenses by (?:nc nd|nd nc)",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl(?! [123])"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)(?! [23])"),
    ("agpl", "gnu", "gnu org licenses agpl(?! 3)"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil|openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

# License names that specify a version or variant.
_EXACT_NAME_RULES = _make_rules(
    30,
    0.85,
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?"),
    (
        "apache-2.0",
        "apache",
        f"(?:under|{_LICENSE}) (?:the )?apache {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    ("gpl-1.0", "general", f"{_GPL}1(?: 0)?"),
    ("gpl-2.0", "general", f"{_GPL}2(?: 0)?"),
    ("gpl-3.0", "general", f"{_GPL}3(?: 0)?"),
    ("gpl-2.0-or-later", "general", f"{_GPL}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "general", f"{_GPL}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gpl|gplv2|gpl2", f"gpl {_VERSION_PREFIX}2(?: 0)?|gplv?2"),
    ("gpl-3.0", "gpl|gplv3|gpl3", f"gpl {_VERSION_PREFIX}3(?: 0)?|gplv?3"),
    (
        "gpl-2.0-or-later",
        "gpl|gplv2",
        f"(?:gpl {_VERSION_PREFIX}2(?: 0)?|gplv2) {_OR_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gpl|gplv3",
        f"(?:gpl {_VERSION_PREFIX}3(?: 0)?|gplv3) {_OR_LATER}",
    ),
    ("lgpl-2.0", "library", f"library {_GPL}2(?: 0)?"),
    ("lgpl-2.0-or-later", "library", f"library {_GPL}2(?: 0)? {_OR_LATER}"),
    ("lgpl-2.1", "lesser", f"lesser {_GPL}2(?: [01])?"),
    ("lgpl-3.0", "lesser", f"lesser {_GPL}3(?: 0)?"),
    ("lgpl-2.1-or-later", "lesser", f"lesser {_GPL}2(?: [01])? {_OR_LATER}"),
    ("lgpl-3.0-or-later", "lesser", f"lesser {_GPL}3(?: 0)? {_OR_LATER}"),
    ("lgpl-2.1", "lgpl|lgplv2", f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1"),
    ("lgpl-3.0", "lgpl|lgplv3", f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)?"),
    (
        "lgpl-2.1-or-later",
        "lgpl|lgplv2",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lgpl|lgplv3",
        f"(?:lgpl {_VERSION_PREFIX}|lgplv)3(?: 0)? {_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"affero {_GPL}3(?: 0)?"),
    ("agpl-3.0-or-later", "affero", f"affero {_GPL}3(?: 0)? {_OR_LATER}"),
    ("agpl-3.0", "agpl|agplv3", f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)?"),
    (
        "agpl-3.0-or-later",
        "agpl|agplv3",
        f"(?:agpl {_VERSION_PREFIX}|agplv)3(?: 0)? {_OR_LATER}",
    ),
    (
        "gfdl-1.2",
        "documentation|gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation|gfdl",
        f"(?:free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    (
        "mpl-1.1",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla|mpl",
        f"(?:mozilla public {_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "epl-1.0",
        "eclipse|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse|epl",
        f"(?:eclipse public {_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    (
        "cddl-1.0",
        "distribution|cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution|cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.1",
        "european|eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european|eupl",
        f"(?:european union public {_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd|freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    (
        "bsd-4-clause",
        "bsd",
        f"bsd (?:4|four) clause|(?:4|four) clause bsd|(?:original|old) bsd {_LICENSE}",
    ),
    ("0bsd", "0bsd|bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}2 0"),
    (
        "afl-3.0",
        "academic|afl",
        f"(?:academic free {_LICENSE}|afl) {_VERSION_PREFIX}3 0",
    ),
    (
        "osl-3.0",
        "software|osl",
        f"(?:open software {_LICENSE}|osl) {_VERSION_PREFIX}3 0",
    ),
    (
        "ecl-2.0",
        "educational|ecl",
        f"(?:educational community {_LICENSE}|ecl) {_VERSION_PREFIX}2 0",
    ),
    ("bsl-1.0", "boost|bsl", f"boost software {_LICENSE}|bsl 1 0"),
    ("busl-1.1", "business|busl", f"business source {_LICENSE}|busl 1 1"),
    (
        "elastic-2.0",
        "elastic|elv2",
        f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "sspl-1.0",
        "server|sspl",
        f"server side public {_LICENSE}|sspl {_VERSION_PREFIX}1(?: 0)?",
    ),
    ("ofl-1.1", "font|ofl", f"(?:open font {_LICENSE}|ofl) {_VERSION_PREFIX}1 1"),
    (
        "lppl-1.3",
        "latex|lppl",
        f"(?:latex project public {_LICENSE}|lppl) (?:either )?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("zpl-2.1", "zope|zpl", f"(?:zope public {_LICENSE}|zpl) {_VERSION_PREFIX}2 1"),
    ("upl-1.0", "permissive|upl", f"universal permissive {_LICENSE}|upl 1 0"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan|mulanpsl",
        f"(?:mulan ?psl|mulan permissive software {_LICENSE}) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("blueoak-1.0.0", "oak|blueoak", f"blue oak model {_LICENSE}|blueoak 1 0 0"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("cc-by", "cc", "cc by [1-4] [05]|(?<=under )cc by|cc by(?= licen[cs]e)"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by", "commons", _CC),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-sa",
        "commons",
        "creative commons (?:attribution|paternité) partage dans les mêmes conditions",
    ),
    ("cc-by-nc", "commons", "creative commons namensnennung nicht ?kommerziell"),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nc",
        "commons",
        "creative commons (?:attribution|paternité) pas d utilisation commerciale",
    ),
    ("cc0-1.0", "cc0|commons", "cc0(?: 1 0)?|creative commons (?:zero|cc0)"),
    ("odbl-1.0", "database|odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons|odc", f"open data commons attribution {_LICENSE}|odc by"),
    (
        "pddl-1.0",
        "dedication|pddl",
        f"public domain dedication and {_LICENSE}|pddl 1 0",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data license agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:community data license agreement|cdla) sharing"),
    ("ogl-canada", "government", f"open government {_LICENSE} canada"),
    (
        "etalab-2.0",
        "ouverte|etalab",
        f"(?:licence ouverte|etalab) {_VERSION_PREFIX}2 0",
    ),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
)

# Unversioned names of licenses or license families.
_NAME_RULES = _make_rules(
    20,
    0.7,
    (
        "mit",
        "mit|expat",
        "mit licen(?:ce|[cs]ed)|expat licen[cs]e|licen[cs]ed under (?:the )?mit(?! licen)",
    ),
    ("mit", "mit", "licencia mit|sous licence mit|der mit lizenz"),
    (
        "apache",
        "apache",
        "apache (?:licence|software licen[cs]e|lizenz)|licen(?:ce|cia) apache",
    ),
    ("gpl", "gpl|general", f"gnu gpl|gpl {_LICENSE}d?|general public licence"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    (
        "lgpl",
        "lesser|library|lgpl",
        f"(?:lesser|library) general public {_LICENSE}|lgpl",
    ),
    ("agpl", "affero|agpl", f"affero (?:general public {_LICENSE}|gpl)|agpl"),
    ("gfdl", "documentation|gfdl", f"free documentation {_LICENSE}|gfdl"),
    ("bsd", "bsd", f"bsd (?:style )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european|eupl", f"european union public {_LICENSE}|eupl"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer|beerware", f"beer ?ware {_LICENSE}"),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft public {_LICENSE}"),
    ("ms-rl", "reciprocal", f"microsoft reciprocal {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("psf-2.0", "python|psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl|ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("openldap", "openldap", f"openldap public {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document|software and document) (?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {_LICENSE})"),
    ("free-art", "art", f"free art {_LICENSE}|licence art libre"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("openrail", "openrail|rail", "openrail|open rail m"),
    ("commons-clause", "commons", f"commons clause (?:{_LICENSE}|restriction)"),
)

# Rights statements that do not identify a specific license.
_HINT_RULES = _make_rules(
    10,
    0.4,
    ("creative-commons", "commons", "creative commons"),
    (
        "public-domain",
        "domain",
        "(?:in|into|to) the public domain|public domain (?:mark|dedication)",
    ),
    (
        "public-domain",
        "gemeinfrei|domaine|dominio",
        "gemeinfrei|dans le domaine public|de dominio público",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits", "tous droits r(?:é|e)serv(?:é|e)s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial|noncommercial",
        f"for {_NC} (?:use|purposes) only|not for commercial use",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
    (
        "no-model-training",
        "train",
        "(?:may|must|shall) not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
)

RULES = (
    *_SPDX_TAG_RULES,
    *_LICENSE_TEXT_RULES,
    *_URL_RULES,
    *_EXACT_NAME_RULES,
    *_NAME_RULES,
    *_HINT_RULES,
)
