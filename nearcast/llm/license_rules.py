"""License detection rules based on names, identifiers, URLs and distinctive license text.

Patterns match whole words in text that is lowercased, single-spaced and stripped of ASCII
punctuation: "CC-BY-SA-4.0" is normalized to "cc by sa 4 0". Each rule specifies a label, keywords
(words that every match contains) and a pattern. Labels follow SPDX identifiers where available.
"""

from typing import NamedTuple

# Rule priorities, from a mention of a license family (lowest) to verbatim license text (highest).
FAMILY, NAME, NOTICE, WORDING = 1, 2, 3, 4


class Rule(NamedTuple):
    label: str
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def _build_rules(priority: int, *specs: tuple[str, str, str]) -> tuple[Rule, ...]:
    return tuple(
        Rule(label, priority, tuple(keywords.split()), pattern)
        for label, keywords, pattern in specs
    )


_LICENSE = "licen[sc]e"
_VERSION_PREFIX = "(?:version |v ?)?"
_OR_LATER = "(?:or|and) (?:any )?(?:later|newer|higher)"
_GPL = f"general public {_LICENSE}"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_FSF = "as published by the free software foundation"
_ANY_LATER = f"(?:of the {_LICENSE} )?or at your option any later version"
_SPDX = "spdx license identifier"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_SA = "share ?alike"
_ND = "no ?deriv(?:s|atives|ative works)"
_CC_URL = "creativecommons org licenses"

# The four most common license names, matched literally in their usual form.
PLAIN_NAME_RULES = _build_rules(
    FAMILY,
    ("gpl", "gnu license", "gnu general public license"),
    ("apache", "apache license", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit license", "mit license"),
)

_FAMILY_RULES = _build_rules(
    FAMILY,
    ("gpl", "general", _GPL),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSE}d?|under the gpl"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GPL}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "gfdl", "gfdl"),
    ("gpl", "publique gnu", "licence publique générale gnu"),
    ("gpl", "licencia gnu", "licencia pública general (?:de )?gnu"),
    ("gpl", "lizenz gnu", "allgemeinen? öffentlichen? gnu lizenz"),
    ("gfdl", "lizenz gnu", "gnu lizenz für freie dokumentation"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|licensed|lizenz)|licen(?:ce|cia) apache",
    ),
    ("mit", "mit licence", "mit licence|licence mit"),
    ("mit", "mit licensed", "mit licensed|licensed under mit"),
    ("mit", "mit licencia", "licencia mit"),
    ("mit", "mit lizenz", "(?:der|die) mit lizenz"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    ("eupl", "european", f"european union {_PUBLIC_LICENSE}"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {_LICENSE}",
    ),
    ("artistic", "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ("cecill", "cecill", "cecill"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    (
        "cc",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|licen(?:ce|cia) creative commons",
    ),
    (
        "public-domain",
        "domain",
        "(?:placed|released|dedicated|is) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domaine", "dans le domaine public"),
    ("public-domain", "dominio", "(?:en el|de) dominio público"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("copyright", "copyright", "copyright (?:c |© ?)?(?:19|20)[0-9]{2}"),
)

_SOFTWARE_NAME_RULES = _build_rules(
    NAME,
    ("gpl-1.0", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu {_GPL} (?:gpl )?{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gnu", f"gnu {_GPL} (?:gpl )?{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gnu", f"gnu {_GPL} {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-2.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0-or-later", "gpl", f"gpl {_VERSION_PREFIX}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gplv2", "gplv2"),
    ("gpl-3.0", "gplv3", "gplv3"),
    ("lgpl-2.0", "library", f"(?:gnu )?library {_GPL} {_VERSION_PREFIX}2(?: 0)?"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {_GPL} (?:lgpl )?{_VERSION_PREFIX}2 1"),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GPL} (?:lgpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("lgpl-2.1", "lgpl", f"lgpl {_VERSION_PREFIX}2 1"),
    ("lgpl-3.0", "lgpl", f"lgpl {_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "lgplv2 1"),
    ("lgpl-3.0", "lgplv3", "lgplv3"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GPL}|gpl) (?:agpl )?{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"agpl {_VERSION_PREFIX}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "agplv3"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? {_LICENSE}d?|(?:under|{_LICENSE}) apache 2(?: 0)?",
    ),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("0bsd", "bsd clause", "bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd clause", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd clause", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd clause", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|revised|modified) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("mpl-1.1", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION_PREFIX}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "eclipse", f"eclipse {_PUBLIC_LICENSE} {_VERSION_PREFIX}2 0"),
    ("epl-1.0", "epl", f"epl {_VERSION_PREFIX}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION_PREFIX}2 0"),
    ("bsd-3-clause", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION_PREFIX}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION_PREFIX}1 2"),
    ("cddl-1.0", "cddl", f"cddl {_VERSION_PREFIX}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION_PREFIX}1 1"),
    ("cpl-1.0", "common", f"common {_PUBLIC_LICENSE}(?: {_VERSION_PREFIX}1 0)?"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("cecill-2.1", "cecill", f"cecill {_VERSION_PREFIX}2 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION_PREFIX}3 0"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft {_PUBLIC_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("psf-2.0", "python", f"python software foundation {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("w3c", "w3c", f"w3c software (?:and document )?(?:notice and )?{_LICENSE}"),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("mulanpsl", "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("lppl-1.3c", "latex", f"latex project {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 3c"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE} {_VERSION_PREFIX}1 1"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer", f"beer ware {_LICENSE}"),
    ("sspl-1.0", "server", f"server side {_PUBLIC_LICENSE}"),
    ("busl-1.1", "business", f"business source {_LICENSE}"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("commons-clause", "commons clause", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
)

_CONTENT_NAME_RULES = _build_rules(
    NAME,
    ("cc-by-2.0", "cc", "cc by 2 0"),
    ("cc-by-2.5", "cc", "cc by 2 5"),
    ("cc-by-3.0", "cc", "cc by 3 0"),
    ("cc-by-4.0", "cc", "cc by 4 0"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by-sa-3.0", "cc", "cc by sa 3 0"),
    ("cc-by-sa-4.0", "cc", "cc by sa 4 0"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nc-3.0", "cc", "cc by nc 3 0"),
    ("cc-by-nc-4.0", "cc", "cc by nc 4 0"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-nd-4.0", "cc", "cc by nd 4 0"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc-sa-4.0", "cc", "cc by nc sa 4 0"),
    ("cc-by-nc-nd", "cc", "cc by nc nd"),
    ("cc-by-nc-nd-4.0", "cc", "cc by nc nd 4 0"),
    ("cc-by", "commons", _CC),
    ("cc-by-3.0", "commons", f"{_CC} 3 0"),
    ("cc-by-4.0", "commons", f"{_CC} 4 0"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-sa-4.0", "commons", f"{_CC} {_SA} 4 0"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nc-4.0", "commons", f"{_CC} {_NC} 4 0"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by", "namensnennung", "creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d[ ’]utilisation commerciale",
    ),
    ("cc-by-sa", "atribución", "atribución compartir ?igual"),
    ("cc-by-nc", "atribución", "atribución no ?comercial"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?"),
    ("cc0-1.0", "commons", "creative commons zero"),
    ("cc-pdm-1.0", "domain", "public domain mark"),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION_PREFIX}1 3",
    ),
    ("odbl-1.0", "database", f"open database {_LICENSE}"),
    ("odbl-1.0", "odbl", "odbl"),
    ("odc-by-1.0", "commons", "open data commons attribution"),
    ("pddl-1.0", "dedication", f"public domain dedication and {_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    (
        "ogl-uk-3.0",
        "government",
        f"open government {_LICENSE} {_VERSION_PREFIX}3(?: 0)?",
    ),
    ("ogl-canada-2.0", "canada", f"open government {_LICENSE} canada"),
    ("etalab", "ouverte", "licence ouverte"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("lal", "libre licence", "licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "réservés", "tous droits réservés"),
    (
        "proprietary",
        "reservados",
        "todos los derechos reservados|todos os direitos reservados",
    ),
    ("proprietary", "riservati", "tutti i diritti riservati"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
)

_NOTICE_RULES = _build_rules(
    NOTICE,
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("apache-2.0", "apache licenses", "apache org licenses license 2 0"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("isc", "opensource", "opensource org licenses? isc"),
    ("gpl", "gnu licenses", "gnu org licenses gpl"),
    ("gpl-2.0", "gnu licenses", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu licenses", "gnu org licenses gpl 3 0"),
    ("gfdl", "gnu fdl", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla mpl", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse epl", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("unlicense", "unlicense", "unlicense org"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by nc nd"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("cc-pdm-1.0", "creativecommons", "creativecommons org publicdomain mark"),
    (
        "mit",
        "mit license",
        "(?:licensed|released|distributed|available) under (?:the terms of )?the mit license",
    ),
    (
        "apache-2.0",
        "apache",
        f"licensed under the apache {_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    ("artistic", "perl", "under the same terms as perl(?: 5)? itself"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only",
    ),
    (
        "research-only",
        "research only",
        "for (?:academic )?research (?:use|purposes) only",
    ),
    (
        "no-ai-training",
        "train",
        "(?:may|must) not be used to train (?:ai|artificial intelligence|machine learning)",
    ),
)

_LICENSE_TEXT_RULES = _build_rules(
    WORDING,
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
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the name of (?:[^ ]+ ){1,20}may be used to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "gpl-2.0-or-later",
        "gnu foundation",
        f"gnu {_GPL} {_FSF} either version 2 {_ANY_LATER}",
    ),
    (
        "gpl-3.0-or-later",
        "gnu foundation",
        f"gnu {_GPL} {_FSF} either version 3 {_ANY_LATER}",
    ),
    ("gpl-2.0", "gnu foundation", f"gnu {_GPL} (?:version 2 {_FSF}|{_FSF} version 2)"),
    ("gpl-3.0", "gnu foundation", f"gnu {_GPL} (?:version 3 {_FSF}|{_FSF} version 3)"),
    (
        "gpl-3.0",
        "copyleft",
        f"gnu {_GPL} is a free copyleft license for software and other kinds of works",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser foundation",
        f"lesser {_GPL} {_FSF} either version 2 1 {_ANY_LATER}",
    ),
    (
        "lgpl-3.0-or-later",
        "lesser foundation",
        f"lesser {_GPL} {_FSF} either version 3 {_ANY_LATER}",
    ),
    (
        "agpl-3.0-or-later",
        "affero foundation",
        f"affero {_GPL} {_FSF} either version 3 {_ANY_LATER}",
    ),
    (
        "gfdl",
        "invariant",
        "with no invariant sections no front cover texts and no back cover texts",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}2 0",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"the contents of this file are subject to the mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "bsl-1.0",
        "organization",
        "to any person or organization obtaining a copy of the software and accompanying",
    ),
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
    ("ofl", "font", "to any person obtaining a copy of the font software"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "public-domain",
        "government",
        "work of the (?:u s|united states) government and is not subject to copyright",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){0,8}is strictly prohibited",
    ),
)

RULES = (
    PLAIN_NAME_RULES
    + _FAMILY_RULES
    + _SOFTWARE_NAME_RULES
    + _CONTENT_NAME_RULES
    + _NOTICE_RULES
    + _LICENSE_TEXT_RULES
)
