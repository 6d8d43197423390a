"""Detection rules for ``licenses``, covering license names, versions, text excerpts and SPDX tags.

Patterns match normalized text (lower-case words joined by single spaces), so "GPL-2.0" becomes ``gpl 2 0``.
A rule only runs on texts that contain one of its keywords, so every possible match must contain one. Keywords
exclude digits and any ``v`` before them: "GPLv3" yields ``gpl``. Labels are lower-case SPDX identifiers where
one exists.
"""

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Evidence(IntEnum):
    """The type of evidence a match provides. Higher values take priority when matches overlap."""

    NAME = 1
    VERSION = 2
    WORDING = 3
    TAG = 4
    DENIAL = 5


CONFIDENCE = {
    Evidence.NAME: 0.6,
    Evidence.VERSION: 0.8,
    Evidence.WORDING: 0.9,
    Evidence.TAG: 1.0,
    Evidence.DENIAL: 0.0,
}


class Rule(NamedTuple):
    """A regex rule that matches whole words. A rule without a ``label`` only suppresses overlapping matches."""

    label: str | None
    evidence: Evidence
    keywords: tuple[str, ...]
    pattern: str


# Exact phrases for the three most common license names.
CORE_PHRASES = (
    Rule("mit", Evidence.NAME, ("mit",), "mit license"),
    Rule("apache", Evidence.NAME, ("apache",), "apache license"),
    Rule("gpl", Evidence.NAME, ("general",), "general public license"),
)

# In the patterns below, "license" also matches "licence".

# (label, keywords, name pattern, versions) for the GNU licenses, which also have "or later" variants.
_GNU_LICENSES = (
    (
        "gpl",
        "gpl general",
        "(gnu )?(?<!lesser )(?<!library )(?<!affero )(gpl|general public license)",
        "1.0 2.0 3.0",
    ),
    (
        "lgpl",
        "lgpl lesser library",
        "(gnu )?(lgpl|(lesser|library) (gpl|general public license))",
        "2.0 2.1 3.0",
    ),
    (
        "agpl",
        "agpl affero",
        "(gnu )?(agpl|affero (gpl|(general )?public license))",
        "1.0 3.0",
    ),
    (
        "gfdl",
        "gfdl fdl documentation",
        "gfdl|gnu fdl|(gnu )?free documentation license",
        "1.1 1.2 1.3",
    ),
)

# (label, keywords, name pattern, versions) for other licenses.
_NAMED_LICENSES = (
    # Permissive software licenses.
    (
        "mit",
        "mit expat",
        "(mit|expat)( style)? licensed?|under the (terms of the )?mit|licenses? mit",
        "",
    ),
    ("mit-0", "mit", "mit (no attribution|0 license)", ""),
    (
        "apache",
        "apache",
        "apache (software |public )?licensed?|apache(?= [12] [01] license)",
        "1.0 1.1 2.0",
    ),
    (
        "apache",
        "apache",
        "apache org licenses( license)?|(?<=license )apache|(?<=licensed under )apache",
        "2.0",
    ),
    ("bsd", "bsd", "bsd( style| like)? licensed?|license bsd", ""),
    ("0bsd", "bsd", "0bsd|(bsd zero clause|zero clause bsd)( license)?", ""),
    ("bsd-1-clause", "bsd", "(bsd (1|one) clause|(1|one) clause bsd)( license)?", ""),
    (
        "bsd-2-clause",
        "bsd",
        "(bsd (2|two) clause|((2|two) clause|simplified) bsd)( license)?",
        "",
    ),
    ("bsd-2-clause-patent", "bsd", "bsd (2 clause )?(plus )?patent( license)?", ""),
    ("bsd-2-clause-views", "freebsd", "freebsd license", ""),
    (
        "bsd-3-clause",
        "bsd",
        "(bsd (3|three) clause|((3|three) clause|new|modified|revised) bsd)( license)?",
        "",
    ),
    (
        "bsd-3-clause-clear",
        "bsd",
        "bsd 3 clause clear( license)?|clear bsd license",
        "",
    ),
    (
        "bsd-4-clause",
        "bsd",
        "(bsd (4|four) clause|(4|four) clause bsd)( license)?|(original|old) bsd license",
        "",
    ),
    ("isc", "isc", "isc licensed?|license isc", ""),
    ("zlib", "zlib", "zlib( libpng)? license", ""),
    ("libpng", "libpng", "libpng license", ""),
    ("x11", "x", "x11 license|x consortium license", ""),
    ("ncsa", "ncsa", "(university of illinois )?ncsa( open source)? license", ""),
    ("bsl", "boost", "boost software license", "1.0"),
    ("postgresql", "postgresql", "postgresql license", ""),
    (
        "psf",
        "psf python",
        "(psf|python software foundation) license( agreement)?",
        "2.0",
    ),
    ("cnri-python", "cnri", "cnri (python|open source) license( agreement)?", ""),
    ("php", "php", "php license", "3.0 3.01"),
    ("zend", "zend", "zend (engine )?license", "2.0"),
    ("ruby", "ruby", "ruby( s)? license", ""),
    (
        "artistic",
        "artistic",
        "(perl )?artistic license(?= version| v?[12])|perl artistic license",
        "1.0 2.0",
    ),
    ("clartistic", "clarified", "clarified artistic license", ""),
    ("openssl", "openssl ssleay", "(openssl|ssleay) license", ""),
    ("curl", "curl", "curl license", ""),
    ("icu", "icu", "icu license", ""),
    ("unicode", "unicode", "unicode (inc )?license( agreement)?", "3.0"),
    ("w3c", "w", "w3c (software|document)( and document)?( notice and)? license", ""),
    ("vim", "vim", "vim license", ""),
    ("tcl", "tcl", "tcl( tk)? license", ""),
    ("ftl", "freetype", "freetype (project )?license", ""),
    ("ijg", "ijg jpeg", "(ijg|independent jpeg group) license", ""),
    ("imagemagick", "imagemagick", "imagemagick license", ""),
    ("libtiff", "libtiff", "libtiff license", ""),
    ("info-zip", "zip", "info zip license", ""),
    ("json", "json", "json license", ""),
    ("ntp", "ntp", "ntp license", ""),
    ("oldap", "openldap", "openldap public license", "2.7 2.8"),
    ("sendmail", "sendmail", "sendmail license", ""),
    ("hpnd", "hpnd historical", "hpnd|historical permission notice and disclaimer", ""),
    ("afl", "academic", "academic free license", "1.1 1.2 2.0 2.1 3.0"),
    ("ecl", "educational", "educational community license", "1.0 2.0"),
    ("efl", "eiffel", "eiffel forum license", "1.0 2.0"),
    ("upl", "permissive", "universal permissive license", "1.0"),
    ("zpl", "zope", "zope public license", "1.1 2.0 2.1"),
    ("blueoak-1.0.0", "oak", "blue oak model license", ""),
    (
        "mulanpsl",
        "mulan mulanpsl",
        "mulan ?psl|mulan permissive software license",
        "1.0 2.0",
    ),
    ("miros", "miros", "miros license", ""),
    (
        "ms-pl",
        "microsoft ms",
        "microsoft (public|permissive) license|ms pl license",
        "",
    ),
    ("aal", "assurance", "attribution assurance license", ""),
    ("edl", "eclipse", "eclipse distribution license", "1.0"),
    ("xfree86", "xfree", "xfree86 license", "1.1"),
    ("sgi-b", "sgi", "sgi free software license b", "1.0 1.1 2.0"),
    ("naumen", "naumen", "naumen public license", ""),
    ("entessa", "entessa", "entessa public license", ""),
    ("vsl", "vovida", "vovida software license", "1.0"),
    # Copyleft software licenses.
    (
        "mpl",
        "mozilla mpl",
        "mozilla public license|mozilla org mpl|mpl(?= ?v?[12]| license)",
        "1.0 1.1 2.0",
    ),
    ("npl", "netscape", "netscape public license", "1.0 1.1"),
    (
        "epl",
        "eclipse epl",
        "eclipse public license|epl(?= ?v?[12] 0| license)",
        "1.0 2.0",
    ),
    ("cpl", "common", "common public license", "1.0"),
    ("ipl", "ibm", "ibm public license", "1.0"),
    (
        "cddl",
        "cddl distribution",
        "cddl|common development and distribution license",
        "1.0 1.1",
    ),
    ("cpal", "cpal attribution", "cpal|common public attribution license", "1.0"),
    ("eupl", "eupl european", "eupl|european union public license", "1.0 1.1 1.2"),
    ("cecill", "cecill", "cecill", "1.0 1.1 2.0 2.1"),
    ("cecill-b", "cecill", "cecill b", ""),
    ("cecill-c", "cecill", "cecill c", ""),
    ("liliq", "liliq libre", "liliq|license libre du qu[eé]bec", ""),
    ("osl", "software", "open software license", "1.0 1.1 2.0 2.1 3.0"),
    ("nposl", "profit", "non profit open software license", "3.0"),
    ("ms-rl", "reciprocal ms", "microsoft reciprocal license|ms rl license", ""),
    ("rpl", "reciprocal", "reciprocal public license", "1.1 1.5"),
    ("rpsl", "realnetworks", "realnetworks public source license", "1.0"),
    ("apsl", "apsl apple", "apsl|apple public source license", "1.0 1.1 1.2 2.0"),
    ("spl", "sun", "sun public license", "1.0"),
    ("sissl", "sissl sun", "sissl|sun industry standards source license", ""),
    ("qpl", "q", "q public license", "1.0"),
    (
        "lppl",
        "lppl latex",
        "lppl|latex project public license",
        "1.0 1.1 1.2 1.3a 1.3c",
    ),
    ("erlpl", "erlang", "erlang public license", "1.1"),
    ("nasa", "nasa", "nasa open source agreement", "1.3"),
    ("ngpl", "nethack", "nethack general public license", ""),
    ("nokia", "nokia", "nokia open source license", ""),
    ("sleepycat", "sleepycat", "sleepycat (public )?license", ""),
    ("watcom", "watcom", "(sybase )?open watcom public license", "1.0"),
    ("wxwindows", "wxwindows", "wxwindows (library )?license", ""),
    ("apl", "adaptive", "adaptive public license", "1.0"),
    ("cal", "autonomy", "cryptographic autonomy license", "1.0"),
    ("lpl", "lucent", "lucent public license", "1.0 1.02"),
    ("ypl", "yahoo", "yahoo public license", "1.0 1.1"),
    ("zimbra", "zimbra", "zimbra public license", "1.3 1.4"),
    ("interbase", "interbase", "interbase public license", "1.0"),
    ("copyleft-next", "copyleft", "copyleft next", ""),
    # Source-available licenses with usage restrictions.
    ("busl", "busl business", "busl|business source license", "1.1"),
    ("sspl", "sspl server", "sspl|server side public license", "1.0"),
    ("elastic", "elastic", "elastic license", "2.0"),
    ("fsl", "functional", "functional source license", "1.0 1.1"),
    ("confluent-community", "confluent", "confluent community license", ""),
    ("rsal", "redis", "redis source available license", "2.0"),
    ("commons-clause", "clause", "commons clause", ""),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial", ""),
    ("polyform-small-business", "polyform", "polyform small business", ""),
    ("polyform-shield", "polyform", "polyform shield", ""),
    ("polyform-strict", "polyform", "polyform strict", ""),
    ("prosperity", "prosperity", "prosperity public license", ""),
    ("parity", "parity", "parity public license", ""),
    ("hippocratic", "hippocratic", "hippocratic license", "2.1 3.0"),
    ("ms-rsl", "microsoft", "microsoft reference source license", ""),
    ("eula", "agreement", "end user license agreement", ""),
    # Data, text and art licenses.
    ("odbl", "odbl database", "odbl|open database license", "1.0"),
    ("odc-by", "odc commons", "odc by|open data commons attribution license", "1.0"),
    (
        "pddl",
        "dedication odc",
        "odc pddl|public domain dedication (and )?license",
        "1.0",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(cdla|community data license agreement) permissive",
        "1.0 2.0",
    ),
    (
        "cdla-sharing",
        "sharing",
        "(cdla|community data license agreement) sharing",
        "1.0",
    ),
    ("c-uda", "computational", "computational use of data agreement", "1.0"),
    ("o-uda", "agreement", "open use of data agreement", "1.0"),
    ("ogl-uk", "government", "open government license", "1.0 2.0 3.0"),
    ("ogl-canada", "canada", "open government license canada", "2.0"),
    ("opl-uk", "parliament", "open parliament license", "3.0"),
    (
        "etalab",
        "etalab ouverte",
        "license (ouverte( open license)?|etalab)|etalab open license",
        "1.0 2.0",
    ),
    (
        "dl-de-by",
        "datenlizenz dl",
        "datenlizenz deutschland namensnennung|dl de by",
        "2.0",
    ),
    ("dl-de-zero", "datenlizenz dl", "datenlizenz deutschland zero|dl de zero", "2.0"),
    ("iodl", "iodl italian", "iodl|italian open data license", "1.0 2.0"),
    (
        "nlod",
        "nlod norwegian",
        "nlod|norwegian license for open government data",
        "1.0 2.0",
    ),
    ("lal", "art", "license art libre|free art license", "1.2 1.3"),
    ("opubl", "publication", "open publication license", "1.0"),
    ("open-content", "content", "open content license", ""),
    ("open-game", "game gaming", "open (game|gaming) license", ""),
    ("freebsd-doc", "freebsd", "freebsd documentation license", ""),
    ("gutenberg", "gutenberg", "project gutenberg( tm)? license", ""),
    # Font, hardware and ML model licenses.
    ("ofl", "font ofl", "(sil )?open font license|sil ofl", "1.0 1.1"),
    ("ubuntu-font", "ubuntu", "ubuntu font license", "1.0"),
    ("ipa", "ipa", "ipa font license", ""),
    ("arphic-1999", "arphic", "arphic public license", ""),
    ("bitstream-vera", "bitstream", "bitstream vera (fonts? )?license", ""),
    ("cern-ohl", "cern", "cern (ohl|open hardware license)", "1.1 1.2 2.0"),
    ("tapr-ohl", "tapr", "tapr (ohl|open hardware license)", "1.0"),
    ("shl", "solderpad", "solderpad (hardware )?license", "0.5 0.51 2.0 2.1"),
    (
        "openrail",
        "openrail rail",
        "openrail|open rail m|(bigscience |bloom )rail license",
        "",
    ),
    ("llama-community", "llama", "llama ?[234]( [0-9])? community license", ""),
    # Waivers.
    (
        "cc0",
        "cc creative",
        "cc0|(cc|creative commons) zero|creative commons cc0",
        "1.0",
    ),
    ("cc0", "publicdomain", "creativecommons org publicdomain zero", "1.0"),
    ("cc-pdm", "domain publicdomain", "public ?domain mark", "1.0"),
    ("unlicense", "unlicense", "the unlicense|unlicense org", ""),
    ("wtfpl", "wtfpl", "wtfpl", ""),
    ("beerware", "beerware ware", "beer ?ware license", ""),
    (
        "cc",
        "creative",
        "creative commons( public)? license|licenses? creative commons",
        "",
    ),
)

# Creative Commons terms in four languages: attribution, plus the optional terms keyed by abbreviation.
_ATTRIBUTION = "attribution|paternité|namensnennung|reconocimiento|atribución"
_CC_TERMS = {
    "nc": "non ?commercial|pas d[ ’]utilisation commerciale|nicht ?kommerziell|no ?comercial",
    "nd": "no ?deriv(s|atives?|ative works)|pas de modifications?|keine ?bearbeitung(en)?|sin ?(obra ?)?derivadas?",
    "sa": "share ?alike|partage dans les mêmes conditions|weitergabe unter gleichen bedingungen|compartir ?igual",
}
_CC_KINDS = ("", "sa", "nd", "nc", "nc sa", "nc nd")
_CC_VERSIONS = "1.0 2.0 2.5 3.0 4.0"

# (label, keywords, pattern) for excerpts from a license's text or its standard notice.
_LICENSE_TEXT_PATTERNS = (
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
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby",
        "this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "be used to endorse or promote products derived from this software without",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software must",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent rights are granted",
    ),
    (
        "bsd-2-clause-views",
        "conclusions",
        "the views and conclusions contained in the software and documentation",
    ),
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
        "products derived from this software may not be called apache",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented you must not claim",
    ),
    ("libpng", "png", "the png reference library is supplied as is"),
    (
        "bsl-1.0",
        "executable",
        "solely in the form of machine executable object code generated by a source language",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "psf",
        "this license agreement is between the python software foundation psf",
    ),
    ("php", "php", "this product includes php( software)? freely available from"),
    (
        "openssl",
        "openssl",
        "software developed by the openssl project for use in the openssl toolkit",
    ),
    ("unicode", "unicode", "to any person obtaining a copy of the unicode data files"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("artistic", "perl", "under the same terms as perl( 5)? itself"),
    (
        "artistic-1.0",
        "semblance",
        "maintains some semblance of artistic control over the development",
    ),
    ("ruby", "ruby", "under the same terms as ruby( itself)?"),
    ("vim", "charityware", "vim is charityware"),
    ("sleepycat", "db", "how to obtain complete source code for the db software"),
    (
        "ms-pl",
        "governs",
        "this license governs use of the accompanying software if you use the software you accept",
    ),
    (
        "blueoak-1.0.0",
        "permission",
        "gives everyone as much permission to work with this software as possible",
    ),
    (
        "gpl-2.0",
        "guarantee",
        "license is intended to guarantee your freedom to share and change free software",
    ),
    (
        "gpl-3.0",
        "copyleft",
        "the gnu general public license is a free copyleft license for software",
    ),
    (
        "lgpl-2.1",
        "successor",
        "it also counts as the successor of the gnu library public license",
    ),
    (
        "lgpl-3.0",
        "supplemented",
        "of version 3 of the gnu general public license supplemented by the additional",
    ),
    (
        "agpl-3.0",
        "cooperation",
        "to ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "invariant", "with no invariant sections( with)? no front cover texts"),
    (
        "classpath-exception-2.0",
        "independent",
        "give you permission to link this library with independent modules",
    ),
    ("gcc-exception-3.1", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    (
        "font-exception-2.0",
        "embed",
        "if you create a document which uses this font and embed this font",
    ),
    (
        "bison-exception-2.2",
        "bison",
        "larger work that contains part or all of the bison parser skeleton",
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
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("cddl", "cddl", "include this cddl header in each file"),
    (
        "eupl",
        "eupl",
        "approved by the european commission( –)? subsequent versions of the eupl",
    ),
    (
        "cecill",
        "cecill",
        "ce logiciel est régi par la license cecill soumise au droit français",
    ),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    ("ofl", "font", "neither the font software nor any of its individual components"),
    (
        "busl-1.1",
        "anniversary",
        "the fourth anniversary of the first publicly available distribution",
    ),
    (
        "elastic-2.0",
        "hosted",
        "may not provide the software to third parties as a hosted or managed service",
    ),
    (
        "commons-clause",
        "sell",
        "the license does not grant to you the right to sell the software",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0-1.0", "waived", "waived all copyright and related or neighbou?ring rights"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
)

# (label, keywords, pattern) for rights statements that do not name a license.
_STATEMENTS = (
    (
        "public-domain",
        "domain",
        "(released|placed|dedicated|is|are) (in|into|to) the public domain",
    ),
    ("public-domain", "domaine", "(placée?s?|tombée?s?) dans le domaine public"),
    ("public-domain", "gemeinfrei", "(ist|sind) gemeinfrei"),
    (
        "us-government-work",
        "government",
        "work of the (united states|u s|us)( federal)? government",
    ),
    ("all-rights-reserved", "reserved", "all rights (are )?reserved"),
    ("all-rights-reserved", "droits", "tous droits r[eéÉ]serv[eéÉ]s"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    (
        "all-rights-reserved",
        "reservados",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("all-rights-reserved", "direitos", "todos os direitos reservados"),
    ("all-rights-reserved", "riservati", "tutti i diritti (sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    ("no-reproduction", "reproduced", "no part of this [a-z]+ may be reproduced"),
    (
        "no-reproduction",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "no-reproduction",
        "prohibited",
        "unauthori[sz]ed (copying|reproduction)( [a-z]+){0,8} prohibited",
    ),
    ("no-reproduction", "interdite", "reproduction (est )?(strictement )?interdite"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (personal (and )?)?non ?commercial (use|purposes) only",
    ),
    ("research-only", "research", "for (academic )?research (use|purposes) only"),
    (
        "no-model-training",
        "train training",
        "not be used (to train|for training) (ai|artificial|machine learning)",
    ),
    (
        "no-data-mining",
        "mining",
        "text and data mining (rights )?(is|are) (reserved|prohibited)",
    ),
)

# (keywords, pattern) for negations. Each pattern overlaps the license name that follows, which suppresses it.
_DENIALS = (
    (
        "licensed licenced",
        "(not|never|no longer) licensed under (the )?(terms of the )?(gnu )?[^ ]+",
    ),
    (
        "released distributed",
        "(not|never|no longer) (released|distributed) under (the )?(gnu )?[^ ]+",
    ),
    ("covered", "not covered by (the )?(gnu )?[^ ]+"),
    (
        "compatible incompatible",
        "(not compatible|incompatible) with (the )?(gnu )?[^ ]+",
    ),
)

_VERSION_PREFIX = "( license)?( as published by the free software foundation( either)?)?( version | ver | v | ?v| )?"
_OR_LATER = (
    "( of the license)? or( at your option)?( any)? (later|newer|higher)( version)?"
)


def _build_rule(
    label: str | None, evidence: Evidence, keywords: str, pattern: str
) -> Rule:
    return Rule(
        label,
        evidence,
        tuple(keywords.split()),
        re.sub(r"\blicense", "licen[cs]e", pattern),
    )


def _build_family_rules(
    label: str, keywords: str, names: str, versions: str, or_later: bool = False
) -> Iterator[Rule]:
    """Yield rules for a license's unversioned name and for each of its versions."""
    yield _build_rule(label, Evidence.NAME, keywords, names)
    for version in versions.split():
        pattern = f"({names}){_VERSION_PREFIX}" + re.sub(
            " 0$", "( 0)?", version.replace(".", " ")
        )
        yield _build_rule(f"{label}-{version}", Evidence.VERSION, keywords, pattern)
        if or_later:
            yield _build_rule(
                f"{label}-{version}-or-later",
                Evidence.VERSION,
                keywords,
                pattern + _OR_LATER,
            )


def _build_creative_commons_rules(variant: str) -> Iterator[Rule]:
    codes = ["by", *variant.split()]
    long_form = " ".join(
        f"({term})" for term in (_ATTRIBUTION, *map(_CC_TERMS.get, variant.split()))
    )
    names = f"(cc|creative commons|creativecommons org licenses) {' '.join(codes)}|creative commons {long_form}"
    return _build_family_rules(
        "-".join(["cc", *codes]), "cc creative creativecommons", names, _CC_VERSIONS
    )


def _build_spdx_rule(label: str) -> Rule:
    keyword = max(re.split(r"v?[0-9]+|[-.]", label), key=len)
    return _build_rule(
        label,
        Evidence.TAG,
        keyword,
        "spdx license identifier " + re.sub("[-.]", " ", label),
    )


def _build_all_rules() -> tuple[Rule, ...]:
    license_rules = [
        *(
            rule
            for entry in _GNU_LICENSES
            for rule in _build_family_rules(*entry, or_later=True)
        ),
        *(rule for entry in _NAMED_LICENSES for rule in _build_family_rules(*entry)),
        *(
            rule
            for variant in _CC_KINDS
            for rule in _build_creative_commons_rules(variant)
        ),
        *(
            _build_rule(label, Evidence.WORDING, keywords, pattern)
            for label, keywords, pattern in _LICENSE_TEXT_PATTERNS
        ),
    ]
    return (
        *CORE_PHRASES,
        *license_rules,
        *map(_build_spdx_rule, dict.fromkeys(rule.label for rule in license_rules)),
        *(
            _build_rule(label, Evidence.NAME, keywords, pattern)
            for label, keywords, pattern in _STATEMENTS
        ),
        *(
            _build_rule(None, Evidence.DENIAL, keywords, pattern)
            for keywords, pattern in _DENIALS
        ),
    )


RULES = _build_all_rules()
