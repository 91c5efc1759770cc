"""License detection rules, grouped by kind in descending order of confidence.

Patterns are regular expressions over normalized text: lowercased, with a space for any run of
ASCII punctuation or whitespace, so "Apache-2.0" becomes "apache 2 0". Optional words are written as
a group that starts with a space, and each pattern needs one literal word outside all groups.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A ``pattern`` that identifies the license ``label``, with a ``confidence`` from 0 to 1."""

    label: str
    pattern: str
    kind: str
    confidence: float


_LICENSE = "licen[sc]e"
_VERSION = "( version| v| ver)? v?"
_GRANTED = (
    "(licen[sc]ed|released|distributed|published|available|provided|offered) under"
)
_TERMS = "( the terms( and conditions)? of)?( the| an?)?"
_UNDER = _GRANTED + _TERMS
_SPDX = "spdx license identifier"
_CC_VERSION = "( [1-4] [05])?( international| unported| generic)?"
_NC = "( noncommercial| non commercial)"
_SA = "( sharealike| share alike)"
_ND = "( noderivs| noderivatives| no derivatives| no derivative works)"

# Machine-readable SPDX tags.
_TAGS = (
    ("mit-0", f"{_SPDX} mit 0"),
    ("mit", f"{_SPDX} mit"),
    ("apache-2.0", f"{_SPDX} apache 2 0"),
    ("apache-1.1", f"{_SPDX} apache 1 1"),
    ("gpl-3.0", f"{_SPDX} gpl 3 0( only| or later)?"),
    ("gpl-2.0", f"{_SPDX} gpl 2 0( only| or later)?"),
    ("lgpl-3.0", f"{_SPDX} lgpl 3 0( only| or later)?"),
    ("lgpl-2.1", f"{_SPDX} lgpl 2 1( only| or later)?"),
    ("lgpl-2.0", f"{_SPDX} lgpl 2 0( only| or later)?"),
    ("agpl-3.0", f"{_SPDX} agpl 3 0( only| or later)?"),
    ("gfdl", f"{_SPDX} gfdl 1 [123]( only| or later)?"),
    ("bsd-4-clause", f"{_SPDX} bsd 4 clause"),
    ("bsd-3-clause", f"{_SPDX} bsd 3 clause"),
    ("bsd-2-clause", f"{_SPDX} bsd 2 clause"),
    ("0bsd", f"{_SPDX} 0bsd"),
    ("isc", f"{_SPDX} isc"),
    ("mpl-2.0", f"{_SPDX} mpl 2 0"),
    ("mpl-1.1", f"{_SPDX} mpl 1 1"),
    ("epl-2.0", f"{_SPDX} epl 2 0"),
    ("epl-1.0", f"{_SPDX} epl 1 0"),
    ("cddl", f"{_SPDX} cddl 1 [01]"),
    ("eupl", f"{_SPDX} eupl 1 [012]"),
    ("bsl-1.0", f"{_SPDX} bsl 1 0"),
    ("busl", f"{_SPDX} busl 1 1"),
    ("zlib", f"{_SPDX} zlib"),
    ("unlicense", f"{_SPDX} unlicense"),
    ("cc0", f"{_SPDX} cc0 1 0"),
    ("cc-by", f"{_SPDX} cc by [1-4] [05]"),
    ("cc-by-sa", f"{_SPDX} cc by sa [1-4] [05]"),
    ("artistic", f"{_SPDX} artistic [12] 0"),
    ("ofl", f"{_SPDX} ofl 1 [01]"),
    ("python", f"{_SPDX} (python|psf) 2 0"),
)

# Phrases unique to each license's text.
_LICENSE_TEXTS = (
    (
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this",
    ),
    (
        "mit",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "isc",
        "distribute this software for any purpose with or without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution and use in source and binary forms with or without modification",
    ),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    (
        "bsd-3-clause",
        r"neither the name of( \S+){1,12} nor the names of its contributors may be",
    ),
    (
        "bsd-4-clause",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "unless required by applicable law or agreed to in writing software",
    ),
    (
        "apache-2.0",
        "terms and conditions for use reproduction and distribution 1 definitions",
    ),
    (
        "apache-2.0",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "gpl-3.0",
        "is a free copyleft license for software and other kinds of works the licenses",
    ),
    (
        "gpl-2.0",
        "license is intended to guarantee your freedom to share and change free software",
    ),
    ("gpl", "you should have received a copy of the gnu general public license"),
    (
        "lgpl",
        "you should have received a copy of the gnu (lesser|library) general public license",
    ),
    (
        "agpl",
        "you should have received a copy of the gnu affero general public license",
    ),
    (
        "agpl-3.0",
        "ensure cooperation with the community in the case of network server software",
    ),
    ("gfdl", "with no invariant sections no front cover texts and no back cover texts"),
    ("mpl-2.0", "if a copy of the mpl was not distributed with this file"),
    ("mpl-2.0", "this source code form is incompatible with secondary licenses"),
    (
        "epl",
        "the accompanying program is provided under the terms of this eclipse public license",
    ),
    (
        "bsl-1.0",
        "permission is hereby granted free of charge to any person or organization",
    ),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("zlib", "altered source versions must be plainly marked as such"),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
    ("cc0", "has waived all copyright and related or neighbou?ring rights"),
    ("ofl", "neither the font software nor any of its individual components"),
    ("artistic", "maintains some semblance of artistic control over the development"),
    (
        "beerware",
        "if we meet some day and you think this stuff is worth it you can buy me a beer",
    ),
    ("json", "the software shall be used for good not evil"),
    (
        "postgresql",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php", "this product includes php software freely available from"),
    ("python", "this license agreement is between the python software foundation"),
    (
        "ncsa",
        "to deal with the software without restriction including without limitation",
    ),
    (
        "fsfap",
        "copying and distribution of this file with or without modification are permitted",
    ),
    (
        "fair",
        "usage of the works is permitted provided that this instrument is retained",
    ),
)

# URLs where licenses are published.
_URLS = (
    ("cc-by-nc-nd", "creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons org licenses by nc"),
    ("cc-by-nd", "creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons org licenses by sa"),
    ("cc-by", "creativecommons org licenses by"),
    ("cc0", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons org publicdomain mark"),
    ("apache-2.0", "apache org licenses license 2 0"),
    ("apache-2.0", "opensource org licenses? apache 2 0"),
    ("mit", "opensource org licenses? mit"),
    ("isc", "opensource org licenses? isc"),
    ("bsd-3-clause", "opensource org licenses? bsd 3 clause"),
    ("bsd-2-clause", "opensource org licenses? bsd 2 clause"),
    ("gpl-3.0", "gnu org licenses gpl 3 0"),
    ("gpl-2.0", "gnu org licenses( old licenses)? gpl 2 0"),
    ("gpl", "gnu org (licenses|copyleft) gpl"),
    ("lgpl", "gnu org (licenses|copyleft)( old licenses)? (lgpl|lesser)"),
    ("agpl", "gnu org licenses agpl"),
    ("gfdl", "gnu org (licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla org( en us)? mpl 2 0"),
    ("epl-2.0", "eclipse org legal epl (2 0|v20)"),
    ("epl-1.0", "eclipse org legal epl v10"),
    ("bsl-1.0", "boost org license 1 0 txt"),
    ("unlicense", "unlicense org"),
    ("wtfpl", "wtfpl net"),
    ("ofl", "scripts sil org ofl"),
    ("odbl", "opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons org licenses by"),
    ("pddl", "opendatacommons org licenses pddl"),
    ("ogl", "nationalarchives gov uk doc open government licence"),
    ("lppl", "latex project org lppl"),
)

# Notices that grant a license or restrict use.
_NOTICES = (
    ("mit", f"{_UNDER} mit( {_LICENSE})?"),
    ("mit", f"governed by (an?|the) mit( style)? {_LICENSE}"),
    ("mit", "unter der mit lizenz"),
    ("mit", "sous( la)? licence mit"),
    ("mit", "bajo( la)? licencia mit"),
    ("apache-2.0", f"{_UNDER} apache( software)?( {_LICENSE})?{_VERSION}2( 0)?"),
    ("apache-1.1", f"{_UNDER} apache( software)?( {_LICENSE})?{_VERSION}1 1"),
    ("apache", f"{_UNDER} apache( software)? {_LICENSE}"),
    ("apache", "unter der apache lizenz"),
    ("apache", "sous( la)? licence apache"),
    ("apache", "bajo( la)? licencia apache"),
    ("agpl-3.0", f"{_UNDER}( gnu)? affero general public {_LICENSE}{_VERSION}3( 0)?"),
    ("lgpl-3.0", f"{_UNDER}( gnu)? lesser general public {_LICENSE}{_VERSION}3( 0)?"),
    ("lgpl-2.1", f"{_UNDER}( gnu)? lesser general public {_LICENSE}{_VERSION}2 1"),
    ("gpl-3.0", f"{_UNDER}( gnu)? general public {_LICENSE}{_VERSION}3( 0)?"),
    ("gpl-2.0", f"{_UNDER}( gnu)? general public {_LICENSE}{_VERSION}2( 0)?"),
    (
        "agpl-3.0",
        r"gnu affero general public license as published by( \S+){4,5} version 3",
    ),
    (
        "lgpl-3.0",
        r"gnu lesser general public license as published by( \S+){4,5} version 3",
    ),
    (
        "lgpl-2.1",
        r"gnu lesser general public license as published by( \S+){4,5} version 2 1",
    ),
    ("gpl-3.0", r"gnu general public license as published by( \S+){4,5} version 3"),
    ("gpl-2.0", r"gnu general public license as published by( \S+){4,5} version 2"),
    ("gpl", f"{_UNDER}( gnu)? general public {_LICENSE}"),
    ("gpl", "unter der( gnu)? gpl"),
    ("gpl", "sous( la)? licence( gnu)? gpl"),
    ("gpl", "bajo( la)? licencia( gnu)? gpl"),
    ("bsd", f"governed by a bsd style {_LICENSE}"),
    ("bsd", f"{_UNDER} bsd( style)? {_LICENSE}"),
    ("isc", f"{_UNDER} isc {_LICENSE}"),
    ("mpl-2.0", f"subject to the terms of the mozilla public {_LICENSE}{_VERSION}2 0"),
    ("mpl-1.1", f"subject to the mozilla public {_LICENSE}{_VERSION}1 1"),
    (
        "cddl",
        f"subject to the terms of the common development and distribution {_LICENSE}",
    ),
    ("eupl", f"{_UNDER} eupl"),
    ("perl", "under the same terms as perl( 5)? itself"),
    ("ruby", "under the same terms as ruby( itself)?"),
    ("public-domain", "(released|placed|put) (in|into) the public domain"),
    ("public-domain", "dedicated to the public domain"),
    (
        "public-domain",
        "this (work|file|software|code|document|image) is in the public domain",
    ),
    (
        "proprietary",
        "unauthori[sz]ed copying of this file via any medium is strictly prohibited",
    ),
    ("proprietary", r"no part of this \S+ may be reproduced"),
    (
        "proprietary",
        r"may not be (reproduced|copied|republished)( \S+){0,12} written permission",
    ),
    ("proprietary", "may not be published broadcast rewritten or redistributed"),
    ("non-commercial", f"for( personal)?( and| or)?{_NC} (use|purposes) only"),
    ("non-commercial", "for (research|academic|educational) (use|purposes) only"),
)

# License names and abbreviations, matched in any context.
_NAMES = (
    ("cc-by-nc-nd", f"cc by nc nd{_CC_VERSION}"),
    ("cc-by-nc-sa", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nd", f"cc by nd{_CC_VERSION}"),
    ("cc-by-sa", f"cc by sa{_CC_VERSION}"),
    ("cc-by", f"cc by ([1-4] [05]|{_LICENSE})"),
    ("cc-by-nc-nd", f"creative commons attribution{_NC}{_ND}{_CC_VERSION}"),
    ("cc-by-nc-sa", f"creative commons attribution{_NC}{_SA}{_CC_VERSION}"),
    ("cc-by-nc", f"creative commons attribution{_NC}{_CC_VERSION}"),
    ("cc-by-nd", f"creative commons attribution{_ND}{_CC_VERSION}"),
    ("cc-by-sa", f"creative commons attribution{_SA}{_CC_VERSION}"),
    ("cc-by", f"creative commons attribution{_CC_VERSION}"),
    ("cc-by-sa", "namensnennung weitergabe unter gleichen bedingungen"),
    ("cc-by-nc", "namensnennung (nicht kommerziell|keine kommerzielle nutzung)"),
    ("cc-by-sa", "attribution partage dans les mêmes conditions"),
    ("cc-by-nc", "attribution pas d utilisation commerciale"),
    ("cc-by-sa", "(atribución|reconocimiento) compartirigual"),
    ("cc-by-nc", "(atribución|reconocimiento) nocomercial"),
    ("cc0", f"cc0 (1 0|{_LICENSE}|public domain|universal)"),
    ("cc0", "creative commons (zero|cc0)"),
    ("cc", f"creative commons ({_LICENSE}|lizenz)"),
    ("agpl-3.0", f"affero general public {_LICENSE}{_VERSION}3( 0)?"),
    ("agpl-3.0", f"agpl{_VERSION}3( 0)?"),
    ("agpl-3.0", "agplv3"),
    ("agpl", f"affero (general public {_LICENSE}|gpl)"),
    ("lgpl-3.0", f"lesser general public {_LICENSE}{_VERSION}3( 0)?"),
    ("lgpl-3.0", f"lgpl{_VERSION}3( 0)?"),
    ("lgpl-3.0", "lgplv3"),
    ("lgpl-2.1", f"lesser general public {_LICENSE}{_VERSION}2 1"),
    ("lgpl-2.1", f"lgpl{_VERSION}2 1"),
    ("lgpl-2.1", "lgplv2 1"),
    ("lgpl-2.0", f"library general public {_LICENSE}"),
    ("lgpl", f"lesser (general public {_LICENSE}|gpl)"),
    ("lgpl", "gnu lgpl"),
    ("gpl-3.0", f"general public {_LICENSE}{_VERSION}3( 0)?"),
    ("gpl-3.0", f"gpl{_VERSION}3( 0)?"),
    ("gpl-3.0", "gplv3"),
    ("gpl-2.0", f"general public {_LICENSE}{_VERSION}2( 0)?"),
    ("gpl-2.0", f"gpl{_VERSION}2( 0)?"),
    ("gpl-2.0", "gplv2"),
    ("gpl", "licence publique générale gnu"),
    ("gpl", "licencia pública general( de)? gnu"),
    ("gfdl", f"gnu free documentation {_LICENSE}"),
    ("gfdl", "gnu lizenz für freie dokumentation"),
    ("apache-2.0", f"apache( software)? {_LICENSE}{_VERSION}2( 0)?"),
    ("apache-2.0", f"apache{_VERSION}2( 0)? {_LICENSE}"),
    ("apache-1.1", f"apache( software)? {_LICENSE}{_VERSION}1 1"),
    ("apache", f"apache (software {_LICENSE}|licence)"),
    ("mit-0", "mit no attribution"),
    ("mit", f"expat {_LICENSE}"),
    ("mit", "mit (licence|licensed)"),
    ("x11", f"x11 {_LICENSE}"),
    ("bsd-4-clause", "bsd (4|four) clause"),
    ("bsd-4-clause", f"(original|4 clause|four clause) bsd {_LICENSE}"),
    ("bsd-3-clause", "bsd (3|three) clause"),
    ("bsd-3-clause", f"(new|modified|revised|3 clause|three clause) bsd {_LICENSE}"),
    ("bsd-2-clause", "bsd (2|two) clause"),
    ("bsd-2-clause", f"(simplified|2 clause|two clause) bsd {_LICENSE}"),
    ("bsd-2-clause", f"freebsd {_LICENSE}"),
    ("0bsd", "bsd zero clause"),
    ("bsd", f"bsd( style)? {_LICENSE}"),
    ("isc", f"isc {_LICENSE}"),
    ("mpl-2.0", f"mozilla public {_LICENSE}{_VERSION}2( 0)?"),
    ("mpl-2.0", f"mpl{_VERSION}2 0"),
    ("mpl-1.1", f"mozilla public {_LICENSE}{_VERSION}1 1"),
    ("mpl", f"mozilla public {_LICENSE}"),
    ("epl-2.0", f"eclipse public {_LICENSE}{_VERSION}2( 0)?"),
    ("epl-1.0", f"eclipse public {_LICENSE}{_VERSION}1( 0)?"),
    ("epl", f"eclipse public {_LICENSE}"),
    ("cpl", f"common public {_LICENSE}"),
    ("cddl", f"common development and distribution {_LICENSE}"),
    ("eupl", f"european union public {_LICENSE}"),
    ("cecill", f"cecill( [bc])? {_LICENSE}"),
    ("cecill", "licence cecill"),
    ("bsl-1.0", f"boost software {_LICENSE}"),
    ("artistic", f"artistic {_LICENSE}{_VERSION}[12] 0"),
    ("artistic", f"perl artistic {_LICENSE}"),
    ("afl", f"academic free {_LICENSE}"),
    ("osl", f"open software {_LICENSE}"),
    ("ecl", f"educational community {_LICENSE}"),
    ("upl", f"universal permissive {_LICENSE}"),
    ("ms-pl", f"microsoft public {_LICENSE}"),
    ("ms-rl", f"microsoft reciprocal {_LICENSE}"),
    ("ncsa", f"ncsa open source {_LICENSE}"),
    ("zlib", f"zlib( libpng)? {_LICENSE}"),
    ("python", f"python software foundation {_LICENSE}"),
    ("php", f"php {_LICENSE}{_VERSION}3"),
    ("postgresql", f"postgresql {_LICENSE}"),
    ("openssl", f"openssl {_LICENSE}"),
    ("zpl", f"zope public {_LICENSE}"),
    ("lppl", f"latex project public {_LICENSE}"),
    ("ofl", f"open font {_LICENSE}"),
    ("w3c", f"w3c (software|document)( notice and| and document)? {_LICENSE}"),
    ("mulan", f"mulan (psl|permissive software {_LICENSE})"),
    ("blueoak", f"blue oak model {_LICENSE}"),
    ("unlicense", "the unlicense"),
    ("wtfpl", "wtfpl"),
    ("beerware", f"beer ware {_LICENSE}"),
    ("sspl", f"server side public {_LICENSE}"),
    ("busl", f"business source {_LICENSE}"),
    ("elastic", f"elastic {_LICENSE}{_VERSION}2( 0)?"),
    ("commons-clause", f"commons clause {_LICENSE} condition"),
    ("polyform", f"polyform (noncommercial|strict|shield|small business) {_LICENSE}"),
    ("odbl", f"open database {_LICENSE}"),
    ("odc-by", f"open data commons attribution {_LICENSE}"),
    ("pddl", f"public domain dedication( and)? {_LICENSE}"),
    ("cdla", f"community data {_LICENSE} agreement"),
    ("ogl", f"open government {_LICENSE}"),
    ("etalab", "licence ouverte"),
    ("dl-de", "datenlizenz deutschland"),
    ("free-art", f"free art {_LICENSE}"),
    ("free-art", "licence art libre"),
    ("proprietary", f"end user {_LICENSE} agreement"),
    ("proprietary", "proprietary and confidential"),
    ("proprietary", "confidential and proprietary"),
)

# Unversioned names of the three best-known license families.
_FAMILIES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Boilerplate that suggests a restriction, but also appears in many open license headers.
_HINTS = (
    ("all-rights-reserved", "all rights reserved"),
    ("all-rights-reserved", "alle rechte vorbehalten"),
    ("all-rights-reserved", "tous droits r(é|É|e)serv(é|É|e)s"),
    ("all-rights-reserved", "todos los derechos reservados"),
    ("all-rights-reserved", "todos os direitos reservados"),
    ("all-rights-reserved", "tutti i diritti( sono)? riservati"),
    ("all-rights-reserved", "alle rechten voorbehouden"),
    ("all-rights-reserved", "(Все|все) права защищены"),
    ("cc", "some rights reserved"),
)

RULES = tuple(
    Rule(label, pattern, kind, confidence)
    for kind, confidence, signatures in (
        ("tag", 1.0, _TAGS),
        ("wording", 0.95, _LICENSE_TEXTS),
        ("link", 0.9, _URLS),
        ("notice", 0.85, _NOTICES),
        ("name", 0.7, _NAMES),
        ("family", 0.6, _FAMILIES),
        ("hint", 0.4, _HINTS),
    )
    for label, pattern in signatures
)
