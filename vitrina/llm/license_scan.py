"""Find licence notices in texts by ordered signature rules.

A text is reduced to its lower-case words. Words of a few letters that every
notice holds gate the scan, so most texts cost one substring search each. In
the others, regular expressions look for licence names, identifiers and
wordings. Every rule is behind a keyword of its own and has a priority: first
its kind, then the length of what it found. A detection inside the interval of
a stronger one is dropped (the "general public license" within "lesser general
public license").

Exact phrases are counted besides, whatever the rules say. NULL and empty
texts have no words, no labels and score 0. Whole texts are scanned.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import textbytes as tb
from vitrina.llm.tables import read_table

WORD = tb.byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
WORD_PATTERN = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: label, keyword that the words must hold, pattern of the name over space-joined words.
NAMES = r"""
mit               | mit        | mit(?: x11| expat)? licen[sc]e
mit               | expat      | expat licen[sc]e
mit-0             | attribution| mit no attribution
x11               | x11        | x11 licen[sc]e
apache-1.0        | apache     | apache(?: software)? licen[sc]e(?: version| v)? 1 0
apache-1.1        | apache     | apache(?: software)? licen[sc]e(?: version| v)? 1 1
apache-2.0        | apache     | apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)?
apache            | apache     | apache(?: software)? licen[sc]e
gpl-1.0           | general    | (?:gnu )?general public licen[sc]e(?: version| v)? ?1(?: 0)?
gpl-2.0           | general    | (?:gnu )?general public licen[sc]e(?: version| v)? ?2(?: 0)?
gpl-3.0           | general    | (?:gnu )?general public licen[sc]e(?: version| v)? ?3(?: 0)?
gpl               | general    | (?:gnu )?general public licen[sc]e
lgpl-2.0          | library    | (?:gnu )?library general public licen[sc]e
lgpl-2.1          | lesser     | (?:gnu )?lesser general public licen[sc]e(?: version| v)? ?2(?: 1)?
lgpl-3.0          | lesser     | (?:gnu )?lesser general public licen[sc]e(?: version| v)? ?3(?: 0)?
lgpl              | lesser     | (?:gnu )?lesser general public licen[sc]e
agpl-3.0          | affero     | (?:gnu )?affero general public licen[sc]e(?: version| v)? ?3(?: 0)?
agpl              | affero     | (?:gnu )?affero general public licen[sc]e
gfdl-1.2          | free       | gnu free documentation licen[sc]e(?: version| v)? 1 2
gfdl-1.3          | free       | gnu free documentation licen[sc]e(?: version| v)? 1 3
gfdl              | free       | gnu free documentation licen[sc]e
gpl-classpath     | classpath  | classpath exception
gpl-gcc           | runtime    | gcc runtime library exception
bsd-4-clause      | bsd        | (?:4|four) clause bsd|original bsd licen[sc]e|bsd 4 clause
bsd-3-clause      | bsd        | (?:3|three) clause bsd|(?:new|revised|modified) bsd licen[sc]e|bsd 3 clause
bsd-2-clause      | bsd        | (?:2|two) clause bsd|simplified bsd licen[sc]e|freebsd licen[sc]e|bsd 2 clause
bsd-0-clause      | bsd        | zero clause bsd|bsd zero clause|0bsd
bsd               | bsd        | bsd(?: style)? licen[sc]e
isc               | isc        | isc licen[sc]e
mpl-1.0           | mozilla    | mozilla public licen[sc]e(?: version| v)? 1 0
mpl-1.1           | mozilla    | mozilla public licen[sc]e(?: version| v)? 1 1
mpl-2.0           | mozilla    | mozilla public licen[sc]e(?: version| v)? ?2(?: 0)?
mpl               | mozilla    | mozilla public licen[sc]e
npl-1.1           | netscape   | netscape public licen[sc]e
epl-1.0           | eclipse    | eclipse public licen[sc]e(?: version| v)? ?1(?: 0)?
epl-2.0           | eclipse    | eclipse public licen[sc]e(?: version| v)? ?2(?: 0)?
epl               | eclipse    | eclipse public licen[sc]e
edl-1.0           | eclipse    | eclipse distribution licen[sc]e
cddl-1.0          | common     | common development and distribution licen[sc]e(?: version| v)? 1 0
cddl-1.1          | common     | common development and distribution licen[sc]e(?: version| v)? 1 1
cddl              | common     | common development and distribution licen[sc]e
cpl-1.0           | common     | common public licen[sc]e
cpal-1.0          | attribution| common public attribution licen[sc]e
ipl-1.0           | ibm        | ibm public licen[sc]e
eupl-1.1          | european   | european union public licen[sc]e(?: version| v)? ?1 1
eupl-1.2          | european   | european union public licen[sc]e(?: version| v)? ?1 2
eupl              | european   | european union public licen[sc]e
artistic-1.0      | artistic   | artistic licen[sc]e(?: version| v)? ?1(?: 0)?
artistic-2.0      | artistic   | artistic licen[sc]e(?: version| v)? ?2(?: 0)?
artistic          | artistic   | (?:perl )?artistic licen[sc]e
bsl-1.0           | boost      | boost software licen[sc]e
busl-1.1          | business   | business source licen[sc]e
sspl-1.0          | server     | server side public licen[sc]e
elastic-2.0       | elastic    | elastic licen[sc]e
zlib              | zlib       | zlib(?: libpng)? licen[sc]e
libpng            | libpng     | libpng licen[sc]e
openssl           | openssl    | openssl(?: ssleay)? licen[sc]e
python-2.0        | python     | python software foundation licen[sc]e
python-2.0        | psf        | psf licen[sc]e
php-3.01          | php        | php licen[sc]e
ruby              | ruby       | ruby licen[sc]e
postgresql        | postgresql | postgresql licen[sc]e
curl              | curl       | curl licen[sc]e
ntp               | ntp        | ntp licen[sc]e
ncsa              | ncsa       | (?:university of illinois )?ncsa open source licen[sc]e
afl-3.0           | academic   | academic free licen[sc]e
osl-3.0           | open       | open software licen[sc]e
ofl-1.1           | open       | (?:sil )?open font licen[sc]e
odbl-1.0          | database   | open (?:data commons open )?database licen[sc]e
odc-by            | commons    | open data commons attribution licen[sc]e
pddl-1.0          | domain     | public domain dedication and licen[sc]e
ms-pl             | microsoft  | microsoft public licen[sc]e
ms-rl             | microsoft  | microsoft reciprocal licen[sc]e
apsl-2.0          | apple      | apple public source licen[sc]e
rpl-1.5           | reciprocal | reciprocal public licen[sc]e
qpl-1.0           | public     | q public licen[sc]e
w3c               | w3c        | w3c software(?: notice and)? licen[sc]e
lppl-1.3c         | latex      | latex project public licen[sc]e
cecill-2.1        | cecill     | cecill(?: free software)? licen[sc]e
mulan-2           | mulan      | mulan permissive software licen[sc]e
unicode           | unicode    | unicode licen[sc]e agreement
unlicense         | unlicense  | the unlicense|unlicense org
wtfpl             | want       | do what the fuck you want to public licen[sc]e
beerware          | beer       | beer ?ware licen[sc]e
json              | json       | json licen[sc]e
vim               | vim        | vim licen[sc]e
cc0-1.0           | cc0        | cc0(?: 1 0)?(?: universal)?
cc-by-nc-nd       | commercial | (?:creative commons )?attribution non ?commercial no ?deriv\w*
cc-by-nc-sa       | commercial | (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc          | commercial | (?:creative commons )?attribution non ?commercial
cc-by-nd          | creative   | creative commons attribution no ?deriv\w*
cc-by-sa          | creative   | creative commons attribution share ?alike
cc-by             | creative   | creative commons attribution
creative-commons  | creative   | creative commons licen[sc]e
""".strip()

#: label, keyword, pattern of an identifier as it follows an SPDX tag.
IDENTIFIERS = r"""
mit | mit | mit
apache-2.0 | apache | apache 2 0
gpl-2.0 | gpl | gpl 2 0(?: only| or later)?
gpl-3.0 | gpl | gpl 3 0(?: only| or later)?
lgpl-2.1 | lgpl | lgpl 2 1(?: only| or later)?
lgpl-3.0 | lgpl | lgpl 3 0(?: only| or later)?
agpl-3.0 | agpl | agpl 3 0(?: only| or later)?
bsd-2-clause | bsd | bsd 2 clause
bsd-3-clause | bsd | bsd 3 clause
mpl-2.0 | mpl | mpl 2 0
epl-2.0 | epl | epl 2 0
isc | isc | isc
zlib | zlib | zlib
bsl-1.0 | bsl | bsl 1 0
cc0-1.0 | cc0 | cc0 1 0
cc-by | cc | cc by [1-4] 0
cc-by-sa | cc | cc by sa [1-4] 0
unlicense | unlicense | unlicense
""".strip()

#: label, keyword, pattern of an abbreviation or identifier that means a licence wherever it stands.
SHORT_NAMES = r"""
gpl-1.0           | gpl        | (?:gnu )?gpl(?: version| v)? ?1(?: 0)?(?: only| or later| or newer)?|(?:gnu )?gplv1(?: 0)?
gpl-2.0           | gpl        | (?:gnu )?gpl(?: version| v)? ?2(?: 0)?(?: only| or later| or newer)?|(?:gnu )?gplv2(?: 0)?
gpl-3.0           | gpl        | (?:gnu )?gpl(?: version| v)? ?3(?: 0)?(?: only| or later| or newer)?|(?:gnu )?gplv3(?: 0)?
gpl               | gpl        | (?:gnu )?gpl
agpl-1.0          | agpl       | (?:gnu )?agpl(?: version| v)? ?1(?: 0)?(?: only| or later| or newer)?|(?:gnu )?agplv1(?: 0)?
agpl-3.0          | agpl       | (?:gnu )?agpl(?: version| v)? ?3(?: 0)?(?: only| or later| or newer)?|(?:gnu )?agplv3(?: 0)?
agpl              | agpl       | (?:gnu )?agpl
lgpl-2.0          | lgpl       | (?:gnu )?lgpl(?: version| v)? ?2 0(?: only| or later| or newer)?|(?:gnu )?lgplv2 0
lgpl-2.1          | lgpl       | (?:gnu )?lgpl(?: version| v)? ?2(?: 1)?(?: only| or later| or newer)?|(?:gnu )?lgplv2(?: 1)?
lgpl-3.0          | lgpl       | (?:gnu )?lgpl(?: version| v)? ?3(?: 0)?(?: only| or later| or newer)?|(?:gnu )?lgplv3(?: 0)?
lgpl              | lgpl       | (?:gnu )?lgpl
gfdl-1.1          | fdl        | (?:gnu )?g?fdl(?: version| v)? ?1 1(?: only| or later)?|g?fdlv1 1
gfdl-1.2          | fdl        | (?:gnu )?g?fdl(?: version| v)? ?1 2(?: only| or later)?|g?fdlv1 2
gfdl-1.3          | fdl        | (?:gnu )?g?fdl(?: version| v)? ?1 3(?: only| or later)?|g?fdlv1 3
gfdl              | fdl        | gnu fdl|gfdl
apache-1.0        | apache     | apache(?: version| v)? ?1 0|apachev1 0
apache-1.1        | apache     | apache(?: version| v)? ?1 1|apachev1 1
apache-2.0        | apache     | apache(?: version| v)? ?2(?: 0)?|apachev2(?: 0)?
apache-2.0        | asl        | asl(?: version| v)? ?2(?: 0)?|aslv2
mpl-1.0           | mpl        | mpl(?: version| v)? ?1 0|mplv1 0
mpl-1.1           | mpl        | mpl(?: version| v)? ?1 1|mplv1 1
mpl-2.0           | mpl        | mpl(?: version| v)? ?2(?: 0)?|mplv2(?: 0)?
epl-1.0           | epl        | epl(?: version| v)? ?1(?: 0)?|eplv1(?: 0)?
epl-2.0           | epl        | epl(?: version| v)? ?2(?: 0)?|eplv2(?: 0)?
cddl-1.0          | cddl       | cddl(?: version| v)? ?1(?: 0)?|cddlv1(?: 0)?
cddl-1.1          | cddl       | cddl(?: version| v)? ?1 1|cddlv1 1
eupl-1.0          | eupl       | eupl(?: version| v)? ?1(?: 0)?|euplv1(?: 0)?
eupl-1.1          | eupl       | eupl(?: version| v)? ?1 1|euplv1 1
eupl-1.2          | eupl       | eupl(?: version| v)? ?1 2|euplv1 2
cpl-1.0           | cpl        | cpl(?: version| v)? ?1(?: 0)?|cplv1(?: 0)?
cpal-1.0          | cpal       | cpal(?: version| v)? ?1(?: 0)?|cpalv1(?: 0)?
apsl-1.0          | apsl       | apsl(?: version| v)? ?1(?: 0)?|apslv1(?: 0)?
apsl-1.1          | apsl       | apsl(?: version| v)? ?1 1|apslv1 1
apsl-1.2          | apsl       | apsl(?: version| v)? ?1 2|apslv1 2
apsl-2.0          | apsl       | apsl(?: version| v)? ?2(?: 0)?|apslv2(?: 0)?
afl-1.1           | afl        | afl(?: version| v)? ?1 1|aflv1 1
afl-1.2           | afl        | afl(?: version| v)? ?1 2|aflv1 2
afl-2.0           | afl        | afl(?: version| v)? ?2(?: 0)?|aflv2(?: 0)?
afl-2.1           | afl        | afl(?: version| v)? ?2 1|aflv2 1
afl-3.0           | afl        | afl(?: version| v)? ?3(?: 0)?|aflv3(?: 0)?
osl-1.0           | osl        | osl(?: version| v)? ?1(?: 0)?|oslv1(?: 0)?
osl-2.0           | osl        | osl(?: version| v)? ?2(?: 0)?|oslv2(?: 0)?
osl-2.1           | osl        | osl(?: version| v)? ?2 1|oslv2 1
osl-3.0           | osl        | osl(?: version| v)? ?3(?: 0)?|oslv3(?: 0)?
busl-1.1          | busl       | busl(?: version| v)? ?1 1|buslv1 1
sspl-1.0          | sspl       | sspl(?: version| v)? ?1(?: 0)?|ssplv1(?: 0)?
lppl-1.0          | lppl       | lppl(?: version| v)? ?1(?: 0)?|lpplv1(?: 0)?
lppl-1.1          | lppl       | lppl(?: version| v)? ?1 1|lpplv1 1
lppl-1.2          | lppl       | lppl(?: version| v)? ?1 2|lpplv1 2
ofl-1.0           | ofl        | ofl(?: version| v)? ?1(?: 0)?|oflv1(?: 0)?
ofl-1.1           | ofl        | ofl(?: version| v)? ?1 1|oflv1 1
qpl-1.0           | qpl        | qpl(?: version| v)? ?1(?: 0)?|qplv1(?: 0)?
rpl-1.1           | rpl        | rpl(?: version| v)? ?1 1|rplv1 1
rpl-1.5           | rpl        | rpl(?: version| v)? ?1 5|rplv1 5
cecill-1.0        | cecill     | cecill(?: version| v)? ?1(?: 0)?|cecillv1(?: 0)?
cecill-1.1        | cecill     | cecill(?: version| v)? ?1 1|cecillv1 1
cecill-2.0        | cecill     | cecill(?: version| v)? ?2(?: 0)?|cecillv2(?: 0)?
cecill-2.1        | cecill     | cecill(?: version| v)? ?2 1|cecillv2 1
bsl-1.0           | bsl        | bsl(?: version| v)? ?1(?: 0)?|bslv1(?: 0)?
npl-1.0           | npl        | npl(?: version| v)? ?1(?: 0)?|nplv1(?: 0)?
npl-1.1           | npl        | npl(?: version| v)? ?1 1|nplv1 1
ecl-1.0           | ecl        | ecl(?: version| v)? ?1(?: 0)?|eclv1(?: 0)?
ecl-2.0           | ecl        | ecl(?: version| v)? ?2(?: 0)?|eclv2(?: 0)?
upl-1.0           | upl        | upl(?: version| v)? ?1(?: 0)?|uplv1(?: 0)?
odbl-1.0          | odbl       | odbl(?: version| v)? ?1(?: 0)?|odblv1(?: 0)?
cddl              | cddl       | cddl
eupl              | eupl       | eupl
sspl              | sspl       | sspl
odbl-1.0          | odbl       | odbl
wtfpl             | wtfpl      | wtfpl
bsd-4-clause      | bsd        | bsd 4|4 ?clause bsd
bsd-3-clause      | bsd        | bsd ?3(?: ?clause)?|bsd new|new bsd
bsd-2-clause      | bsd        | bsd ?2(?: ?clause)?|bsd simplified|simplified bsd
bsd-1-clause      | bsd        | bsd 1 clause
mit-0             | mit        | mit 0
cc-by-nc-nd       | cc         | cc by nc nd(?: v)?(?: [1-4] [05])?
cc-by-nc-sa       | cc         | cc by nc sa(?: v)?(?: [1-4] [05])?
cc-by-nc          | cc         | cc by nc(?: v)?(?: [1-4] [05])?
cc-by-nd          | cc         | cc by nd(?: v)?(?: [1-4] [05])?
cc-by-sa          | cc         | cc by sa(?: v)?(?: [1-4] [05])?
cc-by             | cc         | cc by(?: v)? [1-4] [05]
cc-by-sa          | ccbysa     | ccbysa
cc0-1.0           | cc         | cc zero
artistic-2.0      | artistic   | artistic 2(?: 0)?
artistic-1.0      | artistic   | artistic 1(?: 0)?
elastic-2.0       | elv2       | elv2
ms-pl             | ms         | ms pl
ms-rl             | ms         | ms rl
mulan-2           | mulanpsl   | mulanpsl(?: v)? ?2|mulanpsl2
bsd-0-clause      | 0bsd       | 0bsd
""".strip()

#: label, keyword, pattern of a word that means a licence only beside words of licensing.
PLAIN_NAMES = r"""
mit               | mit         | (?:the )?(?:mit|expat)(?: x11)?
apache            | apache      | apache
cc-by             | cc          | cc by
bsd               | bsd         | bsd(?: style)?
isc               | isc         | isc
x11               | x11         | x11
zlib              | zlib        | zlib(?: libpng)?
mpl               | mpl         | mpl
epl               | epl         | epl
bsl-1.0           | boost       | boost
artistic          | artistic    | (?:perl )?artistic
ofl-1.1           | ofl         | (?:sil )?ofl
python-2.0        | psf         | psf(?: 2 0)?|python 2 0
php-3.01          | php         | php(?: 3 01?)?
ruby              | ruby        | ruby
postgresql        | postgresql  | postgresql
curl              | curl        | curl
ntp               | ntp         | ntp
ncsa              | ncsa        | ncsa
openssl           | openssl     | openssl
libpng            | libpng      | libpng(?: 2 0)?
vim               | vim         | vim
json              | json        | json
w3c               | w3c         | w3c
unlicense         | unlicense   | (?:the )?unlicense
beerware          | beerware    | beerware
cecill            | cecill      | cecill(?: [bc])?
creative-commons  | creative    | creative commons
public-domain     | public      | public domain
proprietary       | proprietary | proprietary
""".strip()

#: label, keyword, wording taken from the licence text or its usual notice.
WORDINGS = r"""
mit | obtaining | permission is hereby granted free of charge to any person obtaining a copy
isc | purpose | permission to use copy modify and or distribute this software for any purpose with or without fee
bsd | redistribution | redistribution and use in source and binary forms with or without modification are permitted
bsd-3-clause | endorse | may be used to endorse or promote products derived from this software without specific prior
apache-2.0 | compliance | you may not use this file except in compliance with the license
gpl | redistribute | you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e
gpl | warranty | this program is distributed in the hope that it will be useful but without any warranty
mpl | subject | this source code form is subject to the terms of the mozilla public licen[sc]e
zlib | altered | altered source versions must be plainly marked as such
unlicense | unencumbered | this is free and unencumbered software released into the public domain
public-domain | domain | (?:released into|dedicated to|placed in|is in) the public domain
all-rights-reserved | reserved | all rights reserved
proprietary | proprietary | (?:proprietary and confidential|confidential and proprietary)
proprietary | agreement | end user licen[sc]e agreement
mit | copyright | the above copyright notice and this permission notice shall be included in all copies
mit | noninfringement | warranties of merchantability fitness for a particular purpose and noninfringement
bsd | redistributions | redistributions of source code must retain the above copyright notice
bsd | binary | redistributions in binary form must reproduce the above copyright notice
bsd-4-clause | advertising | all advertising materials mentioning features or use of this software must display
bsd-3-clause | neither | neither the name of .{1,120}? nor the names of its contributors may be used
apache-2.0 | governing | see the license for the specific language governing permissions and limitations under the license
apache-2.0 | contributor | licensed to the apache software foundation asf under one or more contributor license agreements
lgpl | redistribute | you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public licen[sc]e
agpl | redistribute | you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e
gfdl | document | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation licen[sc]e
bsl-1.0 | organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
zlib | misrepresented | the origin of this software must not be misrepresented
perl | perl | (?:under )?the same terms as perl(?: itself)?
beerware | beer | you can buy me a beer in return
cc0-1.0 | waived | has waived all copyright and related or neighboring rights
creative-commons | creativecommons | creativecommons org licenses
cc0-1.0 | creativecommons | creativecommons org publicdomain zero 1 0
proprietary | unauthorized | unauthorized copying of this file via any medium is strictly prohibited
no-warranty | warranty | provided as is without (?:any )?warranty
""".strip()

#: Before a licence name, these words say that the text is under it.
GRANT = (
    r"(?:licen[sc]ed|released|distributed|available|published|provided|made available) "
    r"(?:under|with) (?:the )?(?:terms of )?(?:the )?"
)


class Rule(NamedTuple):
    """A signature; a smaller priority is stronger."""

    label: str
    keyword: str
    pattern: re.Pattern
    priority: int
    weight: float


def _rows(table: str) -> list[list[str]]:
    return [[part.strip() for part in line.split("|", 2)] for line in table.splitlines()]


def signature_rules() -> list[Rule]:
    """Identifiers, grants, wordings, abbreviations and bare names, strongest first."""
    beside = (
        rf"{GRANT}(?:{{0}})|(?:{{0}}) licen[sc]ed|licen[sc]ed? (?:is |under |as |type |name )?(?:the )?(?:{{0}})(?: licen[sc]e)?"
    )
    kinds = (
        (IDENTIFIERS, r"spdx licen[sc]e identifier (?:{})", 1.0),
        (NAMES, GRANT + "(?:{})", 0.95),
        (SHORT_NAMES, beside, 0.95),
        (PLAIN_NAMES, beside, 0.9),
        (WORDINGS, "{}", 0.9),
        (SHORT_NAMES, "(?:{})", 0.8),
        (NAMES, "(?:{})", 0.7),
    )
    rules = []
    for priority, (table, form, weight) in enumerate(kinds):
        for label, keyword, pattern in _rows(table):
            whole = re.compile(rf"(?<![^ ])(?:{form.format(pattern)})(?![^ ])")
            rules.append(Rule(label, keyword, whole, priority, weight))
    return rules


#: Every rule needs one of these somewhere in the text.
GATE = (
    b"licen", b"spdx", b"warrant", b"redistribut", b"permission is", b"permission to", b"public", b"reserved", b"proprietary", b"bsd",
    b"cc0", b"creative", b"commercial", b"exception", b"altered", b"attribution", b"endorse", b"eula",
    b"released", b"distributed", b"available", b"published", b"provided", b"gpl", b"fdl", b"apache", b"asl", b"mpl", b"epl", b"cddl",
    b"eupl", b"cpl", b"cpal", b"apsl", b"afl", b"osl", b"busl", b"sspl", b"lppl", b"ofl", b"qpl", b"rpl", b"cecill", b"bsl", b"npl",
    b"ecl", b"upl", b"odbl", b"wtfpl", b"mit-0", b"cc by", b"cc-by", b"ccby", b"cc zero", b"artistic", b"elv2", b"ms-pl", b"ms-rl",
    b"mulanpsl", b"copyright", b"merchantability", b"advertising", b"misrepresented", b"same terms", b"a beer", b"waived", b"unauthorized",
)


class Detection(NamedTuple):
    start: int
    end: int
    label: str
    weight: float


class IntervalCover:
    """Accepted intervals, by start; answers whether a new one lies inside any of them."""

    def __init__(self):
        self.starts: list[int] = []
        self.ends: list[int] = []

    def add(self, start: int, end: int) -> bool:
        """Accept the interval unless an accepted one contains it."""
        at = bisect_right(self.starts, start)
        if at and self.ends[at - 1] >= end:
            return False
        self.starts.insert(at, start)
        self.ends.insert(at, max(end, self.ends[at - 1] if at else 0))
        for i in range(at + 1, len(self.ends)):
            if self.ends[i] >= end:
                break
            self.ends[i] = end
        return True


def detect(words: str, rules: list[Rule]) -> list[Detection]:
    """Detections over space-joined words, by word number, without those inside stronger ones."""
    hits = [
        (rule.priority, hit.start() - hit.end(), hit.start(), hit.end(), rule)
        for rule in rules if rule.keyword in words for hit in rule.pattern.finditer(words)
    ]
    kept: list[tuple[int, int, Rule]] = []
    reach = IntervalCover()
    for _, _, start, end, rule in sorted(hits, key=lambda h: h[:4]):
        if reach.add(start, end):
            kept.append((start, end, rule))
    return [
        Detection(words.count(" ", 0, a), words.count(" ", 0, b) + 1, rule.label, rule.weight) for a, b, rule in sorted(kept, key=lambda k: k[:2])
    ]


def phrase_starts(words: str, phrase: str) -> list[int]:
    """Word numbers at which the words of ``phrase`` stand one after the other."""
    return [words.count(" ", 0, hit.start()) for hit in re.finditer(rf"(?<![^ ])(?={re.escape(phrase)}(?![^ ]))", words)]


def scan(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Per row of (doc_id, text): word count, exact phrases, and the detections as spans of words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels array<string>, "
        "detections array<struct<start:long,end:long,label:string,weight:double>>"
    )
    gate = re.compile(b"|".join(map(re.escape, sorted({*GATE, *(p.split()[-1].encode() for p in phrases)}))))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = signature_rules()
        for batch in batches:
            counts, found = [np.zeros(0, np.int64)], []
            for texts in tb.slices(batch.column(1)):
                counts.append(np.diff(tb.spans(texts, WORD[texts.data])[2]))
                lowered = tb.LOWER[texts.data].tobytes()
                for i in range(len(texts)):
                    a, b = int(texts.offsets[i]), int(texts.offsets[i + 1])
                    if not gate.search(lowered, a, b):
                        found.append((0, None, None, [], []))
                        continue
                    words = b" ".join(WORD_PATTERN.findall(lowered, a, b)).decode("utf-8", "replace")
                    starts = {p: phrase_starts(words, p) for p in phrases}
                    every = [s for some in starts.values() for s in some]
                    labels = sorted({phrases[p] for p, some in starts.items() if some})
                    found.append((
                        len(every), min(every, default=None), max(every, default=None), labels,
                        [d._asdict() for d in detect(words, rules)],
                    ))
            columns = [batch.column(0), pa.array(np.concatenate(counts), pa.int64())]
            types = [
                pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.string()),
                pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("weight", pa.float64())])),
            ]
            columns += [pa.array([f[i] for f in found], t) for i, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays(
                columns, names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "detections"]
            )

    return docs.select("doc_id", "text").mapInArrow(look, schema)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, where its notices stand, and how sure the strongest one is."""
    return scan(read_table(spark, data_dir, "documents", "doc_id", "text")).selectExpr(
        "doc_id", "n_words", "n_base", "first_word", "last_word", "array_join(base_labels, ',') AS base_labels",
        "array_join(array_sort(array_union(base_labels, transform(detections, d -> d.label))), ',') AS labels",
        "greatest(if(n_base > 0, 0.7D, 0D), coalesce(array_max(transform(detections, d -> d.weight)), 0D)) AS score",
    )
