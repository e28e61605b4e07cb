"""Signatures of software and content licences.

One rule per line: label | priority (1 to 99) | keyword | pattern. Patterns are
regular expressions over a text reduced to lower-case words with single blanks between
them; a pattern starts and ends at word borders. The keyword is a word or phrase that
every match contains, so a text without it skips the rule. Longer, more specific wording
has the higher priority. Rules marked ``base`` name the licence outright.
"""

from __future__ import annotations

BASE_RULES = """
gpl | 60 | gnu general public license | gnu general public license
apache | 60 | apache license | apache license
cc-by | 60 | cc by | cc by
mit | 60 | mit license | mit license
"""

GNU_RULES = """
gpl-1.0 | 80 | general public license | gnu general public license version 1( 0)?
gpl-2.0 | 80 | general public license | gnu general public license (as published by the free software foundation )?(version |v)2( 0)?
gpl-2.0-or-later | 85 | general public license | gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-2.0-only | 85 | general public license | gnu general public license version 2 only
gpl-3.0 | 80 | general public license | gnu general public license (as published by the free software foundation )?(version |v)3( 0)?
gpl-3.0-or-later | 85 | general public license | gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-3.0-only | 85 | general public license | gnu general public license version 3 only
gpl-2.0 | 70 | gpl | (gnu )?gpl (version |v)?2( 0)?
gpl-2.0 | 70 | gplv2 | gplv2
gpl-2.0-or-later | 75 | gpl 2 0 | gpl 2 0 or later
gpl-2.0-only | 75 | gpl 2 0 only | gpl 2 0 only
gpl-3.0 | 70 | gpl | (gnu )?gpl (version |v)?3( 0)?
gpl-3.0 | 70 | gplv3 | gplv3
gpl-3.0-or-later | 75 | gpl 3 0 | gpl 3 0 or later
gpl-3.0-only | 75 | gpl 3 0 only | gpl 3 0 only
gpl | 50 | under the gpl | (licensed|released|distributed|available) under the gpl
gpl-classpath-exception | 88 | classpath exception | (gpl 2 0 with |with the )?classpath exception( 2 0)?
gpl-linking-exception | 88 | linking this library statically | linking this library statically or dynamically with other modules is making a combined work
gpl-font-exception | 88 | embed this font | create a document which uses this font and embed this font
lgpl | 65 | lesser general public license | gnu lesser general public license
lgpl | 65 | library general public license | gnu library general public license
lgpl-2.0 | 82 | library general public license | gnu library general public license (version |v)2( 0)?
lgpl-2.1 | 82 | lesser general public license | gnu lesser general public license (as published by the free software foundation )?(version |v)2 1
lgpl-2.1-or-later | 86 | lesser general public license | gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-3.0 | 82 | lesser general public license | gnu lesser general public license (as published by the free software foundation )?(version |v)3( 0)?
lgpl-3.0-or-later | 86 | lesser general public license | gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1 | 72 | lgpl | (gnu )?lgpl (version |v)?2 1
lgpl-2.1 | 72 | lgplv2 | lgplv2( 1)?
lgpl-3.0 | 72 | lgpl | (gnu )?lgpl (version |v)?3( 0)?
lgpl-3.0 | 72 | lgplv3 | lgplv3
agpl | 65 | affero general public license | (gnu )?affero general public license
agpl-1.0 | 82 | affero general public license | affero general public license version 1( 0)?
agpl-3.0 | 82 | affero general public license | gnu affero general public license (as published by the free software foundation )?(version |v)3( 0)?
agpl-3.0-or-later | 86 | affero general public license | gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0 | 72 | agpl | (gnu )?agpl (version |v)?3( 0)?
agpl-3.0 | 72 | agplv3 | agplv3
gfdl | 65 | free documentation license | gnu free documentation license
gfdl-1.1 | 82 | free documentation license | gnu free documentation license version 1 1
gfdl-1.2 | 82 | free documentation license | gnu free documentation license version 1 2
gfdl-1.3 | 82 | free documentation license | gnu free documentation license version 1 3
gfdl | 55 | gfdl | (gnu )?gfdl
gfdl-no-invariants | 84 | no invariant sections | with no invariant sections no front cover texts and no back cover texts
"""

PERMISSIVE_RULES = """
apache-1.0 | 80 | apache license | apache license version 1 0
apache-1.1 | 80 | apache | apache (software )?license version 1 1
apache-2.0 | 80 | apache license | apache license (version |v)?2( 0)?
apache-2.0 | 90 | you may not use this file except in compliance | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | 75 | apache 2 0 | apache 2 0
apache-1.1 | 75 | apache software license | apache software license
apache-2.0 | 85 | www apache org licenses | (http |https )?www apache org licenses license 2 0( txt| html)?
llvm-exception | 88 | llvm | (apache 2 0 with )?llvm exceptions?
mit | 90 | permission is hereby granted free of charge | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | 70 | the mit | (licensed|released|distributed|available) under the (terms of the )?mit( license| licence)?
mit | 65 | mit licence | mit licence
mit | 70 | opensource org licenses mit | opensource org licenses mit( license)?( php)?
mit-0 | 75 | mit no attribution | mit no attribution( license)?
mit-x11 | 70 | mit x11 | mit x11( license)?
x11 | 68 | x11 license | x11 license
x11-distribute | 80 | x consortium | except as contained in this notice the name of the x consortium shall not be used
expat | 65 | expat license | expat license
bsd-2-clause | 75 | bsd | (2 clause bsd|bsd 2 clause)( license)?
bsd-2-clause | 75 | simplified bsd | simplified bsd( license)?
bsd-2-clause | 75 | freebsd license | freebsd license
bsd-3-clause | 75 | bsd | (3 clause bsd|bsd 3 clause)( license)?
bsd-3-clause | 75 | new bsd | new bsd( license)?
bsd-3-clause | 75 | modified bsd | modified bsd( license)?
bsd-4-clause | 75 | bsd | (4 clause bsd|bsd 4 clause)( license)?
bsd-4-clause | 75 | original bsd | original bsd( license)?
bsd-3-clause | 92 | endorse or promote products | (neither the name of|the name of) ([^ ]+ ){1,14}may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | 92 | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledgement
bsd | 88 | redistribution and use in source and binary forms | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd | 60 | bsd license | bsd license
bsd | 60 | bsd style | bsd style( license)?
bsd-0-clause | 75 | 0bsd | 0bsd
bsd-0-clause | 75 | zero clause bsd | zero clause bsd( license)?
bsd-patent | 75 | bsd 2 clause patent | bsd 2 clause patent
isc | 75 | isc license | isc license
isc | 90 | permission to use copy modify and | permission to use copy modify and (or )?distribute this software for any purpose with or without fee is hereby granted
zlib | 75 | zlib license | zlib license
zlib | 90 | provided as is without any express or implied | this software is provided as is without any express or implied warranty in no event will the authors be held liable
libpng | 75 | libpng license | (zlib )?libpng license( version 2)?
boost-1.0 | 80 | boost software license | boost software license( version 1 0)?
boost-1.0 | 75 | bsl 1 0 | bsl 1 0
unlicense | 92 | free and unencumbered software | this is free and unencumbered software released into the public domain
unlicense | 75 | unlicense | (the )?unlicense
wtfpl | 75 | wtfpl | wtfpl
wtfpl | 80 | want to public license | do what the fuck you want to public license
beerware | 80 | beer ware license | (the )?beer ware license
postgresql | 80 | postgresql license | postgresql license
python-2.0 | 80 | python software foundation license | python software foundation license( version 2)?
psf | 75 | psf license | psf license( agreement)?
ncsa | 80 | ncsa open source license | (university of illinois )?ncsa open source license
artistic-1.0 | 80 | artistic license | artistic license 1 0
artistic-2.0 | 80 | artistic license | artistic license (version )?2( 0)?
artistic | 60 | artistic license | artistic license
perl | 80 | same terms as perl | under the same terms as perl( itself)?
ruby | 75 | ruby license | ruby license
php-3.01 | 75 | php license | php license( version 3 01)?
zend-2.0 | 75 | zend engine license | zend engine license
openssl | 75 | openssl license | openssl license
ssleay | 80 | openssl toolkit | this product includes software developed by the openssl project for use in the openssl toolkit
curl | 75 | curl license | curl license
hpnd | 75 | historical permission notice | historical permission notice and disclaimer
ofl-1.0 | 80 | sil open font license | sil open font license version 1 0
ofl-1.1 | 80 | sil open font license | sil open font license version 1 1
ofl | 65 | open font license | (sil )?open font license
ubuntu-font | 80 | ubuntu font licence | ubuntu font licence( version 1 0)?
unicode-dfs | 80 | unicode license | unicode license( agreement)?
icu | 75 | icu license | icu license
ijg | 80 | independent jpeg group | this software is based in part on the work of the independent jpeg group
freetype | 80 | freetype license | (the )?freetype license
w3c | 80 | w3c software | w3c software (notice and |and document )?(notice and )?license
blueoak-1.0.0 | 80 | blue oak model license | blue oak model license( 1 0 0)?
upl-1.0 | 80 | universal permissive license | universal permissive license( v1 0| version 1 0)?
afl-3.0 | 80 | academic free license | academic free license (version |v )?3 0
afl | 65 | academic free license | academic free license
ecl-2.0 | 80 | educational community license | educational community license( version 2 0)?
vim | 75 | vim license | vim license
tcl | 75 | tcl tk license | tcl tk license
json | 85 | good not evil | the software shall be used for good not evil
mulan-2.0 | 80 | mulan permissive | mulan permissive software license( v2| version 2)?
bzip2 | 75 | bzip2 license | bzip2 license
"""

COPYLEFT_RULES = """
mpl-1.0 | 80 | mozilla public license | mozilla public license (version |v )?1 0
mpl-1.1 | 80 | mozilla public license | mozilla public license (version |v )?1 1
mpl-2.0 | 80 | mozilla public license | mozilla public license (version |v )?2( 0)?
mpl | 65 | mozilla public license | mozilla public license
mpl-2.0 | 90 | this source code form | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0 | 72 | mpl 2 0 | mpl 2 0
mpl-1.1 | 72 | mpl 1 1 | mpl 1 1
epl-1.0 | 80 | eclipse public license | eclipse public license (version |v )?1( 0)?
epl-2.0 | 80 | eclipse public license | eclipse public license (version |v )?2( 0)?
epl | 65 | eclipse public license | eclipse public license
edl-1.0 | 75 | eclipse distribution license | eclipse distribution license( v 1 0)?
cddl-1.0 | 80 | common development and distribution license | common development and distribution license( cddl)?( version)?( 1 0)?
cddl-1.1 | 82 | cddl | cddl (version )?1 1
cddl | 60 | cddl | cddl
cpl-1.0 | 80 | common public license | common public license( version 1 0)?
ipl-1.0 | 80 | ibm public license | ibm public license( version 1 0)?
eupl-1.1 | 80 | european union public licence | european union public licence (version |v )?1 1
eupl-1.2 | 80 | european union public licence | european union public licence (version |v )?1 2
eupl | 65 | european union public licence | european union public licence
eupl | 60 | eupl | eupl( 1 [12])?
osl-3.0 | 80 | open software license | open software license (version |v )?3 0
osl | 65 | open software license | open software license
qpl-1.0 | 80 | q public license | q public license( version 1 0)?
apsl-2.0 | 80 | apple public source license | apple public source license( version 2 0)?
sissl | 80 | sun industry standards source license | sun industry standards source license
spl-1.0 | 80 | sun public license | sun public license( version 1 0)?
npl-1.1 | 80 | netscape public license | netscape public license( version 1 1)?
ms-pl | 80 | microsoft public license | microsoft public license( ms pl)?
ms-rl | 80 | microsoft reciprocal license | microsoft reciprocal license( ms rl)?
cecill-2.1 | 80 | cecill | cecill (free software license agreement )?(version )?2 1
cecill-b | 80 | cecill b | cecill b
cecill-c | 80 | cecill c | cecill c
cecill | 60 | cecill | cecill
sleepycat | 80 | sleepycat license | sleepycat license
cpal-1.0 | 80 | common public attribution license | common public attribution license( version 1 0)?
rpl-1.5 | 80 | reciprocal public license | reciprocal public license( 1 5)?
lppl-1.3 | 80 | latex project public license | latex project public license( version 1 3[abc]?| 1 3[abc]?)?
lppl | 60 | lppl | lppl
cern-ohl | 80 | cern open hardware licence | cern open hardware licence( version 2)?
gust-font | 75 | gust font license | gust font license
"""

SOURCE_AVAILABLE_RULES = """
sspl-1.0 | 80 | server side public license | server side public license( version 1| v1)?
busl-1.1 | 80 | business source license | business source license( version 1 1| 1 1)?
elastic-2.0 | 80 | elastic license | elastic license( version 2 0| 2 0)?
commons-clause | 80 | commons clause | commons clause( license condition)?( version 1 0| v1 0)?
polyform-noncommercial | 80 | polyform noncommercial | polyform noncommercial license( 1 0 0)?
polyform-small-business | 80 | polyform small business | polyform small business license( 1 0 0)?
openrail | 75 | openrail | (creativeml |bigscience )?openrail( m)?( license)?
rail | 75 | responsible ai | responsible ai licenses?
shareware | 50 | shareware | this (software|program) is shareware
freeware | 50 | freeware | this (software|program) is freeware
proprietary | 70 | proprietary and confidential | (this [^ ]+ is )?proprietary and confidential
proprietary | 70 | unauthorized copying | unauthorized copying of this file via any medium is strictly prohibited
all-rights-reserved | 40 | all rights reserved | all rights reserved
"""

CONTENT_RULES = """
cc0-1.0 | 80 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | 85 | creative commons | creative commons (cc0|zero)( 1 0)?( universal)?( public domain dedication)?
cc-pdm-1.0 | 80 | public domain mark | (creative commons )?public domain mark( 1 0)?
cc-pddc | 80 | public domain dedication | public domain dedication and certification
public-domain | 60 | public domain | (released into|dedicated to|placed in|is in) the public domain
cc | 45 | creative commons | creative commons licen[sc]e
cc | 45 | creativecommons org | (http |https )?creativecommons org licenses
odbl-1.0 | 80 | open database license | open database license( odbl)?( v1 0| 1 0)?
odc-by-1.0 | 80 | open data commons attribution | open data commons attribution license( v1 0)?
pddl-1.0 | 80 | public domain dedication and license | (open data commons )?public domain dedication and license( pddl)?
cdla-permissive | 80 | community data license agreement | community data license agreement permissive( version)?( [12] 0)?
cdla-sharing | 80 | community data license agreement | community data license agreement sharing( version)?( 1 0)?
ogl-uk | 80 | open government licence | open government licence( v?[123] 0)?
ogl-canada | 82 | open government licence | open government licence canada( 2 0)?
etalab | 80 | licence ouverte | (etalab )?licence ouverte( 2 0)?
iodl-2.0 | 80 | italian open data license | italian open data license( v2 0| 2 0)?
dl-de-by-2.0 | 80 | datenlizenz deutschland | datenlizenz deutschland namensnennung( version)?( 2 0)?
dl-de-zero-2.0 | 80 | datenlizenz deutschland | datenlizenz deutschland zero( version)?( 2 0)?
free-art-1.3 | 80 | free art license | free art license( 1 3)?
free-art-1.3 | 80 | licence art libre | licence art libre( 1 3)?
gutenberg | 80 | project gutenberg license | project gutenberg license
opl-1.0 | 80 | open publication license | open publication license( v1 0| version 1 0)?
"""

# Creative Commons variants: short code -> wording of the long name.
CC_VARIANTS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nd": "attribution no ?deriv(ative)?s",
    "by nc": "attribution non ?commercial",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(ative)?s",
}
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")


def _parsed(table: str) -> list[tuple[str, int, str, str]]:
    rows = [[part.strip() for part in line.split(" | ", 3)] for line in table.strip().splitlines()]
    return [(label, int(priority), keyword, pattern) for label, priority, keyword, pattern in rows]


def _creative_commons() -> list[tuple[str, int, str, str]]:
    """Short and long form of every variant, without and with each version."""
    rules = []
    for i, (code, name) in enumerate(CC_VARIANTS.items()):
        label = "cc-" + code.replace(" ", "-")
        if code != "by":
            rules.append((label, 70 + i, "cc " + code, "cc " + code))
        rules.append((label, 70 + i, "creative commons attribution", f"creative commons {name}"))
        for v in CC_VERSIONS:
            full = f"{label}-{v.replace(' ', '.')}"
            rules.append((full, 80 + i, f"cc {code} {v}", f"cc {code} {v}"))
            rules.append((full, 80 + i, "creative commons attribution", f"creative commons {name} {v}( international| unported| generic)?"))
    return rules


def base_rules() -> list[tuple[str, int, str, str]]:
    """The four phrases that name a licence outright."""
    return _parsed(BASE_RULES)


def more_rules() -> list[tuple[str, int, str, str]]:
    """All other signatures."""
    tables = (GNU_RULES, PERMISSIVE_RULES, COPYLEFT_RULES, SOURCE_AVAILABLE_RULES, CONTENT_RULES)
    return [r for t in tables for r in _parsed(t)] + _creative_commons()
