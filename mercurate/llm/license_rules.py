"""Signatures of licence notices, names and general copyright statements.

A line reads ``label strength keywords: pattern``. Patterns see a text as
lower-case words with one space between them, without punctuation. A rule is
tried only in texts that have one of its keywords (split by ``/``). ``#2.0``
stands for a version number as people write it: "version 2.0", "v2.0" or "2.0".
Strengths: 3 a licence's own sentences or its identifier, 2 a licence with its
version, 1 a licence family, 0 a general statement on rights. Where two rules
of equal strength find the same words, the upper one counts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

SIGNATURES = """
apache-2.0 3 apache: licensed under the apache license #2.0 the license you may not use this (?:file|work) except in compliance with the license
apache-2.0 3 apache: apache license version 2 0 january 2004
apache-2.0 3 apache: you may obtain a copy of the license at https? www apache org licenses license 2 0
apache-1.1 3 apache: this product includes software developed by the apache software foundation https? www apache org
apache-1.0 3 apache: this product includes software developed by the apache group for use in the apache http server project
mit 3 restriction: permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit 3 merchantability: the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement
mit-0 3 sublicense: to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so the software is provided
isc 3 permission: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice
0bsd 3 permission: permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided
bsd-3-clause 3 endorse: neither the name of (?:[^ ]+ ){1,12}nor the names of its contributors may be used to endorse or promote products
bsd-3-clause-clear 3 patent: no express or implied licenses to any party s patent rights are granted by this license
bsd-4-clause 3 advertising: all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-2-clause 3 redistributions: redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution
bsd-source-code 3 redistributions: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer
gpl-3.0-or-later 3 gnu: gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version
gpl-2.0-or-later 3 gnu: gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version
gpl-1.0-or-later 3 gnu: gnu general public license as published by the free software foundation either version 1 or at your option any later version
gpl-3.0-only 3 gnu: gnu general public license as published by the free software foundation version 3
gpl-2.0-only 3 gnu: gnu general public license as published by the free software foundation version 2
gpl-3.0 3 gnu: gnu general public license version 3 29 june 2007
gpl-2.0 3 gnu: gnu general public license version 2 june 1991
agpl-3.0-or-later 3 affero: gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version
agpl-3.0 3 affero: gnu affero general public license version 3 19 november 2007
lgpl-3.0-or-later 3 lesser: gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version
lgpl-2.1-or-later 3 lesser: gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version
lgpl-2.1 3 lesser: gnu lesser general public license version 2 1 february 1999
lgpl-2.0-or-later 3 library: gnu library general public license as published by the free software foundation either version 2 of the license or at your option any later version
gfdl-1.3-or-later 3 documentation: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 3 or any later version
gfdl-1.2-or-later 3 documentation: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 2 or any later version
gfdl-1.1-or-later 3 documentation: permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license version 1 1 or any later version
mpl-2.0 3 mozilla: this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 3 mozilla: the contents of this file are subject to the mozilla public license version 1 1
mpl-1.0 3 mozilla: the contents of this file are subject to the mozilla public license version 1 0
epl-2.0 3 eclipse: this program and the accompanying materials are made available under the terms of the eclipse public license (?:v |version )?2 0
epl-1.0 3 eclipse: this program and the accompanying materials are made available under the terms of the eclipse public license v1 0
cddl-1.0 3 distribution: the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0 3 boost: distributed under the boost software license version 1 0
bsl-1.0 3 permission: permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
zlib 3 misrepresented: the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib 3 damages: in no event will the authors be held liable for any damages arising from the use of this software
unlicense 3 unencumbered: this is free and unencumbered software released into the public domain
wtfpl 3 fuck: you just do what the fuck you want to
beerware 3 beer: if we meet some day and you think this stuff is worth it you can buy me a beer in return
json 3 evil: the software shall be used for good not evil
postgresql 3 permission: permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
hpnd 3 permission: permission to use copy modify and distribute this software and its documentation for any purpose (?:and )?without fee is hereby granted provided that the above copyright notice
w3c 3 licensee: by obtaining using and or copying this work you the licensee agree that you have read understood and will comply with the following terms
ofl-1.1 3 sil: this font software is licensed under the sil open font license version 1 1
artistic-2.0 3 redistributed: this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
python-2.0 3 python: psf is making python available to licensee on an as is basis
openssl 3 openssl: this product includes software developed by the openssl project for use in the openssl toolkit
ncsa 3 disclaimers: redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimers
ms-pl 3 accept: if you use the software you accept this license if you do not accept the license do not use the software
eupl-1.2 3 eupl: licensed under the eupl version 1 2
cc0-1.0 3 waived: to the extent possible under law (?:[^ ]+ ){1,12}waived all copyright and related or neighboring rights
cc-public-domain-mark-1.0 3 free: this work (?:[^ ]+ ){0,12}is free of known copyright restrictions
busl-1.1 3 licensor: the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
sspl-1.0 3 service: if you make the functionality of the program or a modified version available to third parties as a service
cc-by-nc-nd 2 cc/creative: (?:cc|creative commons) (?:by nc nd|attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?)(?: #4.0| #3.0| #2.5| #2.0| #1.0)?(?: international| unported| generic)?
cc-by-nc-sa 2 cc/creative: (?:cc|creative commons) (?:by nc sa|attribution non ?commercial share ?alike)(?: #4.0| #3.0| #2.5| #2.0| #1.0)?(?: international| unported| generic)?
cc-by-nc 2 cc/creative: (?:cc|creative commons) (?:by nc|attribution non ?commercial)(?: #4.0| #3.0| #2.5| #2.0| #1.0)?(?: international| unported| generic)?
cc-by-nd 2 cc/creative: (?:cc|creative commons) (?:by nd|attribution no ?deriv(?:ative)?s?(?: works)?)(?: #4.0| #3.0| #2.5| #2.0| #1.0)?(?: international| unported| generic)?
cc-by-sa 2 cc/creative: (?:cc|creative commons) (?:by sa|attribution share ?alike)(?: #4.0| #3.0| #2.5| #2.0| #1.0)?(?: international| unported| generic)?
cc-by-4.0 2 cc/creative: (?:cc|creative commons) (?:by|attribution) #4.0(?: international)?
cc-by-3.0 2 cc/creative: (?:cc|creative commons) (?:by|attribution) #3.0(?: unported)?
cc-by-2.5 2 cc/creative: (?:cc|creative commons) (?:by|attribution) #2.5(?: generic)?
cc-by-2.0 2 cc/creative: (?:cc|creative commons) (?:by|attribution) #2.0(?: generic)?
cc-by-1.0 2 cc/creative: (?:cc|creative commons) (?:by|attribution) #1.0(?: generic)?
cc0-1.0 2 cc0: cc0(?: #1.0)?(?: universal)?
cc0-1.0 2 creative: creative commons zero(?: #1.0)?(?: universal)?
cc-by-nc-nd 2 creativecommons: creativecommons org licenses by nc nd
cc-by-nc-sa 2 creativecommons: creativecommons org licenses by nc sa
cc-by-nc 2 creativecommons: creativecommons org licenses by nc
cc-by-nd 2 creativecommons: creativecommons org licenses by nd
cc-by-sa 2 creativecommons: creativecommons org licenses by sa
cc-by 2 creativecommons: creativecommons org licenses by
cc0-1.0 2 creativecommons: creativecommons org publicdomain zero 1 0
apache-2.0 2 apache: apache(?: software)? (?:license|licence|public license)(?: #2.0| #2)
apache-1.1 2 apache: apache(?: software)? (?:license|licence) #1.1
apache-1.0 2 apache: apache(?: software)? (?:license|licence) #1.0
apache-2.0 2 apache: apache #2.0
apache-2.0 2 asl: asl #2.0
agpl-3.0 2 affero: (?:gnu )?affero (?:general public license|gpl)(?: #3.0| #3)
agpl-1.0 2 affero: affero general public license #1.0
agpl-3.0 2 agpl/agplv3: (?:gnu )?(?:agplv3|agpl #3.0|agpl #3)
lgpl-3.0 2 lesser: (?:gnu )?lesser (?:general public license|gpl)(?: #3.0| #3)
lgpl-2.1 2 lesser: (?:gnu )?lesser (?:general public license|gpl) #2.1
lgpl-2.0 2 library: (?:gnu )?library (?:general public license|gpl)(?: #2.0| #2)
lgpl-3.0 2 lgpl/lgplv3: (?:gnu )?(?:lgplv3|lgpl #3.0|lgpl #3)
lgpl-2.1 2 lgpl/lgplv2: (?:gnu )?(?:lgplv2 1|lgpl #2.1)
lgpl-2.0 2 lgpl/lgplv2: (?:gnu )?(?:lgplv2|lgpl #2.0|lgpl #2)
gpl-3.0-or-later 2 general: general public license(?: #3.0| #3) or (?:any )?later
gpl-2.0-or-later 2 general: general public license(?: #2.0| #2) or (?:any )?later
gpl-3.0 2 general: (?:gnu )?general public license(?: #3.0| #3)
gpl-2.0 2 general: (?:gnu )?general public license(?: #2.0| #2)
gpl-1.0 2 general: (?:gnu )?general public license(?: #1.0| #1)
gpl-3.0 2 gpl/gplv3: (?:gnu )?(?:gplv3|gpl #3.0|gpl #3)
gpl-2.0 2 gpl/gplv2: (?:gnu )?(?:gplv2|gpl #2.0|gpl #2)
gfdl-1.3 2 documentation: (?:gnu )?free documentation license #1.3
gfdl-1.2 2 documentation: (?:gnu )?free documentation license #1.2
gfdl-1.1 2 documentation: (?:gnu )?free documentation license #1.1
mpl-2.0 2 mozilla: mozilla public license(?: #2.0| #2)
mpl-1.1 2 mozilla: mozilla public license #1.1
mpl-1.0 2 mozilla: mozilla public license #1.0
mpl-2.0 2 mpl: mpl #2.0
mpl-1.1 2 mpl: mpl #1.1
epl-2.0 2 eclipse: eclipse public license #2.0
epl-1.0 2 eclipse: eclipse public license #1.0
edl-1.0 2 eclipse: eclipse distribution license #1.0
epl-2.0 2 epl: epl #2.0
epl-1.0 2 epl: epl #1.0
cddl-1.1 2 cddl/distribution: (?:cddl|common development and distribution license) #1.1
cddl-1.0 2 cddl/distribution: (?:cddl|common development and distribution license) #1.0
cpl-1.0 2 common: common public license #1.0
cpal-1.0 2 attribution: common public attribution license #1.0
ipl-1.0 2 ibm: ibm public license #1.0
apsl-2.0 2 apple: apple public source license #2.0
nasa-1.3 2 nasa: nasa open source agreement #1.3
osl-3.0 2 open: open software license #3.0
afl-3.0 2 academic: academic free license #3.0
afl-2.1 2 academic: academic free license #2.1
artistic-2.0 2 artistic: artistic license(?: #2.0| #2)
artistic-1.0 2 artistic: artistic license #1.0
bsl-1.0 2 boost: boost (?:software )?license #1.0
busl-1.1 2 business: business source license #1.1
sspl-1.0 2 server: server side public license #1
elastic-2.0 2 elastic: elastic license #2.0
polyform-noncommercial-1.0.0 2 polyform: polyform non ?commercial license
polyform-small-business-1.0.0 2 polyform: polyform small business license
eupl-1.2 2 eupl/european: (?:eupl|european union public licen[cs]e) #1.2
eupl-1.1 2 eupl/european: (?:eupl|european union public licen[cs]e) #1.1
cecill-2.1 2 cecill: cecill #2.1
cecill-2.0 2 cecill: cecill #2.0
cecill-b 2 cecill: cecill b
cecill-c 2 cecill: cecill c
ofl-1.1 2 font: (?:sil )?open font license #1.1
odbl-1.0 2 odbl/database: (?:odbl|open data commons open database license|open database license)(?: #1.0)?
odc-by-1.0 2 odc/commons: (?:odc by|open data commons attribution license)(?: #1.0)?
pddl-1.0 2 pddl/dedication: (?:pddl|open data commons public domain dedication and license)(?: #1.0)?
ogl-uk-3.0 2 government: open government licen[cs]e #3.0
ogl-uk-2.0 2 government: open government licen[cs]e #2.0
ogl-uk-1.0 2 government: open government licen[cs]e #1.0
ogl-canada-2.0 2 canada: open government licen[cs]e canada
etalab-2.0 2 licence: (?:licence ouverte|open licence) (?:etalab )?#2.0
dl-de-by-2.0 2 datenlizenz: datenlizenz deutschland namensnennung #2.0
dl-de-zero-2.0 2 datenlizenz: datenlizenz deutschland zero #2.0
cdla-permissive-2.0 2 data: community data license agreement permissive #2.0
cdla-permissive-1.0 2 data: community data license agreement permissive #1.0
cdla-sharing-1.0 2 data: community data license agreement sharing #1.0
bsd-4-clause 2 bsd: bsd 4 clause|4 clause bsd|original bsd license
bsd-3-clause-clear 2 bsd: bsd 3 clause clear
bsd-3-clause 2 bsd: bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd license
bsd-2-clause 2 bsd/freebsd: bsd 2 clause|2 clause bsd|simplified bsd license|freebsd license
0bsd 2 0bsd/bsd: 0bsd|zero clause bsd
mulanpsl-2.0 2 mulan: mulan psl #2|mulan permissive software license #2
openrail-m 2 openrail/rail: (?:creativeml )?open ?rail m
bigscience-rail-1.0 2 rail: bigscience rail license #1.0
llama-community 2 llama: llama (?:[0-9] ){0,2}community license(?: agreement)?
gemma-terms 2 gemma: gemma terms of use
mit-0 2 mit: mit 0|mit no attribution
mit 1 mit: (?:the )?mit licen[cs]e
mit 1 mit: (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:terms of the )?mit(?: licen[cs]e)?
mit 1 x11: x11 license
mit 1 expat: expat license
isc 1 isc: isc license
apache 1 apache: apache(?: software)? licen[cs]e
bsd 1 bsd: bsd(?: style)? licen[cs]e
agpl 1 agpl/affero: agpl|affero general public license
lgpl 1 lgpl/lesser/library: lgpl|(?:lesser|library) general public license
gpl 1 gpl/gnu: (?:gnu )?gpl|gnu (?:general )?public license
gfdl 1 gfdl/documentation: gfdl|gnu free documentation license
mpl 1 mozilla: mozilla public license
epl 1 eclipse: eclipse public license
cddl 1 cddl/distribution: cddl|common development and distribution license
artistic 1 artistic: (?:perl )?artistic license
bsl-1.0 1 boost: boost software license
zlib 1 zlib: zlib(?: libpng)? license
wtfpl 1 wtfpl: wtfpl
unlicense 1 unlicense: (?:the )?unlicense
postgresql 1 postgresql: postgresql license
python-2.0 1 python/psf: (?:python software foundation|psf) license
php-3.01 1 php: php license
ruby 1 ruby: ruby license
vim 1 vim: vim license
openssl 1 openssl: openssl license
ncsa 1 ncsa: (?:university of illinois )?ncsa open source license
ms-pl 1 microsoft: microsoft public license
ms-rl 1 microsoft: microsoft reciprocal license
upl-1.0 1 universal: universal permissive license
ofl 1 font: open font license
eupl 1 eupl/european: eupl|european union public licen[cs]e
cecill 1 cecill: licence cecill|cecill license
cc-by 1 cc/creative: cc by|creative commons attribution
cc 1 creative: creative commons(?: licen[cs]e)?
cc 1 creativecommons: creativecommons org
ogl 1 government: open government licen[cs]e
etalab 1 ouverte: licence ouverte
public-domain 1 domain: (?:released (?:in)?to|placed in|dedicated to|in) the public domain
public-domain 1 gemeinfrei/gemeinfreie/gemeinfreies/gemeinfreier: gemeinfrei(?:es|er|e)?
public-domain 1 domaine: (?:dans|tomb[^ ]+ dans) le domaine public
public-domain 1 dominio: (?:en|de) (?:el )?dominio público
proprietary 0 proprietary: proprietary and confidential|confidential and proprietary
no-redistribution 0 reproduced/redistributed/rewritten: (?:may|must|shall) not be (?:published broadcast rewritten or redistributed|reproduced(?: or distributed)?|redistributed)
no-redistribution 0 permission: (?:without|except with) (?:the )?(?:prior |express )*written permission of the (?:publisher|author|copyright (?:holder|owner))
reserved 0 rechte: alle rechte vorbehalten
reserved 0 droits: tous droits réservés
reserved 0 derechos: todos los derechos reservados
copyright 0 copyright: copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])*
noncommercial 0 commercial/noncommercial: (?:for )?non ?commercial (?:use|purposes) only
"""

#: Phrases that are reported wherever they stand, whatever else is found there.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


class Rule(NamedTuple):
    """A compiled signature; ``always`` exempts its places from suppression."""

    label: str
    strength: int
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]
    always: bool = False


def _version(number: re.Match[str]) -> str:
    return r"(?:(?:version|ver|v) |v)?" + number[1].replace(".", " ")


def _compiled(pattern: str) -> re.Pattern[bytes]:
    return re.compile(f"(?<= )(?:{re.sub(r'#([0-9.]*[0-9])', _version, pattern)})(?= )".encode())


def license_rules(signatures: str = SIGNATURES, phrases: dict[str, str] = PHRASES) -> list[Rule]:
    """The rules in the order in which they take precedence.

    Besides the signatures and phrases, every label's own identifier counts
    where it follows "license identifier", as in the head of source files.
    """
    rules = []
    for line in filter(None, signatures.splitlines()):
        head, pattern = line.split(": ", 1)
        label, strength, keywords = head.split(" ")
        rules.append(Rule(label, int(strength), tuple(k.encode() for k in keywords.split("/")), _compiled(pattern)))
    for label in sorted({r.label for r in rules}, key=lambda label: (-len(label), label)):
        rules.append(Rule(label, 3, (b"identifier",), _compiled(f"license identifier {re.sub('[-.]', ' ', label)}")))
    return rules + [Rule(label, 0, (max(phrase.split(" "), key=len).encode(),), _compiled(phrase), True) for phrase, label in phrases.items()]
