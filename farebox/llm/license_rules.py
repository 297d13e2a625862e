"""License signatures: label, rank, keyword and pattern, in order of preference.

Patterns are matched on lower-case words joined by single spaces, from the start
of a word to the end of one. A rule is tried only where its keyword occurs: the
family's for rules made from its name, the longest fixed part for the others. Rank
3 is a grant, 2 a full name and 1 a mention; a lower rank gives way inside a
higher one. `V` stands for the word "version" or "v", if it is there at all.
"""

from __future__ import annotations

import re

# label | name as a pattern | keyword | further rules as rank:pattern
# A star marks names that say "license" or a version themselves: they are mentions without a frame.
_FAMILIES = """
mit | (?:the )?mit | mit | 3:permission is hereby granted free of charge to any person obtaining a copy(?: of this software)? ; 1:spdx license identifier mit
mit | (?:the )?expat | expat | 1:licen[cs]e expat
mit | (?:the )?x11 | x11 | 1:licen[cs]e x11
* apache-2 | (?:the )?apache(?: software)? license V2(?: 0)? | apache | 3:licensed under the apache license V2(?: 0)? ; 1:apache 2(?: 0)? ; 1:asl 2(?: 0)? ; 1:www apache org licenses license 2 0
* apache-1 | (?:the )?apache(?: software)? license V1(?: [01])? | apache | 1:apache 1 [01]
* gpl-3 | gnu general public license V3(?: 0)? | general | 3:under the terms of the gnu general public license as published by the free software foundation either version 3 ; 2:gnu general public license published by the free software foundation version 3
* gpl-2 | gnu general public license V2(?: 0)? | general | 3:under the terms of the gnu general public license as published by the free software foundation either version 2 ; 2:general public license as published by the free software foundation version 2
* gpl | gnu general public license | general | 3:under the terms of the gnu general public license ; 1:gnu gpl
* gpl-3 | gpl ?V3(?: 0)? | gpl | 1:gplv3(?: only| or later)? ; 1:gpl 3 0(?: only| or later)?
* gpl-2 | gpl ?V2(?: 0)? | gpl | 1:gplv2(?: only| or later)? ; 1:gpl 2 0(?: only| or later)?
* lgpl-3 | gnu lesser general public license V3(?: 0)? | lesser | 3:under the terms of the gnu lesser general public license as published by the free software foundation either version 3
* lgpl-2 | gnu (?:lesser|library) general public license V2(?: [01])? | general | 3:under the terms of the gnu (?:lesser|library) general public license as published by the free software foundation either version 2
* lgpl | gnu (?:lesser|library) general public license | general | 3:under the terms of the gnu (?:lesser|library) general public license
* lgpl-3 | lgpl ?V3(?: 0)? | lgpl | 1:lgplv3 ; 1:lgpl 3 0(?: only| or later)?
* lgpl-2 | lgpl ?V2(?: [01])? | lgpl | 1:lgplv2 ; 1:lgpl 2 [01](?: only| or later)?
* agpl-3 | gnu affero general public license(?: V3(?: 0)?)? | affero | 3:under the terms of the gnu affero general public license ; 1:affero gpl
* agpl-3 | agpl ?V3(?: 0)? | agpl | 1:agplv3 ; 1:agpl 3 0(?: only| or later)?
* gfdl | gnu free documentation license(?: V1(?: [123])?)? | documentation | 3:permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license ; 1:gfdl
* mpl-2 | mozilla public license V2(?: 0)? | mozilla | 3:subject to the terms of the mozilla public license v 2 0 ; 1:mpl 2 0
* mpl-1 | mozilla public license V1(?: [01])? | mozilla | 3:the contents of this file are subject to the mozilla public license ; 1:mpl 1 [01]
* bsd-4 | (?:the )?(?:4 clause|original|old) bsd | bsd | 3:all advertising materials mentioning features or use of this software must display ; 1:bsd 4 clause
* bsd-3 | (?:the )?(?:3 clause|new|modified|revised) bsd | bsd | 3:neither the name of (?:[^ ]+ ){1,12}nor the names of its contributors may be used ; 1:bsd 3 clause
* bsd-2 | (?:the )?(?:2 clause|simplified|freebsd) bsd | bsd | 1:bsd 2 clause ; 1:freebsd license
* bsd-0 | (?:the )?(?:0 clause|zero clause) bsd | bsd | 1:0bsd ; 1:bsd 0 clause
bsd | (?:the )?bsd | bsd | 3:redistribution and use in source and binary forms with or without modification are permitted ; 1:bsd style license
isc | (?:the )?isc | isc | 3:permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
* epl-2 | eclipse public license V2(?: 0)? | eclipse | 3:made available under the terms of the eclipse public license 2 0 ; 1:epl 2 0
* epl-1 | eclipse public license V1(?: 0)? | eclipse | 3:made available under the terms of the eclipse public license v1 0 ; 1:epl 1 0
* edl-1 | eclipse distribution license V1(?: 0)? | eclipse | 1:edl 1 0
* cddl-1 | common development and distribution license(?: V1(?: [01])?)? | distribution | 3:subject to the terms of the common development and distribution license ; 1:cddl(?: 1 [01])?
* cpl-1 | common public license V1(?: 0)? | common | 1:cpl 1 0
* cpal-1 | common public attribution license V1(?: 0)? | attribution | 1:cpal 1 0
* eupl-1 | european union public licen[cs]e(?: V1(?: [012])?)? | european | 3:licensed under the eupl ; 1:eupl(?: 1 [012])?
* artistic-2 | artistic license V2(?: 0)? | artistic | 1:artistic 2 0
* artistic-1 | artistic license V1(?: 0)? | artistic | 1:artistic 1 0 ; 2:perl artistic license
* bsl-1 | boost software license(?: V1(?: 0)?)? | boost | 3:distributed under the boost software license ; 1:bsl 1 0
* busl-1 | business source license(?: V1(?: 1)?)? | business | 3:the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use ; 1:busl 1 1
zlib | (?:the )?zlib(?: libpng)? | zlib | 3:permission is granted to anyone to use this software for any purpose including commercial applications
libpng | (?:the )?(?:libpng|png reference library) | png | 1:libpng 2 0
* unlicense | (?:the )?unlicense | unlicense | 3:this is free and unencumbered software released into the public domain ; 1:unlicense org
* wtfpl | do what the fuck you want to public license | want | 1:wtfpl
* cc0 | creative commons zero(?: V1(?: 0)?)? | commons | 3:the person who associated a work with this deed has dedicated the work to the public domain ; 2:cc0(?: 1 0)?(?: universal)?
* cc-by-nc-nd | creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: \\d 0)? | commons | 2:cc by nc nd(?: \\d 0)? ; 1:licenses by nc nd
* cc-by-nc-sa | creative commons attribution non ?commercial share ?alike(?: \\d 0)? | commons | 2:cc by nc sa(?: \\d 0)? ; 1:licenses by nc sa
* cc-by-nc | creative commons attribution non ?commercial(?: \\d 0)? | commons | 3:licensed under cc by nc(?: \\d 0)? ; 2:cc by nc(?: \\d 0)?
* cc-by-nd | creative commons attribution no ?deriv(?:ative)?s(?: \\d 0)? | commons | 2:cc by nd(?: \\d 0)? ; 1:licenses by nd
* cc-by-sa | creative commons attribution share ?alike(?: \\d 0)? | commons | 2:cc by sa(?: \\d 0)? ; 1:licenses by sa
* cc-by | creative commons attribution(?: \\d 0)? | commons | 2:cc by(?: \\d 0)? ; 1:creativecommons org licenses by
public-domain | public domain dedication | public domain | 3:(?:released|placed|dedicated) (?:in|into|to) the public domain
* odbl-1 | open (?:data commons open )?database license(?: V1(?: 0)?)? | database | 3:made available under the open database license ; 1:odbl(?: 1 0)?
* odc-by-1 | open data commons attribution license(?: V1(?: 0)?)? | data commons | 1:odc by(?: 1 0)?
* pddl-1 | (?:open data commons )?public domain dedication and licen[cs]e | dedication | 1:pddl(?: 1 0)?
* cdla-permissive | community data license agreement permissive | community data | 1:cdla permissive(?: [12] 0)?
* cdla-sharing | community data license agreement sharing | community data | 1:cdla sharing(?: 1 0)?
* ogl-uk | open government licen[cs]e(?: V[123](?: 0)?)? | government | 3:contains public sector information licensed under the open government licen[cs]e
* ofl-1 | (?:sil )?open font license(?: V1(?: [01])?)? | font | 3:this font software is licensed under the sil open font license ; 1:ofl 1 1
* psf-2 | python software foundation license(?: V2)? | python | 3:psf is making python available to licensee ; 1:psf 2 0
* php-3 | php license(?: V3(?: 01?)?)? | php | 3:this source file is subject to version 3 01? of the php license
ruby | (?:the )?ruby | ruby | 2:same terms as ruby
perl | (?:the )?perl(?: 5)? | perl | 2:same terms as perl(?: itself)?
postgresql | (?:the )?postgresql | postgresql | 3:permission to use copy modify and distribute this software and its documentation for any purpose without fee
openssl | (?:the )?openssl | openssl | 3:this product includes software developed by the openssl project
vim | (?:the )?vim | vim | 1:spdx license identifier vim
tcl | (?:the )?tcl(?: tk)? | tcl | 1:spdx license identifier tcl
curl | (?:the )?curl | curl | 1:spdx license identifier curl
icu | (?:the )?icu | icu | 1:spdx license identifier icu
* unicode | unicode (?:inc )?license agreement | unicode | 3:permission is hereby granted free of charge to any person obtaining a copy of the unicode data files
* w3c | w3c software(?: notice)?(?: and)? license | w3c | 1:w3c software and document notice
* ms-pl | microsoft public license | microsoft | 1:ms pl
* ms-rl | microsoft reciprocal license | microsoft | 1:ms rl
* apsl-2 | apple public source license(?: V[12](?: 0)?)? | apple | 1:apsl 2 0
* ipl-1 | ibm public license(?: V1(?: 0)?)? | ibm | 1:ipl 1 0
* osl-3 | open software license(?: V3(?: 0)?)? | open software | 1:osl 3 0
* afl-3 | academic free license(?: V[23](?: [01])?)? | academic | 1:afl 3 0
* ecl-2 | educational community license(?: V2(?: 0)?)? | educational | 1:ecl 2 0
* ncsa | university of illinois(?: ncsa)? open source license | illinois | 1:spdx license identifier ncsa
* cecill | cecill(?: free software)? license(?: V2(?: [01])?)? | cecill | 1:cecill 2 [01]
* mulan-2 | mulan (?:psl|permissive software license) ?V2 | mulan | 1:mulanpsl 2 0
* sspl-1 | server side public license(?: V1)? | server side | 1:sspl(?: 1 0)?
* elastic-2 | elastic license(?: V2(?: 0)?)? | elastic | 1:elv2
* polyform-nc | polyform noncommercial license | polyform | 1:polyform noncommercial 1 0 0
* commons-clause | commons clause(?: license condition)? | clause | 3:the grant of rights under the license will not include and the license does not grant to you the right to sell the software
* openrail-m | (?:creativeml |bigscience )?open ?rail(?: m)? license | rail | 1:openrail(?: m)? ; 1:creativeml open rail m
* all-rights | all rights reserved license | rights | 1:all rights reserved
* proprietary | proprietary(?: and confidential)? license | proprietary | 3:unauthorized copying of this file via any medium is strictly prohibited ; 2:proprietary and confidential
"""

#: How a name becomes a rule: rank and pattern around the family's name.
_FRAMES = [(3, "(?:licensed|released|distributed|available|provided) under (?:the )?{}(?: licen[cs]e)?"), (2, "under the {} licen[cs]e"), (2, "{} licen[cs]e"), (1, "{}")]


def _longest_fixed(pattern: str) -> str:
    """The longest stretch of `pattern` that every match holds as it stands."""
    return max(re.split(r"\(\?:[^()]*\)[?{}0-9,]*|\[[^]]*\]|V|\\+d|.\?", pattern), key=len)


def license_rules() -> list[tuple[str, int, str, str]]:
    """Every rule as (label, rank, keyword, pattern)."""
    rules = []
    for line in _FAMILIES.strip().splitlines():
        label, name, keyword, more = (part.strip() for part in line.removeprefix("* ").split(" | "))
        # A bare word such as "ruby" is no mention of a license: short names need their frame.
        frames = _FRAMES if line.startswith("* ") else _FRAMES[:3]
        found = [(rank, keyword, frame.format(name)) for rank, frame in frames]
        found += [(int(rule.strip()[0]), _longest_fixed(rule.strip()[2:]), rule.strip()[2:]) for rule in more.split(" ; ")]
        for rank, gate, pattern in found:
            pattern = pattern.replace("V", "(?:v(?:ersion)? ?)?").replace("\\\\", "\\")
            rules.append((label, rank, gate, f"(?<= )(?:{pattern})(?= )"))
    return rules
