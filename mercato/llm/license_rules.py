"""Signature rules that recognise licenses, notices and license texts.

A pattern is matched with lower-case words that stand one blank apart; all
punctuation counts as a blank, so "Apache-2.0" reads ``apache 2 0``.  Every
word outside brackets must stand in a text before its pattern is tried, so no
pattern has a choice (``|``) outside brackets, and what may be absent stands
in brackets.

Of two matches, one inside the other, the rule of the higher level counts.
"""

from __future__ import annotations

import re
from typing import NamedTuple

# Levels, from the weakest hint to names that always count, and how sure each is.
HINT, FAMILY, TEXT, VERSION, NAME = range(5)
SURENESS = (0.4, 0.7, 0.9, 1.0, 0.8)


class Rule(NamedTuple):
    label: str
    level: int
    pattern: str

    @property
    def required(self) -> frozenset[str]:
        """The words that every match of the pattern holds."""
        rest, before = self.pattern, ""
        while rest != before:
            before, rest = rest, re.sub(r"\([^()]*\)[?*+]?", " ", rest)
        return frozenset(re.findall(r"(?<![^ ])[^\W_]+(?![^ ])", rest))


# Names that always count, whatever stands around them.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Versions in which a license family was published.
VERSIONS = {
    "gpl": ("1 0", "2 0", "3 0"),
    "lgpl": ("2 0", "2 1", "3 0"),
    "agpl": ("1 0", "3 0"),
    "gfdl": ("1 1", "1 2", "1 3"),
    "mpl": ("1 0", "1 1", "2 0"),
    "epl": ("1 0", "2 0"),
    "cddl": ("1 0", "1 1"),
    "apache": ("1 0", "1 1", "2 0"),
    "artistic": ("1 0", "2 0"),
    "afl": ("1 1", "1 2", "2 0", "2 1", "3 0"),
    "osl": ("1 0", "1 1", "2 0", "2 1", "3 0"),
    "eupl": ("1 0", "1 1", "1 2"),
    "cecill": ("1 0", "1 1", "2 0", "2 1"),
    "ofl": ("1 0", "1 1"),
    "lppl": ("1 0", "1 1", "1 2", "1 3"),
    "boost": ("1 0",),
    "busl": ("1 0", "1 1"),
    "python": ("2 0", "2 1", "2 2", "2 3"),
    "zpl": ("1 1", "2 0", "2 1"),
    "php": ("3 0", "3 01"),
    "apsl": ("1 0", "1 1", "1 2", "2 0"),
    "cc": ("1 0", "2 0", "2 5", "3 0", "4 0"),
}

# How each family is written in full.
FULL_NAMES = {
    "gpl": "gnu general public licen[sc]e",
    "lgpl": "gnu (?:lesser|library) general public licen[sc]e",
    "agpl": "(?:gnu )?affero general public licen[sc]e",
    "gfdl": "gnu free documentation licen[sc]e",
    "mpl": "mozilla public licen[sc]e",
    "epl": "eclipse public licen[sc]e",
    "cddl": "common development and distribution licen[sc]e",
    "apache": "apache (?:software )?licen[sc]e",
    "artistic": "artistic licen[sc]e",
    "afl": "academic free licen[sc]e",
    "osl": "open software licen[sc]e",
    "eupl": "european union public licen[sc]e",
    "cecill": "cecill (?:free software )?licen[sc]e",
    "ofl": "sil open font licen[sc]e",
    "lppl": "latex project public licen[sc]e",
    "boost": "boost software licen[sc]e",
    "busl": "business source licen[sc]e",
    "python": "python software foundation licen[sc]e",
    "zpl": "zope public licen[sc]e",
    "php": "php licen[sc]e",
    "apsl": "apple public source licen[sc]e",
}

# The terms of the public copyright licenses for works, in full and in short.
CC_TERMS = {
    "by": "attribution",
    "by sa": "attribution share ?alike",
    "by nc": "attribution non ?commercial",
    "by nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by nc sa": "attribution non ?commercial share ?alike",
    "by nc nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
}

# Hand-written signatures of texts, notices and names without versions.
SIGNATURES = [
    # Permissive license texts.
    Rule("mit-text", TEXT, "permission is hereby granted free of charge to any person obtaining a copy"),
    Rule("mit-text", TEXT, "the above copyright notice and this permission notice shall be included in all copies"),
    Rule("mit-0", VERSION, "mit no attribution"),
    Rule("isc-text", TEXT, "permission to use copy modify and(?: or)? distribute this software for any purpose"),
    Rule("isc", FAMILY, "isc licen[sc]e"),
    Rule("bsd-text", TEXT, "redistribution and use in source and binary forms with or without modification are permitted"),
    Rule("bsd-text", TEXT, "redistributions of source code must retain the above copyright notice"),
    Rule("bsd-text", TEXT, "redistributions in binary form must reproduce the above copyright notice"),
    Rule("bsd-3-clause", VERSION, "neither the name(?: of)?(?: the)?(?: [^ ]+){1,8} nor the names of its contributors may be used"),
    Rule("bsd-4-clause", VERSION, "all advertising materials mentioning features or use of this software must display"),
    Rule("bsd-2-clause", VERSION, "(?:2|two) clause bsd"),
    Rule("bsd-3-clause", VERSION, "(?:3|three) clause bsd"),
    Rule("bsd-4-clause", VERSION, "(?:4|four) clause bsd"),
    Rule("bsd-2-clause", VERSION, "simplified bsd licen[sc]e"),
    Rule("bsd-3-clause", VERSION, "(?:new|modified|revised) bsd licen[sc]e"),
    Rule("0bsd", VERSION, "zero clause bsd"),
    Rule("bsd", FAMILY, "bsd (?:style )?licen[sc]e"),
    Rule("zlib-text", TEXT, "this software is provided as is without any express or implied warranty"),
    Rule("zlib-text", TEXT, "altered source versions must be plainly marked as such"),
    Rule("zlib", FAMILY, "zlib (?:libpng )?licen[sc]e"),
    Rule("boost-text", TEXT, "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    Rule("ncsa", FAMILY, "university of illinois (?:ncsa )?open source licen[sc]e"),
    Rule("postgresql", FAMILY, "postgresql licen[sc]e"),
    Rule("openssl", FAMILY, "openssl licen[sc]e"),
    Rule("openssl-text", TEXT, "this product includes software developed by the openssl project"),
    Rule("x11", FAMILY, "x11 licen[sc]e"),
    Rule("curl", FAMILY, "curl licen[sc]e"),
    Rule("unicode", FAMILY, "unicode (?:inc )?licen[sc]e agreement"),
    Rule("json", TEXT, "the software shall be used for good not evil"),
    Rule("beerware", TEXT, "the beer ?ware licen[sc]e"),
    Rule("wtfpl", FAMILY, "do what the fuck you want to public licen[sc]e"),
    Rule("hpnd", FAMILY, "historical permission notice and disclaimer"),
    Rule("mulan", FAMILY, "mulan permissive software licen[sc]e"),
    Rule("blue-oak", FAMILY, "blue oak model licen[sc]e"),
    Rule("upl", FAMILY, "universal permissive licen[sc]e"),
    # The Apache license.
    Rule("apache-2.0", VERSION, "apache org licenses license 2 0"),
    Rule("apache-text", TEXT, "you may not use this file except in compliance with the license"),
    Rule("apache-text", TEXT, "unless required by applicable law or agreed to in writing software distributed under the license"),
    Rule("apache-text", TEXT, "terms and conditions for use reproduction and distribution"),
    # Licenses that ask for the source.
    Rule("gpl-text", TEXT, "you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    Rule("lgpl-text", TEXT, "you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e"),
    Rule("agpl-text", TEXT, "you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e"),
    Rule("gpl-text", TEXT, "you should have received a copy of the gnu general public licen[sc]e"),
    Rule("lgpl-text", TEXT, "you should have received a copy of the gnu lesser general public licen[sc]e"),
    Rule("agpl-text", TEXT, "you should have received a copy of the gnu affero general public licen[sc]e"),
    Rule("gpl-text", TEXT, "everyone is permitted to copy and distribute verbatim copies of this license document"),
    Rule("gpl-family", FAMILY, "gnu org licenses(?: [^ ]+)?"),
    Rule("gpl-family", FAMILY, "free software foundation(?: inc)?"),
    Rule("gpl-family", FAMILY, "(?:licensed|released|distributed|published) under(?: the)?(?: terms of)?(?: the)?(?: gnu)? gpl"),
    Rule("gpl-classpath", VERSION, "classpath exception"),
    Rule("lgpl", FAMILY, "gnu lgpl"),
    Rule("agpl", FAMILY, "gnu agpl"),
    Rule("mpl-text", TEXT, "this source code form is subject to the terms of the mozilla public licen[sc]e"),
    Rule("mpl-2.0", VERSION, "mozilla org mpl 2 0"),
    Rule("epl-text", TEXT, "this program and the accompanying materials are made available under the terms of the eclipse public licen[sc]e"),
    Rule("cpl", FAMILY, "common public licen[sc]e"),
    Rule("ipl", FAMILY, "ibm public licen[sc]e"),
    Rule("spl", FAMILY, "sun public licen[sc]e"),
    Rule("qpl", FAMILY, "q public licen[sc]e"),
    Rule("npl", FAMILY, "netscape public licen[sc]e"),
    Rule("ms-pl", FAMILY, "microsoft public licen[sc]e"),
    Rule("ms-rl", FAMILY, "microsoft reciprocal licen[sc]e"),
    Rule("rpl", FAMILY, "reciprocal public licen[sc]e"),
    Rule("cpal", FAMILY, "common public attribution licen[sc]e"),
    Rule("sleepycat", FAMILY, "sleepycat licen[sc]e"),
    Rule("vim", FAMILY, "vim licen[sc]e"),
    Rule("ruby", FAMILY, "ruby licen[sc]e"),
    Rule("perl", FAMILY, "(?:same|under the) terms as perl itself"),
    # Source that may be read, but not used freely.
    Rule("sspl", FAMILY, "server side public licen[sc]e"),
    Rule("elastic", FAMILY, "elastic licen[sc]e(?: 2 0)?"),
    Rule("commons-clause", FAMILY, "commons clause"),
    Rule("polyform", FAMILY, "polyform (?:noncommercial|small business|shield|strict|perimeter|internal use)(?: licen[sc]e)?"),
    Rule("openrail", FAMILY, "(?:creativeml |bigscience )?open ?rail(?: [ms])?"),
    Rule("proprietary", HINT, "proprietary and confidential"),
    Rule("proprietary", HINT, "unauthorized copying of this file"),
    Rule("proprietary", HINT, "end user licen[sc]e agreement"),
    Rule("proprietary", HINT, "may not be reproduced(?: [^ ]+){0,12} without(?: [^ ]+){0,6} permission"),
    # Works, data and works without rights.
    Rule("cc0-1.0", VERSION, "cc0(?: 1 0)?"),
    Rule("cc0-1.0", VERSION, "creativecommons org publicdomain zero 1 0"),
    Rule("public-domain-mark", VERSION, "creativecommons org publicdomain mark 1 0"),
    Rule("cc0-text", TEXT, "to the extent possible under law(?: [^ ]+){1,12} waived all copyright"),
    Rule("unlicense-text", TEXT, "this is free and unencumbered software released into the public domain"),
    Rule("unlicense", FAMILY, "the unlicense"),
    Rule("public-domain", HINT, "(?:in|into|to) the public domain"),
    Rule("creative-commons", FAMILY, "creative commons(?: public)? licen[sc]e"),
    Rule("odbl", FAMILY, "open (?:data commons )?(?:open )?database licen[sc]e"),
    Rule("odc-by", FAMILY, "open data commons attribution licen[sc]e"),
    Rule("pddl", FAMILY, "public domain dedication and licen[sc]e"),
    Rule("ogl-uk", FAMILY, "open government licen[sc]e"),
    Rule("etalab", FAMILY, "licence ouverte"),
    Rule("dl-de-by", FAMILY, "datenlizenz deutschland(?: namensnennung| zero)?"),
    Rule("cdla", FAMILY, "community data licen[sc]e agreement"),
    Rule("free-art", FAMILY, "free art licen[sc]e"),
    Rule("free-art", FAMILY, "licence art libre"),
    # Hints in four languages.
    Rule("unnamed-license", HINT, "licen[sc]ed under(?: the)?"),
    Rule("unnamed-license", HINT, "released under(?: the)?(?: [^ ]+){1,4} licen[sc]e"),
    Rule("unnamed-license", HINT, "see the licen[sc]e file"),
    Rule("unnamed-license", HINT, "veröffentlicht unter der(?: [^ ]+){1,4} lizenz"),
    Rule("unnamed-license", HINT, "lizenziert unter"),
    Rule("unnamed-license", HINT, "sous licence"),
    Rule("unnamed-license", HINT, "bajo(?: la)? licencia"),
    Rule("all-rights-reserved", HINT, "all rights reserved"),
    Rule("all-rights-reserved", HINT, "alle rechte vorbehalten"),
    Rule("all-rights-reserved", HINT, "tous droits réservés"),
    Rule("all-rights-reserved", HINT, "todos los derechos reservados"),
]


def _label(family: str, version: str = "") -> str:
    return "-".join(filter(None, (family.replace(" ", "-"), version.replace(" ", "."))))


def versioned_rules() -> list[Rule]:
    """For every family: its name alone, and each version by full name, short name and identifier tag."""
    rules = []
    for family, name in FULL_NAMES.items():
        rules.append(Rule(f"{family}-family", FAMILY, name))
        for version in VERSIONS[family]:
            label = _label(family, version)
            number = version.removesuffix(" 0") + ("(?: 0)?(?! [1-9] )" if version.endswith(" 0") else "")
            rules.append(Rule(label, VERSION, f"{name}(?: as published by the free software foundation)?"
                                              f"(?: either)?(?: version| v)? v?{number}"))
            rules.append(Rule(label, VERSION, f"{family} (?:version |v )?v?{number}"))
            rules.append(Rule(label, VERSION, f"spdx license identifier {family} {version}(?: only| or later)?"))
    for short, name in CC_TERMS.items():
        rules.append(Rule(_label(f"cc {short}", "any"), FAMILY, f"creative commons {name}"))
        for version in VERSIONS["cc"]:
            label = _label(f"cc {short}", version)
            rules.append(Rule(label, VERSION, f"creative commons {name} {version}"))
            rules.append(Rule(label, VERSION, f"cc {short} {version}"))
            rules.append(Rule(label, VERSION, f"creativecommons org licenses {short} {version}"))
    return rules


def all_rules(names: dict[str, str] = NAMES) -> list[Rule]:
    """Every rule, with ``names`` (phrase to label) as those that always count."""
    return [Rule(label, NAME, re.escape(phrase).replace(r"\ ", " ")) for phrase, label in names.items()] + SIGNATURES + versioned_rules()
