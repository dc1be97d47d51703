"""Signature rules for licenses, on texts of lower-case words and single spaces.

Each license has a hand-written pattern for its name and one for its short
identifier.  Every pattern is used in several kinds of statement, from a tag that a
machine would read to a bare mention; the kind gives the priority.
"""

from __future__ import annotations

import re
from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    #: The rule is tried only on texts that hold this word or phrase.
    keyword: str
    pattern: re.Pattern
    #: Smaller ones win where detections overlap.
    priority: int
    #: How sure such a statement is, 0 to 1.
    weight: float


_V = r"(?: version| v)? ?"
#: label, keyword, name, short identifier (version points are spaces).
LICENSES = [
    ("gpl-1.0", "general public", rf"gnu general public license{_V}1(?: 0)?", r"gpl v?1(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "general public", rf"gnu general public license{_V}2(?: 0)?", r"gpl v?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "general public", rf"gnu general public license{_V}3(?: 0)?", r"gpl v?3(?: 0)?(?: only| or later)?"),
    ("lgpl-2.0", "general public", rf"gnu library general public license{_V}2(?: 0)?", r"lgpl v?2(?: 0)?(?! 1)(?: only| or later)?"),
    ("lgpl-2.1", "general public", rf"gnu lesser general public license{_V}2 1", r"lgpl v?2 1(?: only| or later)?"),
    ("lgpl-3.0", "general public", rf"gnu lesser general public license{_V}3(?: 0)?", r"lgpl v?3(?: 0)?(?: only| or later)?"),
    ("agpl-3.0", "general public", rf"gnu affero general public license{_V}3(?: 0)?", r"agpl v?3(?: 0)?(?: only| or later)?"),
    ("gfdl-1.1", "free documentation", rf"gnu free documentation license{_V}1 1", r"gfdl 1 1(?: only| or later)?"),
    ("gfdl-1.2", "free documentation", rf"gnu free documentation license{_V}1 2", r"gfdl 1 2(?: only| or later)?"),
    ("gfdl-1.3", "free documentation", rf"gnu free documentation license{_V}1 3", r"gfdl 1 3(?: only| or later)?"),
    ("apache-1.0", "apache", rf"apache(?: software)? license{_V}1 0", r"apache 1 0"),
    ("apache-1.1", "apache", rf"apache(?: software)? license{_V}1 1", r"apache 1 1"),
    ("apache-2.0", "apache", rf"apache(?: software)? license{_V}2(?: 0)?", r"apache 2(?: 0)?"),
    ("mit", "mit", r"mit license", r"mit"),
    ("mit-expat", "expat", r"expat license", r"expat"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: license)?", r"mit 0"),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: license)?", r"(?:simplified|freebsd) bsd"),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: license)?", r"(?:new|revised|modified) bsd"),
    ("bsd-4-clause", "bsd", r"bsd (?:4|four) clause(?: license)?", r"original bsd"),
    ("0bsd", "bsd", r"(?:zero clause|bsd zero clause) bsd(?: license)?", r"0bsd"),
    ("isc", "isc", r"isc license", r"isc"),
    ("mpl-1.0", "mozilla", rf"mozilla public license{_V}1 0", r"mpl 1 0"),
    ("mpl-1.1", "mozilla", rf"mozilla public license{_V}1 1", r"mpl 1 1"),
    ("mpl-2.0", "mozilla", rf"mozilla public license{_V}2(?: 0)?", r"mpl 2(?: 0)?"),
    ("epl-1.0", "eclipse", rf"eclipse public license{_V}1(?: 0)?", r"epl 1(?: 0)?"),
    ("epl-2.0", "eclipse", rf"eclipse public license{_V}2(?: 0)?", r"epl 2(?: 0)?"),
    ("edl-1.0", "eclipse", rf"eclipse distribution license{_V}1(?: 0)?", r"edl 1(?: 0)?"),
    ("cddl-1.0", "common development", rf"common development and distribution license{_V}1 0", r"cddl 1 0"),
    ("cddl-1.1", "common development", rf"common development and distribution license{_V}1 1", r"cddl 1 1"),
    ("cpl-1.0", "common public", rf"common public license{_V}1 0", r"cpl 1 0"),
    ("eupl-1.1", "european union", rf"european union public licen[cs]e{_V}1 1", r"eupl 1 1"),
    ("eupl-1.2", "european union", rf"european union public licen[cs]e{_V}1 2", r"eupl 1 2"),
    ("artistic-1.0", "artistic", rf"artistic license{_V}1 0", r"artistic 1 0"),
    ("artistic-2.0", "artistic", rf"artistic license{_V}2 0", r"artistic 2 0"),
    ("bsl-1.0", "boost", r"boost software license(?: version)? ?(?:1 0)?", r"bsl 1 0"),
    ("busl-1.1", "business source", rf"business source license{_V}1 1", r"busl 1 1"),
    ("sspl-1.0", "server side", rf"server side public license{_V}(?:1(?: 0)?)?", r"sspl 1(?: 0)?"),
    ("elastic-2.0", "elastic", rf"elastic license{_V}2(?: 0)?", r"elastic 2 0"),
    ("zlib", "zlib", r"zlib(?: libpng)? license", r"zlib"),
    ("libpng", "libpng", r"libpng license", r"libpng(?: 2 0)?"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("wtfpl", "public license", r"do what the f\w+ you want to public license", r"wtfpl"),
    ("psf-2.0", "python", r"python software foundation license(?: version 2)?", r"psf 2 0"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("php-3.01", "php", rf"php license{_V}3 01", r"php 3 01"),
    ("ruby", "ruby", r"ruby license", r"ruby"),
    ("vim", "vim", r"vim license", r"vim"),
    ("openssl", "openssl", r"openssl license", r"openssl"),
    ("curl", "curl", r"curl license", r"curl"),
    ("ncsa", "illinois", r"university of illinois(?: ncsa)? open source license", r"ncsa"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: v?1 0)?", r"upl 1 0"),
    ("osl-3.0", "open software", rf"open software license{_V}3 0", r"osl 3 0"),
    ("afl-3.0", "academic free", rf"academic free license{_V}3 0", r"afl 3 0"),
    ("ms-pl", "microsoft", r"microsoft public license", r"ms pl"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license", r"ms rl"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: version)? ?(?:1 1)?", r"ofl 1 1"),
    ("odbl-1.0", "open database", r"(?:odc )?open database license(?: v?1 0)?", r"odbl 1 0"),
    ("odc-by-1.0", "open data commons", r"open data commons attribution license(?: v?1 0)?", r"odc by 1 0"),
    ("pddl-1.0", "open data commons", r"open data commons public domain dedication(?: and)? license(?: v?1 0)?", r"pddl 1 0"),
    ("cdla-permissive-2.0", "community data", r"community data license agreement permissive(?: version)? ?(?:2 0)?", r"cdla permissive 2 0"),
    ("ogl-uk-3.0", "open government", rf"open government licen[cs]e{_V}3 0", r"ogl uk 3 0"),
    ("cc0-1.0", "creative commons", r"creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?", r"cc0(?: 1 0)?"),
    ("openrail", "responsible", r"(?:open )?responsible ai license", r"openrail(?: m)?"),
]
#: Sentences by which a text is the license itself, or its standard notice: label, keyword, wording.
#: Longer wordings are tried first.
TEXTS = [
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsl-1.0", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("isc", "hereby granted", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd-4-clause", "redistribution and use", r"redistribution and use in source and binary forms (?:\S+ ){1,200}?all advertising materials mentioning"),
    ("bsd-3-clause", "redistribution and use", r"redistribution and use in source and binary forms (?:\S+ ){1,200}?neither the names? of"),
    ("bsd-2-clause", "redistribution and use", r"redistribution and use in source and binary forms"),
    ("zlib", "as is", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("cc0-1.0", "with this deed", r"associated a work with this deed has dedicated the work to the public domain"),
    ("gpl-2.0", "free software foundation", r"gnu general public license as published by the free software foundation (?:either )?version 2"),
    ("gpl-3.0", "free software foundation", r"gnu general public license as published by the free software foundation (?:either )?version 3"),
    ("lgpl-2.1", "free software foundation", r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1"),
    ("lgpl-3.0", "free software foundation", r"gnu lesser general public license as published by the free software foundation (?:either )?version 3"),
    ("agpl-3.0", "free software foundation", r"gnu affero general public license as published by the free software foundation (?:either )?version 3"),
]
#: Creative Commons licenses: conditions in words and letters.
CONDITIONS = [
    ("", ""), ("share ?alike", "sa"), ("no ?deriv(?:ative)?s(?: works)?", "nd"), ("non ?commercial", "nc"),
    ("non ?commercial share ?alike", "nc sa"), ("non ?commercial no ?deriv(?:ative)?s", "nc nd"),
]
CC_VERSIONS = ["2.0", "2.5", "3.0", "4.0"]
#: Priority, weight and wording of statements; {} is a name or identifier.
TAG = (0, 1.0, r"spdx license identifier {}")
GRANT = (1, 0.9, r"(?:licen[cs]ed|released|distributed|available|published|provided) under (?:the |an? )?(?:terms of (?:the |an? )?)?{}")
NOTICE = (1, 0.9)
NAME = (2, 0.7, r"{}")
MENTION = (3, 0.5, r"{} licen[cs]e")
#: These identifiers with a version mean a license wherever they stand.
BARE = (3, 0.5, r"{}")
UNMISTAKABLE = ("gpl", "lgpl", "agpl", "cc0")


def _creative_commons() -> list[tuple[str, str, str, str]]:
    made = []
    for words, letters in CONDITIONS:
        for version in CC_VERSIONS:
            label = "-".join(["cc", "by", *letters.split(), version])
            number = version.replace(".", " ")
            name = f"creative commons attribution {words}".strip() + f"(?: license)?(?: version)? {number}"
            made.append((label, "creative commons", name, f"cc by {letters}".strip() + f" {number}"))
    return made


def rules() -> list[Rule]:
    """All rules, by priority; longer patterns first among equals."""
    priority, weight = NOTICE
    made = [Rule(label, keyword, re.compile(rf"\b{words}\b"), priority, weight)
            for label, keyword, words in TEXTS]
    for label, keyword, name, short in LICENSES + _creative_commons():
        stem = next((w for w in re.findall(r"[a-z0-9]{2,}", re.sub(r"\(.*?\)\??", " ", short))), "license")
        # Versions also stand without a space, as in GPLv3.
        short = re.sub(r" (?:v\?)?(?=\d)", " ?v?", short, count=1)
        kinds = [(TAG, short, "spdx"), (GRANT, name, keyword), (GRANT, short, stem),
                 (NAME, name, keyword), (MENTION, short, stem)]
        if stem in UNMISTAKABLE:
            kinds.append((BARE, short, stem))
        for (priority, weight, words), what, key in kinds:
            made.append(Rule(label, key, re.compile(rf"\b{words.format(f'(?:{what})')}\b"),
                             priority, weight))
    return sorted(made, key=lambda r: (r.priority, -len(r.pattern.pattern), r.label))
