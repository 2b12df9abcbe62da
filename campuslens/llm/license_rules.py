"""Signature rules for licence and copyright statements.

Rules match normalised text: lower-case words (digits, a-z, letters beyond ASCII)
separated by one space.  A rule stands on whole words.  Its keyword must occur in
the text before its pattern is tried.  Levels order the rules: 1 for a grant or the
wording of a licence, 2 for a licence named outright, 3 for a passing mention.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    label: str
    level: int
    keyword: str
    pattern: str
    base: bool = False


#: Phrases whose places are always reported, whatever covers them.
BASE = (
    Rule("cc-by", 2, "cc by", "cc by", True),
    Rule("gpl", 2, "general public", "general public license", True),
    Rule("reserved", 3, "reserved", "all rights reserved", True),
)

#: Licences by name: label, keyword, pattern of the name.
NAMES = (
    ("apache-1.1", "apache", "apache (software )?licen[sc]e (version |v ?)?1 1"),
    ("apache-2.0", "apache", "apache (software )?licen[sc]e (version |v ?)?2( 0)?"),
    ("afl-3.0", "academic", "academic free licen[sc]e( (version |v ?)?3( 0)?)?"),
    ("agpl-3.0", "affero", "(gnu )?affero general public licen[sc]e( (version |v ?)?3( 0)?)?"),
    ("artistic-1.0", "artistic", "artistic licen[sc]e (version |v ?)?1( 0)?"),
    ("artistic-2.0", "artistic", "artistic licen[sc]e (version |v ?)?2( 0)?"),
    ("beerware", "beer", "beer ?ware licen[sc]e"),
    ("blueoak-1.0", "blue oak", "blue oak model licen[sc]e( 1 0 0)?"),
    ("bsd-0", "bsd", "(bsd zero clause|zero clause bsd|0bsd|0 clause bsd) licen[sc]e"),
    ("bsd-2", "bsd", "(bsd (2|two) clause|(2|two) clause bsd|simplified bsd|freebsd) licen[sc]e"),
    ("bsd-3", "bsd", "(bsd (3|three) clause|(3|three) clause bsd|new bsd|modified bsd) licen[sc]e"),
    ("bsd-4", "bsd", "(bsd (4|four) clause|(4|four) clause bsd|original bsd) licen[sc]e"),
    ("bsl-1.0", "boost", "boost software licen[sc]e( (version |v ?)?1 0)?"),
    ("busl-1.1", "business", "business source licen[sc]e( (version |v ?)?1 1)?"),
    ("cc-by-3.0", "cc by", "cc by 3 0"),
    ("cc-by-4.0", "cc by", "cc by 4 0"),
    ("cc-by-sa", "cc by sa", "cc by sa( [1-4] [05])?"),
    ("cc-by-nc", "cc by nc", "cc by nc( [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", "cc by nd( [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc", "cc by nc sa( [1-4] [05])?"),
    ("cc-by-nc-nd", "cc by nc", "cc by nc nd( [1-4] [05])?"),
    ("cc-by", "creative", "creative commons attribution( [1-4] [05])?( international| unported)?"),
    ("cc-by-sa", "creative", "creative commons attribution share ?alike( [1-4] [05])?"),
    ("cc-by-nc", "creative", "creative commons attribution non ?commercial( [1-4] [05])?"),
    ("cc-by-nd", "creative", "creative commons attribution no ?deriv(ative)?s( [1-4] [05])?"),
    ("cc0-1.0", "cc0", "cc0( 1 0)?( universal)?"),
    ("cddl-1.0", "common development", "common development and distribution licen[sc]e"),
    ("cecill", "cecill", "(licence )?cecill( (b|c))?( (version |v ?)?[12] [01])?"),
    ("cpl-1.0", "common public", "common public licen[sc]e( (version |v ?)?1 0)?"),
    ("ecl-2.0", "educational", "educational community licen[sc]e( (version |v ?)?2 0)?"),
    ("elastic-2.0", "elastic", "elastic licen[sc]e( (version |v ?)?2( 0)?)?"),
    ("epl-1.0", "eclipse", "eclipse public licen[sc]e (version |v ?)?1( 0)?"),
    ("epl-2.0", "eclipse", "eclipse public licen[sc]e (version |v ?)?2( 0)?"),
    ("eupl", "european union", "european union public licen[sc]e( (version |v ?)?1 [012])?"),
    ("gfdl", "free documentation", "(gnu )?free documentation licen[sc]e( (version |v ?)?1 [123])?"),
    ("gpl-2.0", "general public", "(gnu )?general public licen[sc]e (as published .{1,60}?)?(version |v ?)2( 0)?"),
    ("gpl-3.0", "general public", "(gnu )?general public licen[sc]e (as published .{1,60}?)?(version |v ?)3( 0)?"),
    ("gpl-2.0", "gpl", "(gnu )?gpl ?(version |v ?)?2( 0)?"),
    ("gpl-3.0", "gpl", "(gnu )?gpl ?(version |v ?)?3( 0)?"),
    ("isc", "isc", "isc licen[sc]e"),
    ("lgpl-2.1", "general public", "(gnu )?(lesser|library) general public licen[sc]e (version |v ?)?2( [01])?"),
    ("lgpl-3.0", "general public", "(gnu )?lesser general public licen[sc]e (version |v ?)?3( 0)?"),
    ("licence-ouverte", "licence ouverte", "licence ouverte( etalab)?( (version |v ?)?[12]( 0)?)?"),
    ("mit", "mit", "(mit|expat|x11) licen[sc]e"),
    ("mpl-1.1", "mozilla", "mozilla public licen[sc]e (version |v ?)?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public licen[sc]e( (version |v ?)?2( 0)?)?"),
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", "microsoft reciprocal licen[sc]e"),
    ("mulan-2.0", "mulan", "mulan permissive software licen[sc]e( (version |v ?)?2)?"),
    ("ncsa", "ncsa", "(university of illinois )?ncsa (open source )?licen[sc]e"),
    ("odbl-1.0", "open data", "open data(base| commons open database) licen[sc]e"),
    ("odc-by", "open data", "open data commons attribution licen[sc]e"),
    ("ofl-1.1", "open font", "(sil )?open font licen[sc]e( (version |v ?)?1 1)?"),
    ("ogl", "open government", "open government licen[sc]e( (version |v ?)?[123]( 0)?)?"),
    ("openssl", "openssl", "openssl licen[sc]e"),
    ("osl-3.0", "open software", "open software licen[sc]e( (version |v ?)?3( 0)?)?"),
    ("php-3", "php", "php licen[sc]e( (version |v ?)?3( 01?)?)?"),
    ("postgresql", "postgresql", "postgresql licen[sc]e"),
    ("psf-2", "python", "python software foundation licen[sc]e( (version |v ?)?2)?"),
    ("public-domain", "public domain", "(in|into|to) the public domain"),
    ("sspl-1.0", "server side", "server side public licen[sc]e( (version |v ?)?1)?"),
    ("unlicense", "unlicense", "the unlicense"),
    ("vim", "vim", "vim licen[sc]e"),
    ("wtfpl", "wtfpl", "wtfpl( (version |v ?)?2)?"),
    ("zlib", "zlib", "zlib( libpng)? licen[sc]e"),
    # Without a version; where one follows, the longer names above cover these.
    ("apache", "apache", "apache (software |public )?licen[sc]e"),
    ("artistic", "artistic", "artistic licen[sc]e"),
    ("bsd", "bsd", "bsd( style| type)? licen[sc]e"),
    ("epl", "eclipse", "eclipse public licen[sc]e"),
    ("gpl", "general public", "(gnu )?general public licen[sc]e"),
    ("lgpl", "general public", "(gnu )?(lesser|library) general public licen[sc]e"),
    # Abbreviations with a version.
    ("agpl-3.0", "agpl", "(gnu )?agpl ?(version |v ?)?3( 0)?"),
    ("gpl-1.0", "gpl", "(gnu )?gpl ?(version |v ?)?1( 0)?"),
    ("lgpl-2.0", "lgpl", "(gnu )?lgpl ?(version |v ?)?2( 0)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?lgpl ?(version |v ?)?2 1"),
    ("lgpl-3.0", "lgpl", "(gnu )?lgpl ?(version |v ?)?3( 0)?"),
)

#: Abbreviations that mean other things too (GPL is also a fuel): a passing mention when alone.
ABBREVIATIONS = (
    ("agpl", "agpl", "(gnu )?agpl"),
    ("gpl", "gpl", "(gnu )?gpl"),
    ("lgpl", "lgpl", "(gnu )?lgpl"),
)

#: Short names that count only after a grant or before "licensed".
SHORT_NAMES = (
    ("apache", " apache", "apache"),
    ("apache-2.0", " apache", "apache ?(version |v ?)?2( 0)?"),
    ("bsd", " bsd", "bsd"),
    ("bsd-2", " bsd", "(bsd (2|two) clause|(2|two) clause bsd)"),
    ("bsd-3", " bsd", "(bsd (3|three) clause|(3|three) clause bsd)"),
    ("epl", " epl", "epl"),
    ("epl-2.0", " epl", "epl ?(version |v ?)?2( 0)?"),
    ("isc", " isc", "isc"),
    ("mit", "under mit", "mit"),
    ("mit", " the mit", "mit"),
    ("mpl", " mpl", "mpl"),
    ("mpl-2.0", " mpl", "mpl ?(version |v ?)?2( 0)?"),
    ("zlib", " zlib", "zlib"),
)

#: Licences by SPDX identifier: label, pattern of the identifier.
SPDX = (
    ("0bsd", "0bsd"),
    ("afl-2.1", "afl 2 1"),
    ("afl-3.0", "afl 3 0"),
    ("agpl-1.0", "agpl 1 0( only| or later)?"),
    ("agpl-3.0", "agpl 3 0( only| or later)?"),
    ("apache-1.0", "apache 1 0"),
    ("apache-1.1", "apache 1 1"),
    ("apache-2.0", "apache 2 0"),
    ("apsl-2.0", "apsl 2 0"),
    ("artistic-1.0", "artistic 1 0( perl| cl8)?"),
    ("artistic-2.0", "artistic 2 0"),
    ("beerware", "beerware"),
    ("blueoak-1.0", "blueoak 1 0 0"),
    ("bsd-1", "bsd 1 clause"),
    ("bsd-2", "bsd 2 clause( patent| views)?"),
    ("bsd-3", "bsd 3 clause( clear| lbnl| attribution)?"),
    ("bsd-4", "bsd 4 clause( uc)?"),
    ("bsl-1.0", "bsl 1 0"),
    ("busl-1.1", "busl 1 1"),
    ("cc-by-2.0", "cc by 2 0"),
    ("cc-by-2.5", "cc by 2 5"),
    ("cc-by-3.0", "cc by 3 0"),
    ("cc-by-4.0", "cc by 4 0"),
    ("cc-by-nc", "cc by nc [1-4] [05]"),
    ("cc-by-nc-nd", "cc by nc nd [1-4] [05]"),
    ("cc-by-nc-sa", "cc by nc sa [1-4] [05]"),
    ("cc-by-nd", "cc by nd [1-4] [05]"),
    ("cc-by-sa", "cc by sa [1-4] [05]"),
    ("cc0-1.0", "cc0 1 0"),
    ("cddl-1.0", "cddl 1 0"),
    ("cddl-1.1", "cddl 1 1"),
    ("cecill", "cecill( b| c| [12] [01])"),
    ("cpal-1.0", "cpal 1 0"),
    ("cpl-1.0", "cpl 1 0"),
    ("curl", "curl"),
    ("ecl-2.0", "ecl 2 0"),
    ("efl-2.0", "efl 2 0"),
    ("elastic-2.0", "elastic 2 0"),
    ("epl-1.0", "epl 1 0"),
    ("epl-2.0", "epl 2 0"),
    ("etalab-2.0", "etalab 2 0"),
    ("eupl", "eupl 1 [012]"),
    ("ftl", "ftl"),
    ("gfdl", "gfdl 1 [123]( only| or later)?"),
    ("gpl-1.0", "gpl 1 0( only| or later)?"),
    ("gpl-2.0", "gpl 2 0( only| or later)?"),
    ("gpl-3.0", "gpl 3 0( only| or later)?"),
    ("hpnd", "hpnd"),
    ("icu", "icu"),
    ("ijg", "ijg"),
    ("ipl-1.0", "ipl 1 0"),
    ("isc", "isc"),
    ("lgpl-2.0", "lgpl 2 0( only| or later)?"),
    ("lgpl-2.1", "lgpl 2 1( only| or later)?"),
    ("lgpl-3.0", "lgpl 3 0( only| or later)?"),
    ("libpng-2.0", "libpng 2 0"),
    ("lppl-1.3", "lppl 1 3[ac]"),
    ("mit", "mit"),
    ("mit-0", "mit 0"),
    ("mpl-1.0", "mpl 1 0"),
    ("mpl-1.1", "mpl 1 1"),
    ("mpl-2.0", "mpl 2 0( no copyleft exception)?"),
    ("ms-pl", "ms pl"),
    ("ms-rl", "ms rl"),
    ("mulan-2.0", "mulanpsl 2 0"),
    ("ncsa", "ncsa"),
    ("odbl-1.0", "odbl 1 0"),
    ("odc-by", "odc by 1 0"),
    ("ofl-1.1", "ofl 1 1( rfn| no rfn)?"),
    ("ogl", "ogl uk [123] 0"),
    ("openssl", "openssl"),
    ("osl-3.0", "osl 3 0"),
    ("pddl-1.0", "pddl 1 0"),
    ("php-3", "php 3 01?"),
    ("postgresql", "postgresql"),
    ("psf-2", "(psf|python) 2 0"),
    ("qpl-1.0", "qpl 1 0"),
    ("ruby", "ruby"),
    ("sspl-1.0", "sspl 1 0"),
    ("unicode-3.0", "unicode 3 0"),
    ("unlicense", "unlicense"),
    ("upl-1.0", "upl 1 0"),
    ("vim", "vim"),
    ("w3c", "w3c"),
    ("wtfpl", "wtfpl"),
    ("x11", "x11"),
    ("zlib", "zlib"),
    ("zpl-2.1", "zpl 2 1"),
)

#: How a text puts itself under a licence; a licence name follows.
GRANTS = (
    "licen[sc]ed under( the)?( terms of the)?( gnu)?",
    "(released|published|distributed|available) under( the)?( terms of the)?( gnu)?",
    "subject to( the)?( terms of the)?( gnu)?",
)

#: The licences' own wording and what else restricts or frees a text: label, level, keyword, pattern.
WORDING = (
    ("apache-2.0", 1, "you may not use this", "you may not use this file except in compliance with the license"),
    ("bsd", 1, "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3", 1, "neither the name", "neither the name of .{1,80}? nor the names of its contributors"),
    ("bsl-1.0", 1, "permission is hereby", "permission is hereby granted free of charge to any person or organization"),
    ("gpl", 1, "free software", "this (program|library) is free software you can redistribute it"),
    ("isc", 1, "permission to use", "permission to use copy modify and or distribute this software for any purpose"),
    ("mit", 1, "permission is hereby", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("unlicense", 1, "unencumbered", "free and unencumbered software released into the public domain"),
    ("zlib", 1, "altered source", "altered source versions must be plainly marked as such"),
    ("copyright", 3, "copyright", "copyright( c| ©)? (19|20)[0-9]{2}( (19|20)[0-9]{2})?"),
    ("copyright", 3, "copyright", "copyright (by|of) [^ ]+"),
    ("no-derivatives", 3, "derivative", "no derivative works"),
    ("no-reproduction", 2, "reproduced", "no part of this (publication|book|work) may be reproduced"),
    ("no-training", 2, "training", "may not be used (for|to) (the )?(training|train) (of )?[^ ]+"),
    ("no-warranty", 3, "warrant", "without warrant(y|ies) of any kind"),
    ("non-commercial", 2, "commercial", "(for )?non ?commercial (use|purposes)( only)?"),
    ("permission-needed", 2, "permission", "without( the)?( prior)?( written)? permission"),
    ("proprietary", 2, "proprietary", "(confidential and proprietary|proprietary and confidential)"),
    ("reserved", 3, "tous droits", "tous droits réservés"),
    ("reserved", 3, "alle rechte", "alle rechte vorbehalten"),
    ("reserved", 3, "todos los", "todos los derechos reservados"),
)


def rules() -> list[Rule]:
    """Every rule.

    A licence name counts alone (level 2, abbreviations 3) and more after a grant or
    before "licensed" (level 1), as does an SPDX identifier behind its tag.
    """
    named = [Rule(label, 2, keyword, name) for label, keyword, name in NAMES]
    mentioned = [Rule(label, 3, keyword, name) for label, keyword, name in ABBREVIATIONS]
    granted = [Rule(label, 1, keyword, f"{grant} {name}")
               for label, keyword, name in (*NAMES, *ABBREVIATIONS, *SHORT_NAMES) for grant in GRANTS]
    short = dict.fromkeys((label, name) for label, _, name in (*ABBREVIATIONS, *SHORT_NAMES))
    versioned = [(label, name) for label, keyword, name in NAMES if keyword in ("agpl", "gpl", "lgpl")]
    licensed = [Rule(label, 1, word, f"{name} {word}")
                for label, name in (*short, *versioned) for word in ("licensed", "licenced")]
    tagged = [Rule(label, 1, "spdx license identifier", f"spdx license identifier {name}") for label, name in SPDX]
    return [*BASE, *(Rule(*w) for w in WORDING), *granted, *licensed, *tagged, *named, *mentioned]
