"""License notices in texts, by an ordered list of signatures that are matched only near their keywords.

Texts are read as lower-case words separated by single spaces. A signature is a regular expression that starts with
a plain word. Places of those words are found first, and only the few words after one are matched, against the
signatures that start with it and whose second keyword is there as well. Of overlapping finds, one that lies within
another of an earlier signature is covered by it: a "general public license" within a "gnu lesser general public
license" isn't a find of its own.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Licenses and the ways to write their names, one signature a line. Specific names stand before those they contain.
NAMES = r"""
agpl: gnu affero general public licen[cs]e( (version|v) ?\d( \d)?)?( or (any )?later( version)?)?
agpl: affero general public licen[cs]e( (version|v) ?\d( \d)?)?
agpl: agpl( ?v?3)?( 0)?( (only|or later))?
lgpl: gnu (lesser|library) general public licen[cs]e( (version|v) ?\d( \d)?)?( or (any )?later( version)?)?
lgpl: lesser general public licen[cs]e( (version|v) ?\d( \d)?)?
lgpl: library general public licen[cs]e( (version|v) ?\d( \d)?)?
lgpl: lgpl( ?v?[23])?( [01])?( (only|or later))?
gfdl: gnu free documentation licen[cs]e( (version|v) ?\d( \d)?)?
gfdl: gfdl( 1 [123])?
gpl: gnu general public licen[cs]e( (version|v) ?\d( \d)?)?( or (any )?later( version)?)?
gpl: gnu gpl( ?v?[23])?( 0)?
gpl: gpl ?v?[123]( 0)?( (only|or later))?
gpl: gpl licen[cs]e
gpl: general public licen[cs]e (version|v) ?\d( \d)?
apache: apache software licen[cs]e( (version|v))?( ?[12] [01])?
apache: apache licen[cs]e( (version|v))? ?[12]( [01])?
apache: apache ?2( 0)? licen[cs]e
apache: apache 2 0
apache: asl ?2( 0)?
mit-0: mit 0
mit-0: mit no attribution( licen[cs]e)?
mit: mit x11 licen[cs]e
mit: mit expat licen[cs]e
mit: mit style licen[cs]e
mit: expat licen[cs]e
mit: x11 licen[cs]e
mit: mit licence
bsd-4-clause: bsd 4 clause( licen[cs]e)?
bsd-4-clause: original bsd licen[cs]e
bsd-3-clause: bsd 3 clause( (new|revised))?( licen[cs]e)?
bsd-3-clause: (3|three) clause bsd( licen[cs]e)?
bsd-3-clause: new bsd licen[cs]e
bsd-3-clause: revised bsd licen[cs]e
bsd-3-clause: modified bsd licen[cs]e
bsd-2-clause: bsd 2 clause( simplified)?( licen[cs]e)?
bsd-2-clause: (2|two) clause bsd( licen[cs]e)?
bsd-2-clause: simplified bsd licen[cs]e
bsd-2-clause: freebsd licen[cs]e
0bsd: 0bsd
0bsd: zero clause bsd( licen[cs]e)?
bsd: bsd style licen[cs]e
bsd: bsd licen[cs]e
isc: isc licen[cs]e
isc: internet systems consortium licen[cs]e
zlib: zlib( libpng)? licen[cs]e
libpng: libpng licen[cs]e
boost: boost software licen[cs]e( (version )?1 0)?
boost: bsl 1 0
mpl: mozilla public licen[cs]e( (version|v))?( ?[12] [01])?
mpl: mpl ?[12]( [01])?
epl: eclipse public licen[cs]e( (version|v))?( ?[12] 0)?
epl: epl ?[12]( 0)?
edl: eclipse distribution licen[cs]e( 1 0)?
cddl: common development and distribution licen[cs]e( (version )?1 [01])?
cddl: cddl( 1 [01])?
cpl: common public licen[cs]e( (version )?1 0)?
ibm-pl: ibm public licen[cs]e( 1 0)?
cpal: common public attribution licen[cs]e( 1 0)?
eupl: european union public licen[cs]e( 1 [012])?
eupl: eupl( 1 [012])?
cecill: cecill( (b|c))?( licen[cs]e)?
osl: open software licen[cs]e( 3 0)?
afl: academic free licen[cs]e( (version )?[123] \d)?
artistic: artistic licen[cs]e( [12] 0)?
artistic: perl artistic licen[cs]e
ofl: sil open font licen[cs]e( (version )?1 [01])?
ofl: open font licen[cs]e( (version )?1 [01])?
python: python software foundation licen[cs]e( (version )?2)?
python: psf licen[cs]e( (agreement|version 2))?
php: php licen[cs]e( (version )?3 01?)?
ruby: ruby licen[cs]e
openssl: openssl licen[cs]e
postgresql: postgresql licen[cs]e
vim: vim licen[cs]e
curl: curl licen[cs]e
json: json licen[cs]e
ncsa: university of illinois ncsa open source licen[cs]e
ncsa: ncsa open source licen[cs]e
ecl: educational community licen[cs]e( (version )?2 0)?
upl: universal permissive licen[cs]e( 1 0)?
ms-pl: microsoft public licen[cs]e
ms-rl: microsoft reciprocal licen[cs]e
w3c: w3c software( notice and)? licen[cs]e
unicode: unicode licen[cs]e( agreement)?
qpl: q public licen[cs]e( 1 0)?
apsl: apple public source licen[cs]e( [12] \d)?
rpl: reciprocal public licen[cs]e( 1 5)?
sspl: server side public licen[cs]e( (version )?1)?
sspl: sspl( 1 0)?
busl: business source licen[cs]e( 1 1)?
elastic: elastic licen[cs]e( 2 0)?
commons-clause: commons clause licen[cs]e
blue-oak: blue oak model licen[cs]e( 1 0 0)?
mulan: mulan (permissive software|psl) ?(licen[cs]e)?( v2)?
wtfpl: wtfpl
beerware: beerware( licen[cs]e)?
unlicense: unlicen[cs]e
odbl: open (data commons open )?database licen[cs]e( 1 0)?
odc-by: open data commons attribution licen[cs]e( 1 0)?
pddl: public domain dedication and licen[cs]e
ogl: open government licen[cs]e( (version|v) ?[123]( 0)?)?
cc0: creative commons (cc0|zero)( 1 0)?( universal)?
cc0: cc0( 1 0)?( universal)?
cc-by-nc-nd: creative commons attribution non ?commercial no ?deriv(ative)?s?( works)?( \d \d)?
cc-by-nc-nd: cc by nc nd( \d \d)?
cc-by-nc-sa: creative commons attribution non ?commercial share ?alike( \d \d)?
cc-by-nc-sa: cc by nc sa( \d \d)?
cc-by-nc: creative commons attribution non ?commercial( \d \d)?
cc-by-nc: cc by nc( \d \d)?
cc-by-nd: creative commons attribution no ?deriv(ative)?s?( works)?( \d \d)?
cc-by-nd: cc by nd( \d \d)?
cc-by-sa: creative commons attribution share ?alike( \d \d)?
cc-by-sa: cc by sa( \d \d)?
cc-by: creative commons attribution( \d \d)?
cc-by: cc by( \d \d)?
cc: creative commons licen[cs]e
"""
#: Sentences that open the full text or the notice of a license.
OPENINGS = r"""
boost: permission is hereby granted free of charge to any person or organization obtaining a copy of the software
mit: permission is hereby granted free of charge to any person obtaining a copy of this software
isc: permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted
bsd: redistribution and use in source and binary forms with or without modification are permitted
lgpl: redistribute it and or modify it under the terms of the gnu (lesser|library) general public licen[cs]e
agpl: redistribute it and or modify it under the terms of the gnu affero general public licen[cs]e
gpl: redistribute it and or modify it under the terms of the gnu general public licen[cs]e
unlicense: unencumbered software released into the public domain
wtfpl: do what the fuck you want to public licen[cs]e
"""
#: The plainest mentions; any other signature that holds one covers it.
MENTIONS = r"""
mit: mit license
apache: apache license
gpl: general public license
"""
#: Words that put something under a license; signatures for all of them are listed under the first.
GRANTING = ("licensed", "licenced", "released", "distributed", "available", "published", "provided", "covered", "governed", "redistributed")
#: The words after a keyword that a signature may need, itself included.
WINDOW = 24
#: Forms of signatures, first those that cover the others, with what a find says about the text being licensed so.
CERTAINTY = {"opening": 1.0, "tag": 1.0, "grant": 0.9, "name": 0.6, "mention": 0.5}


def _lines(table: str) -> list[tuple[str, str]]:
    return [tuple(line.split(": ", 1)) for line in table.strip().splitlines()]


def signatures() -> dict[str, list[dict]]:
    """All signatures in order of priority (``rank``), under the word that each starts with.

    Every license name is a signature of its own, one after words that grant, and one as a tag for machines.
    """
    granted = f"({'|'.join(GRANTING)})( \\w+)?( under)?( the)?( terms of)?( the)? "
    # "licensed cc by": the word under is often left out after licensed only.
    forms = ([("opening", label, pattern, pattern) for label, pattern in _lines(OPENINGS)]
             + [("tag", label, f"spdx licen[cs]e identifier {name}", name) for label, name in _lines(NAMES)]
             + [("grant", label, granted + name, name) for label, name in _lines(NAMES + MENTIONS.lstrip())]
             + [("name", label, name, name) for label, name in _lines(NAMES)]
             + [("mention", label, phrase, phrase) for label, phrase in _lines(MENTIONS)])
    table: dict[str, list[dict]] = {}
    for rank, (form, label, pattern, name) in enumerate(forms):
        words = re.findall(r"^\((\w+)\|(\w+)\)", name)  # a name may start with one of two words
        starts = {"tag": ["spdx"], "grant": [GRANTING[0]]}.get(form) or list(*words) or [re.match(r"\w+", name)[0]]
        # A plain word of the name that has to be near; "licen" where its first word is one of two.
        needed = "clause" if words else re.match(r"\w+", name)[0]
        if form in ("name", "mention") and "licen" in re.sub(r"\([^()]*\)\??", "", name):
            needed = "licen"
        for start in starts:
            table.setdefault(start, []).append({"rank": rank, "form": form, "label": label, "needed": needed, "pattern": f"^(?:{pattern})(?= )"})
    return table


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by ``n_words`` (long) and ``notices``, the licenses found in each whole text in order of place.

    A notice has ``start`` and ``end`` (words from 0, end exclusive), ``label``, ``form``, ``rank`` (its signature's place in the
    order) and ``covered`` (it lies within a notice of an earlier signature). Words are runs of ASCII letters and
    digits and of all characters beyond ASCII. Null and wordless texts have no notice; repeated rows each have their own.
    """
    table = signatures()
    rules = F.from_json(F.lit(json.dumps(table)), "map<string, array<struct<rank:int, form:string, label:string, needed:string, pattern:string>>>")
    starts = [*table, *GRANTING[1:]]
    value = F.lower(F.coalesce(F.col(text), F.lit("")))
    words = F.array_remove(F.split(value, "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"), "")
    places = F.array_compact(F.transform("_words", lambda word, i: F.when(word.isin(starts), i)))

    def context(place: Column) -> Column:
        word = F.get("_words", place)
        return F.struct(place.alias("start"), F.when(word.isin(*GRANTING), GRANTING[0]).otherwise(word).alias("word"),
                        F.concat(F.array_join(F.slice("_words", place + 1, F.lit(WINDOW)), " "), F.lit(" ")).alias("text"))

    def matches(near: Column) -> Column:
        def match(rule: Column) -> Column:
            found = F.call_function("regexp_extract", near["text"], rule["pattern"], F.lit(0))
            return F.struct(near["start"].alias("start"), (near["start"] + F.size(F.array_remove(F.split(found, " "), ""))).alias("end"),
                            rule["label"].alias("label"), rule["form"].alias("form"), rule["rank"].alias("rank"))

        likely = F.filter(F.element_at(rules, near["word"]), lambda rule: F.contains(near["text"], rule["needed"]))
        return F.filter(F.transform(likely, match), lambda notice: notice["end"] > notice["start"])

    def judged(own: Column, i: Column) -> Column:
        # Notices that hold this one start at most a window before it, so at as many earlier places at most.
        around = F.slice("_found", F.greatest(i - WINDOW, F.lit(0)) + 1, F.lit(WINDOW + 1))
        holds = lambda other, notice: (other["rank"] < notice["rank"]) & (other["start"] <= notice["start"]) & (other["end"] >= notice["end"])
        return F.transform(own, lambda notice: notice.withField("covered", F.exists(around, lambda others: F.exists(others, lambda other: holds(other, notice)))))

    found = F.filter(F.transform(F.transform(places, context), matches), lambda own: F.size(own) > 0)
    return (docs.withColumn("_words", words).drop(text).withColumns({"n_words": F.size("_words").cast("long"), "_found": found}).drop("_words")
            .withColumn("notices", F.flatten(F.transform("_found", judged))).drop("_found"))
