"""Licences that documents name, by known sentences and rules over their order.

Texts are cut into sentences and normalised. Known licence sentences become
identifiers, and a licence is found where a rule's identifiers occur in order.
A known sentence may have other words around it, such as a heading without a
full stop, and may be wrapped or commented out. Everything is a DataFrame
expression without a shuffle.

Null and empty texts name no licence, and an empty table gives an empty result.
Texts are read whole, however long. Repeated rows are judged alike. Other columns
pass through, except those named like an output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier, then the sentence in lower case with single blanks between words.
SENTENCES = {
    1: "released under the mit license",
    2: "licensed under the mit license",
    3: "permission is hereby granted free of charge to any person obtaining a copy of this software and"
       " associated documentation files the software to deal in the software without restriction including"
       " without limitation the rights to use copy modify merge publish distribute sublicense and or sell"
       " copies of the software and to permit persons to whom the software is furnished to do so subject to"
       " the following conditions",
    4: "the above copyright notice and this permission notice shall be included in all copies or substantial"
       " portions of the software",
    10: "licensed under the apache license version 2 0",
    11: "licensed under the apache license version 2 0 the license you may not use this file except in"
        " compliance with the license",
    12: "you may obtain a copy of the license at http www apache org licenses license 2 0",
    30: "redistribution and use in source and binary forms with or without modification are permitted provided"
        " that the following conditions are met",
    31: "redistributions of source code must retain the above copyright notice this list of conditions and the"
        " following disclaimer",
    32: "redistributions in binary form must reproduce the above copyright notice this list of conditions and"
        " the following disclaimer in the documentation and or other materials provided with the distribution",
    33: "neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
        " promote products derived from this software without specific prior written permission",
    40: "licensed under cc by nc 4 0",
    41: "licensed under cc by 4 0",
    42: "licensed under cc by sa 4 0",
    50: "this source code form is subject to the terms of the mozilla public license v 2 0",
    51: "licensed under the mozilla public license version 2 0",
    60: "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
    61: "permission to use copy modify and distribute this software for any purpose with or without fee is hereby"
        " granted provided that the above copyright notice and this permission notice appear in all copies",
    62: "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby"
        " granted",
}
# Licence, then the sentences that must follow one another.
RULES = [
    ("MIT", [1]), ("MIT", [2]), ("MIT", [3, 4]),
    ("Apache-2.0", [10]), ("Apache-2.0", [11]), ("Apache-2.0", [11, 12]),
    ("BSD-2-Clause", [30, 31, 32]), ("BSD-3-Clause", [30, 31, 32, 33]),
    ("CC-BY-NC-4.0", [40]), ("CC-BY-4.0", [41]), ("CC-BY-SA-4.0", [42]),
    ("MPL-2.0", [50]), ("MPL-2.0", [51]), ("ISC", [60]), ("ISC", [61]), ("0BSD", [62]),
]
# The licences of the GNU family word their notices alike: name, kind and version.
GNU = [("GPL-2.0", "general", "2"), ("GPL-3.0", "general", "3"), ("LGPL-2.1", "lesser general", "2 1"),
       ("LGPL-3.0", "lesser general", "3"), ("AGPL-3.0", "affero general", "3")]
for _at, (_name, _kind, _version) in enumerate(GNU):
    _terms = f"licensed under the gnu {_kind} public license version {_version}"
    _free = f"free software you can redistribute it and or modify it under the terms of the gnu {_kind} public license"
    _notices = {
        "only": [_terms, f"{_free} version {_version} as published by the free software foundation"],
        "or-later": [f"{_terms} or later", f"{_terms} or any later version",
                     f"{_terms} or at your option any later version",
                     f"{_free} as published by the free software foundation either version {_version} of the license"
                     " or at your option any later version"],
    }
    _new = [(f"{_name}-{ending}", notice) for ending, notices in _notices.items() for notice in notices]
    for _id, (_licence, _notice) in enumerate(_new, 100 + 10 * _at):
        SENTENCES[_id] = _notice
        RULES.append((_licence, [_id]))
# A longer rule of a licence family stands for the shorter one that it contains.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}
# Every known sentence has one of these parts, so others need no normalising.
PARTS = r"(?i)licen[cs]e|copyright|permi|redistribut"
# Notices run on across colons, semicolons and blank lines, and after short forms in names and versions.
STOP = r"(?<!\b(?:[Ii]nc|[Ll]td|[Cc]o|[Cc]orp|[Vv]))[.!?]\s+"
# Any holder's name stands for the copyright holder.
HOLDER = r"\bneither the names? of .+? nor the names of (?:its |their |the |any )?contributors\b"
ANY_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
# The longest known sentence at a place; "not licensed under" and "version 3 or later" say something else.
KNOWN = (r"(?<!\b(?:not|never|longer) )\b(?:" + "|".join(sorted(SENTENCES.values(), key=len, reverse=True))
         + r")\b(?! or(?: at your option)?(?: any)? (?:later|newer|higher)\b)")


def normalised(sentence: Column) -> Column:
    """Lower-case words and numbers with single blanks between them, the same for every copyright holder."""
    return F.regexp_replace(F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " ")), HOLDER, ANY_HOLDER)


def sentence_ids(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in order."""
    known = F.create_map(*(F.lit(x) for i, s in SENTENCES.items() for x in (s, i)))
    parts = F.filter(F.split(text, STOP), lambda s: s.rlike(PARTS))
    found = F.flatten(F.transform(parts, lambda s: F.regexp_extract_all(normalised(s), F.lit(KNOWN), F.lit(0))))
    return F.transform(found, lambda s: F.try_element_at(known, s))


def _named(ids: Column) -> Column:
    """The licences whose rules a list of identifiers satisfies."""
    listed = F.concat(F.lit(","), F.array_join(ids, ","), F.lit(","))
    rules = F.array(*(F.when(listed.rlike("," + ",(?:.*,)?".join(map(str, order)) + ","), name)
                      for name, order in RULES))
    return F.when(F.size(ids) == 0, F.array().cast("array<string>")).otherwise(F.array_compact(rules))


def find_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with ``license_sentences`` (identifiers) and ``licenses`` (sorted names)."""
    ids = F.when(F.col("text").rlike(PARTS), sentence_ids(F.col("text")))
    found = docs.withColumn("license_sentences", F.coalesce(ids, F.array().cast("array<int>")))
    names = F.array_distinct(_named(F.col("license_sentences")))
    for longer, shorter in INCLUDES.items():
        names = F.when(F.array_contains(names, longer), F.array_remove(names, shorter)).otherwise(names)
    return found.withColumn("licenses", F.array_sort(names)) \
        .withColumn("license_sentences", F.array_sort(F.array_distinct("license_sentences")))
