"""Licence rules on made-up notices."""

import re

from tidemark.llm.licenses import PARTS, RULES, SENTENCES, find_licenses


def test_tables_fit_together():
    assert all(re.search(PARTS, s) for s in SENTENCES.values())
    assert {i for _, order in RULES for i in order} == set(SENTENCES)


def test_notices(spark):
    bsd = ". ".join(SENTENCES[i].capitalize() for i in (30, 31, 32)) + ". "
    wrapped = "\n".join(re.sub(r"((?:\S+ ){6})", r"\1\n", SENTENCES[i]) + "." for i in (3, 4))
    rows = [(1, "Some text\nReleased under the MIT License.\nMore text"), (2, "Licensed under CC BY-NC 4.0."),
            (3, bsd), (4, bsd + SENTENCES[33] + "."), (5, f"Start. {wrapped}"), (6, None), (7, ""),
            (8, "This licence is unknown."), (9, f"{SENTENCES[4]}. {SENTENCES[3]}."),
            (10, "x " * 100_000 + ". Licensed under the Apache License, Version 2.0.")]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string").selectExpr("*", "'x' as licenses")
    found = [(r.doc_id, r.licenses) for r in find_licenses(docs).collect()]
    expected = [["MIT"], ["CC-BY-NC-4.0"], ["BSD-2-Clause"], ["BSD-3-Clause"], ["MIT"], [], [], [], [], ["Apache-2.0"]]
    assert found == list(enumerate(expected, 1)) * 2
    assert find_licenses(docs.limit(0)).count() == 0


APACHE = """Copyright 2020 The Authors

Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS.
"""
GPL = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
MIT = """MIT License

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
THIRD = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
NAMED = """
   * Neither the name of Example Widgets Inc. nor the names of its
     contributors may be used to endorse or promote products derived from
     this software without specific prior written permission.
"""
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
FREE = """Paint is free software; you can redistribute it and/or modify it under the
terms of the GNU {} Public License as published by the Free Software
Foundation; either version {} of the License, or (at your option) any later
version.
"""
ONLY = """This program is free software; you can redistribute it and/or modify it
under the terms of the GNU General Public License version 2 as published by
the Free Software Foundation.
"""


def test_full_notices_plain_commented_and_on_one_line(spark):
    notices = [(APACHE, "Apache-2.0"), (GPL, "GPL-3.0-or-later"), (MIT, "MIT"), (BSD, "BSD-2-Clause"),
               (BSD + THIRD, "BSD-3-Clause"), (BSD + NAMED, "BSD-3-Clause"), (MPL, "MPL-2.0"), (ISC, "ISC"),
               (ISC.replace("and/or", "and"), "ISC"), (ISC.split(", provided")[0] + ".", "0BSD"),
               (FREE.format("General", "2"), "GPL-2.0-or-later"), (ONLY, "GPL-2.0-only"),
               (FREE.format("Lesser General", "2.1"), "LGPL-2.1-or-later"),
               (FREE.format("Affero General", "3"), "AGPL-3.0-or-later")]
    rows = [(form, name) for text, name in notices
            for form in (text, re.sub("(?m)^", " * ", text), " ".join(text.split()))]
    found = find_licenses(spark.createDataFrame(rows, "text string, name string")).collect()
    assert [r.licenses for r in found] == [[r.name] for r in found]


def test_words_around_short_sentences(spark):
    gpl = "licensed under the GNU General Public License version 3"
    rows = [("This project is released under the MIT License.", ["MIT"]),
            ("Title\nLicensed under CC BY 4.0, see below", ["CC-BY-4.0"]),
            ("It is not licensed under the MIT License.", []),
            (f"This work is {gpl}.", ["GPL-3.0-only"]), (f"This work is {gpl} or later.", ["GPL-3.0-or-later"]),
            (f"It is {gpl}, or (at your option) any later version.", ["GPL-3.0-or-later"])]
    found = find_licenses(spark.createDataFrame(rows, "text string, names array<string>")).collect()
    assert [r.licenses for r in found] == [r.names for r in found]
