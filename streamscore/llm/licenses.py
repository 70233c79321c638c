"""Recognising licences by their sentences.

Each text is normalised to words and the places where a sentence may start or
end, and searched for the sentences of known licences.  Inside a sentence only
the words count, so it is found however its lines are wrapped or its clauses
are set off.  The identifiers found, in the order of the text, are then matched
against rules: a rule names a licence and the sentences that state it, in order;
other known sentences may lie between them.  Everything is built from Spark's
own functions and each document is read once, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamscore.sources.logs import read_table

#: Sentences of public licences and licence notices, normalised: lower case, words joined by one blank.
#: A star stands for up to twelve words, such as a name.
SENTENCES = {
    "mit-notice": "released under the mit license",
    "mit-notice-2": "licensed under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
    "associated documentation files the software to deal in the software without restriction including without "
    "limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software "
    "and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or "
    "substantial portions of the software",
    "mit-warranty": "the software is provided as is without warranty of any kind express or implied including but not "
    "limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "mit-condition-2": "the above copyright notice and this permission notice including the next paragraph shall be "
    "included in all copies or substantial portions of the software",
    "apache-notice": "licensed under the apache license version 2 0",
    "apache-header": "licensed under the apache license version 2 0 the license",
    "apache-header-2": "the asf licenses this file to you under the apache license version 2 0 the license",
    "apache-title": "apache license version 2 0 january 2004",
    "apache-use": "you may not use this file except in compliance with the license",
    "gpl3-notice": "this work is licensed under the gnu general public license version 3",
    "gpl-free": "this * is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 3 of the license or at your option any later "
    "version",
    "gpl2-free": "this * is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation either version 2 of the license or at your option any later "
    "version",
    "gpl2-only": "this * is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license version 2 as published by the free software foundation",
    "gpl-hope": "this * is distributed in the hope that it will be useful but without any warranty without even the implied "
    "warranty of merchantability or fitness for a particular purpose",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl2-free": "this * is free software you can redistribute it and or modify it under the terms of the gnu library general "
    "public license as published by the free software foundation either version 2 of the license or at your option any "
    "later version",
    "lgpl21-free": "this * is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation either version 2 1 of the license or at your option any "
    "later version",
    "lgpl3-free": "this * is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
    "public license as published by the free software foundation either version 3 of the license or at your option any "
    "later version",
    "lgpl2-title": "gnu library general public license version 2 june 1991",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl-free": "this * is free software you can redistribute it and or modify it under the terms of the gnu affero general "
    "public license as published by the free software foundation either version 3 of the license or at your option any "
    "later version",
    "agpl-title": "gnu affero general public license version 3 19 november 2007",
    "mpl-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "mpl-title": "mozilla public license version 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-2": "permission to use copy modify and distribute this software for any purpose with or without fee is "
    "hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-warranty": "the software is provided as is and * disclaims all warranties with regard to this software including "
    "all implied warranties of merchantability and fitness",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
    "hereby granted",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications "
    "and to alter it and redistribute it freely subject to the following restrictions",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "boost-notice": "distributed under the boost software license version 1 0",
    "boost-title": "boost software license version 1 0 august 17th 2003",
    "epl-title": "eclipse public license v 2 0",
    "epl-notice": "this program and the accompanying materials are made available under the terms of the eclipse public "
    "license 2 0 which is available at https www eclipse org legal epl 2 0",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted "
    "provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and "
    "the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions "
    "and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of * nor the names of its contributors may be used to endorse "
    "or promote products derived from this software without specific prior written permission",
    "cc-by-nc-notice": "licensed under cc by nc 4 0",
    "cc-by-nc-long": "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
    "cc-by-notice": "licensed under cc by 4 0",
    "cc-by-long": "this work is licensed under a creative commons attribution 4 0 international license",
    "cc-by-sa-notice": "licensed under cc by sa 4 0",
    "cc-by-sa-long": "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    "cc0-notice": "this work is dedicated to the public domain under cc0 1 0",
    "cc0-title": "cc0 1 0 universal",
}

#: Licence and the sentences that state it, in order.  A text may match several rules: the full text of a GNU licence
#: also shows its "or later" notice, and gives both names.
RULES = [
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-notice-2"]),
    ("MIT", ["mit-grant", "mit-condition", "mit-warranty"]),
    ("MIT", ["mit-grant", "mit-condition-2", "mit-warranty"]),
    ("Apache-2.0", ["apache-notice"]),
    ("Apache-2.0", ["apache-header", "apache-use"]),
    ("Apache-2.0", ["apache-header-2", "apache-use"]),
    ("Apache-2.0", ["apache-title"]),
    ("GPL-3.0-only", ["gpl3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-hope"]),
    ("GPL-2.0-or-later", ["gpl2-free", "gpl-hope"]),
    ("GPL-2.0-only", ["gpl2-only", "gpl-hope"]),
    ("GPL-2.0-only", ["gpl2-title"]),
    ("GPL-3.0-only", ["gpl3-title"]),
    ("LGPL-2.0-or-later", ["lgpl2-free", "gpl-hope"]),
    ("LGPL-2.1-or-later", ["lgpl21-free", "gpl-hope"]),
    ("LGPL-3.0-or-later", ["lgpl3-free", "gpl-hope"]),
    ("LGPL-2.0-only", ["lgpl2-title"]),
    ("LGPL-2.1-only", ["lgpl21-title"]),
    ("LGPL-3.0-only", ["lgpl3-title"]),
    ("AGPL-3.0-or-later", ["agpl-free", "gpl-hope"]),
    ("AGPL-3.0-only", ["agpl-title"]),
    ("MPL-2.0", ["mpl-notice"]),
    ("MPL-2.0", ["mpl-title"]),
    ("ISC", ["isc-grant", "isc-warranty"]),
    ("ISC", ["isc-grant-2", "isc-warranty"]),
    ("0BSD", ["0bsd-grant", "isc-warranty"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant", "zlib-origin"]),
    ("BSL-1.0", ["boost-notice"]),
    ("BSL-1.0", ["boost-title"]),
    ("EPL-2.0", ["epl-title"]),
    ("EPL-2.0", ["epl-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-long"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-long"]),
    ("CC0-1.0", ["cc0-notice"]),
    ("CC0-1.0", ["cc0-title"]),
]

#: What may follow "licensed under the" or the like, in normalised words, and the licence it names.
NAMES = {
    "mit license": "MIT",
    "apache license (?:version |v ?)?2 0": "Apache-2.0",
    "apache 2 0 license": "Apache-2.0",
    "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd) license": "BSD-3-Clause",
    "(?:bsd 2 clause|2 clause bsd|simplified bsd) license": "BSD-2-Clause",
    "mozilla public license (?:version |v ?)?2 0": "MPL-2.0",
    "isc license": "ISC",
}
_UNDER = "(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of the )?"
_DENIED = "(?:not|never|no|nor|neither|cannot|isn t|wasn t|aren t)"  # up to three words before that

_EDGE = "\u2029"  # where a sentence may start or end
_GAP = f"[ {_EDGE}]"

#: A sentence may end at a full stop, colon, semicolon, question or exclamation mark before white space, at a blank
#: line, or with its line, unless the next line goes on in lower case.  Comment signs count as blanks.
_SENTENCE_END = r"[.!?:;]\s|\n[ \t\r#*/]*\n|\n(?![ \t\r#*/]*[a-z])"


def normalised(text: str) -> Column:
    """The text's words in lower case, with a blank or an edge between them and an edge at both ends."""
    marked = F.regexp_replace(F.concat(F.lit("\n\n"), F.col(text), F.lit("\n\n")), _SENTENCE_END, _EDGE)
    words = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}{_EDGE}]+", " ")
    return F.regexp_replace(words, f" ?{_EDGE}{_GAP}*", _EDGE)


def _pattern(sentence: str) -> str:
    """The sentence as a regular expression over normalised text."""
    *words, last = [rf"(?:[^ {_EDGE}]+{_GAP}){{0,12}}?" if w == "*" else w for w in sentence.split()]
    return "".join(w if w.startswith("(") else w + _GAP for w in words) + last


def sentence_ids(text: str, known: dict[str, str] = SENTENCES) -> Column:
    """Identifiers of the known sentences in the text, in their order."""
    patterns = {name: _pattern(known[name]) for name in sorted(known, key=lambda n: -len(known[n]))}
    found = F.regexp_extract_all(normalised(text), F.lit(f"{_EDGE}({'|'.join(patterns.values())})(?={_EDGE})"), F.lit(1))
    return F.transform(found, lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{p})$"), F.lit(n)) for n, p in patterns.items()]))


def matched_rules(ids: str, rules: list[tuple[str, list[str]]] = RULES) -> Column:
    """Licences whose sentences occur in order among ``ids``."""
    sequence = F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" "))
    found = [F.when(sequence.rlike(".*".join(f" {s} " for s in wanted)), F.lit(name)) for name, wanted in rules]
    return F.array_compact(F.array(*found))


def named_licenses(text: str) -> Column:
    """Licences named by a notice inside any sentence that doesn't deny it."""
    under, denied, names = (part.replace(" ", _GAP) for part in (_UNDER, _DENIED + " ", "|".join(NAMES)))
    few_words = rf"(?:[^ {_EDGE}]{{1,20}}{_GAP})?" * 3
    notice = rf"(?={under})(?<!\b{denied}{few_words}){under}({names})(?!\w)"
    found = F.regexp_extract_all(normalised(text), F.lit(notice), F.lit(1))
    return F.transform(found, lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{n.replace(' ', _GAP)})$"), F.lit(name)) for n, name in NAMES.items()]))


def tagged_licenses(text: str) -> Column:
    """The known licences in the text's SPDX tags."""
    known = sorted({name for name, _ in RULES})
    tags = F.regexp_extract_all(text, F.lit(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)"), F.lit(1))
    words = F.split(F.array_join(tags, " "), r"[^A-Za-z0-9.+-]+")
    return F.array_intersect(words, F.array(*map(F.lit, known)))


def scan_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences each document states: ``id``, ``licenses`` (sorted names) and ``sentence_ids``.

    Licences show by their sentences, by a notice such as "licensed under the
    MIT License" inside any sentence, or by an SPDX tag.  The BSD 3-clause text
    holds the 2-clause one, so only the longer is named.  Every row of ``docs``
    gives one row; a null or empty text, and one without licences, gives empty
    arrays.
    """
    empty = F.array().cast("array<string>")
    found = docs.select(
        F.col(id).alias(id),
        F.coalesce(sentence_ids(text), empty).alias("sentence_ids"),
        F.coalesce(F.concat(named_licenses(text), tagged_licenses(text)), empty).alias("_named"),
    )
    by_rule = F.when(F.size("sentence_ids") == 0, empty).otherwise(matched_rules("sentence_ids"))
    found = found.withColumn("licenses", F.array_sort(F.array_distinct(F.concat(by_rule, "_named"))))
    longer = F.array_contains("licenses", "BSD-3-Clause")
    names = F.when(longer, F.array_remove("licenses", "BSD-2-Clause")).otherwise(F.col("licenses"))
    return found.select(id, names.alias("licenses"), "sentence_ids")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document states.  Returns ``doc_id, licenses, sentence_ids``."""
    return scan_licenses(read_table(spark, folder, "documents"))
