"""Licence recognition: sentences to identifiers, identifier sequences to licences.

A text is cut into sentences, each sentence is normalised (lower case, single
blanks, no punctuation but inner dots and hyphens), and a sentence that states
a known licence phrase gets that phrase's identifier.  The identifiers of a
text, in order, are then matched against ordered rules: the first rule whose
sequence occurs takes those identifiers, so a full licence text is reported
once, as itself, and not again by its parts.

Everything is a column expression over one row: no shuffle, no join, and a
long text costs only its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlane.session import read_table

#: A licence tag up to one of the names in its expression, such as "MIT OR Apache-2.0"; and the end of a name.
TAG, END = r"spdx-license-identifier (?:[a-z0-9.-]+ (?:or|and|with) )*", r"(?![a-z0-9-])"

#: Identifier, and the phrase (a regular expression over a normalised sentence) that it stands for.
SENTENCES = [
    ("spdx-mit", TAG + "mit" + END),
    ("spdx-apache-2", TAG + r"apache-2\.0" + END),
    ("spdx-gpl-3", TAG + r"gpl-3\.0(-only)?" + END),
    ("spdx-gpl-3-later", TAG + r"gpl-3\.0-or-later" + END),
    ("spdx-gpl-2", TAG + r"gpl-2\.0(-only)?" + END),
    ("spdx-gpl-2-later", TAG + r"gpl-2\.0-or-later" + END),
    ("spdx-lgpl-3", TAG + r"lgpl-3\.0(-only)?" + END),
    ("spdx-lgpl-3-later", TAG + r"lgpl-3\.0-or-later" + END),
    ("spdx-lgpl-2-1", TAG + r"lgpl-2\.1(-only)?" + END),
    ("spdx-lgpl-2-1-later", TAG + r"lgpl-2\.1-or-later" + END),
    ("spdx-agpl-3", TAG + r"agpl-3\.0(-only)?" + END),
    ("spdx-agpl-3-later", TAG + r"agpl-3\.0-or-later" + END),
    ("spdx-bsd-3", TAG + "bsd-3-clause" + END),
    ("spdx-bsd-2", TAG + "bsd-2-clause" + END),
    ("spdx-mpl-2", TAG + r"mpl-2\.0" + END),
    ("spdx-epl-2", TAG + r"epl-2\.0" + END),
    ("spdx-isc", TAG + "isc" + END),
    ("spdx-zlib", TAG + "zlib" + END),
    ("spdx-unlicense", TAG + "unlicense" + END),
    ("spdx-cc0", TAG + r"cc0-1\.0" + END),
    ("mit-title", r"^(the )?mit license( mit)?$"),
    ("apache-2-title", r"^apache license version 2\.0, january 2004"),
    ("gpl-3-title", r"^gnu general public license version 3, 29 june 2007"),
    ("gpl-2-title", r"^gnu general public license version 2, june 1991"),
    ("cc-by-nc-4", r"licensed under (a |the )?(cc by-nc 4\.0|creative commons attribution-noncommercial 4\.0)"),
    ("cc-by-sa-4", r"licensed under (a |the )?(cc by-sa 4\.0|creative commons attribution-sharealike 4\.0)"),
    ("cc-by-nd-4", r"licensed under (a |the )?(cc by-nd 4\.0|creative commons attribution-noderivatives 4\.0)"),
    ("cc-by-4", r"licensed under (a |the )?(cc by 4\.0|creative commons attribution 4\.0)"),
    ("cc0", r"(cc0 1\.0|dedicated .* to the public domain)"),
    ("mit-named", r"(released|licensed|distributed|available) under (the )?(terms of the )?mit license"),
    ("apache-2-named", r"(released|licensed|distributed|available) under (the )?(terms of the )?apache license,? version 2\.0"),
    ("agpl-3-named", r"gnu affero general public license( as published by the free software foundation)?,?( either)? version 3"),
    ("lgpl-named", r"gnu (lesser|library) general public license"),
    ("gpl-3-named", r"(licensed|released|distributed) under (the )?(terms of the )?gnu general public license,? version 3"),
    ("gpl-2-named", r"(licensed|released|distributed) under (the )?(terms of the )?gnu general public license,? version 2"),
    ("bsd-named", r"(released|licensed|distributed) under (the |a )?bsd(-style)? license"),
    ("mpl-2-named", r"subject to the terms of the mozilla public license,? v(ersion|\.) 2\.0"),
    ("mit-grant", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("mit-notice", r"the above copyright notice and this permission notice shall be included in all copies"),
    ("isc-grant", r"permission to use, copy, modify, and(/or)? distribute this software for any purpose with or without fee"),
    ("as-is-mit", r"the software is provided as is, without warranty of any kind"),
    ("as-is-isc", r"the software is provided as is and the author disclaims all warranties"),
    ("as-is-bsd", r"this software is provided by .* as is and any express or implied warranties"),
    ("no-liability", r"in no event shall .* be liable for any"),
    ("bsd-grant", r"redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd-source", r"redistributions of source code must retain the above copyright notice"),
    ("bsd-binary", r"redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-endorse", r"neither the name of .* may be used to endorse or promote products"),
    ("bsd-advert", r"all advertising materials mentioning features or use of this software must display"),
    ("apache-2-may-not", r"you may not use this file except in compliance with the license"),
    ("apache-2-copy", r"you may obtain a copy of the license at"),
    ("gpl-free-software", r"you can redistribute it and/or modify it under the terms of the gnu general public license"),
    ("gpl-3-later", r"either version 3 of the license"),
    ("gpl-2-later", r"either version 2 of the license"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("zlib-grant", r"permission is granted to anyone to use this software for any purpose, including commercial applications"),
]

#: Sequences of identifiers, in order of precedence: longer and more specific texts first.
RULES = [
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert", "bsd-endorse", "as-is-bsd", "no-liability"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is-bsd", "no-liability"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "as-is-bsd", "no-liability"]),
    ("MIT", ["mit-grant", "mit-notice", "as-is-mit", "no-liability"]),
    ("ISC", ["isc-grant", "as-is-isc", "no-liability"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advert"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-named", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("ISC", ["isc-grant"]),
    ("Apache-2.0", ["apache-2-named", "apache-2-may-not", "apache-2-copy"]),
    ("GPL-3.0-or-later", ["gpl-free-software", "gpl-3-later"]),
    ("GPL-2.0-or-later", ["gpl-free-software", "gpl-2-later"]),
    ("AGPL-3.0", ["agpl-3-named"]),
    ("GPL-3.0", ["gpl-3-named"]),
    ("GPL-2.0", ["gpl-2-named"]),
    ("LGPL", ["lgpl-named"]),
    ("Apache-2.0", ["apache-2-named"]),
    ("MIT", ["mit-named"]),
    ("BSD", ["bsd-named"]),
    ("MPL-2.0", ["mpl-2-named"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-ND-4.0", ["cc-by-nd-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    ("Zlib", ["zlib-grant"]),
    ("MIT", ["mit-title"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("GPL-3.0", ["gpl-3-title"]),
    ("GPL-2.0", ["gpl-2-title"]),
    ("MIT", ["spdx-mit"]),
    ("Apache-2.0", ["spdx-apache-2"]),
    ("GPL-3.0", ["spdx-gpl-3"]),
    ("GPL-3.0-or-later", ["spdx-gpl-3-later"]),
    ("GPL-2.0", ["spdx-gpl-2"]),
    ("GPL-2.0-or-later", ["spdx-gpl-2-later"]),
    ("LGPL-3.0", ["spdx-lgpl-3"]),
    ("LGPL-3.0-or-later", ["spdx-lgpl-3-later"]),
    ("LGPL-2.1", ["spdx-lgpl-2-1"]),
    ("LGPL-2.1-or-later", ["spdx-lgpl-2-1-later"]),
    ("AGPL-3.0", ["spdx-agpl-3"]),
    ("AGPL-3.0-or-later", ["spdx-agpl-3-later"]),
    ("BSD-3-Clause", ["spdx-bsd-3"]),
    ("BSD-2-Clause", ["spdx-bsd-2"]),
    ("MPL-2.0", ["spdx-mpl-2"]),
    ("EPL-2.0", ["spdx-epl-2"]),
    ("ISC", ["spdx-isc"]),
    ("Zlib", ["spdx-zlib"]),
    ("Unlicense", ["spdx-unlicense"]),
    ("CC0-1.0", ["spdx-cc0"]),
]

#: A sentence without any of these states no licence phrase; most sentences stop here.
HINT = r"(?i)licen[sc]e|permission|permitted|redistribut|warrant|liable|endorse|copyright|public\W+domain|advertising|cc0"


#: Comment marks at the start of a line; some of them would pass for the end of a sentence.
COMMENT = r"(?m)^[ \t]*(?:[/*#;:!%]+|--+)"
#: What ends in a mark without ending a sentence: the tag before a licence's name, "v. 2.0", and company names.
GOES_ON = r"(?i:SPDX-License-Identifier:|\b(?:v|inc|ltd|corp|co)\.)"


def sentences(text: Column) -> Column:
    """Sentences of a text without its comment marks: cut after . ! ? ; : before white space, and at empty lines."""
    return F.split(F.regexp_replace(text, COMMENT, ""), rf"(?<=[.!?;:])(?<!{GOES_ON})\s+|\n\s*\n", -1)


def normalised(sentence: Column) -> Column:
    """Lower case, comment marks and quotes dropped, runs of other marks as one blank; "2.0+" becomes "2.0-or-later"."""
    spelt = F.regexp_replace(F.lower(sentence), r"(?<=\.[0-9])\+", "-or-later")
    plain = F.regexp_replace(spelt, r"(?:[^\p{L}\p{N}.,/-]|(?<![\p{L}\p{N}])[/-]|[/-](?![\p{L}\p{N}]))+", " ")
    return F.regexp_replace(F.trim(F.regexp_replace(plain, " ,", ",")), r"[.,/-]+$", "")


def _identifier(sentence: Column) -> Column:
    """The identifiers a sentence states, in table order (a sentence can state two)."""
    known = F.array(*[F.when(sentence.rlike(pattern), F.lit(name)) for name, pattern in SENTENCES])
    return F.filter(known, lambda x: x.isNotNull())


def _match_rules(found: Column) -> Column:
    """Fold the ordered rules over ``found``: (identifiers no rule took, licences)."""
    rules = F.array(*[F.struct(F.lit(licence).alias("licence"), F.lit("".join(f" {s} " for s in ids)).alias("ids"))
                      for licence, ids in RULES])
    start = F.struct(F.array_join(F.transform(found, lambda s: F.concat(F.lit(" "), s, F.lit(" "))), "").alias("rest"),
                     F.array().cast("array<string>").alias("licences"))
    return F.aggregate(rules, start, lambda acc, rule: F.when(
        F.contains(acc["rest"], rule["ids"]),
        F.struct(F.replace(acc["rest"], rule["ids"], F.lit("")).alias("rest"),
                 F.array_union(acc["licences"], F.array(rule["licence"])).alias("licences"))).otherwise(acc))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences stated in each document.

    Returns ``doc_id``, ``licences`` (SPDX-style names in rule order, no
    repeats), ``sentence_ids`` (recognised phrases in text order) and
    ``unmatched`` (those that no rule took, such as a lone warranty clause).
    A null or empty text has none of either; each input row gives one row.
    """
    stated = F.filter(sentences(F.col("text")), lambda s: s.rlike(HINT))
    found = F.coalesce(F.flatten(F.transform(stated, lambda s: _identifier(normalised(s)))),
                       F.array().cast("array<string>"))
    out = docs.select("doc_id", F.when(F.col("text").rlike(HINT), found)
                      .otherwise(F.array().cast("array<string>")).alias("sentence_ids"))
    out = out.withColumn("matched", F.when(F.size("sentence_ids") > 0, _match_rules(F.col("sentence_ids"))))
    none = F.array().cast("array<string>")
    return out.select(
        "doc_id", F.coalesce("matched.licences", none).alias("licences"), "sentence_ids",
        F.coalesce(F.filter(F.split(F.trim("matched.rest"), " +"), lambda s: s != ""), none).alias("unmatched"))


def licence_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences stated in every document of the corpus."""
    return scan_licences(read_table(spark, sf_dir, "documents"))
