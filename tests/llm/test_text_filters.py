"""Line removal, licences, pseudonyms, near-duplicates and decontamination against plain Python versions."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from starlane.llm import components, decontamination, licences, line_dedup, pseudonyms, simhash

BLANKS = " \t\n\x0b\x0c\r"
LOW = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, pos string, n_lines int, bits string, items string"


def _docs(spark, texts, first=0):
    """Documents with columns that share names with the operators' own."""
    rows = [(first + i, t, "p", 7, "b", None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _texts(seed, n=120):
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "delta", "é", "zeta", "eta", "theta", "iota", "kappa9", "x"]
    common = ["  This line is long enough and SHARED by many documents ", "Another shared line of forty characters....é"]
    texts = [None, "", "\n\n", "   ", "x" * 50_000]
    for _ in range(n):
        lines = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 25))) for _ in range(rng.randint(1, 5))]
        if rng.random() < 0.4:
            lines.insert(rng.randint(0, len(lines)), rng.choice(common))
        texts.append("\n".join(lines))
    return texts + texts[5:15]


@pytest.mark.parametrize("batches,fanout", [(1, 2), (5, 2)])
def test_shared_lines_stay_in_the_newest_document_only(spark, batches, fanout):
    texts = _texts(1)
    key = lambda line: line.strip(BLANKS).translate(LOW)
    holders = collections.defaultdict(set)
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            holders[key(line)].add(i)
    out = line_dedup.dedup_lines(_docs(spark, texts), batches=batches, fanout=fanout)
    assert out.columns.count("n_lines") == 1 and set(SCHEMA.replace(",", "").split()[::2]) <= set(out.columns)
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        assert got[i].text == (None if t is None else "\n".join(kept))
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))


def test_line_dedup_of_nothing_and_of_documents_without_id(spark):
    assert line_dedup.dedup_lines(_docs(spark, [])).count() == 0
    line = "a line of well over forty characters that six rows share"
    docs = spark.createDataFrame([(None if i == 0 else i, line) for i in range(7)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.dedup_lines(docs).collect()}
    assert got[None] == line and got[6] == line and got[3] == ""


def test_licences_by_phrase_sequence(spark):
    texts = ["Words first.\nReleased under the MIT License.", None, "", "A driver's licence is no statement.",
             "This work is licensed under the GNU General Public License, version 3.\nLicensed under CC BY-NC 4.0.",
             "Redistribution and use in source and binary forms, with or without\nmodification, are permitted. "
             "Redistributions of source code must retain the above copyright notice; "
             "Redistributions in binary form must reproduce the above copyright notice.",
             "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND."]
    got = {r.doc_id: r for r in licences.scan_licences(_docs(spark, texts)).collect()}
    assert [got[i].licences for i in range(7)] == [
        ["MIT"], [], [], [], ["GPL-3.0", "CC-BY-NC-4.0"], ["BSD-2-Clause"], []]
    assert got[6].unmatched == ["as-is-mit"] and got[5].unmatched == []
    assert licences.scan_licences(_docs(spark, [])).count() == 0


#: Every phrase as it is usually printed, by its identifier.
PRINTED = {
    "spdx-mit": "SPDX-License-Identifier: MIT",
    "spdx-apache-2": "SPDX-License-Identifier: Apache-2.0",
    "spdx-gpl-3": "SPDX-License-Identifier: GPL-3.0-only",
    "spdx-gpl-3-later": "SPDX-License-Identifier: GPL-3.0-or-later",
    "spdx-gpl-2": "SPDX-License-Identifier: GPL-2.0-only",
    "spdx-gpl-2-later": "SPDX-License-Identifier: GPL-2.0+",
    "spdx-lgpl-3": "SPDX-License-Identifier: LGPL-3.0-only",
    "spdx-lgpl-3-later": "SPDX-License-Identifier: LGPL-3.0-or-later",
    "spdx-lgpl-2-1": "SPDX-License-Identifier: LGPL-2.1-only",
    "spdx-lgpl-2-1-later": "SPDX-License-Identifier: LGPL-2.1-or-later",
    "spdx-agpl-3": "SPDX-License-Identifier: AGPL-3.0-only",
    "spdx-agpl-3-later": "SPDX-License-Identifier: AGPL-3.0-or-later",
    "spdx-bsd-3": "SPDX-License-Identifier: BSD-3-Clause",
    "spdx-bsd-2": "SPDX-License-Identifier: BSD-2-Clause",
    "spdx-mpl-2": "SPDX-License-Identifier: MPL-2.0",
    "spdx-epl-2": "SPDX-License-Identifier: EPL-2.0",
    "spdx-isc": "SPDX-License-Identifier: ISC",
    "spdx-zlib": "SPDX-License-Identifier: Zlib",
    "spdx-unlicense": "SPDX-License-Identifier: Unlicense",
    "spdx-cc0": "SPDX-License-Identifier: CC0-1.0",
    "mit-title": "The MIT License (MIT)",
    "apache-2-title": "                                 Apache License\n                           Version 2.0, January 2004",
    "gpl-3-title": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007",
    "gpl-2-title": "                    GNU GENERAL PUBLIC LICENSE\n                       Version 2, June 1991",
    "cc-by-nc-4": "This work is licensed under a Creative Commons\nAttribution-NonCommercial 4.0 International License.",
    "cc-by-sa-4": "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.",
    "cc-by-nd-4": "This work is licensed under a Creative Commons\nAttribution-NoDerivatives 4.0 International License.",
    "cc-by-4": "This work is licensed under a Creative Commons\nAttribution 4.0 International License.",
    "cc0": "The person who associated a work with this deed has dedicated the work to the public\ndomain.",
    "mit-named": "Released under the\nMIT License.",
    "apache-2-named": "Licensed under the Apache License,\nVersion 2.0 (the \"License\");",
    "agpl-3-named": "under the terms of the GNU Affero General Public License as published by\n"
                    "the Free Software Foundation, either version 3",
    "lgpl-named": "under the terms of the GNU Lesser General\nPublic License as published by",
    "gpl-3-named": "Licensed under the GNU General Public\nLicense, version 3.",
    "gpl-2-named": "Licensed under the GNU General Public\nLicense, version 2.",
    "bsd-named": "Distributed under a BSD-style\nlicense.",
    "mpl-2-named": "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
                 "of this software and associated documentation files (the \"Software\"), to deal",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all\n"
                  "copies or substantial portions of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any\n"
                 "purpose with or without fee is hereby granted,",
    "as-is-mit": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR\nIMPLIED",
    "as-is-isc": "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR\nDISCLAIMS ALL WARRANTIES",
    "as-is-bsd": "THIS SOFTWARE IS PROVIDED BY EXAMPLE, INC. ``AS IS'' AND\nANY EXPRESS OR IMPLIED WARRANTIES",
    "no-liability": "IN NO EVENT SHALL THE\nAUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided",
    "bsd-source": "1. Redistributions of source code must retain the above copyright\nnotice, this list",
    "bsd-binary": "2. Redistributions in binary form must reproduce the above copyright\nnotice, this list",
    "bsd-endorse": "3. Neither the name of Example Inc. nor the names of its\n"
                   "contributors may be used to endorse or promote products derived",
    "bsd-advert": "3. All advertising materials mentioning features or use of this software\nmust display the following",
    "apache-2-may-not": "you may not use this file except in compliance\nwith the License.",
    "apache-2-copy": "You may obtain a copy of the\nLicense at",
    "gpl-free-software": "This program is free software: you can redistribute it and/or modify\n"
                         "it under the terms of the GNU General Public License as published by",
    "gpl-3-later": "the Free Software Foundation, either version 3 of\nthe License, or",
    "gpl-2-later": "the Free Software Foundation; either version 2 of\nthe License, or",
    "unlicense": "This is free and unencumbered software released into the public\ndomain.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose,\nincluding commercial applications,",
}


def test_licence_phrases_as_printed_and_in_comments(spark):
    assert set(PRINTED) == {name for name, _ in licences.SENTENCES}
    marks = ["", "// ", "-- ", "# ", " * ", ";; ", "! "]
    texts = [mark + text.replace("\n", "\n" + mark) for text in PRINTED.values() for mark in marks]
    got = {r.doc_id: r.sentence_ids for r in licences.scan_licences(_docs(spark, texts)).collect()}
    assert got == {i: [list(PRINTED)[i // len(marks)]] for i in range(len(texts))}


def test_licence_tags_of_other_licences_are_not_taken_for_known_ones(spark):
    texts = ["SPDX-License-Identifier: MIT-0", "SPDX-License-Identifier: BSD-3-Clause-Clear"]
    assert [r.licences for r in licences.scan_licences(_docs(spark, texts)).collect()] == [[], []]


def test_licence_expressions_and_whole_texts(spark):
    tag = "SPDX-License-Identifier: "
    mit = "\n\n".join(["MIT License", "Copyright (c) Example", PRINTED["mit-grant"] + " in it, subject to these conditions:",
                       PRINTED["mit-notice"], PRINTED["as-is-mit"] + " WARRANTIES. " + PRINTED["no-liability"]])
    bsd = " ".join(PRINTED[x] + "." for x in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse", "as-is-bsd", "no-liability"))
    texts = {tag + "MIT OR Apache-2.0": ["MIT", "Apache-2.0"], tag + "(MIT AND GPL-2.0+) OR ISC": ["MIT", "GPL-2.0-or-later", "ISC"],
             tag + "GPL-2.0-only WITH Classpath-exception-2.0": ["GPL-2.0"], tag + "MIT\nimport isc or mpl-2.0": ["MIT"],
             mit: ["MIT"], bsd: ["BSD-3-Clause"]}
    got = {r.doc_id: r for r in licences.scan_licences(_docs(spark, list(texts))).collect()}
    assert [got[i].licences for i in range(len(texts))] == list(texts.values())
    assert all(r.unmatched == [] for r in got.values())


def _luhn(digits):
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def test_pseudonyms_keep_format_validity_and_links(spark):
    # All values below are made up for the test.
    texts = ["pay 4111 1111 1111 1111 now", "4111111111111111", "1234567812345678", None, "", "no numbers",
             "DE89 3704 0044 0532 0130 00", "97.51.17.173 and 300.1.1.1", "1980-02-29 1981-02-29", "123-45-6789",
             "ann.b7@mail.example.com", "+1 (017) 555-7713", "ann.b7@mail.example.com twice ann.b7@mail.example.com"]
    run = lambda key: {r.doc_id: r for r in pseudonyms.pseudonymise(_docs(spark, texts), key).collect()}
    got = run("k")
    assert [got[i].n_pseudonyms for i in range(13)] == [1, 1, 0, 0, 0, 0, 1, 1, 1, 1, 1, 1, 2]
    assert [got[i].text for i in (2, 3, 4, 5)] == texts[2:6]
    card = re.fullmatch(r"pay (\d{4} \d{4} \d{4} \d{4}) now", got[0].text)[1].replace(" ", "")
    assert card == got[1].text != texts[1] and _luhn(card)
    account = got[6].text.replace(" ", "")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1 and account != "DE89370400440532013000"
    assert got[7].text.endswith(" and 300.1.1.1") and all(int(x) < 256 for x in got[7].text.split()[0].split("."))
    assert got[8].text.endswith(" 1981-02-29") and not got[8].text.startswith("1980-02-29")
    mail = got[10].text
    assert re.fullmatch(r"[a-z]{3}\.[a-z]\d@mail\.example\.com", mail) or mail.endswith("@mail.example.com")
    assert got[12].text == f"{mail} twice {mail}" and mail != texts[10]
    assert run("k")[11].text == got[11].text != run("other")[11].text


def test_numbers_beside_other_groups_are_replaced(spark):
    # All values below are made up for the test.
    card, account = "4111 1111 1111 1111", "AT61 1904 3002 3457 3201"
    around = [("", " 12/27"), ("", " 1111 123"), ("", " 123"), ("no. 12 ", ""), ("no. 12 34 ", " 56 78 90 12"),
              ("2001 2002 ", " 12.50"), ("", " 12abc")]
    others = ["4222 222 222 222 12", "XX", f"{card} {card}", f"{card} 2027-01-09", "order 12345 2027-01-09",
              f"{account} {account} {card}", "1 2 3 4 5 6 7 8 9 10 11 12 13 14 15", f"AT12 {card}",
              "7536784127813050 4845168114407329", "7536 7841 2781 3050 12/27"]
    texts = [card, account, *[a + card + b for a, b in around], f"{account} BIC BKAUATWW", f"IBAN {account} 12", *others]
    got = [(r.text, r.n_pseudonyms) for r in pseudonyms.pseudonymise(_docs(spark, texts), "k").orderBy("doc_id").collect()]
    new_card, new_account = got[0][0], got[1][0]
    assert _luhn(new_card.replace(" ", "")) and new_card != card and new_account != account
    assert got[2:9] == [(a + new_card + b, 1) for a, b in around]
    assert got[9:11] == [(f"{new_account} BIC BKAUATWW", 1), (f"IBAN {new_account} 12", 1)]
    rest = got[11:]
    assert rest[0][1] == 1 and rest[0][0].endswith(" 12") and _luhn(rest[0][0][:-3].replace(" ", ""))
    assert rest[1] == ("XX", 0) and rest[2] == (f"{new_card} {new_card}", 2)
    assert rest[3][1] == 2 and rest[3][0].startswith(f"{new_card} ") and "2027-01-09" not in rest[3][0]
    assert rest[4][1] == 1 and rest[4][0].startswith("order 12345 ") and "2027-01-09" not in rest[4][0]
    assert rest[5] == (f"{new_account} {new_account} {new_card}", 3)
    assert rest[6] == (others[6], 0) and rest[7] == (f"AT12 {new_card}", 1)
    assert rest[8][1] == 2 and rest[9] == (" ".join(re.findall("....", rest[8][0][:16])) + " 12/27", 1)


def test_telephone_numbers_stay_linked_however_they_are_written(spark):
    # All values below are made up for the test.
    texts = ["+10175557713", "+1 017 555 7713", "+1 (017) 555-7713", "+442079460123", "+44 20 7946 0123", "+353209460123"]
    got = [r.text for r in pseudonyms.pseudonymise(_docs(spark, texts), "k").orderBy("doc_id").collect()]
    digits = [re.sub("[^0-9+]", "", text) for text in got]
    assert digits[0] == digits[1] == digits[2] != texts[0] and digits[3] == digits[4] != texts[3]
    assert digits[0].startswith("+1") and digits[3].startswith("+44") and digits[5].startswith("+353")


def test_pair_permutation_is_one_to_one(spark):
    pairs = spark.range(7 * 11).selectExpr("id div 11 a", "id % 11 b")
    new = pairs.select(pseudonyms.permute_pair(pairs.a, pairs.b, 7, 11, "k", "x").alias("p")).distinct()
    assert new.count() == 77 and new.where("p.a between 0 and 6 and p.b between 0 and 10").count() == 77


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOW))
    grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = _texts(2)
    texts += [t[:-3] + "odd" for t in texts[20:40]]
    prints = [_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # spread the smallest id along links until nothing changes
        new = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3)
               for i in range(len(texts))]
        if new == group:
            break
        group = new
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id)
           for r in simhash.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert simhash.near_duplicates(_docs(spark, [])).count() == 0


def test_large_subtries_are_split_without_losing_links(spark):
    rng = np.random.default_rng(3)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3000, 3)).astype(np.uint64), axis=1)
    bits = np.unique(np.concatenate([flips, rng.integers(0, 2**63, 500).astype(np.uint64)]))
    links = simhash.link_fingerprints(spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "bits long"),
                                      most=400).toPandas()
    place, root = {int(b): i for i, b in enumerate(bits.view(np.int64))}, np.arange(len(bits))
    components.merge(root, *(np.array([place[x] for x in links[c]], dtype=np.int64) for c in "ab"))
    expected = np.arange(len(bits))
    components.merge(expected, *np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= 3))
    assert np.array_equal(root, expected)


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_decontamination_matches_sliding_windows(spark):
    texts = _texts(4)
    items = [(1, "Alpha beta"), (2, None), (3, "..."), (4, texts[10].replace(" ", ", ")), (4, texts[11]), (None, texts[12])]
    words = lambda t: WORD.findall((t or "").translate(LOW))
    windows = collections.defaultdict(set)
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9)) if w else ():
            windows[tuple(w[i:i + 10])].add(item)
    phrases = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.find_phrases(
        decontamination.build_index(_docs(spark, texts)), phrases).collect()}
    for i, t in enumerate(texts):
        w, hit, found = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) in windows:
                    hit.update(range(at, at + n))
                    found |= windows[tuple(w[at:at + n])]
        assert (got[i].n_words, got[i].n_hit, {x for x in got[i]["items"] if x}) == (
            len(w), len(hit), {str(x) for x in found if x})
    none = decontamination.find_phrases(decontamination.build_index(_docs(spark, texts)), phrases.limit(0))
    assert none.where("n_hit = 0").count() == len(texts)


def test_proximity_search(spark):
    docs = _docs(spark, ["one two filler three four", "four three two one", "one two", None])
    phrase = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    index = decontamination.build_index(docs)
    hits = lambda slop: sorted(r.doc_id for r in decontamination.find_phrases(index, phrase, slop=slop).where(
        "n_hit > 0").collect())
    assert hits(0) == [] and hits(1) == [0] and hits(6) == [0, 1]


def test_digest_of_kept_lines(spark, scratch_dir):
    path = f"{scratch_dir}/lines"
    _docs(spark, ["a\nb", None]).select("doc_id", "text").write.parquet(f"{path}/documents.parquet")
    got = {r.doc_id: r.kept_sha256 for r in line_dedup.line_dedup(spark, path).collect()}
    assert got == {0: hashlib.sha256(b"a\nb").hexdigest(), 1: hashlib.sha256(b"").hexdigest()}
