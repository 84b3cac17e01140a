"""Licences by digest lookup.

A text is brought into canonical form (case, punctuation, white space,
copyright lines and equivalent spellings do not count) and its SHA-256 is looked
up among the digests of known licences.  The whole text of a document is one
candidate, and so is each of its lines, since a notice usually stands on a line
of its own.  Only entire candidates match, never parts of them.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stubwise.llm.texts import table

#: Spellings that mean the same in a licence.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "copyright holder": "copyright owner", "copyright holders": "copyright owners", "organisation": "organization",
    "merchantibility": "merchantability", "noninfringement": "non infringement", "behaviour": "behavior",
    "favour": "favor", "https": "http", "v": "version",
}

#: SPDX identifier and the names under which notices cite a licence.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPL-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPL-3.0"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPL-3.0"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPL-3.0"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "MPL-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "BSD-2-Clause"],
    "BSD-3-Clause": ["BSD 3-Clause License", "BSD-3-Clause"],
    "ISC": ["ISC License", "ISC"],
    "CC0-1.0": ["CC0 1.0", "CC0-1.0"],
    "CC-BY-4.0": ["CC BY 4.0", "CC-BY-4.0"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "CC-BY-NC-4.0"],
}

#: Openings of a one-line notice.
LEADS = ["", "Licensed under", "Released under", "Distributed under", "This work is licensed under",
         "This software is released under", "This project is licensed under", "SPDX-License-Identifier:"]


def full_texts() -> dict[str, list[str]]:
    """Whole texts of each licence, the usual one without its heading first.

    Each file of ``licence_texts`` has four parts, divided by lines of ``%%``:
    headings (one a line), the terms, what may follow them, and the notice that
    the licence gives for source files.  Copyright lines do not matter.
    """
    found = {}
    for file in sorted(files("stubwise.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
        headings, terms, rest, notice = (p.strip() for p in f"\n{file.read_text('utf-8')}\n".split("\n%%\n"))
        whole = [f"{h}\n{terms}\n{r}" for h in ("", *headings.splitlines()) for r in dict.fromkeys(("", rest.partition("\n")[0], rest))]
        found[file.name.removesuffix(".txt")] = [t for t in (*(whole if terms else ()), notice) if t]
    return found


#: Full texts and source notices, with and without their usual headings.
FULL_TEXTS = full_texts()
TEXTS = {licence: texts[0] for licence, texts in FULL_TEXTS.items()}


#: A notice that names an owner, at the start of a line: "Copyright (c) 2020 Some One.
#: All rights reserved."  It ends with the line, or where a sentence or the terms begin.
NOTICE = (r"(?m)^[^\w\n]*(?i:copyright\b[^\n]*?(?:\(c\)|©|\d{4}|<year>)|\(c\)|©|all rights reserved)[^\n]*?"
          r"(?:(?<![\s.]\p{L})\.(?=\s+\p{Lu}\p{L}+\s\p{L})|(?=\b(?i:permission is hereby|permission to use|redistribution and use)\b)|$)"
          r"(?i:\s*all rights reserved\.?)?")


#: What every such notice has; looking for it takes far less time than for notices.
NOTICE_SIGN = r"(?i)copyright|\(c\)|©|all rights reserved"


def canonical(text: Column) -> Column:
    """Canonical form of a licence text."""
    out = F.lower(F.when(text.rlike(NOTICE_SIGN), F.regexp_replace(text, NOTICE, " ")).otherwise(text))
    out = F.concat(F.lit(" "), F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    out = F.regexp_replace(out, r" v(?=\d)", " version ")
    for other, usual in SPELLINGS.items():
        out = F.replace(out, F.lit(f" {other} "), F.lit(f" {usual} "))
    # "the" and "terms of" are used and left out at will.
    return F.trim(F.regexp_replace(out, r" (?:under the terms of|under)(?: the)? ", " under "))


def known_licences(spark: SparkSession) -> DataFrame:
    """Known licences (licence, text): full texts and one-line notices."""
    rows = [(licence, text) for licence, texts in FULL_TEXTS.items() for text in texts]
    rows += [(licence, f"{lead} {name}") for licence, names in NAMES.items() for name in names for lead in LEADS]
    return spark.createDataFrame(rows, "licence string, text string")


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences found in ``docs`` (doc_id, text): rows (doc_id, licence, line,
    digest), where ``line`` counts from 1 and is 0 for a match of the whole
    text.  Null and empty texts match nothing; repeated rows give repeated
    results."""
    # A known text may be listed twice in other words; it is one digest.
    digests = (known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence")
               .groupBy("digest").agg(F.min("licence").alias("licence")))
    whole = F.array(F.struct(F.lit(0).alias("line"), F.col("text").alias("text")))
    lines = F.transform(F.split("text", "\n"), lambda t, i: F.struct((i + 1).alias("line"), t.alias("text")))
    several = F.instr("text", "\n") > 0
    candidates = docs.select("doc_id", F.explode(F.when(several, F.concat(whole, lines)).otherwise(whole)).alias("c"))
    form = candidates.select("doc_id", "c.line", canonical(F.col("c.text")).alias("form")).filter("form <> ''")
    return (form.select("doc_id", "line", F.sha2("form", 256).alias("digest")).join(digests, "digest")
            .select("doc_id", "licence", "line", "digest"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences and licence notices of every document."""
    return find_licences(table(spark, tables_dir, "documents"), known_licences(spark))
