"""Find licence texts and notices by the digest of their canonical form, in DataFrame operations only."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonal.llm.common import Scratch

#: Public licence texts and the notices that name a licence, one or more per SPDX identifier.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0-only", "SPDX-License-Identifier: GPL-2.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS "
            "SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE "
            "LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING "
            "FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, "
            "ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:\n\nThe above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF "
            "ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A "
            "PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
            "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF "
            "OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
]

#: Full texts kept as files in ``license_texts``.
FILES = {"Apache-2.0": "Apache-2.0", "BSD-2-Clause": "BSD-2-Clause", "BSD-3-Clause": "BSD-3-Clause", "GPL-2.0-only": "GPL-2",
         "GPL-3.0-only": "GPL-3", "LGPL-2.1-only": "LGPL-2.1", "LGPL-3.0-only": "LGPL-3", "MPL-2.0": "MPL-2.0"}

#: Titles that may stand above a full text.
TITLES = {"MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"], "ISC": ["ISC License", "The ISC License"],
          "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "BSD License"],
          "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD License"]}

#: Where the terms of a text end and advice on how to use it begins.
TERMS_END = "END OF TERMS AND CONDITIONS"

#: Spellings that mean the same in a licence: pattern, then the form kept.
SAME = [("licence", "license"), ("licenced", "licensed"), ("sublicence", "sublicense"), ("organisation", "organization"),
        ("modelled", "modeled"), ("favour", "favor"), ("fulfil", "fulfill"), ("judgement", "judgment"),
        ("merchantibility", "merchantability"), ("noncommercial", "non commercial"), ("copyright owner", "copyright holder"),
        ("per cent", "percent"), ("whilst", "while"), ("https", "http")]


#: A line that names a holder of rights: the word or sign at its start and a year, or the usual closing phrase.
COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n]*(?:(?:copyright|\(c\)|©)[^\n]*\d{4}[^\n]*|all rights reserved[^\p{L}\p{N}\n]*)$")


def canonical(text: Column) -> Column:
    """A text in lower case, without copyright lines, with one space for any run of characters other
    than letters, digits and line ends, and with one spelling for each of ``SAME``."""
    text = F.regexp_replace(F.lower(text), COPYRIGHT_LINE, "")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    text = F.concat(F.lit(" "), F.replace(text, F.lit("\n"), F.lit(" \n ")), F.lit(" "))
    for spelling, kept in SAME:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {kept} "))
    return text


def digest(block: Column) -> Column:
    """The digest of a canonical text or part of one, whatever its line breaks."""
    return F.sha2(F.trim(F.regexp_replace(block, r"\s\s+|\n", " ")), 256)


def full_texts() -> list[tuple[str, str]]:
    """The known texts: notices, and full texts with and without title, advice and the line to fill in."""
    folder = resources.files("tonal.llm") / "license_texts"
    found = list(KNOWN)
    for license, name in FILES.items():
        text = (folder / f"{name}.txt").read_text("utf-8")
        found += [(license, text), (license, text.replace("Copyright [yyyy] [name of copyright owner]", ""))]
        if TERMS_END in text:
            terms = text[:text.index(TERMS_END)]
            found += [(license, terms), (license, terms + TERMS_END)]
    return found + [(license, f"{title}\n\n{text}") for license, text in found if len(text) > 500 for title in TITLES.get(license, [])]


def paragraphs(plain: Column) -> Column:
    return F.split(plain, r"\n\s*\n")


def known_licenses(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """The known texts, each as a whole and as a run of paragraphs: ``license``, ``known`` (the digest of
    the whole), and per part its place ``part``, how many ``parts`` there are, and its ``digest``."""
    rows = spark.createDataFrame(full_texts() if known is None else known, "license string, text string")
    rows = rows.select("license", canonical(F.col("text")).alias("plain")).withColumn("known", digest(F.col("plain")))
    blocks = F.filter(paragraphs(F.col("plain")), lambda block: F.trim(F.replace(block, F.lit("\n"), F.lit(" "))) != "")
    runs = rows.withColumn("blocks", blocks).where(F.size("blocks") > 1).select(
        "license", "known", F.size("blocks").alias("parts"), F.posexplode(F.transform("blocks", digest)).alias("part", "digest"))
    whole = rows.select("license", "known", F.lit(0).alias("part"), F.lit(1).alias("parts"), F.col("known").alias("digest"))
    return whole.unionByName(runs).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame, scratch: Scratch, id_column: str = "doc_id") -> DataFrame:
    """The known licences in each document: one row per row of ``docs`` with the id, ``whole`` (the
    licence that the entire text is, or null) and ``licenses`` (sorted, of every block found).

    Looked up are the digests of the entire text, of each paragraph and of each line, each in
    canonical form.  A known text of several paragraphs is also found where all of them follow one
    another, whatever stands before and after.  Null and empty texts have none.  Repeated ids share what any of
    their rows holds.  Blocks shrink to a digest, and the known ones, whose number doesn't grow with the
    documents, go to every task: so only finds are shuffled.
    """
    text = F.col("text")
    plain, gap = F.col("plain"), F.lit(None).cast("string")  # no run goes on across a gap
    blocks = F.concat(F.array(plain, gap), paragraphs(plain), F.array(gap), F.split(plain, "\n"))
    found = (docs.where(text.isNotNull()).select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), canonical(text).alias("plain"))
             .select("id", "row", F.posexplode(F.transform(blocks, digest)).alias("at", "digest"))
             .join(F.broadcast(known), "digest")
             .groupBy("id", "row", "license", "known", "parts", (F.col("at") - F.col("part")).alias("start"))
             .agg(F.count("*").alias("n")).where("n = parts")
             .select("id", "license", F.expr("start = 0 and parts = 1").alias("whole"))
             .groupBy("id").agg(F.min(F.when(F.col("whole"), F.col("license"))).alias("whole"),
                                F.sort_array(F.collect_set("license")).alias("licenses")))
    found = scratch.save(found, "found").withColumnRenamed("id", "its_id")
    return docs.select(F.col(id_column)).join(found, F.col(id_column) == F.col("its_id"), "left").select(
        id_column, "whole", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))
