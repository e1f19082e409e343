"""What speaks for a licence in a document: its name, its whole text, or clauses of its own.

Only words count, so capitals, punctuation, comment signs and line width don't matter.  Every block of a document
(lines with words up to a line without) becomes a digest, which a hash join looks up among those of the known texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The same result in DuckDB, line by line and licence by licence, over ``licensed_documents`` and ``license_texts``.
LICENSE_EVIDENCE = r"""
WITH texts AS (SELECT 'd' || doc_id AS id, text FROM licensed_documents UNION ALL SELECT 'l' || license_id, text FROM license_texts),
lines AS (SELECT id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS place FROM texts),
spelled AS (SELECT id, place, lower(array_to_string(regexp_extract_all(line, '[\p{L}\p{Nd}]+'), ' ')) AS words FROM lines),
numbered AS (SELECT *, count(*) FILTER (WHERE words = '') OVER (PARTITION BY id ORDER BY place) AS part FROM spelled),
blocks AS (SELECT id, part, string_agg(words, ' ' ORDER BY place) AS block FROM numbered WHERE words <> '' GROUP BY id, part),
wholes AS (SELECT id, string_agg(block, ' ' ORDER BY part) AS whole FROM blocks GROUP BY id),
titles AS (SELECT license_id, lower(array_to_string(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), ' ')) AS title FROM license_texts),
owned AS (SELECT block, min(id) AS id FROM blocks WHERE id[1] = 'l' GROUP BY block HAVING count(DISTINCT id) = 1),
pairs AS (SELECT d.doc_id, t.license_id, 'd' || d.doc_id AS d, 'l' || t.license_id AS l, t.title FROM licensed_documents d, titles t),
found AS (SELECT doc_id, license_id,
    title <> '' AND EXISTS (SELECT 1 FROM blocks b WHERE b.id = d AND contains(' ' || block || ' ', ' ' || title || ' ')) AS named,
    EXISTS (SELECT 1 FROM wholes a JOIN wholes b USING (whole) WHERE a.id = d AND b.id = l)
    OR (EXISTS (SELECT 1 FROM blocks b WHERE b.id = l)
        AND NOT EXISTS (SELECT 1 FROM blocks b WHERE b.id = l AND b.block NOT IN (SELECT block FROM blocks c WHERE c.id = d))) AS held,
    (SELECT count(DISTINCT b.block) FROM blocks b JOIN owned o USING (block) WHERE b.id = d AND o.id = l) AS own_blocks
    FROM pairs)
SELECT * FROM found WHERE named OR held OR own_blocks > 0
"""


def word_blocks(text: Column) -> Column:
    """The blocks of a text, each as its words in lower case with one space between; NULL for NULL."""
    spaced = F.lower(F.regexp_replace(text, r"[^\p{L}\p{Nd}\n]+", " "))
    blocks = F.transform(F.split(spaced, r"\n[ \n]*\n"), lambda block: F.trim(F.regexp_replace(block, " ?\n ?", " ")))
    return F.filter(blocks, lambda block: block != "")


def block_key(block: Column) -> Column:
    return F.concat(F.lit("block "), F.sha2(block, 256))


def text_key(blocks: Column) -> Column:
    return F.concat(F.lit("text "), F.sha2(F.array_join(blocks, " "), 256))


def known_titles(licenses: DataFrame) -> tuple[str, DataFrame]:
    """A pattern that finds the longest title at each place, and ``key, license_id`` for each title in it.

    Titles within the one found count too.  The table of known licences is reference data of fixed size, so
    its titles may pass through the driver.
    """
    rows = [(r.license_id, " ".join(r.words)) for r in licenses.select("license_id", word_blocks(F.col("title")).alias("words")).collect() if r.words]
    titles = sorted({title for _, title in rows}, key=lambda title: (-len(title), title))
    within = [(f"title {outer}", license_id) for outer in titles for license_id, title in rows if f" {title} " in f" {outer} "]
    pattern = f"(?= ({'|'.join(titles)}) )" if titles else "(?!)()"
    return pattern, licenses.sparkSession.createDataFrame(within, "key string, license_id string")


def license_evidence(docs: DataFrame, licenses: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """One row per document and licence with any evidence: the id, ``license_id`` and

    - ``named``: a block of the document has the licence's title;
    - ``held``: the document's words are the licence's text, or it has every block of that text;
    - ``own_blocks``: distinct blocks of the document that stand in this licence's text and in no other's.

    ``docs`` has the id and ``text``, ``licenses`` has ``license_id``, ``title`` and ``text``.  Texts and titles that
    are NULL or without words match nothing.  Rows that repeat an id add up as if they were one document's blocks.
    Documents are read once, and only what matches a known text or title is shuffled.
    """
    pattern, titles = known_titles(licenses)
    texts = licenses.select("license_id", word_blocks(F.col("text")).alias("blocks")).where(F.size("blocks") > 0)
    parts = texts.select("license_id", F.explode(F.array_distinct(F.transform("blocks", block_key))).alias("key"))
    shared = parts.groupBy("key").agg(F.count(F.lit(1)).alias("holders"))
    counts = parts.groupBy("license_id").agg(F.count(F.lit(1)).alias("parts"))
    known = (parts.join(shared, "key").join(counts, "license_id")
             .select("key", "license_id", "parts", (F.col("holders") == 1).alias("own"))
             .unionByName(texts.select(text_key(F.col("blocks")).alias("key"), "license_id"), allowMissingColumns=True)
             .unionByName(titles, allowMissingColumns=True))

    blocks = F.col("blocks")
    joined = F.concat(F.lit(" "), F.array_join(blocks, " \n "), F.lit(" "))
    named = F.transform(F.regexp_extract_all(joined, F.lit(pattern)), lambda title: F.concat(F.lit("title "), title))
    keys = F.array_union(F.array_union(F.transform(blocks, block_key), F.array(text_key(blocks))), named)
    found = (docs.select(F.col(id_column), word_blocks(F.col("text")).alias("blocks")).where(F.size("blocks") > 0)
             .select(id_column, F.explode(keys).alias("key")).join(F.broadcast(known), "key").distinct())
    is_block = F.startswith("key", F.lit("block "))
    held = F.bool_or(F.startswith("key", F.lit("text "))) | F.coalesce(F.count_if(is_block) == F.max("parts"), F.lit(False))
    return (found.groupBy(id_column, "license_id")
            .agg(F.bool_or(F.startswith("key", F.lit("title "))).alias("named"), held.alias("held"), F.count_if(F.col("own")).alias("own_blocks"))
            .where(F.col("named") | F.col("held") | (F.col("own_blocks") > 0)))
