"""Licence scan: finds texts that are a known licence, whole, by the digest of their canonical form.

The canonical form has no capitals, punctuation, copyright lines or titles, and one spelling for words that
licence texts spell in several ways. The known licences are the ``.txt`` files beside this module.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NAME = r"(?!(?:holder|owner|notice|licen[cs]e|law|act|and|or)s?\b)(?-i:\p{Lu}[\w.&'-]*[ ,]+(?:\p{Lu}|\d))"
HOLDER = rf"(?:\(c\)|©|[<\[{{(]|(?:19|20)\d\d|by\b|{NAME})"
COPYRIGHT_LINES = (
    rf"(?im)^[^\w(©\r\n]*(?:copyright[ \t:]*{HOLDER}.*|(?:\(c\)|©)[ \t]*(?:copyright\b|[<\[{{]|(?:19|20)\d\d).*"
    r"|all rights reserved\W*?)$"
)
TITLE_LINE = r"(?i)^\s*(?:the )?[\w .-]{0,40}licen[cs]e(?: \([\w .-]{1,20}\))?[ \t]*\r?\n"
SPELLINGS = {
    "licence": "license",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "copyright owner": "copyright holder",
    "merchantibility": "merchantability",
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "whilst": "while",
}


def canonical_digest(text: Column) -> Column:
    """SHA-256 of a text's canonical form; null for null texts and those with no words left."""
    form = F.regexp_replace(F.regexp_replace(text, TITLE_LINE, ""), COPYRIGHT_LINES, "")
    form = F.trim(F.regexp_replace(F.lower(form), r"[^\p{L}\p{N}]+", " "))
    for spelling, usual in SPELLINGS.items():
        form = F.replace(form, F.lit(spelling), F.lit(usual))
    return F.when(form != "", F.sha2(form, 256))


def known_licenses(docs: DataFrame) -> DataFrame:
    """``license`` and ``digest`` of the licence texts that come with the library."""
    files = sorted(Path(__file__).parent.glob("*.txt"))
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in files]
    table = docs.sparkSession.createDataFrame(texts, "license string, body string")
    return table.select("license", canonical_digest(F.col("body")).alias("digest"))


def with_license(docs: DataFrame, text: str, known: DataFrame | None = None) -> DataFrame:
    """Adds ``digest`` and ``license``: the known licence that a whole text is, or null.

    ``known`` has columns ``license`` and ``digest``; of licences with one canonical text, the first by name
    counts. Columns of ``docs`` with these two names are replaced.
    """
    known = known_licenses(docs) if known is None else known
    known = known.groupBy("digest").agg(F.min("license").alias("license"))
    return docs.drop("license").withColumn("digest", canonical_digest(F.col(text))).join(known, "digest", "left")
