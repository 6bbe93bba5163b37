"""Recognise documents that are, or carry, a known licence text.

Texts are brought to a canonical form (no copyright statements, lower case, one
spelling, no punctuation or line breaks) and their digests are joined with those of
the known texts. The whole document is looked up, and each of its lines, because short notices
stand on a line of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.licence_texts import KNOWN_TEXTS
from ledgerline.sources import read_table

#: A copyright sign. `(c)` alone also marks list items, so it needs a year.
SIGN = (r"copyright[^\p{L}\p{N}]*(?:\(c\)|©)|copyright(?=[^\p{L}\p{N}]+[0-9]{4}(?![0-9]))|©(?:[^\p{L}\p{N}]*copyright)?"
        r"|\(c\)(?=[^\p{L}\p{N}]+[0-9]{4}(?![0-9]))")
#: The end of a sentence, but not of an initial or of a company's short form.
STOP = r"[.!?](?<!(?<![\p{L}\p{N}])(?:inc|ltd|corp|co|\p{L})[.!?])(?=[^\p{L}\p{N}\s]*+(?:\s|$))"
#: Words that follow "copyright" where no holder is named.
NO_HOLDER = r"(?:notice|holder|owner|statement|law|licen[sc]e|and|or|of|in|is|on|to|by)s?\b"
#: Words that a copyright statement without a sign has at most.
HOLDER_WORDS = 20
#: Words of a known text that tell where it begins.
FIRST_WORDS = 3
#: How one-line notices begin, and how they write a version.
OPENING = (r"(?:(?:this|the) (?:\p{L}+ ){1,2}is )?(?:licensed|released|distributed|available|published|provided) under "
           r"(?:the terms of )?(?:the |an? )?")
VERSION = r"(?: version | v ?|(?<=gpl)v)(?=[0-9])"
#: Spellings that mean the same in a licence, in texts without punctuation.
SPELLINGS = {
    "licence": "license", "sub license": "sublicense", "copyright owner": "copyright holder", "organisation": "organization",
    "acknowledgement": "acknowledgment", "non infringement": "noninfringement", "non commercial": "noncommercial",
    "favour": "favor", "authoris": "authoriz", " https ": " http ",
}


def signed(text: Column) -> Column:
    """Whether a text in lower case can have a copyright statement."""
    return text.contains("copyright") | text.contains("©") | text.contains("(c)")


def stream(text: Column) -> Column:
    """The words of a text in one spelling, with © for a copyright sign and ¶ for
    the end of a sentence, each between single spaces. Texts without any sign
    need no marks."""
    text = F.replace(F.lower(text), F.lit("¶"), F.lit(" "))
    text = F.when(signed(text), F.regexp_replace(F.regexp_replace(text, SIGN, " © "), STOP, " ¶ ")).otherwise(text)
    text = F.replace(text, F.lit("&"), F.lit(" and "))
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}©¶]+", " "), F.lit(" "))
    for spelling, common in SPELLINGS.items():
        text = F.replace(text, F.lit(spelling), F.lit(common))
    return text


def plain(words: Column) -> Column:
    return F.trim(F.regexp_replace(words, "[ ©¶]+", " "))


def statements(beginnings: list[str]) -> str:
    """A pattern of the copyright statements in a stream of words.

    A statement is a sign and the words up to the end of the sentence or the
    text, the next sign, or the beginning of a known text, however many holders
    it names. Without a sign it is
    "copyright" and a holder right before one of the last two. Line
    breaks play no part.
    """
    next_text = "|".join(["©", OPENING, *(" (?:¶ )?".join(b.split()) + " " for b in beginnings)])
    reserved = "(?:¶ )?(?:all rights reserved (?:¶ )?)?"
    return (f"(?<= )(?:© (?:(?!{next_text})[^ ¶©]+ )*+(?:¶ (?:all rights reserved (?:¶ )?)?|$|(?={next_text}))"
            f"|copyright (?!{NO_HOLDER})(?:[^ ¶©]+ ){{1,{HOLDER_WORDS}}}?{reserved}(?={next_text}))")


def canonical(text: Column, beginnings: list[str]) -> Column:
    words = plain(F.regexp_replace(stream(text), statements(beginnings), ""))
    return F.regexp_replace(F.regexp_replace(words, VERSION, " "), "^" + OPENING, "licensed under ")


def opening_key(text: Column) -> Column:
    """The first two words of the canonical form, for texts without a copyright sign."""
    head = F.regexp_extract(text, r"^(?:[^\p{L}\p{N}]*+[\p{L}\p{N}]++){1,16}", 0)
    return F.substring_index(canonical(head, []), " ", 2)


def find_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per doc_id: doc_id, license_id (of the whole text, null if it is no
    known licence) and notices (sorted ids of the lines that are known texts).

    `known` has license_id and text, and its digests are small enough to
    broadcast. If two ids have the same canonical text the smaller one counts;
    known texts without letters or digits are ignored. A null text has no licence.
    Rows that repeat a doc_id are taken together. Other columns are ignored.
    """
    known = known.where("license_id is not null")
    first = F.array_join(F.slice(F.split(plain(stream(F.col("text"))), " "), 1, FIRST_WORDS), " ")
    beginnings = sorted(r[0] for r in known.select(first).distinct().collect() if r[0])
    words = canonical(F.col("text"), beginnings)
    known = known.select("license_id", words.alias("words")).where("words <> ''")
    keys = [r[0] for r in known.select(F.substring_index("words", " ", 2)).distinct().collect()]
    known = known.groupBy(F.sha2("words", 256).alias("digest")).agg(F.min("license_id").alias("license_id"))
    # most texts begin unlike any licence and need no digest
    possible = signed(F.lower("text")) | opening_key(F.col("text")).isin(keys)
    text = F.coalesce("text", F.lit(""))
    units = docs.select("doc_id", F.posexplode(F.concat(F.array(text), F.split(text, "\n", -1))).alias("unit", "text"))
    found = (units.select("doc_id", "unit", F.when(possible, F.sha2(words, 256)).alias("digest"))
             .join(F.broadcast(known), "digest", "left"))
    return (found.groupBy("doc_id")
            .agg(F.min(F.when(F.col("unit") == 0, F.col("license_id"))).alias("license_id"),
                 F.array_sort(F.collect_set(F.when(F.col("unit") > 0, F.col("license_id")))).alias("notices")))


def run_find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    known = spark.createDataFrame(KNOWN_TEXTS, "license_id string, text string")
    return find_licences(read_table(spark, data_dir, "documents"), known)
