"""License scans: set-similarity join of runs of words with license templates.

A text holds a license when a run of its words, a little longer than the
template and regardless of line breaks, has at least a given share of the
template's distinct words.  The join is exact and needs few comparisons: template
words are ordered from rare to common by how many documents hold them, so a
matching run must hold one of a template's few rarest words (prefix filter), and
only the runs around these are compared.  Fixed phrases are found beside it, word by word.
Everything is built-in Spark SQL.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfolio.llm.text import let, read_documents, whole_text

#: A word is a run of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))
TEMPLATES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)
THRESHOLD = 0.9


def words_of(text: Column) -> Column:
    """The words in order, A-Z lower-cased."""
    return F.filter(F.split(F.translate(text, UPPER, LOWER), BETWEEN), lambda w: w != "")


def phrase_places(text: Column, phrases: tuple[tuple[str, str], ...] = PHRASES) -> Column:
    """Label and first word (from 0) of every place where a phrase's words stand one after another."""
    def places_of(words: Column, parts: list[str], label: str) -> Column:
        starts = F.filter(F.transform(words, lambda w, i: F.when(w == parts[0], i)), lambda i: i.isNotNull())
        whole = F.filter(starts, lambda i: F.slice(words, i + 1, len(parts)) == F.array(*map(F.lit, parts)))
        return F.transform(whole, lambda i: F.struct(i.cast("long").alias("start"), F.lit(label).alias("label")))

    def places(words: Column) -> Column:
        return F.concat(*(places_of(words, phrase.split(), label) for phrase, label in phrases))

    anywhere = "|".join(BETWEEN.join(phrase.split()) for phrase, _ in phrases)
    none = F.array().cast("array<struct<start:bigint,label:string>>")
    return F.when(text.rlike(f"(?i){anywhere}"), let(words_of(text), places)).otherwise(none)


def order_templates(docs: DataFrame, templates: tuple[tuple[str, str], ...], threshold: float) -> DataFrame:
    """A row for each prefix word of each template: the word, the template's words, how many a run needs, and its length."""
    spark = docs.sparkSession
    sets = [(label, set(text.split()), len(text.split()) * 5 // 4 + 1) for label, text in templates]
    known = sorted(set().union(*(words for _, words, _ in sets)))
    held = docs.select(F.explode(F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, known)))).alias("word"))
    counts = dict(held.groupBy("word").count().collect())  # template words only
    rows = []
    for label, words, width in sets:
        ordered = sorted(words, key=lambda w: (counts.get(w, 0), w))
        need = math.ceil(threshold * len(ordered) - 1e-9)
        rows += [(ordered[i], label, ordered, need, width) for i in range(len(ordered) - need + 1)]
    return spark.createDataFrame(rows, "word string, label string, words array<string>, need int, width int")


def matching_runs(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Where a run of words has at least ``threshold`` of a template's distinct words: doc_id, label, containment.

    Null and empty texts have no runs that match.
    """
    texts = docs.select("doc_id", whole_text().alias("text"))
    index = order_templates(texts, templates, threshold)
    keys = index.select("word", "width").collect()
    rare, reach = sorted({r.word for r in keys}), max(r.width for r in keys)

    def surroundings(words: Column) -> Column:  # of each rare word, as far as a run with it can reach
        places = F.filter(F.transform(words, lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
        return F.transform(places, lambda i: F.struct(
            F.get(words, i).alias("word"), F.least(i, F.lit(reach - 1)).alias("at"),
            F.slice(words, F.greatest(i - reach + 2, F.lit(1)), F.lit(2 * reach - 1)).alias("near")))

    probes = texts.where(F.col("text").rlike("(?i)" + "|".join(rare))).select(
        "doc_id", F.explode(let(words_of(F.col("text")), surroundings)).alias("x")).select("doc_id", "x.*")
    pairs = probes.join(F.broadcast(index), "word").where(F.size(F.array_intersect("words", "near")) >= F.col("need"))
    starts = F.sequence(F.greatest(F.col("at") - F.col("width") + 2, F.lit(1)), F.col("at") + 1)
    shared = F.array_max(F.transform(starts, lambda i: F.size(F.array_intersect("words", F.slice("near", i, F.col("width"))))))
    return pairs.withColumn("shared", shared).where(F.col("shared") >= F.col("need")).select(
        "doc_id", "label", (F.col("shared") / F.size("words")).alias("containment"))


def scan_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """License labels of every document, from phrases (``base``) and from templates.

    ``score`` is the highest template containment found, 1 where a phrase stands
    in the text, 0 where nothing was found.  Null texts count as empty; rows that
    share a ``doc_id`` share their template labels.
    """
    by_text = matching_runs(docs, templates, threshold).groupBy("doc_id").agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("best"))
    text = whole_text()
    base = docs.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), phrase_places(text).alias("places"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    return base.join(by_text, "doc_id", "left").select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.start").alias("first_word"), F.array_max("places.start").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"),
        joined(F.concat("places.label", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def run_license_scan(spark: SparkSession, tables: str) -> DataFrame:
    return scan_licenses(read_documents(spark, tables))
