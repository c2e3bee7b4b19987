"""Licence notices in documents, found by voting on offset diagonals.

Word pairs of a document are joined with the positions of the same pairs in licence templates.
Pairs of one occurrence share the offset between document and template, so each offset diagonal
collects the votes of a place; diagonals next to each other are merged, which bridges inserted and
missing words, and a place counts when enough of the template is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.tables import load

K = 2
#: Notices by label.  Phrases are counted at every exact place.
PHRASES = [("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license")]
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0"),
]
#: Share of a notice's word pairs that a place must hold, and offsets apart that still are one place.
MIN_SHARE = 0.7
DRIFT = 2
NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of ``a-z``, digits and non-ASCII characters, after lower-casing ``A-Z``."""
    lowered = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.filter(F.split(lowered, NOT_WORDS), lambda w: w != "")


def _pairs(word: Column) -> Column:
    """Hashes of all runs of ``K`` words, by position."""
    return F.zip_with(F.slice(word, 1, F.greatest(F.size(word) - 1, F.lit(0))),
                      F.slice(word, 2, F.greatest(F.size(word) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def template_table(spark: SparkSession, phrases: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """Positions of all word pairs of the templates: ``pair``, ``template``, ``label``, ``exact``, ``at``, ``pairs``."""
    rows = [(i, label, text, i < len(phrases)) for i, (label, text) in enumerate([*phrases, *notices])]
    table = spark.createDataFrame(rows, "template int, label string, text string, exact boolean")
    table = table.withColumn("all", _pairs(words(F.col("text"))))
    return table.select("template", "label", "exact", F.size("all").alias("pairs"), F.posexplode("all").alias("at", "pair"))


def find_licenses(docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """Places of licence phrases and notices in the ``text`` of every document.

    Returns one row per document row: ``doc_id``, ``n_words`` and ``places``, an array of ``start``
    (first word, from 0), ``label``, ``exact`` (a phrase, word for word) and ``share`` of the template
    found, in order of ``start``.  Null and empty texts have no words and no places.  Repeated rows
    are each judged; other columns are ignored.  Templates need two words at least.
    """
    templates = template_table(docs.sparkSession, phrases, notices)
    row = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                      words(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias("word"))
    # Every document keeps one entry without a pair, so those without a match stay.
    pairs = row.select("row", "doc_id", F.size("word").cast("long").alias("n_words"),
                       F.posexplode(F.concat(_pairs("word"), F.array(F.lit(None).cast("long")))).alias("place", "pair"))
    votes = (pairs.join(F.broadcast(templates), "pair", "left").filter("template is not null or pair is null")
             .withColumn("diagonal", F.col("place") - F.col("at")))
    of_doc, of_template = ["row", "doc_id", "n_words"], ["template", "label", "exact", "pairs"]
    # Votes of one diagonal near each other: a template is shorter than twice its own length.
    diagonals = (votes.groupBy(*of_doc, *of_template, "diagonal")
                 .agg(F.count("at").alias("votes"), F.collect_set("at").alias("seen")))
    near = Window.partitionBy("row", "template").orderBy("diagonal")
    group = F.sum(F.when(F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(near) > DRIFT), 1).otherwise(0))
    merged = (diagonals.withColumn("group", group.over(near))
              .groupBy(*of_doc, *of_template, "group")
              .agg(F.min_by("diagonal", F.struct(-F.col("votes"), "diagonal")).alias("start"),
                   (F.size(F.array_distinct(F.flatten(F.collect_list("seen")))) / F.col("pairs")).alias("share")))
    held = F.col("template").isNotNull() & (F.col("share") >= F.when(F.col("exact"), 1.0).otherwise(MIN_SHARE))
    place = F.struct(F.greatest("start", F.lit(0)).cast("long").alias("start"), "label", "exact", "share")
    return (merged.groupBy(*of_doc).agg(F.array_sort(F.collect_list(F.when(held, place))).alias("places"))
            .select("doc_id", "n_words", "places"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of the plain phrases and a score.

    The score is the largest share of a template that the document holds, 0 without any.
    """
    found = find_licenses(load(spark, data_dir, "documents"))
    exact = F.filter("places", lambda p: p["exact"])
    labels = lambda places: F.concat_ws(",", F.array_sort(F.array_distinct(places["label"])))
    return found.withColumn("base", exact).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"), F.array_max("base.start").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max("places.share"), F.lit(0.0)).alias("score"))
