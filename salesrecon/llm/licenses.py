"""Finding licence notices in documents by an exact set-similarity join.

A notice is a known sentence, seen as a set of words. A text holds the notice when one of its
lines, or a stretch of twice as many words over any line breaks, has at least ``threshold`` of
the notice's words, in any order and with any others between. Comparing every text with every
notice is avoided by ordering all words from the rarest to the most frequent in the corpus: a
text that holds enough of a notice must share one of the notice's first words in that order.
Only such pairs are compared in full, so the join is exact. Words that tell licences apart, such
as a version, must be among those found.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesrecon.llm.shared import small_side, staged

WORD_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Words of a stretch for each distinct word of the notice.
STRETCH = 2

#: Phrases whose words must stand consecutively, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences that announce or state a licence, and their labels (SPDX names in lower case).
NOTICES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software; you can redistribute it and/or modify it under the terms "
    "of the GNU General Public License": "gpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
    "software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are "
    "permitted provided that the following conditions are met": "bsd",
    "Licensed under CC BY-NC 4.0": "cc-by-nc-4.0",
    "This work is licensed under a Creative Commons Attribution 4.0 International License":
        "cc-by-4.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
}


#: Words that a text must have if the notice has them; versions may be written ``v3`` as well.
TELLING = ("apache", "mit", "gnu", "mozilla", "attribution", "cc", "nc", "2", "3", "4")


def ascii_lower(text: Column) -> Column:
    """The text with A-Z lower-cased and all other characters as they are; empty for NULL."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(text, F.lit("")), upper, upper.lower())


def license_words(text: Column) -> Column:
    """Words of an already lower-cased text: runs of digits, letters and non-ASCII."""
    return F.array_remove(F.split(text, WORD_GAPS), "")


def phrase_places(words: Column, phrase: str) -> Column:
    """Every place, counted in words from 0, where the phrase's words stand consecutively."""
    first, *rest = phrase.split()
    places = F.sequence(F.lit(0), F.size(words) - len(rest) - 1)

    def stands(i: Column) -> Column:
        found = F.get(words, i) == first
        for k, word in enumerate(rest, start=1):
            found = found & (F.get(words, i + k) == word)
        return found

    return F.when(F.size(words) > len(rest), F.filter(places, stands)).otherwise(
        F.array().cast("array<int>"))


def _notice_table(spark: SparkSession, notices: dict[str, str]) -> DataFrame:
    """``notice, label, token, n`` with one row per distinct word of each notice."""
    rows = spark.createDataFrame(list(notices.items()), "notice string, label string")
    tokens = F.array_distinct(license_words(ascii_lower(F.col("notice"))))
    return rows.select("notice", "label", F.size(tokens).alias("n"),
                       F.explode(tokens).alias("token"))


def notice_prefixes(docs: DataFrame, notices: dict[str, str], threshold: float) -> DataFrame:
    """The notices' words in the corpus's frequency order, as far as a match must reach.

    Returns ``notice, label, n`` (distinct words), ``need`` (words that a match shares),
    ``ranked`` (its words, each with how often the corpus has it), ``tokens``, the ``telling`` ones,
    ``begins`` (words that can begin a find), and ``token`` for the first ``n - need + 1`` words of each notice.
    Frequencies count all words of all documents.
    """
    table = _notice_table(docs.sparkSession, notices)
    own = sorted({r["token"] for r in table.select("token").collect()})
    words = docs.select(F.explode(license_words(ascii_lower(F.col("text")))).alias("token"))
    counts = words.where(F.col("token").isin(own)).groupBy("token").agg(
        F.count(F.lit(1)).alias("seen"))
    ranked = table.join(counts, "token", "left").groupBy("notice", "label", "n").agg(
        F.array_sort(F.collect_list(F.struct(F.coalesce("seen", F.lit(0)).alias("seen"), "token")))
        .alias("ranked"))
    need = F.ceil(F.col("n") * threshold - 1e-9).cast("int")
    telling = F.array_intersect("ranked.token", F.array(*map(F.lit, TELLING)))
    return ranked.select(
        "notice", "label", "n", need.alias("need"), "ranked", F.col("ranked.token").alias("tokens"),
        telling.alias("telling"), F.concat("ranked.token", F.transform(
            telling, lambda t: F.concat(F.lit("v"), t))).alias("begins"),
        F.explode(F.slice("ranked.token", 1, F.col("n") - need + 1)).alias("token"))


def notice_matches(texts: DataFrame, prefixes: DataFrame, first_words: list[str],
                   ordered: list[str]) -> DataFrame:
    """Texts that hold a notice: ``texts``' columns but ``text``, ``label`` and ``containment``.

    ``first_words`` are all words of ``prefixes``, and ``ordered`` all words of the notices from the
    rarest on. Prefix filter: the text has one of the notice's first words. Positional filter: from that
    word on in the order, it has at least ``need`` words of any notices. Length filter: it has ``need``
    words of this one. Only then are its lines and stretches looked at. A stretch that holds most begins
    with a word of the notice.
    """
    keys = [c for c in texts.columns if c != "text"]
    words_of = lambda tokens: F.array(*map(F.lit, tokens)).cast("array<string>")
    known = texts.select(*keys, "text", license_words(F.col("text")).alias("words")).withColumn(
        "known", F.array_intersect(words_of(ordered), "words"))
    places = F.transform("known", lambda w, i: F.struct(
        w.alias("token"), (F.size("known") - i).alias("left")))
    firsts = F.filter(places, lambda p: F.array_contains(words_of(first_words), p["token"]))
    tokens = known.select(*keys, "text", "words", F.inline(firsts))
    shared = F.array_intersect("tokens", "words")
    pairs = tokens.join(small_side(prefixes), "token").where(F.col("left") >= F.col("need")).where(
        (F.size(shared) >= F.col("need")) & (F.get(shared, F.lit(0)) == F.col("token")))

    def held(words: Column) -> Column:
        n = F.size(F.array_intersect("tokens", words))
        told = F.forall("telling", lambda t: F.array_contains(words, t) | F.array_contains(
            words, F.concat(F.lit("v"), t)))
        return F.when((n >= F.col("need")) & told, n).otherwise(0)

    starts = F.array_compact(F.transform("words", lambda w, i: F.when(
        F.array_contains("begins", w), i + 1)))
    stretches = F.transform(starts, lambda i: held(F.slice("words", i, F.col("n") * STRETCH)))
    lines = F.transform(F.split("text", "\n"), lambda line: held(license_words(line)))
    most = F.greatest(F.array_max(stretches), F.array_max(lines))
    return pairs.select(*keys, "label", "n", "need", most.alias("most")).where(
        "most >= need").select(*keys, "label", (F.col("most") / F.col("n")).alias("containment"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, threshold: float = 0.8) -> DataFrame:
    """Licence phrases and notices of every document.

    Returns ``doc_id, n_words, n_base`` (places of all phrases), ``first_word, last_word``
    (their smallest and largest place), ``base_labels`` (of the phrases), ``labels`` (of phrases
    and notices; both distinct, sorted and comma-joined) and ``score``: the largest share of a
    notice's words that a line or stretch holds, 1 for a phrase, 0 without a find. A NULL text is empty.
    Repeated rows each get their result; other columns are ignored.
    """
    prefixes = staged(notice_prefixes(docs, notices, threshold), "notices")
    # Bounded by the notices' words, not by the documents.
    rare = sorted({r["token"] for r in prefixes.select("token").distinct().collect()})
    ordered = [r["token"] for r in prefixes.select(F.inline("ranked")).distinct().orderBy(
        "seen", "token").collect()]
    text = docs.select("doc_id", ascii_lower(F.col("text")).alias("text"))
    words = text.select("doc_id", F.xxhash64("text").alias("text_hash"), "text",
                        license_words(F.col("text")).alias("words"))
    some = F.arrays_overlap("words", F.array(*map(F.lit, rare))) if rare else F.lit(False)
    none = F.array().cast("array<int>")
    found = [F.when(F.array_contains("words", p.split()[0]), phrase_places(F.col("words"), p))
             .otherwise(none) for p in phrases]
    scanned = words.select(
        "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.array(*found).alias("found"),
        F.when(some, F.col("text")).alias("text"))
    places = F.flatten("found")
    labels = F.filter(F.array(*[F.when(F.size(F.get("found", F.lit(k))) > 0, label)
                                for k, label in enumerate(phrases.values())]),
                      lambda x: x.isNotNull())
    stored = staged(scanned.select(
        "doc_id", "text_hash", "n_words", F.size(places).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"),
        F.array_max(places).cast("long").alias("last_word"), labels.alias("base"), "text"),
        "scanned")
    texts = stored.select("doc_id", "text_hash", "text").where(F.col("text").isNotNull())
    by_doc = notice_matches(texts, prefixes, rare, ordered).groupBy(
        F.col("doc_id").alias("in_doc"), F.col("text_hash").alias("in_text")).agg(
        F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    same = F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_hash") == F.col("in_text"))
    joined = lambda c: F.array_join(F.array_sort(F.array_distinct(c)), ",")
    every = F.concat("base", F.coalesce("more", F.array().cast("array<string>")))
    score = F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0)))
    return stored.join(by_doc, same, "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"), joined(every).alias("labels"),
        score.alias("score"))
