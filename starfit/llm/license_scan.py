"""License notices and phrases in documents, by diagonal voting.

All word pairs of a document are joined to the places where licence templates
hold the same pair. A pair at word p that matches template word t votes for the
diagonal p - t, the place where the template would begin. A phrase that stands
in full gathers every vote on one diagonal; a notice with words added or
dropped spreads over neighbouring diagonals, which are merged before its
coverage is judged. Every step is a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starfit.llm.texts import documents

#: Phrases that name a licence; each place where one stands in full counts.
PHRASES = [
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
]
#: Opening grants of common licences, found even when slightly changed.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
               "compliance with the License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of "
            "the GNU General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc", "This work is licensed under a Creative Commons Attribution"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
]
#: Word separators: every ASCII character that is no letter or digit.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Diagonals this many words apart belong to one changed copy of a notice.
MAX_SHIFT = 4
#: The share of a notice's word pairs that a span must hold.
MIN_COVERAGE = 0.6


def _pairs(rows: DataFrame, text: str) -> DataFrame:
    """One row for each word: its position ``at``, ``word``, and ``pair``, a hash of it and the next.

    The last word has no pair, and a text without words gives one row without a
    word. ``n_words`` counts the words. Lower-casing all of Unicode instead of
    A-Z alone cannot make or break a match with the ASCII templates' phrases.
    """
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS, " ")
    words = F.split(F.trim(plain), " ")
    split = (rows.withColumn("w", F.when(F.trim(plain) != "", words).otherwise(F.array().cast("array<string>")))
             .withColumn("n_words", F.size("w").cast("long"))
             .withColumn("then", F.slice("w", 2, F.greatest(F.size("w") - 1, F.lit(0)))))
    kept = [c for c in split.columns if c not in ("w", "then", text)]
    # Only the two words travel with a row, never the text or its word list.
    return (split.select(*kept, F.posexplode_outer(F.arrays_zip("w", "then")).alias("at", "both"))
            .select(*kept, "at", F.col("both.w").alias("word"),
                    F.when(F.col("both.then").isNotNull(),
                           F.xxhash64("both.w", "both.then")).alias("pair")))


def _templates(spark: SparkSession) -> DataFrame:
    """Each template's word pairs; a fixed table of a few hundred rows."""
    rows = [F.struct(F.lit(i).alias("template"), F.lit(label).alias("label"),
                     F.lit(i < len(PHRASES)).alias("phrase"), F.lit(text).alias("text"))
            for i, (label, text) in enumerate(PHRASES + NOTICES)]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    return _pairs(table, "text").where("pair is not null").select(
        "template", "label", "phrase", "pair", F.col("at").alias("t_at"),
        F.col("n_words").alias("t_words"), F.col("word").alias("t_word"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Find licence phrases and notices; one row for each ``doc_id`` and text.

    ``n_base`` counts the places of full phrases, ``first_word`` and
    ``last_word`` are the first words of the first and last of them (null if
    none), ``base_labels`` their labels. ``labels`` adds those of notices, and
    ``score`` is the best coverage of any template. A null or empty text has no
    words and no labels; other columns are ignored, and exact repeats of a row
    count once. Different texts under one ``doc_id``, or under none, give a row each.
    """
    found = _pairs(docs.select("doc_id", F.xxhash64("text").alias("version"), "text"), "text")
    votes = (found.join(F.broadcast(_templates(docs.sparkSession)), "pair", "left")
             .withColumn("template", F.when(F.col("word") == F.col("t_word"), F.col("template")))
             # A text's first row stays without a vote too, so that every document is reported.
             .where(F.col("template").isNotNull() | (F.coalesce("at", F.lit(0)) == 0))
             .withColumn("diagonal", F.when(F.col("template").isNotNull(), F.col("at") - F.col("t_at"))))
    carried = [F.first(c).alias(c) for c in ("n_words", "label", "phrase", "t_words")]
    diagonals = (votes.groupBy("doc_id", "version", "template", "diagonal")
                 .agg(F.count_distinct("t_at").alias("votes"), *carried))
    # Neighbouring diagonals of a notice form one span.
    along = W.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > MAX_SHIFT
    spans = (diagonals
             .withColumn("span", F.sum(F.when(F.col("phrase") | F.coalesce(apart, F.lit(False)), 1)
                                       .otherwise(0)).over(along))
             .groupBy("doc_id", "version", "template", "span")
             .agg(F.min("diagonal").alias("start"), F.sum("votes").alias("votes"), *carried))
    coverage = F.when(F.col("template").isNull(), 0.0).otherwise(
        F.least(F.col("votes") / (F.col("t_words") - 1), F.lit(1.0)))
    known = F.col("template").isNotNull()
    base = known & F.col("phrase") & (coverage == 1.0)
    notice = known & ~F.col("phrase") & (coverage >= MIN_COVERAGE)

    def names(which: F.Column) -> F.Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")

    return spans.groupBy("doc_id", "version").agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        names(base).alias("base_labels"),
        names(base | notice).alias("labels"),
        F.max(F.when(base | notice, coverage).otherwise(0.0)).alias("score")).drop("version")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence phrases and notices of every document."""
    return scan_licenses(documents(spark, data_dir))
