"""Find licence notices by comparing passages with licence templates.

A passage is a line, a paragraph between blank lines, or a run of words within longer text. Passage and template
are reduced to lower-case words and compared by the Dice coefficient of
their sets of word pairs. A coefficient of at least ``t`` needs sizes within a
factor of ``(2 - t) / t``, and leaves few of the template's pairs unmatched. So a text
without any of the template's telling words is left out before it is split.
Everything is joins and aggregations.

Runs are as long as their template. Word pairs that a text shares with a template are dealt into buckets of the
template's length, so a run is found within two neighbouring buckets, however long the text is.

Defined cases: null and empty texts have no notices; a passage of one word has
no word pairs and matches nothing; a passage that a document repeats, or that
repeated rows hold, is given once; of equally similar templates the first by
name is given. A run is given, in lower-case words, only for a licence that no whole line or paragraph of
the document matches: the most similar one, and the first of equals.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.llm.tables import saved

SIMILARITY = 0.8
#: Every task gets all templates, so more words than this are refused.
TEMPLATE_WORDS = 500_000
#: Wording of common licence notices; words in capitals that vary (years, names) are left out.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions:"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation; either version 2 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("proprietary", "All rights reserved."),
]


def notices(spark: SparkSession) -> DataFrame:
    """The known notices: ``licence, text``."""
    return spark.createDataFrame(NOTICES, "licence string, text string")


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_pairs(column: str) -> Column:
    """The distinct pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(
        F.expr(f"slice({column}, 1, greatest(size({column}) - 1, 0))"), F.expr(f"slice({column}, 2, size({column}))"),
        lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(templates: list[list[str]], similarity: float) -> list[str]:
    """Words of which every text that is similar to one of the templates has at least one.

    ``templates`` are lists of word pairs. A similar text has at least the share ``t / (2 - t)`` of a
    template's pairs, so it can't miss all of any larger rest. That rest is taken
    from the pairs with the longest words, which are the rarest as a rule.
    """
    found = set()
    for pairs in templates:
        longest = sorted((max(pair.split(" "), key=lambda w: (len(w), w)) for pair in pairs), key=lambda w: (-len(w), w))
        found.update(longest[:len(pairs) - math.ceil(len(pairs) * similarity / (2 - similarity) - 1e-9) + 1])
    return sorted(found)


def similar_runs(docs: DataFrame, known: DataFrame, similarity: float) -> DataFrame:
    """The best run of words for each licence of a document: ``doc_id, text, licence, similarity, start, size``.

    ``known`` has the word pairs of the templates (``licence, template, size, pair``). A run has as many pairs as its
    template has distinct ones. The best run can be moved to begin at a shared pair, so only those begin one.
    ``text`` is a hash of the document's text, ``start`` the run's first word and ``size`` its number of pairs.
    """
    w = words(F.col("text"))
    texts = docs.select("doc_id", F.xxhash64("text").alias("text"), w.alias("w"))
    pairs = F.zip_with("w", F.expr("slice(w, 2, size(w))"), lambda a, b: F.when(b.isNotNull(), F.concat_ws(" ", a, b)))
    shared = texts.select("doc_id", "text", F.posexplode(pairs).alias("at", "pair")).join(F.broadcast(known), "pair")
    # A run that begins in a bucket ends in it or in the next one.
    bucket = F.floor(F.col("at") / F.col("size"))
    dealt = shared.withColumn("bucket", F.explode(F.array(bucket, bucket - 1)))

    def enough(common: Column) -> Column:
        return common / F.col("size") >= similarity

    groups = dealt.groupBy("doc_id", "text", "licence", "template", "size", "bucket").agg(
        F.collect_set(F.struct("at", "pair")).alias("hits")).where(enough(F.size(F.array_distinct("hits.pair"))))

    def run(first: Column) -> Column:
        inside = F.filter("hits", lambda h: (h["at"] >= first["at"]) & (h["at"] < first["at"] + F.col("size")))
        return F.struct(F.size(F.array_distinct(F.transform(inside, lambda h: h["pair"]))).alias("common"), (-first["at"]).alias("before"))

    best = groups.withColumn("run", F.array_max(F.transform("hits", run))).where(enough(F.col("run.common")))
    order = F.struct((F.col("run.common") / F.col("size")).alias("similarity"), "size", "run.before", "text")
    return best.groupBy("doc_id", "licence").agg(F.max(order).alias("r")).select(
        "doc_id", "r.text", "licence", "r.similarity", (-F.col("r.before")).alias("start"), "r.size")


def licence_passages(docs: DataFrame, templates: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Passages that match a template: ``doc_id, passage, licence, similarity``.

    ``templates`` has ``licence`` and ``text``.
    """
    known = templates.distinct().select("licence", F.xxhash64("licence", "text").alias("template"), words(F.col("text")).alias("w"))
    known = known.select("licence", "template", word_pairs("w").alias("pairs")).select(
        "licence", "template", F.size("pairs").alias("size"), F.explode("pairs").alias("pair"))
    ratio = (2 - similarity) / similarity
    size = F.size(words(F.col("text")))
    longest, shortest, total = templates.agg(F.max(size), F.min(size), F.coalesce(F.sum(size), F.lit(0))).first()
    if total > TEMPLATE_WORDS:
        raise ValueError(f"the templates have over {TEMPLATE_WORDS} words; compare them in parts")
    pairs = templates.select(words(F.col("text")).alias("w")).select(word_pairs("w").alias("pairs"))
    telling = F.array(*map(F.lit, telling_words([r.pairs for r in pairs.where("size(pairs) > 0").collect()], similarity))).cast("array<string>")

    def may_match(text: str) -> Column:
        # The outer lambda lower-cases the text once, not once for each word.
        return F.exists(F.array(F.lower(text)), lambda lower: F.exists(telling, lambda w: F.contains(lower, w)))

    paragraphs, lines = F.split("text", r"\n[ \t\r]*\n"), F.split("text", "\n")
    # Pairs may repeat in a passage, so only the lower bound on distinct pairs holds for its number of words.
    docs = docs.where(may_match("text")).select("doc_id", "text")
    passages = docs.select("doc_id", F.explode(F.array_union(lines, paragraphs)).alias("passage")).where(
        F.length("passage") > 2 * ((shortest or 0) - 1) / ratio).where(
        may_match("passage")).withColumn("w", words(F.col("passage")))
    passages = passages.select("doc_id", "passage", word_pairs("w").alias("pairs")).where(
        F.size("pairs").between(((shortest or 0) - 1) / ratio - 1, ((longest or 0) - 1) * ratio + 1))
    found = passages.select("doc_id", "passage", F.size("pairs").alias("own"), F.explode("pairs").alias("pair")).join(
        F.broadcast(known), "pair").where(F.col("own").between(F.col("size") / ratio, F.col("size") * ratio))
    common = found.groupBy("doc_id", "passage", "licence", "template", "own", "size").agg(
        F.count_distinct("pair").alias("common"))
    scored = common.withColumn("similarity", 2 * F.col("common") / (F.col("own") + F.col("size"))).where(
        F.col("similarity") >= similarity)
    best = F.struct(-F.col("similarity"), "licence")
    whole = saved(scored.groupBy("doc_id", "passage").agg(
        F.min_by("licence", best).alias("licence"), F.max("similarity").alias("similarity")), "licences")
    same = F.col("a.doc_id").eqNullSafe(F.col("b.doc_id"))
    runs = similar_runs(docs, known, similarity).alias("a").join(
        whole.alias("b"), same & (F.col("a.licence") == F.col("b.licence")), "left_anti")
    inside = runs.alias("a").join(docs.alias("b"), same & (F.col("a.text") == F.xxhash64("b.text"))).select(
        "a.doc_id", F.array_join(F.slice(words(F.col("b.text")), F.col("start") + 1, F.col("size") + 1), " ").alias("passage"),
        "licence", "similarity")
    return whole.unionByName(inside.distinct())
