"""Licence notices inside texts.

Windows of neighbouring words, also across line ends, are compared with the notices of known
licences by the Dice coefficient of their word bigrams. A window that is alike enough lacks
few of a notice's bigrams, so it has at least one of any larger choice of them. Only texts
with one of each notice's longest, and so mostly rarest, bigrams are searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerchef.sources.staging import stage

#: Licence and the sentence or passage by which texts name or grant it, as commonly published.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:'),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


def license_notices(spark: SparkSession) -> DataFrame:
    """The built-in notices as ``license`` and ``notice``."""
    rows = [F.struct(F.lit(name).alias("license"), F.lit(notice).alias("notice")) for name, notice in NOTICES]
    return spark.range(1).select(F.inline(F.array(*rows)))


def normalized_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; punctuation and white space only separate."""
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda word: word != "")


def _pairs(words: Column) -> Column:
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    return F.slice(pairs, 1, F.greatest(F.size(words) - 1, F.lit(0)))


def word_bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words; a single word stands for itself."""
    return F.array_distinct(F.when(F.size(words) < 2, words).otherwise(_pairs(words)))


def _windows(hits: Column, size: Column, reach: Column, least: float) -> Column:
    """For each place where a window alike enough can start, the one with the end that makes it most alike.

    ``hits`` are the places of a notice's bigrams in a text, in order, each with the place
    ``before`` where the same one last was: a bigram that repeats in a window counts once.
    ``size`` is how many different bigrams the notice has, ``reach`` how long a window can be.
    """
    # Dice >= t needs t / (2 - t) of the notice's bigrams.
    needed = F.ceil(size * least / (2 - least) - 1e-9).cast("int")

    def place(i: Column) -> Column:
        return F.get(hits, i)["at"]

    def best(i: Column) -> Column:
        start = place(i)
        near = F.transform(F.slice(hits, i + 1, reach), lambda hit, n: F.struct(hit["at"].alias("at"), hit["before"].alias("before"), n.alias("n")))
        new = F.filter(near, lambda hit: (hit["at"] - start < reach) & (hit["before"] < start))

        def window(hit: Column, k: Column) -> Column:
            different = hit["at"] - start + 1 - (hit["n"] - k)
            return F.struct((2.0 * (k + 1) / (size + different)).alias("likeness"), (-hit["at"]).alias("back"), start.alias("start"), hit["at"].alias("end"))

        return F.array_max(F.transform(new, window))

    starts = F.filter(F.sequence(F.lit(0), F.size(hits) - 1), lambda i: place(i + needed - 1) - place(i) < reach)
    return F.filter(F.transform(starts, best), lambda w: w["likeness"] >= least)


def _apart(windows: Column) -> Column:
    """From the most alike window on, those that share no word with one taken before."""
    taken = F.slice(windows, 1, 0)
    return F.aggregate(
        windows,
        taken,
        lambda kept, w: F.when(
            F.exists(kept, lambda k: (w["start"] <= k["end"] + 1) & (k["start"] <= w["end"] + 1)), kept
        ).otherwise(F.concat(kept, F.array(w))),
    )


def scan_licenses(
    documents: DataFrame, notices: DataFrame, key: str = "doc_id", text_col: str = "text", least: float = 0.8
) -> DataFrame:
    """The licences that each text names: one row for each document and licence found.

    Returns ``key``, ``license``, ``likeness`` (of its most alike window, ``least`` to 1),
    ``lines`` (how many lines such a window starts in) and ``first_line`` (from 1). Words count
    for the notice most like them; ties go to the longer window, then to the first licence by
    name. Null and empty texts and notices name nothing; documents that share a key are one.
    """
    known = (
        notices.withColumn("_theirs", word_bigrams(normalized_words(F.col("notice"))))
        .where(F.size("_theirs") > 0)
        .withColumn("_size", F.size("_theirs"))
        # A window has at most (2 - t) / t times as many bigrams.
        .withColumn("_reach", F.floor(F.greatest("_size", F.size(normalized_words(F.col("notice"))) - 1) * (2 - least) / least + 1e-9).cast("int"))
    )
    by_length = F.array_sort(F.transform("_theirs", lambda pair: F.struct((-F.length(pair)).alias("n"), pair.alias("pair"))))["pair"]
    chosen = F.slice(by_length, 1, (F.col("_size") - F.ceil(F.col("_size") * least / (2 - least) - 1e-9) + 1).cast("int"))
    rare = known.agg(F.array_distinct(F.flatten(F.collect_list(chosen))).alias("_rare"))

    lines = F.transform(F.split(text_col, "\n"), normalized_words)
    searched = (
        documents.select(F.col(key), lines.alias("_lines"))
        .withColumn("_words", F.flatten("_lines"))
        .crossJoin(F.broadcast(rare))
        .where(F.arrays_overlap(F.concat(_pairs(F.col("_words")), "_words"), "_rare"))
        .select(
            F.monotonically_increasing_id().alias("_row"),
            F.col(key).alias("_key"),
            "_words",
            F.flatten(F.transform("_lines", lambda line, i: F.array_repeat(i, F.size(line)))).alias("_line_of"),
        )
    )
    searched = stage(searched, "texts-with-licences")
    pairs = searched.select("_row", F.posexplode(_pairs(F.col("_words"))).alias("at", "pair"))
    words = searched.select("_row", F.posexplode("_words").alias("at", "pair"))  # for notices of one word
    wanted = known.select("license", "notice", "_size", "_reach", F.explode("_theirs").alias("pair"))
    same = Window.partitionBy("_row", "license", "notice", "pair").orderBy("at")
    windows = (
        pairs.union(words)
        .join(F.broadcast(wanted), "pair")
        .withColumn("before", F.coalesce(F.lag("at").over(same), F.lit(-1)))
        .groupBy("_row", "license", "notice", "_size", "_reach")
        .agg(F.sort_array(F.collect_list(F.struct("at", "before"))).alias("_hits"))
        .select("_row", "license", F.explode(_windows(F.col("_hits"), F.col("_size"), F.col("_reach"), least)).alias("_window"))
    )
    ranked = F.struct(
        (-F.col("_window.likeness")).alias("unlike"),
        (F.col("_window.start") - F.col("_window.end")).alias("short"),
        "license",
        F.col("_window.start").alias("start"),
        F.col("_window.end").alias("end"),
    )
    found = windows.groupBy("_row").agg(F.sort_array(F.collect_list(ranked)).alias("_ranked"))
    return (
        found.select("_row", F.inline(_apart(F.col("_ranked"))))
        .join(searched, "_row")
        .groupBy(F.col("_key").alias(key), "license", F.get("_line_of", F.col("start")).alias("_line"))
        .agg(F.max(-F.col("unlike")).alias("_likeness"))
        .groupBy(key, "license")
        .agg(F.max("_likeness").alias("likeness"), F.count(F.lit(1)).alias("lines"), (F.min("_line") + 1).alias("first_line"))
    )
