"""Finds each file's licence: by its own notice, or from the nearest directory above.

Notices are compared with licence templates by the cosine of their TF-IDF
vectors; how rare a word is comes from all scanned files.  Most text can't reach
the threshold, and that shows early: in each template the heaviest words are
*leading* ones, chosen so that the others alone stay below the threshold.  Only
lines, sentences and names that follow "licensed under" and the like, with a
leading word in them, are turned into vectors.  A machine-readable SPDX tag says
exactly what holds, so it is taken as written, before any notice.

A file named like a licence file (``LICENSE``, ``COPYING.txt`` ...) is compared
as a whole too, also with full licence texts, and speaks for its directory.
Reserved rights count as a notice, so such a file inherits no open licence; many
open licences hold that line as well, and then they decide.  Files without a notice take the
licence of the nearest directory above them that has one.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.session import saved

RESERVED = "LicenseRef-All-Rights-Reserved"
_GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
#: Usual wordings and standard headers of licences: (SPDX identifier, notice).
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-2.0", "This program is free software; " + _GNU.format("General Public License", "2")),
    ("GPL-3.0", "This program is free software: " + _GNU.format("General Public License", "3")),
    ("AGPL-3.0", "This program is free software: " + _GNU.format("Affero General Public License", "3")),
    ("LGPL-2.1", "This library is free software; " + _GNU.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This library is free software: " + _GNU.format("Lesser General Public License", "3")),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    (RESERVED, "All rights reserved."),
]
#: Licences as short notices name them: "licensed under the ...".
NAMES = [
    ("MIT", "MIT License"),
    ("Apache-2.0", "Apache License, Version 2.0"),
    ("Apache-2.0", "Apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("MPL-2.0", "Mozilla Public License 2.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
] + [
    (f"{short}-{version}.0", form.format(short=short, long=long, version=version))
    for short, long, versions in [("GPL", "General", "23"), ("LGPL", "Lesser General", "3"), ("AGPL", "Affero General", "3")]
    for version in versions
    for form in ["GNU {long} Public License v{version}.0", "GNU {long} Public License version {version}", "{short}-{version}.0", "{short}v{version}", "GNU {short} v{version}"]
]
#: Their notices also stand in other licences, so they hold only where no other is found; the last one least.
LAST = ["BSD-2-Clause", RESERVED]
#: Full texts, one file per SPDX identifier.
TEXTS = Path(__file__).with_name("license_texts")
#: Templates of more words are full texts, which only whole licence files are compared with.
NOTICE_WORDS = 80
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying)[^/]*$"
SENTENCE_END = r"(?<=[.!?])\s+"
#: What follows "licensed under the terms of the", up to the end of the name.
GRANT = (
    r"(?i)\b(?:licen[sc]ed|released|distributed|published|available|provided|offered)\s+under\s+(?:the\s+)?"
    r"(?:terms\s+(?:and\s+conditions\s+)?of\s+)?(?:the\s+|an?\s+)?([^;:()]{2,80}?)(?=\s+[-\u2013\u2014]|\s+see\b|,\s+(?!v)|[;:()]|\.(?:\s|$)|$)"
)
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+()-]*[A-Za-z0-9+)](?:[ \t]+(?:AND|OR|WITH)[ \t]+[A-Za-z0-9.+()-]*[A-Za-z0-9+)])*)"


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates as ``(license, text)``."""
    texts = [(f.stem, f.read_text(encoding="utf-8")) for f in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(NOTICES + NAMES + texts, "license string, text string")


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def term_weights(files: DataFrame, templates: DataFrame) -> DataFrame:
    """``(word, idf)`` of every template word, counted over all ``files``; one row with a null word for any other."""
    vocabulary = templates.select(F.explode(words(F.col("text"))).alias("word")).distinct()
    known = [r["word"] for r in vocabulary.collect()]  # the templates' words, a few thousand at most
    present = F.array_intersect(words(F.col("text")), F.split(F.lit(" ".join(known)), " "))
    seen = files.select(F.explode(F.concat(present, F.array(F.lit(None).cast("string")))).alias("word"))
    counts = seen.groupBy("word").count()
    total = counts.where("word is null").select(F.col("count").alias("total"))
    every = vocabulary.unionAll(vocabulary.sparkSession.createDataFrame([(None,)], "word string"))
    found = every.join(counts.where("word is not null"), "word", "left").join(F.broadcast(total), how="left")
    idf = F.log((F.coalesce("total", F.lit(0)) + 1) / (F.coalesce("count", F.lit(0)) + 1)) + 1
    return found.select("word", idf.alias("idf"))


def _vectors(passages: DataFrame, key: list[str], idf: DataFrame) -> DataFrame:
    """``(key, word, weight, norm2)``: the words of each passage that templates use, and its full squared length."""
    unseen = idf.where("word is null").select(F.col("idf").alias("unseen"))
    counts = passages.select(*key, F.explode(words(F.col("text"))).alias("word")).groupBy(*key, "word").count()
    weighed = counts.join(F.broadcast(idf), "word", "left").join(F.broadcast(unseen))
    weighed = weighed.select(*key, "word", "idf", (F.col("count") * F.coalesce("idf", "unseen")).alias("weight"))
    norms = weighed.groupBy(*key).agg(
        F.sum(F.col("weight") * F.col("weight")).alias("norm2"),
        # bounded by the templates' vocabulary
        F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("word", "weight"))).alias("terms"),
    )
    return norms.select(*key, "norm2", F.inline("terms"))


def _postings(templates: DataFrame, idf: DataFrame) -> DataFrame:
    """The templates' vectors, one row per word."""
    numbered = templates.withColumn("template", F.xxhash64("license", "text"))
    found = _vectors(numbered, ["template", "license"], idf).withColumnsRenamed({"weight": "t_weight", "norm2": "t_norm2"})
    return saved(found, "license-scan")


def _matches(passages: DataFrame, postings: DataFrame, idf: DataFrame, threshold: float) -> DataFrame:
    """``(path, license, score)``: each passage's closest template, if it is similar enough."""
    found = (
        _vectors(passages, ["path", "passage"], idf).join(F.broadcast(postings), "word")
        .groupBy("path", "passage", "norm2", "template", "license", "t_norm2")
        .agg(F.sum(F.col("weight") * F.col("t_weight")).alias("dot"))
        .withColumn("score", F.least(F.lit(1.0), F.col("dot") / F.sqrt(F.col("norm2") * F.col("t_norm2"))))
        .where(F.col("score") >= threshold)
    )
    closest = F.min(F.struct((-F.round("score", 9)).alias("order"), "license", "score"))
    return found.groupBy("path", "passage").agg(closest.alias("best")).select("path", "best.license", "best.score")


def own_licenses(files: DataFrame, templates: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``(path, license, score)`` of the files with a notice: their best match of at least ``threshold``.

    A full text that a licence file matches as a whole comes before any notice in
    it, and an SPDX tag, with a score of 1, before both.  Of the templates that one
    passage resembles only the closest counts.
    """
    templates = templates.where("text is not null").select("license", "text").distinct()
    long = F.size(words(F.col("text"))) > NOTICE_WORDS
    texts, templates = templates.where(long), templates.where(~long)
    named = files.where(F.col("path").rlike(LICENSE_FILE) & F.col("text").isNotNull()).select("path", F.xxhash64("text").alias("passage"), "text")
    named = saved(named, "license-scan")
    text_idf = saved(term_weights(named, texts), "license-scan")
    whole = _matches(named, _postings(texts, text_idf), text_idf, threshold)

    idf = saved(term_weights(files, templates), "license-scan")
    postings = _postings(templates, idf)
    heavier = Window.partitionBy("template").orderBy(F.desc("t_weight"), "word").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rest = F.sum(F.col("t_weight") * F.col("t_weight")).over(heavier)
    leading = postings.withColumn("rest", rest).where(F.col("rest") >= threshold * threshold * F.col("t_norm2"))
    needles = [r["word"] for r in leading.select("word").distinct().collect()]  # some of the templates' words

    word = r"[\p{L}\p{M}\p{N}]"
    leads = rf"(?<!{word})(?:{'|'.join(sorted(needles))})(?!{word})" if needles else "(?!)"

    def may_match(text: Column) -> Column:
        return F.lower(text).rlike(leads)

    names = F.regexp_extract_all("text", F.lit(GRANT), F.lit(1))
    parts = F.concat(F.split("text", r"\R"), F.split("text", SENTENCE_END), names, F.when(F.col("path").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array()))
    passages = files.where(may_match(F.col("text"))).select("path", F.explode(F.array_distinct(F.filter(parts, may_match))).alias("text"))
    passages = passages.select("path", F.xxhash64("text").alias("passage"), "text")
    last = F.coalesce(F.array_position(F.array(*map(F.lit, LAST)), F.col("license")), F.lit(0)).cast("int")
    scored = _matches(passages, postings, idf, threshold).withColumn("place", last)
    tag = F.regexp_extract("text", SPDX_TAG, 1)
    tagged = files.where(F.contains("text", F.lit("SPDX-License-Identifier:")) & (tag != ""))
    tagged = tagged.select("path", tag.alias("license"), F.lit(1.0).alias("score"), F.lit(-2).alias("place"))
    scored = scored.unionByName(whole.withColumn("place", F.lit(-1))).unionByName(tagged)
    best = F.min(F.struct("place", (-F.round("score", 9)).alias("order"), "license", "score"))
    return scored.groupBy("path").agg(best.alias("best")).select("path", "best.license", "best.score")


def scan_licenses(files: DataFrame, templates: DataFrame, threshold: float = 0.75) -> DataFrame:
    """``(path, license, score, basis, declared_in)`` for every distinct non-null path of ``files``.

    ``files`` has ``path, text``, ``templates`` has ``license, text``.  ``basis``
    is ``notice`` for a file's own, ``directory`` for an inherited licence, and
    null where there is none; ``declared_in`` is the file that declares it.  If
    several licence files share a directory, the best match holds, then the
    first path.  Null and empty texts have no notice, rows that repeat a path
    count as one file, extra columns are ignored, an empty table gives no rows.
    """
    files = files.select("path", "text").where("path is not null")
    own = saved(own_licenses(files, templates, threshold), "license-scan")
    folder = F.regexp_extract("path", r"^(.*)/", 1)
    declared = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(folder.alias("above")).agg(
        F.min(F.struct((-F.round("score", 9)).alias("order"), "path", "license", "score")).alias("from")
    )

    # ancestors are looked up once per directory, not per file
    paths = files.select("path").distinct().withColumn("folder", folder)
    steps = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, F.lit(1), i), "/")))
    nearest = (
        paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(declared, "above").groupBy("folder").agg(F.max_by("from", F.length("above")).alias("from"))
    )
    found = paths.join(own, "path", "left").join(nearest, "folder", "left")
    mine = F.col("license").isNotNull()
    return found.select(
        "path",
        F.coalesce("license", "from.license").alias("license"),
        F.coalesce("score", "from.score").alias("score"),
        F.when(mine, "notice").when(F.col("from").isNotNull(), "directory").alias("basis"),
        F.when(mine, F.col("path")).otherwise(F.col("from.path")).alias("declared_in"),
    )
