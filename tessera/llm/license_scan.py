"""Find license notices in documents by MinHash over overlapping windows of words.

Templates are grouped by length. For templates of up to C words a text is read in windows of 2C words, a
new one every C words, so a copied notice always lies whole in some window. Of the window's five-word
shingles it makes up a known share at least; from that share follows how many minima a window needs so that one
of them equals the template's with the chance ``collision`` (99.9 %). Windows and templates that agree in a
minimum are candidates, and a match is one that holds ``contained`` of the template's shingles.

Every shingle of a template holds one of a few anchor words. A text without any anchor can't hold a single
shingle, so its windows are not laid out. All steps are DataFrame functions.

Words are compared in lower case and without punctuation. Null and blank texts hold no notice. Repeated
rows of a document give one match. Empty tables give no matches.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import pin
from tessera.sources.tables import read_table

#: Usual wording of license notices, by the license that they name.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL text": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "BSD text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
                "that the following conditions are met",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
SHINGLE = 5
_PUNCTUATION = r"[^\p{L}\p{N}\s]+"


def _words(text: str) -> list[str]:
    return re.sub(r"[^\w\s]+|_", "", text.lower()).split()


def anchor_words(templates: dict[str, str]) -> list[str]:
    """Words of which every shingle of every template holds one: the longest of each shingle not yet covered."""
    anchors: set[str] = set()
    for text in templates.values():
        words = _words(text)
        for at in range(max(1, len(words) - SHINGLE + 1)):
            shingle = words[at:at + SHINGLE]
            if not anchors.intersection(shingle):
                anchors.add(max(shingle, key=lambda word: (len(word), word)))
    return sorted(anchors)


def _shingles(words: Column) -> Column:
    """Hashes of the five-word shingles of an array of words; fewer words are one shingle."""
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - SHINGLE + 1))
    return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.array_join(F.slice(words, at, SHINGLE), " "))))


def _minima(shingles: Column, count: int) -> Column:
    return F.transform(F.sequence(F.lit(1), F.lit(count)), lambda turn: F.xxhash64(
        turn, F.array_min(F.transform(shingles, lambda one: F.xxhash64(one, turn)))))


def scan_licenses(docs: DataFrame, templates: dict[str, str] | None = None, contained: float = 0.8,
                  collision: float = 0.999) -> DataFrame:
    """One row per document and template found: doc_id, license, the share of the template's shingles and
    the first word of the window that holds most of them."""
    spark, templates = docs.sparkSession, templates or TEMPLATES
    plain = F.regexp_replace(F.lower(F.col("text").cast("string")), _PUNCTUATION, "")
    anchors = "|".join(anchor_words(templates))
    texts = (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), plain.alias("plain"))
             .filter(F.col("plain").rlike(rf"(?:^|\s)(?:{anchors})(?:\s|$)"))
             .select("doc_id", F.filter(F.split("plain", r"\s+"), lambda word: word != "").alias("words")))
    texts = pin(texts, "license_texts")  # read once for every length of template
    by_length: dict[int, list[tuple[str, list[str]]]] = {}
    for name, text in templates.items():
        words = _words(text)
        by_length.setdefault(max(8, 1 << (len(words) - 1).bit_length()), []).append((name, words))
    found = None
    for most_words, group in sorted(by_length.items()):
        least_share = (contained * max(1, min(len(words) for _, words in group) - SHINGLE + 1)
                       / (2 * most_words - SHINGLE + 1))
        minima = math.ceil(math.log(1 - collision) / math.log(1 - least_share))
        known = (spark.createDataFrame(group, "license string, words array<string>")
                 .select("license", _shingles(F.col("words")).alias("template"))
                 .select("license", "template", F.explode(_minima(F.col("template"), minima)).alias("minimum")))
        starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.size("words") - most_words - 1), F.lit(most_words))
        windows = (texts.filter(F.size("words") > 0).select("doc_id", "words", F.explode(starts).alias("first_word"))
                   .select("doc_id", "first_word", _shingles(F.slice("words", F.col("first_word") + 1, 2 * most_words))
                           .alias("shingles"))
                   .select("doc_id", "first_word", "shingles", F.explode(_minima(F.col("shingles"), minima)).alias("minimum")))
        # The templates are a short list in the program, whatever the corpus holds.
        share = F.size(F.array_intersect("template", "shingles")) / F.size("template")
        matches = (windows.join(F.broadcast(known), "minimum").select("doc_id", "license", "first_word", share.alias("share"))
                   .filter(F.col("share") >= contained))
        found = matches if found is None else found.union(matches)
    return (found.groupBy("doc_id", "license").agg(F.max(F.struct("share", -F.col("first_word"))).alias("best"))
            .select("doc_id", "license", F.col("best.share").alias("contained"), (-F.col("best.col2")).alias("first_word")))


def run_license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
