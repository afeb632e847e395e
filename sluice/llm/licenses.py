"""Licence scans by a positional index of rare words.

Every licence is known by one or more short texts. The index lists the words of these templates with their places; a
word's weight falls with the number of templates that use it. In a document, the rarest words of each template are
looked up, and each occurrence names the place where the template would begin. Places that enough rare words agree on
are candidates; there the template is compared word by word, and its key phrase has to stand complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.tables import read
from sluice.llm.words import ALPHANUMERIC, find_words, text_bytes, text_slices, words_before

# Phrases that name a licence by themselves.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Opening sentences of common licences and notices, each with the phrase that must be there in full.
NOTICES = (
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general "
            "public license as published by the free software foundation", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3", "gnu affero general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use in source and binary forms"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("cc-by-sa", "licensed under cc by sa", "cc by sa"),
)
RARE_WORDS = 4
LEAST_SHARE = 0.7


@dataclass(frozen=True)
class Template:
    label: str
    hashes: np.ndarray
    key: slice  # of the words that must all be there
    rare: np.ndarray  # places of the words looked up, the rarest first
    base: bool


def build_index() -> list[Template]:
    texts = [(label, p, p, True) for label, p in PHRASES] + [(*n, False) for n in NOTICES]
    words = [text.split() for _, text, _, _ in texts]
    found = []
    for (label, text, phrase, base), own in zip(texts, words):
        data = np.frombuffer(text.encode(), np.uint8)
        hashes = find_words(data, np.array([0, len(data)]), ALPHANUMERIC)[2]
        key = len(text[:text.index(phrase)].split())
        used = np.array([sum(w in other for other in words) for w in own])
        found.append(Template(label, hashes, slice(key, key + len(phrase.split())),
                              np.argsort(used, kind="stable")[:1 if base else RARE_WORDS], base))
    return found


def find_template(template: Template, hashes: np.ndarray, places: dict[int, np.ndarray], rows: np.ndarray) -> tuple:
    """(word places, shares of equal words) where the template stands; `places` has those of each rare word."""
    begins = np.concatenate([places[int(template.hashes[r])] - r for r in template.rare])
    begins, votes = np.unique(begins, return_counts=True)
    begins = begins[2 * votes >= len(template.rare)]
    # the key phrase has to lie in one text; words of the template beyond the text's ends count as different
    begins = begins[(begins + template.key.start >= 0) & (begins + template.key.stop <= len(hashes))]
    home = rows[begins + template.key.start]
    at = begins[:, None] + np.arange(len(template.hashes))
    safe = np.clip(at, 0, len(hashes) - 1)
    equal = (hashes[safe] == template.hashes) & (safe == at) & (rows[safe] == home[:, None])
    share = equal.mean(axis=1)
    good = equal[:, template.key].all(axis=1) & (share >= LEAST_SHARE)
    return begins[good] + template.key.start, share[good]


def _scan(batches) -> Iterator[pa.RecordBatch]:
    index = build_index()
    rare = np.unique(np.concatenate([t.hashes[t.rare] for t in index]))
    for batch in text_slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        starts, _, hashes = find_words(data, offsets, ALPHANUMERIC)
        first = words_before(starts, offsets)
        known = np.flatnonzero(np.isin(hashes, rare))
        places = {int(w): known[hashes[known] == w] for w in rare}
        found: dict[int, list] = {}
        if len(known):
            rows = np.repeat(np.arange(len(batch)), np.diff(first))
            for template in index:
                for place, share in zip(*find_template(template, hashes, places, rows)):
                    row = int(rows[place])
                    found.setdefault(row, []).append({"label": template.label, "word": int(place - first[row]),
                                                      "share": float(share), "phrase": template.base})
        kind = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64()), ("phrase", pa.bool_())]))
        yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_words": np.diff(first).astype(np.int64),
                               "found": pa.array([found.get(i, []) for i in range(len(batch))], kind)})


def license_notices(documents: DataFrame) -> DataFrame:
    """(doc_id, n_words, found) for every row of documents (doc_id, text).

    `found` lists every place of a licence: its label, the word where its key phrase begins (from 0), the share of the
    template's words that stand there, and whether the template is a phrase that names the licence by itself. Words are
    runs of letters, digits and anything beyond ASCII, in lower case. Null and empty texts have no words. Repeated rows
    are rows of their own. Other columns are ignored.
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _scan, "doc_id long, n_words long, found array<struct<label:string,word:long,share:double,phrase:boolean>>")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences of every document; its score is the best share of a template's words, or 0."""
    rows = license_notices(read(spark, folder, "documents")).withColumn("phrases", F.filter("found", lambda f: f.phrase))
    labels = lambda c: F.array_join(F.array_sort(F.array_distinct(F.transform(c, lambda f: f.label))), ",")
    return rows.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        labels("phrases").alias("base_labels"), labels("found").alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"))
