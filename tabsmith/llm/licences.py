"""Licence scan: find licence texts and notices inside documents."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tabsmith.llm.textblocks import ALNUM, blocks, find_words, hash_sequences, hash_spans, mix
from tabsmith.session import ship_package
from tabsmith.sources.tables import read_table

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 48
MAX_TEMPLATE_WORDS = 2_000_000  # in all: the templates travel with every task

# Common notices and grants, by licence identifier.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "MIT grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
                 " documentation files (the \"Software\"), to deal in the Software without restriction",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "GPL grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General"
                 " Public License as published by the Free Software Foundation",
    "BSD grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
                 " the following conditions are met",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
}

_MATCH = "array<struct<licence:string,containment:double,start:int,end:int>>"


def _shingles(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, np.uint8)
    starts, ends, _ = find_words(data, np.array([0, len(data)]), ALNUM)
    at = np.arange(max(0, len(starts) - SHINGLE_WORDS + 1))
    return np.unique(hash_sequences(hash_spans(data, starts, ends), at, at + SHINGLE_WORDS))


_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest of the shingles under each of BANDS hash functions."""
    return mix(shingles[None, :] ^ _SEEDS[:, None]).min(axis=1)


class TemplateIndex:
    """Templates by the bands of their MinHash signatures, one hash each.

    A template of n shingles is sought in windows of 2 s shingles every s shingles, where s is n
    rounded up to a power of two. A copy lies wholly inside one window and makes up at least a
    quarter of it, so 48 bands miss it with a probability below 0.75**48, one in a million."""

    def __init__(self, templates: Mapping[str, str], least: float):
        self.least = least
        self.names, self.sets, self.bands = [], [], {}
        for name, text in templates.items():
            shingles = _shingles(text.encode())
            if not len(shingles):
                raise ValueError(f"template {name!r} has fewer than {SHINGLE_WORDS} words")
            stride = 1 << int(np.ceil(np.log2(len(shingles))))
            for band, value in enumerate(signature(shingles).tolist()):
                self.bands.setdefault((stride, band, value), []).append(len(self.names))
            self.names.append(name)
            self.sets.append(shingles)
        self.strides = sorted({key[0] for key in self.bands})
        self.known = np.unique(np.concatenate(self.sets)) if self.sets else np.zeros(0, np.uint64)

    def search(self, shingles: np.ndarray, known: np.ndarray) -> list[dict]:
        """The best match of each template in one text; ``known`` are the places of shingles
        that any template has. Windows without one can't share a band and are passed over."""
        best: dict[int, tuple] = {}
        for stride in self.strides:
            for w in np.unique(np.concatenate([known // stride, known // stride - 1])).tolist():
                low = max(0, w * stride)
                window = shingles[low:(w + 2) * stride]
                found = {t for band, value in enumerate(signature(window).tolist()) for t in self.bands.get((stride, band, value), ())}
                for t in found:
                    inside = np.flatnonzero(np.isin(window, self.sets[t]))
                    share = len(np.unique(window[inside])) / len(self.sets[t])
                    if share >= self.least:
                        best[t] = min(best.get(t, (0, 0, 0)), (-share, low + int(inside[0]), low + int(inside[-1]) + SHINGLE_WORDS))
        return [{"licence": self.names[t], "containment": -s, "start": a, "end": b} for t, (s, a, b) in sorted(best.items())]


def find_licences(docs: DataFrame, templates: Mapping[str, str] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text",
                  least: float = CONTAINMENT) -> DataFrame:
    """Find texts that contain at least ``least`` of a template's five-word shingles.

    Words are runs of letters, digits and non-ASCII characters, without regard to the case of
    A-Z. Returns a row for each document and template found: the id, ``licence``,
    ``containment`` and the first and end word of the best match. Null and empty texts match
    nothing, repeated rows each match, and other columns are ignored."""
    ship_package(docs.sparkSession)
    if sum(len(t.split()) for t in templates.values()) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates may have {MAX_TEMPLATE_WORDS} words in all")
    index = TemplateIndex(templates, least)

    @F.arrow_udf(_MATCH)
    def scan(texts: pa.Array) -> pa.Array:
        out = []
        for _, _, data, offs in blocks(texts):
            starts, ends, first = find_words(data, offs, ALNUM)
            words = hash_spans(data, starts, ends)
            at = np.arange(max(0, len(words) - SHINGLE_WORDS + 1))
            shingles = hash_sequences(words, at, at + SHINGLE_WORDS)
            slot = np.minimum(np.searchsorted(index.known, shingles), max(0, len(index.known) - 1))
            known = np.flatnonzero(index.known[slot] == shingles) if len(index.known) else at[:0]
            cuts = np.searchsorted(known, first)
            for low, high, a, b in zip(first[:-1].tolist(), first[1:].tolist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                own = known[a:b] - low
                own = own[own <= high - low - SHINGLE_WORDS]  # within the text, not into the next
                out.append(index.search(shingles[low:high - SHINGLE_WORDS + 1], own) if len(own) else [])
        return pa.array(out, pa.list_(pa.struct([("licence", pa.string()), ("containment", pa.float64()), ("start", pa.int32()), ("end", pa.int32())])))

    return docs.select(F.col(id_col), F.explode(scan(F.col(text_col))).alias("m")).select(id_col, "m.*")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licences(read_table(spark, data_dir, "documents"))
