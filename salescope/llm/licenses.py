"""Licence notices in texts, also where they are reworded or cut.

Runs of words of each template are hashed, and the least hash of every window
is kept (winnowing): any stretch of a template that is long enough holds a kept
fingerprint. An inverted index from fingerprints to template positions picks
candidates and the diagonal on which they lie; a banded alignment of the words
around it then measures how much of the template is there, and where.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import slices
from salescope.llm.words import shingles, word_hashes

RUN_WORDS = 3
WINDOW = 3
BAND = 12
LEAST_COVERAGE = 0.75

# Notices by which texts state their licence, under the licences' short names.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0-header": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                         "compliance with the License. You may obtain a copy of the License at "
                         "http://www.apache.org/licenses/LICENSE-2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                  "Public License as published by the Free Software Foundation",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files (the \"Software\"), to deal in the Software without restriction",
    "MIT-short": "Released under the MIT License",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met",
    "All-rights-reserved": "Copyright. All rights reserved",
}
WORD = re.compile(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def winnow(hashes: np.ndarray) -> np.ndarray:
    """Positions of the least hash of every window; the rightmost where it repeats.

    All positions of up to one window: a short notice with a changed word may keep any of its runs.
    """
    if len(hashes) <= WINDOW:
        return np.arange(len(hashes))
    windows = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique(np.arange(len(windows)) + WINDOW - 1 - windows[:, ::-1].argmin(1))


def align(template: np.ndarray, words: np.ndarray, shift: int, band: int = BAND) -> tuple[int, int, int]:
    """Template words matched in order near one diagonal, with the stretch of ``words`` that holds them.

    ``shift`` is the place in ``words`` where the template would begin; only
    cells within ``band`` words of that diagonal are filled. A matched word earns
    1, a skipped word of the text costs a little, so the stretch stays tight.
    """
    best = (0.0, 0, 0, 0)
    above: dict[int, tuple[float, int, int, int]] = {}
    for i, word in enumerate(template.tolist()):
        row: dict[int, tuple[float, int, int, int]] = {}
        for j in range(max(0, shift + i - band), min(len(words), shift + i + band + 1)):
            cell = max(above.get(j, (0.0, 0, j + 1, j + 1)), row.get(j - 1, (0.0, 0, j + 1, j + 1)), key=lambda c: c[0])
            cell = (max(cell[0] - 0.1, 0.0), *cell[1:])
            if words[j] == word:
                score, matched, start, _ = above.get(j - 1, (0.0, 0, j, j))
                if not matched:
                    start = j
                if score + 1 > cell[0]:
                    cell = (score + 1, matched + 1, start, j + 1)
            row[j] = cell
            if cell[0] > best[0]:
                best = cell
        above = row
    return best[1], best[2], best[3]


def scanner(templates: dict[str, str], least: float):
    """Function from documents to the templates that they hold."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = list(templates)
        hashes, at = word_hashes(list(templates.values()))
        runs, run_at = shingles(hashes, at, RUN_WORDS)
        index: dict[int, list[tuple[int, int]]] = {}
        for t in range(len(names)):
            own = runs[run_at[t]:run_at[t + 1]]
            for place in winnow(own).tolist():
                index.setdefault(int(own[place]), []).append((t, place))
        fingerprints = np.array(sorted(index), np.uint64)
        likely = np.zeros(1 << 16, bool)
        likely[fingerprints >> np.uint64(48)] = True
        for batch in slices(batches, "text"):
            texts, ids = batch.column("text").to_pylist(), batch.column("doc_id").to_pylist()
            words, offsets = word_hashes(texts)
            grams, gram_at = shingles(words, offsets, RUN_WORDS)
            hits = np.flatnonzero(likely[grams >> np.uint64(48)])
            hits = hits[np.isin(grams[hits], fingerprints)]
            owner = np.searchsorted(gram_at, hits, side="right") - 1
            rows, seen = [], {}
            for hit, doc in zip(hits.tolist(), owner.tolist()):
                own = words[offsets[doc]:offsets[doc + 1]]
                for t, place in index[int(grams[hit])]:
                    shift = hit - int(gram_at[doc]) - place
                    template = hashes[at[t]:at[t + 1]]
                    band = min(BAND, len(template) // 2)  # a short notice may soon occur again
                    if abs(seen.get((doc, t), -10**9) - shift) <= band:
                        continue
                    seen[doc, t] = shift
                    matched, start, end = align(template, own, shift, band)
                    if matched >= least * len(template):
                        rows.append((doc, names[t], matched / len(template), start, end))
            if rows:
                places = {doc: [m.span() for m in WORD.finditer(texts[doc].lower())] for doc in {r[0] for r in rows}}
                yield pa.RecordBatch.from_arrays([
                    pa.array([ids[r[0]] for r in rows], pa.int64()), pa.array([r[1] for r in rows]), pa.array([r[2] for r in rows]),
                    pa.array([places[r[0]][r[3]][0] for r in rows], pa.int64()),
                    pa.array([places[r[0]][r[4] - 1][1] for r in rows], pa.int64())],
                    ["doc_id", "license", "coverage", "start", "end"])

    return scan


def license_notices(docs: DataFrame, templates: dict[str, str] = NOTICES, least_coverage: float = LEAST_COVERAGE) -> DataFrame:
    """Every place in ``docs`` (``doc_id``, ``text``) that holds enough of a template.

    Returns ``doc_id, license, coverage, start, end``: the share of the
    template's words found in order, and the characters that hold them (end
    exclusive). A short notice inside a longer one is reported for both. Null,
    empty and wordless texts hold none; repeated rows give repeated results.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scanner(templates, least_coverage), "doc_id long, license string, coverage double, start long, end long")
