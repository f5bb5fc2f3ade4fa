"""Find licence notices in texts and name their family.

A multinomial logistic regression over word one- and two-grams judges the
sentences of every paragraph, also where they are wrapped over lines.  It is
trained here on variants of public notice sentences, on made-up notices of no
known family (the unknown class) and on ordinary sentences that use the same
words.  A temperature fitted on held-out variants calibrates its probabilities.
A predicted family counts only if the words also resemble one of that family's
sentences; otherwise the notice stays unknown.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.common import table

NONE, UNKNOWN = "none", "unknown"

#: Notice sentences by family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the Apache License.",
        "This software is distributed under the terms of the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache",
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
        "SPDX-License-Identifier: MIT",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU GPL.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL version 2 or any later version.",
        "SPDX-License-Identifier: GPL",
    ),
    "lgpl": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software: you can redistribute it under the terms of the GNU LGPL.",
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL version 2.1 or any later version.",
        "SPDX-License-Identifier: LGPL",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU AGPL.",
        "You can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Released under the AGPL version 3 or any later version.",
        "SPDX-License-Identifier: AGPL",
    ),
    "bsd": (
        "Licensed under the 3-clause BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted.",
        "SPDX-License-Identifier: BSD",
    ),
    "isc": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is granted.",
        "SPDX-License-Identifier: ISC",
    ),
    "boost": (
        "Distributed under the Boost Software License, Version 1.0.",
        "SPDX-License-Identifier: BSL",
    ),
    "mpl": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0.",
        "Licensed under the MPL 2.0.",
        "SPDX-License-Identifier: MPL",
    ),
    "epl": (
        "This program is made available under the terms of the Eclipse Public License 2.0.",
        "Licensed under the EPL 2.0.",
        "SPDX-License-Identifier: EPL",
    ),
    "cc-by": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial License.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "public-domain": (
        "This work has been dedicated to the public domain under CC0 1.0.",
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: CC0",
    ),
    "all-rights-reserved": ("All rights reserved.", "Copyright by the author, all rights reserved."),
}

#: Made-up notices of no known family; ordinary sentences that share their words, and parts of notices that name no family.
OTHER = {
    UNKNOWN: (
        "Licensed under the Harbour Community License, version 7.",
        "This data set is provided under the Northwind terms of use.",
        "Use of this file is subject to a separate licence agreement.",
        "Distributed under a custom license, see the enclosed file.",
        "SPDX-License-Identifier: LicenseRef-Harbour",
    ),
    NONE: (
        "She got her driving license last week and drove to the sea.",
        "The general was free to use the public road at any time.",
        "The apache rode under the bridge with all his men.",
        "Version two of the report is due in May, and this work is not done.",
        "Human rights were at the centre of the debate in the public hall.",
        "The table was reserved for all of the guests.",
        "Permission to enter was granted by the king to any person of rank.",
        "He is a licensed plumber with twenty years of work behind him.",
        "The source of the river is in the mountains of the north.",
        "Students at MIT were released early on Friday.",
        "This is the house, and that is the garden in which it stands.",
        "This program is free software: you can redistribute it and/or modify it.",
        "This library is free software, and you can redistribute it or modify it.",
        "License as published by the Free Software Foundation.",
        "Either version 3 of the License, or (at your option) any later version.",
        "The domain of the function is the set of real numbers.",
    ),
}

LEAST_PROBABILITY = 0.5
LEAST_SIMILARITY = 0.5
VARIANTS = 40
SENTENCE_WORDS = 20
PART_WORDS = 8
_WORD = re.compile(r"[^\W_]+")
_SENTENCE_END = re.compile(r"""(?<=[.!?])["')\]]*\s+(?=[^\sa-z0-9])""")
_ENDED = re.compile(r"""[.!?][^\w.!?]*$""")
_FILLER = "on it was with for had by one not but they from which were all there when what your said".split()


def grams(words: list[str]) -> list[str]:
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def _likeness(own: set[str], family: str) -> float:
    """How much of all n-grams the words share with the closest sentence of a family."""
    return max(len(own & t) / len(own | t) for t in (set(grams(_WORD.findall(s.lower()))) for s in NOTICES[family]))


def _variants(sentence: str, n: int, rng: random.Random, family: str | None = None) -> list[list[str]]:
    """Word lists of a sentence with some words lost and others around it.

    Losing a word can turn the notice of one ``family`` into that of another, as
    "ShareAlike" does; such lists are left out.
    """
    words = _WORD.findall(sentence.lower())
    found = [words]
    while len(found) < n:
        kept = [w for w in words if rng.random() > 0.08] or words
        if len(kept) < len(words) and family in NOTICES:
            own = set(grams(kept))
            if _likeness(own, family) <= max(_likeness(own, other) for other in NOTICES if other != family):
                continue
        found.append(rng.choices(_FILLER, k=rng.randint(0, 3)) + kept + rng.choices(_FILLER, k=rng.randint(0, 3)))
    return found


def sentences(text: str) -> Iterator[list[tuple[int, bool, list[str]]]]:
    """Sentences as pieces ``(line, continues, words)``, one for each line they touch.

    A line without words, such as a bare comment mark, ends a paragraph and so
    a sentence.  Long pieces are cut into parts.  A piece continues the one
    before if it starts inside a line or in lower case.
    """
    pieces: list[tuple[int, bool, list[str]]] = []
    for number, line in enumerate(text.split("\n")):
        filled = False
        for i, part in enumerate(_SENTENCE_END.split(line)):
            if i and pieces:
                yield pieces
                pieces = []
            found = _WORD.findall(part)
            words = [w.lower() for w in found]
            filled = filled or bool(words)
            step = SENTENCE_WORDS if len(words) <= SENTENCE_WORDS else PART_WORDS
            pieces += [(number, at > 0 or found[0][0].islower(), words[at : at + step]) for at in range(0, len(words), step)]
        if pieces and (not filled or _ENDED.search(line[-20:])):
            yield pieces
            pieces = []
    if pieces:
        yield pieces


@dataclass
class LicenseModel:
    """Weights of every known n-gram per class, already divided by the temperature."""

    classes: list[str]
    bias: np.ndarray
    weights: dict[str, np.ndarray]

    def __post_init__(self) -> None:
        none = self.classes.index(NONE)
        self.gain = {g: max(0.0, float((w - w[none]).max())) for g, w in self.weights.items()}
        self.start = float(np.delete(self.bias - self.bias[none], none).max())
        self.templates = {c: [set(grams(_WORD.findall(s.lower()))) for s in NOTICES.get(c, ())] for c in self.classes}

    def probabilities(self, words: list[str]) -> np.ndarray:
        score = self.bias + sum(self.weights[g] for g in set(grams(words)) if g in self.weights)
        odds = np.exp(score - score.max())
        return odds / odds.sum()

    def lift(self, words: list[str]) -> float:
        """The most that the n-grams of ``words`` can lift any class above "none"."""
        known = [w in self.gain for w in words]
        if not any(known):
            return 0.0
        seen = {w for w, k in zip(words, known) if k}
        seen |= {f"{a} {b}" for a, b, x, y in zip(words, words[1:], known, known[1:]) if x and y}
        return sum(self.gain.get(g, 0.0) for g in seen)

    def judge(self, line: str) -> tuple[str, float, float] | None:
        """Family, probability and template similarity of a notice; None for any other line."""
        return self.judge_words(_WORD.findall(line.lower()))

    def judge_words(self, words: list[str]) -> tuple[str, float, float] | None:
        """As ``judge``.  Words that cannot lift any class above "none" are left at once."""
        lift = self.lift(words)
        if not lift or self.start + lift <= 0:
            return None
        chance = self.probabilities(words)
        if self.classes[int(chance.argmax())] == NONE:
            return None
        order = [int(i) for i in np.argsort(-chance) if self.classes[i] not in (NONE, UNKNOWN)]
        own = set(grams(words))
        alike = max(len(own & t) / len(t) for t in self.templates[self.classes[order[0]]])
        if chance[order[0]] >= LEAST_PROBABILITY and alike >= LEAST_SIMILARITY:
            return self.classes[order[0]], float(chance[order[0]]), alike
        return UNKNOWN, float(1 - chance[self.classes.index(NONE)]), alike

    def _worth(self, family: str, words: list[str], n_pieces: int) -> float:
        """How closely ``words`` fit a sentence of the family, without words to spare; next to nothing if unknown.

        Squared, so that one good fit is worth more than two halves.
        """
        own = set(grams(words))
        return max(((len(own & t) / len(own | t)) ** 2 for t in self.templates[family]), default=1e-6 / n_pieces)

    def notices(self, text: str) -> list[tuple[int, str, float, float]]:
        """Line, family, probability and similarity of every notice.

        Neighbouring pieces of a sentence are judged alone and together; the
        notices kept are those that do not overlap and fit best in sum.
        """
        found = []
        for pieces in sentences(text):
            lifts = [self.lift(words) for _, _, words in pieces]
            joins = [self.gain.get(f"{a[2][-1]} {b[2][0]}", 0.0) for a, b in zip(pieces, pieces[1:])]
            if self.start + sum(lifts) + sum(joins) <= 0:
                continue
            best: list[tuple[float, int, tuple | None]] = [(0.0, 0, None)] + [(-1.0, 0, None)] * len(pieces)
            for i in range(len(pieces)):
                if best[i][0] >= best[i + 1][0]:
                    best[i + 1] = (best[i][0], i, None)
                words, bound, inner = [], self.start, 0
                for j in range(i, len(pieces) if lifts[i] else i):
                    words = words + pieces[j][2]
                    bound += lifts[j] + (joins[j - 1] if j > i else 0.0)
                    hit = self.judge_words(words) if lifts[j] and bound > 0 else None
                    if hit:
                        worth = best[i][0] + self._worth(hit[0], words, j - i + 1)
                        if worth > best[j + 1][0]:
                            best[j + 1] = (worth, i, hit)
                    inner += len(pieces[j][2]) if j > i else 0
                    if inner > SENTENCE_WORDS:
                        break
            chosen, end = [], len(pieces)
            while end:
                _, begin, hit = best[end]
                if hit:
                    chosen.append((begin, end, hit))
                end = begin
            last, first = 0, len(found)
            for begin, end, hit in reversed(chosen):
                # What goes on without a new start belongs to the notice before, unless both name a family of their own.
                if len(found) > first and all(continues for _, continues, _ in pieces[last : begin + 1]):
                    if found[-1][1] == UNKNOWN:
                        found[-1] = (found[-1][0], *hit)
                    elif hit[0] not in (UNKNOWN, found[-1][1]):
                        found.append((pieces[begin][0], *hit))
                else:
                    found.append((pieces[begin][0], *hit))
                last = end
        return found


def train_license_model(spark: SparkSession, variants: int = VARIANTS, seed: int = 7) -> LicenseModel:
    """Fit on ``variants`` word lists per sentence; a quarter of them is held out to fit the temperature."""
    rng = random.Random(seed)
    sentences = [(c, s) for c, group in (NOTICES | OTHER).items() for s in group]
    rows = [(c, w, i % 4 == 3) for c, s in sentences for i, w in enumerate(_variants(s, variants, rng, c))]
    words = sorted({w for _, s in sentences for w in _WORD.findall(s.lower())})
    for i, word in enumerate(words * 4):  # words of a notice that stand alone among others are none
        rows.append((NONE, rng.choices(_FILLER, k=3) + [word, *rng.choices(words, k=i % 3)], i % 4 == 3))
    classes = sorted({c for c, _ in sentences})
    train = spark.createDataFrame(
        [(float(classes.index(c)), grams(w)) for c, w, held in rows if not held], "label double, grams array<string>")
    counter = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=2.0).fit(train)
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60).fit(counter.transform(train).coalesce(1))
    matrix = model.coefficientMatrix.toArray()
    held = [(classes.index(c), w) for c, w, held in rows if held]

    def at(heat: float) -> LicenseModel:
        weights = {g: matrix[:, i] / heat for i, g in enumerate(counter.vocabulary)}
        return LicenseModel(classes, model.interceptVector.toArray() / heat, weights)

    def loss(fitted: LicenseModel) -> float:
        return -sum(np.log(fitted.probabilities(w)[c] + 1e-12) for c, w in held)

    return min((at(heat) for heat in (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)), key=loss)


def find_licenses(text: Column, model: LicenseModel) -> Column:
    """Every notice of a text as ``array<struct<line, family, probability, similarity>>``, with its first line from 0."""

    @F.arrow_udf("array<struct<line:int,family:string,probability:double,similarity:double>>")
    def scan(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("line", pa.int32()), ("family", pa.string()),
                                   ("probability", pa.float64()), ("similarity", pa.float64())]))
        found = []
        for value in texts:
            notices = model.notices(value.as_py() or "")
            found.append([dict(zip(("line", "family", "probability", "similarity"), notice)) for notice in notices])
        return pa.array(found, kind)

    return scan(text)


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Add ``notices`` to each row with a ``text``; NULL and empty texts have an empty list.

    An input column named ``notices`` is replaced.
    """
    model = model or train_license_model(docs.sparkSession)
    return docs.withColumn("notices", find_licenses(F.col("text"), model))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document: number of licence notices, families found, and the surest notice's family and figures."""
    docs = scan_licenses(table(spark, sf_dir, "documents").select("doc_id", "text"))
    surest = F.array_max(F.transform("notices", lambda n: F.struct(n["probability"], n["family"], n["similarity"])))
    return docs.select("doc_id", "notices", surest.alias("best")).select(
        "doc_id",
        F.size("notices").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.family")).alias("families"),
        F.col("best.family").alias("family"),
        F.col("best.probability").alias("probability"),
        F.col("best.similarity").alias("similarity"),
    )
