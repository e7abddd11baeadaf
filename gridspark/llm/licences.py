"""Find the licence of each file from its notices, or from the nearest directory that declares one.

The words around each mention of a licence are compared with templates by the
cosine of their weighted vectors, in overlapping windows about as long as the
template.  A licence file speaks for its directory: files without a
notice of their own take over the licence of the nearest directory above them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.llm.stored import stored

#: Identifier, name and short name of common licences.
LICENCES = [
    ("AGPL-3.0", "GNU Affero General Public License, version 3", "AGPL, version 3"),
    ("Apache-1.1", "Apache License, Version 1.1", "Apache 1.1"),
    ("Apache-2.0", "Apache License, Version 2.0", "Apache 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License", "BSD 2-Clause"),
    ("BSD-3-Clause", "BSD 3-Clause License", "BSD 3-Clause"),
    ("BSL-1.0", "Boost Software License, Version 1.0", "Boost 1.0"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal License", "CC0 1.0"),
    ("EPL-1.0", "Eclipse Public License, version 1.0", "EPL 1.0"),
    ("EPL-2.0", "Eclipse Public License, version 2.0", "EPL 2.0"),
    ("GPL-2.0", "GNU General Public License, version 2", "GPL, version 2"),
    ("GPL-3.0", "GNU General Public License, version 3", "GPL, version 3"),
    ("LGPL-2.0", "GNU Library General Public License, version 2", "LGPL, version 2"),
    ("LGPL-2.1", "GNU Lesser General Public License, version 2.1", "LGPL, version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License, version 3", "LGPL, version 3"),
    ("MIT", "MIT License", "the MIT License (MIT)"),
    ("MPL-1.1", "Mozilla Public License, version 1.1", "MPL, version 1.1"),
    ("MPL-2.0", "Mozilla Public License, version 2.0", "MPL, version 2.0"),
    *((f"CC-BY{short}-{version}", f"Creative Commons Attribution{name} {version} International License", f"CC BY{short} {version}")
      for short, name in (("", ""), ("-NC", "-NonCommercial"), ("-SA", "-ShareAlike"), ("-ND", "-NoDerivatives"),
                          ("-NC-SA", "-NonCommercial-ShareAlike"), ("-NC-ND", "-NonCommercial-NoDerivatives"))
      for version in ("3.0", "4.0")),
]
#: The wording by which files declare them.
TEMPLATES = [
    *((licence, f"Licensed under the {name.removeprefix("the ")}") for licence, *names in LICENCES for name in names),
    *((licence, f"under the terms of the {name.split(',')[0]} as published by the Free Software Foundation, either {name.split(', ')[1]} of the License")
      for licence, name, _ in LICENCES if name.startswith("GNU")),
]
#: Wording of licences that need not give their name, a word that the rest of their text holds, and one that it lacks.
BODIES = [
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", None, None),
    ("ISC", "modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", None, None),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", None, "endorse"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "endorse", "advertising"),
    ("BSD-4-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted", "advertising", None),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license", None, None),
    ("Unlicense", "This is free and unencumbered software released into the public domain", None, None),
]
NOTICE = r"(?i)licen[cs]|copying|hereby granted|redistribution and use|unencumbered"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
LEAST_COSINE, LEAST_BODY_COSINE = 0.4, 0.9
#: Words that name a licence.  Where a template holds some, so must each text that matches it.
NAMES = frozenset("agpl apache boost bsd cc creative eclipse epl gnu gpl hereby lgpl mit mozilla mpl redistribution unencumbered".split())
#: Words that tell the licences of a family apart, in their different spellings.
QUALIFIERS = {
    "affero": "affero", "agpl": "affero", "agplv": "affero", "lesser": "lesser", "lgpl": "lesser", "lgplv": "lesser",
    "nc": "noncommercial", "noncommercial": "noncommercial", "sa": "sharealike", "sharealike": "sharealike",
    "nd": "noderivatives", "noderivs": "noderivatives", "noderivatives": "noderivatives",
}
GNU, CREATIVE_COMMONS = frozenset("gnu gpl lgpl agpl".split()), frozenset("cc creative".split())
#: A number is a version if it follows one of these words.
VERSIONED = frozenset("version v license licence apache boost bsd attribution by cc epl gpl gplv mpl noncommercial nc sharealike sa noderivatives noderivs nd "
                      "lgpl lgplv agpl agplv".split())
#: Spellings that stand for one word, and what a denial denies: up to six words of its clause.
SPELLINGS = [(re.compile(r"\b(non|share|no)[ -](commercial|alike|derivatives|derivs)\b"), r"\1\2"), (re.compile(r"\blibrary (?=general public)"), "lesser "),
             (re.compile(r"\b(l|a)?gplv(?=[0-9])"), r"\1gpl version "),
             (re.compile(r"\b(?:not|never|no longer|isn't|aren't)\b(?:[^\w.,;:!?]+[\w']+){1,6}"), " denied ")]
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+(?:\.[0-9]+)*")
ANCHOR = re.compile(r"licen[cs]|copying|hereby|redistribution|unencumbered")


def _words(text: str | None) -> list[str]:
    """Words of a text in the spelling that templates use; ``2.0`` and ``2`` are one version."""
    text = (text or "").lower()
    for spelling, word in SPELLINGS:
        text = spelling.sub(word, text)
    return [word.removesuffix(".0") for word in TOKEN.findall(text)]


def _marks(words: tuple[str, ...]) -> list[str | None]:
    """For each word the version or qualifier that it stands for, if any."""
    return [QUALIFIERS.get(word) or (word if word[0].isdigit() and len(word.split(".")[0]) < 3 and before in VERSIONED else None)
            for before, word in zip(("", *words), words)]


class Matcher:
    """Compares texts with templates, window by window.

    Word weights come from the templates alone, and a word that none of them
    holds weighs as much as one that a single template holds.  So what is found
    in a text does not depend on other texts.

    Licences of one family share nearly all their words.  So besides being
    alike, a text must give the same version and the same qualifiers, such as
    "lesser", in the window and just around it.  Denied licences do not count.
    """

    def __init__(self, templates: list[tuple[str, str]], bodies: list[tuple[str, str, str | None, str | None]] = BODIES):
        wordings = [(licence, _words(wording), LEAST_COSINE, None, None) for licence, wording in templates]
        wordings += [(licence, _words(wording), LEAST_BODY_COSINE, *rest) for licence, wording, *rest in bodies]
        seen = Counter(word for _, words, *_ in wordings for word in set(words))
        self.rare = log(len(wordings) + 1) ** 2
        self.squares = {word: log((len(wordings) + 1) / n) ** 2 for word, n in seen.items()}
        self.templates = [(licence, len(words), frozenset(words), NAMES.intersection(words), frozenset(_marks(tuple(words))) - {None},
                           sum(self.squares[word] for word in set(words)), *rest) for licence, words, *rest in wordings]
        self.reach = 2 * max((len(words) for _, words, *_ in wordings), default=0)
        self.best_near = lru_cache(maxsize=10_000)(self._best_near)

    def _best_near(self, words: tuple[str, ...], anchor: int) -> list[tuple[float, int, str, str | None, str | None]]:
        """Matches of the windows that hold the word at ``anchor``: negative cosine, start, licence, and words that the text must hold and lack.

        Windows have from half to twice as many words as the template and share two of them at least.
        """
        matches, present, marks = [], set(words), _marks(words)
        for licence, length, wanted, names, own, norm, least, needed, lacked in self.templates:
            if names and not names & present or not own <= set(marks):
                continue
            family = {"lesser", "affero"} if names & GNU else {"noncommercial", "sharealike", "noderivatives"} if names & CREATIVE_COMMONS else set()
            told = [mark if mark in family or mark and mark[0].isdigit() else None for mark in marks] if own else [None] * len(marks)
            best = None
            for start in range(max(0, anchor + 1 - 2 * length), anchor + 1):
                held, shared, total, named, common = set(), 0.0, 0.0, not names, 0
                for end in range(start, min(len(words), start + 2 * length)):
                    word = words[end]
                    if word not in held:
                        held.add(word)
                        square = self.squares.get(word, self.rare)
                        total += square
                        if word in wanted:
                            shared, common = shared + square, common + 1
                            named = named or word in names
                    if named and common > 1 and end >= anchor and (2 * (end + 1 - start) >= length or end + 1 - start == len(words)):
                        found = (-round(shared / sqrt(total * norm), 9), start - anchor)
                        if -found[0] >= least and (best is None or found < best) and (
                                set(told[start:end + 4]) | set(told[max(0, start - 2):start]) & family) - {None} == own:
                            best = found
            if best:
                matches.append((*best, licence, needed, lacked))
        return matches

    def best(self, text: str | None) -> tuple[float, str] | None:
        """Best match in a text, as negative cosine and licence; of equally good ones the first in the text."""
        words = _words(text)
        known = {word for *_, needed, lacked in self.templates for word in (needed, lacked) if word}.intersection(words)
        found = []
        for i, word in enumerate(words):
            if ANCHOR.search(word):
                start = max(0, i + 1 - self.reach)
                found += [(low, i + place, licence) for low, place, licence, needed, lacked in self.best_near(tuple(words[start:i + self.reach]), i - start)
                          if (needed is None or needed in known) and lacked not in known]
        return (lambda match: match and (match[0], match[2]))(min(found, default=None))


def _match(templates: list[tuple[str, str]], schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(templates)
        for batch in batches:
            found = [matcher.best(text.as_py()) for text in batch.column(1)]
            own = pa.array([best and {"low": best[0], "licence": best[1]} for best in found], schema.field("own").type)
            yield pa.record_batch([batch.column(0), own], names=schema.names)
    return run


def detect_licences(files: DataFrame, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """``path``, ``licence``, ``score`` and ``declared_in`` of every file in ``files`` (``path`` and ``text``).

    A file's own best notice decides.  Else the licence file of the nearest
    directory above it does, whose path is then in ``declared_in``; the top
    directory is the empty path.  Other files have nulls.  Null texts hold no
    notice, and a null path has no directories.  Whole texts are read; repeated
    paths are one file each, and of several licence files in a directory the
    best match counts.
    """
    own_type = pa.schema([("path", pa.string()), ("own", pa.struct([("low", pa.float64()), ("licence", pa.string())]))])
    rows = stored(files.select(F.col("path").cast("string"), F.when(F.col("text").rlike(NOTICE), F.col("text")))
                  .mapInArrow(_match(templates, own_type), "path string, own struct<low: double, licence: string>"), "licence-files")
    name, folder = F.regexp_extract("path", r"([^/]*)$", 1), F.regexp_replace("path", r"/?[^/]*$", "")
    rows = rows.withColumn("folder", folder)
    declared = (rows.where(name.rlike(LICENCE_FILE) & F.col("own").isNotNull()).groupBy("folder").agg(F.min("own").alias("given")))
    # each directory looks up its ancestors once, whatever the number of its files
    parts = F.split("folder", "/")
    above = (rows.where("own is null").select("folder").distinct()
             .withColumn("up", F.explode(F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/")))))
    nearest = (above.join(declared.withColumnRenamed("folder", "up"), "up").groupBy("folder")
               .agg(F.max_by(F.struct("up", "given"), F.length("up")).alias("nearest")))
    result = rows.join(nearest, "folder", "left")
    found = F.coalesce("own", "nearest.given")
    return result.select("path", found["licence"].alias("licence"), (-found["low"]).alias("score"),
                         F.when(F.col("own").isNull(), F.col("nearest.up")).alias("declared_in"))
