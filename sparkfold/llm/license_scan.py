"""Licence notices in documents: a trained classifier of passages, confirmed by templates.

A passage is a sentence, also one wrapped over several lines, with or without comment
marks in front of each. Passages that speak of licences become sparse vectors of words and
word pairs. A multinomial logistic regression gives the probability of every
family, of a licence outside the list and of no notice at all. It is trained here, on
notices put together from ``NAMES`` and ``PHRASES`` and on a bounded sample of the passages.

How sure the classifier is that a licence is on the list is calibrated with notices left
out of its training, half of them of licences that it has never seen. A family counts if
that probability is at least one half and the passage holds the words that set the family
apart (``MARKS``). A grant without such a family is an unknown licence. All of it runs
inside Spark's own functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfold.llm.rows import column
from sparkfold.session import cut_lineage
from sparkfold.tables import read_table

NONE, UNKNOWN = "none", "unknown"

#: What projects call each licence.
NAMES = {
    "MIT": ["MIT License", "MIT licence", "Expat License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPL version 3", "GPLv3", "GPL-3.0-or-later"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPL version 2", "GPLv2", "GPL-2.0-only"],
    "LGPL": ["GNU Lesser General Public License", "GNU Lesser General Public License, version 2.1", "LGPL-3.0", "LGPL"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "GNU Affero General Public License", "AGPLv3", "AGPL-3.0"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD license", "BSD-3-Clause"],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, v. 2.0", "MPL-2.0"],
    "EPL-2.0": ["Eclipse Public License 2.0", "Eclipse Public License v. 2.0", "EPL-2.0"],
    "ISC": ["ISC License", "ISC licence", "ISC"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC0": ["CC0 1.0 Universal", "CC0-1.0", "CC0"],
    "Unlicense": ["Unlicense", "The Unlicense"],
}
#: Licences outside the list, which teach the classifier and its calibration what unknown ones look like.
OTHER_NAMES = [
    "Artistic License 2.0", "Boost Software License 1.0", "zlib License", "European Union Public Licence", "Microsoft Public License",
    "Academic Free License", "Common Development and Distribution License", "Python Software Foundation License", "Server Side Public License",
    "Business Source License 1.1", "Elastic License", "license agreement of the vendor", "proprietary license of its owner", "license in the file LICENSE",
]
#: Sentences in which projects name a licence.
PHRASES = [
    "Released under the {}.", "Licensed under the {}.", "This project is licensed under the terms of the {}.", "This work is licensed under {}.",
    "SPDX-License-Identifier: {}", "License: {}", "Distributed under the {}, see the file LICENSE.", "The code is available under the {}.",
]
#: Opening sentences of licences and of their usual file headers.
OPENINGS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License."],
    "GPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "GPL-2.0": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "AGPL-3.0": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}
#: Words that set a family apart, as patterns over lower-case words with single blanks between them.
MARKS = {
    "MIT": r"\b(mit|expat) licen[cs]e|\b(under|under the|identifier|license) mit\b|granted free of charge to any person obtaining a copy of this software and associated documentation",
    "Apache-2.0": r"\bapache (software )?(licen[cs]e )?(version |v ?)?2\b",
    "GPL-3.0": r"\bgnu (general public licen[cs]e|gpl)\b.*\b(version |v)3\b|\bgpl ?(version |v)?3\b",
    "GPL-2.0": r"\bgnu (general public licen[cs]e|gpl)\b.*\b(version |v)2\b|\bgpl ?(version |v)?2\b",
    "LGPL": r"\blgpl|\b(lesser|library) general public licen[cs]e",
    "AGPL-3.0": r"\bagpl|\baffero general public licen[cs]e",
    "BSD": r"\bbsd\b|redistribution and use in source and binary forms",
    "MPL-2.0": r"\b(mpl|mozilla public licen[cs]e) (version |v ?)?2\b",
    "EPL-2.0": r"\b(epl|eclipse public licen[cs]e) (version |v ?)?2\b",
    "ISC": r"\bisc licen[cs]e|\b(under|under the|identifier|license) isc\b|distribute this software for any purpose with or without fee is hereby granted provided",
    "CC-BY-NC-SA": r"\bcc by nc sa\b|\battribution non ?commercial share ?alike\b",
    "CC-BY-NC-ND": r"\bcc by nc nd\b|\battribution non ?commercial no ?deriv",
    "CC-BY-NC": r"\bcc by nc\b(?! (sa|nd)\b)|\battribution non ?commercial\b(?! (share|no))",
    "CC-BY-SA": r"\bcc by sa\b|\battribution share ?alike\b",
    "CC-BY-ND": r"\bcc by nd\b|\battribution no ?deriv",
    "CC-BY": r"\bcc by\b(?! (nc|sa|nd)\b)|\bcreative commons attribution\b(?! (non|share|no))",
    "CC0": r"\bcc0\b",
    "Unlicense": r"\bunlicense\b|free and unencumbered software released into the public domain",
}
#: Sentences that go with a notice but grant nothing themselves, and everyday uses of the word.
REFERENCES = [
    "You may obtain a copy of the License at", "See the GNU General Public License for more details.",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS",
    "See the License for the specific language governing permissions and limitations under the License.",
    "You should have received a copy of the GNU General Public License along with this program.",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "If a copy of the MPL was not distributed with this file, You can obtain one at", "He lost his driving licence last year.",
    "The license plate of the car was hard to read.", "A fishing licence costs more in summer.", "The doctor had a license to practise medicine.",
]
#: What a passage says that puts a work under some licence.
GRANT = (
    r"\b(licensed|released|distributed|published|available|provided) under (?!the licen[cs]e\b)|\bunder the terms\b|\bsubject to the\b.*\blicen[cs]e|\blicen[cs]e identifier\b"
    r"|\bpermission (is|to use)\b.*\bgranted\b|\bredistribution and use\b|\blicen[cs]e grants\b|\bproprietary licen[cs]e\b|\bwithout a licen[cs]e\b"
)
#: Talk of licences, which a notice of an unknown one needs.
LICENCE_TALK = r"(?i)licen[cs]|permission|redistribut|public domain|\bcc[ -]?(by|0)|\b[al]?gpl"
#: Each of ``MARKS`` needs some of this, so a passage without it can name no licence, known or unknown.
TOPIC = LICENCE_TALK + r"|\b(mit|expat|apache|gnu|affero|bsd|mpl|mozilla|epl|eclipse|isc|cc|attribution|granted|unencumbered)\b"

#: Ends of passages: a full stop before a capital or a line end, a line without letters or digits, and a line that opens a notice.
PASSAGE_END = (
    r"[.!?](?:\s*\n|[ \t]+(?=[A-Z]))"
    r"|\n(?=[^\p{L}\p{N}\n]*(?:\n|(?:Licensed|License:|Released|Distributed|Published|Available|Permission|Redistribution|Copyright|SPDX|This)\b))"
)
#: Words of a passage judged at a time; longer ones are judged around each place that speaks of licences.
STRETCH = 80

#: Documents, and passages of theirs, drawn as examples of no licence.
SAMPLED_DOCUMENTS = 300
SAMPLED_PASSAGES = 3000
#: Share of the known families' probability that a family needs, so that a notice can name two.
LEAST_SHARE = 0.02


def _words(text: Column) -> Column:
    return F.filter(F.split(F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")), "[^a-z0-9]+"), lambda w: w != "")


def _grams(rows: DataFrame) -> DataFrame:
    """The rows with ``grams``, the words and word pairs of ``words``."""
    after = F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0)))
    pairs = F.zip_with(F.slice("words", 1, F.size(after)), after, lambda a, b: F.concat_ws(" ", a, b))
    return rows.withColumn("grams", F.concat("words", pairs))


def passages(text: Column) -> Column:
    """The passages of a text, without blank ones; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PASSAGE_END), lambda p: p.rlike(r"\S"))


def stretches(passage: Column) -> Column:
    """Lists of at most ``STRETCH`` words: the whole passage, or what surrounds each place that speaks of licences."""
    words = _words(passage)
    half = STRETCH // 2
    places = F.filter(F.transform(words, lambda w, i: F.when(w.rlike(TOPIC), F.floor(i / half))), lambda at: at.isNotNull())
    around = F.transform(F.array_distinct(places), lambda at: F.slice(words, F.greatest(at * half - half // 2, F.lit(0)).cast("int") + 1, STRETCH))
    return F.when(F.size(words) <= STRETCH, F.array(words)).otherwise(around)


def training_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``label``, ``words`` and ``held``: notices, sentences that only refer to one, and sampled passages of ``docs``.

    Notices and references come alone and between words of sampled passages, as they stand in running text.
    """
    drawn = docs.withColumn("draw", F.xxhash64("doc_id", "text"))
    last = drawn.select("draw").orderBy("draw").limit(SAMPLED_DOCUMENTS).agg(F.max("draw")).first()[0]
    some = drawn.where(F.col("draw") <= F.lit(last)).select("text").distinct()
    plain = some.select(F.explode(passages(F.col("text"))).alias("passage")).where(~F.col("passage").rlike(TOPIC))
    plain = plain.select(F.array_join(F.slice(_words(F.col("passage")), 1, STRETCH), " ").alias("passage"))
    sample = [r.passage for r in plain.orderBy(F.xxhash64("passage"), "passage").limit(SAMPLED_PASSAGES).collect()]
    classes = [NONE, UNKNOWN, *NAMES]
    notices = [(0, text, False) for text in REFERENCES]
    for family, names in [(UNKNOWN, OTHER_NAMES), *NAMES.items()]:
        for i, name in enumerate(names):
            for j, phrase in enumerate(PHRASES):
                held = i % 2 == 1 if family == UNKNOWN else j % 4 == i % 4
                notices.append((classes.index(family), phrase.format(name), held))
        notices += [(classes.index(family), text, False) for text in OPENINGS.get(family, [])]
    inside = []
    for i, (label, text, held) in enumerate(notices if sample else []):
        around = sample[i % len(sample)].split()
        inside.append((label, " ".join([*around[: STRETCH // 2], text, *around[STRETCH // 2 :]]), held))
    rows = notices + inside + [(0, text, False) for text in sample]
    return spark.createDataFrame(rows, "label int, text string, held boolean").select("label", _words(F.col("text")).alias("words"), "held")


def _known(probability: Column) -> Column:
    """Log odds that the licence is on the list, from the probabilities of all classes."""
    known = F.aggregate(F.slice(probability, 3, len(NAMES)), F.lit(0.0), lambda a, b: a + b)
    bounded = F.least(F.greatest(known, F.lit(1e-9)), F.lit(1 - 1e-9))
    return F.log(bounded / (1 - bounded))


class Classifier(NamedTuple):
    grams: CountVectorizerModel
    families: LogisticRegressionModel
    #: turn the log odds of a known licence into a calibrated probability
    slope: float
    intercept: float


def train(spark: SparkSession, docs: DataFrame) -> Classifier:
    """The classifier of passages; its features are all words and pairs that stand in two training rows."""
    # a few thousand rows at any size of the table: one task a step is faster than adding up many gradients
    rows = cut_lineage(_grams(training_rows(spark, docs)).select("label", "grams", "held").coalesce(1))
    grams = CountVectorizer(inputCol="grams", outputCol="features", minDF=2, binary=True).fit(rows.where("not held"))
    model = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=40).fit(grams.transform(rows.where("not held")))
    odds = array_to_vector(F.array(_known(vector_to_array("probability"))))
    judged = model.transform(grams.transform(rows.where("held"))).select((F.col("label") > 1).cast("int").alias("label"), odds.alias("features"))
    scale = LogisticRegression(regParam=1e-3).fit(judged)
    return Classifier(grams, model, float(scale.coefficients[0]), float(scale.intercept))


def classified(found: DataFrame, classifier: Classifier) -> DataFrame:
    """``found`` (with lists of ``words``) and its ``families``, and the calibrated ``probability`` of a known licence.

    ``families`` is empty where nothing is licensed.
    """
    scored = classifier.families.transform(classifier.grams.transform(_grams(found))).withColumn("p", vector_to_array("probability"))
    scored = scored.withColumn("probability", 1 / (1 + F.exp(-(F.lit(classifier.slope) * _known(F.col("p")) + F.lit(classifier.intercept)))))
    text = F.array_join("words", " ")
    known = F.aggregate(F.slice("p", 3, len(NAMES)), F.lit(0.0), lambda a, b: a + b)
    named = F.array_compact(F.array(*[F.when(text.rlike(MARKS[name]) & (F.col("p")[i] >= LEAST_SHARE * known), name) for i, name in enumerate(NAMES, 2)]))
    notice = F.col("p")[0] < 0.5
    families = F.when(notice & (F.col("probability") >= 0.5) & (F.size(named) > 0), named).when(notice & text.rlike(GRANT) & text.rlike(LICENCE_TALK), F.array(F.lit(UNKNOWN)))
    return scored.select(*found.columns, F.coalesce(families, F.array().cast("array<string>")).alias("families"), "probability")


def licences(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row a document: its ``families`` in order, and its paragraphs (passages) in all and of any licence.

    A text that is null or blank has no paragraphs. Rows that share an id count as one document. A notice
    that names several licences gives them all. Where a paragraph is longer than 80 words, each stretch
    of it that names a licence counts.
    """
    own = docs.select(column(id_column).alias("doc_id"), column(text_column).alias("text"))
    classifier = train(docs.sparkSession, own)
    split = own.select("doc_id", passages(F.col("text")).alias("passages"))
    topical = F.flatten(F.transform(F.filter("passages", lambda p: p.rlike(TOPIC)), stretches))
    counts = split.select("doc_id", F.size("passages").alias("n"), topical.alias("found"))
    found = counts.select("doc_id", "n", F.posexplode_outer("found").alias("at", "words")).withColumn("words", F.coalesce("words", F.array().cast("array<string>")))
    judged = classified(found, classifier).withColumn("licensed", F.size("families") > 0)
    return judged.groupBy("doc_id").agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("families")))).alias("families"),
        F.sum(F.when(F.coalesce("at", F.lit(0)) == 0, F.col("n")).otherwise(0)).alias("n_paragraphs"),
        F.count(F.when(F.col("licensed"), 1)).alias("n_licence_paragraphs"),
        F.max(F.when(F.col("licensed"), F.col("probability"))).alias("probability"),
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence families that each document names."""
    return licences(read_table(spark, folder, "documents"))
