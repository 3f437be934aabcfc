"""Licence notices in documents.

Each paragraph, or each of the overlapping windows of a long one, goes through a
logistic regression over its words and word pairs.  The model is trained on worn
copies of known notices, alone and amid ordinary words, with one class for each
licence family, against ordinary paragraphs of the documents, the unknown class.
The confidence a family must reach is set on ordinary paragraphs that were not
trained on.  A prediction counts once the text also holds most of the word pairs
of one of the family's notices, and no other family's notice fits better.

Everything runs as DataFrame operations in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstream.llm.expressions import indices, let
from adstream.llm.texts import chosen_ids
from adstream.session import checkpoint_root

UNKNOWN = "unknown"
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Notices of common licence families, a sentence or a short paragraph each.
NOTICES = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction",
        "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
        "sell copies of the Software, and to permit persons to whom the Software is furnished to do so",
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether "
        "in an action of contract, tort or otherwise, arising from, out of or in connection with the software",
    ],
    "ISC": [
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including "
        "all implied warranties of merchantability and fitness.",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed "
        "on an \"as is\" basis, without warranties or conditions of any kind, either express or implied.",
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
        "option) any later version.",
    ],
    "GPL": [  # any version
        "This program is distributed in the hope that it will be useful, but without any warranty; without even the "
        "implied warranty of merchantability or fitness for a particular purpose.",
        "See the GNU General Public License for more details.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "LGPL": [
        "This work is licensed under the GNU Lesser General Public License.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
        "option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "See the GNU Lesser General Public License for more details.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
    ],
    "AGPL-3.0": [
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
        "See the GNU Affero General Public License for more details.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular "
        "purpose are disclaimed.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "EPL-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "All rights reserved. This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License v2.0 which accompanies this distribution.",
    ],
    "CC0-1.0": [
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
        "work.",
        "This work is dedicated to the public domain under CC0 1.0.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code "
        "form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    **{f"CC-{code}-4.0": [
        f"Licensed under CC {code} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.",
    ] for code, name in CREATIVE_COMMONS.items()},
    "all-rights-reserved": ["All rights reserved."],
}
FAMILIES = [UNKNOWN, *NOTICES]
# A paragraph ends at an empty line, after a sentence's last line, or before a line with a capital.
PARAGRAPH = r"(?<=[.!?:;])[ \t\r]*\n|\n(?=\s*\p{Lu})|\n[ \t\r]*\n"
# Words that are judged together.  A notice of up to 50 words lies in one such window for the most part.
WINDOW, STRIDE = 64, 32
# Paragraphs of fewer characters are not looked at for their number of words.
SHORT = 300
BUCKETS = 1 << 13
COPIES = 20  # of each notice, with up to three in ten words missing
CONFIRMED = 0.8
# Text that holds more of a notice than this is neither ordinary nor a notice, and nothing is learned from it.
ORDINARY = 0.3
LEAST_CONFIDENCE = 0.5
# Texts without any of these words are ordinary without a comparison.
TELLING = r"(?i)licen[cs]|copyright|copies|permi|software|program|public|reserved|material"
# Families are compared if they are at least this likely, relative to the likeliest.
LIKELY = 0.001


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.transform(indices(F.size(words) - 1), lambda i: F.concat_ws(" ", F.get(words, i), F.get(words, i + 1)))


def _hashed(paragraphs: DataFrame, words: Column) -> DataFrame:
    """Add the sparse vector ``features`` of words and word pairs."""
    terms = let(words, lambda w: F.concat(w, _pairs(w)))
    return HashingTF(numFeatures=BUCKETS, binary=True, inputCol="terms", outputCol="features").transform(
        paragraphs.withColumn("terms", terms)).drop("terms")


def _notice_share(notice: str, pairs: Column) -> Column:
    """The share of a notice's word pairs that are among ``pairs``."""
    words = re.findall(r"[^\W_]+", notice.lower())
    own = sorted({f"'{a} {b}'" for a, b in zip(words, words[1:])})
    return F.size(F.array_intersect(F.expr(f"array({', '.join(own)})"), pairs)) / len(own)


def similarities(paragraph: Column) -> Column:
    """For each family, in the order of ``NOTICES``, the largest share of a notice's word pairs that the paragraph holds."""
    def shares(pairs: Column) -> Column:
        return F.array(*[F.greatest(F.lit(0.0), *[_notice_share(notice, pairs) for notice in notices])
                         for notices in NOTICES.values()])
    return let(let(_words(paragraph), _pairs), shares)


def _once(rows: DataFrame, keep: list[str]) -> DataFrame:
    """``rows``, whose other columns than ``keep`` are computed once, however often later steps use them.

    The optimiser would copy them into every use, but not past an ``inline``.
    """
    return rows.select(*keep, F.inline(F.array(F.struct(*[c for c in rows.columns if c not in keep]))))


@dataclass
class LicenceModel:
    classifier: LogisticRegressionModel
    min_confidence: float

    def predict(self, windows: DataFrame) -> DataFrame:
        """``windows`` of a known family, with the ``probabilities`` of ``FAMILIES`` and the ``confidence`` that it is one."""
        # related families share the probability, so together they may reach the confidence while none is the likeliest
        allowed = len(NOTICES) * (1 - self.min_confidence) / self.min_confidence
        quick = (self.classifier.copy().setThresholds([max(1.0, allowed)] + [1.0] * len(NOTICES))
                 .setRawPredictionCol("").setProbabilityCol(""))
        known = _once(quick.transform(_hashed(windows, _words(F.col("text")))).where("prediction != 0")
                      .select(*windows.columns, "features"), windows.columns)
        full = self.classifier.transform(known).select(*windows.columns, vector_to_array("probability").alias("probabilities"))
        return (_once(full, windows.columns)
                .withColumn("confidence", 1 - F.get("probabilities", F.lit(0)))
                .where(F.col("confidence") >= self.min_confidence))


def windows(docs: DataFrame) -> DataFrame:
    """(row, doc_id, paragraph, text): numbered paragraphs of whole texts, long ones in overlapping windows.

    Null texts have none; ``row`` tells repeated rows apart.
    """
    tokens = F.split("text", r"\s+")
    overlapping = let(tokens, lambda t: F.when(F.size(t) <= WINDOW, F.array(F.array_join(t, " "))).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(t) - STRIDE - 1, F.lit(STRIDE)), lambda at: F.array_join(F.slice(t, at + 1, WINDOW), " "))))
    pieces = F.when(F.length("text") <= SHORT, F.array("text")).otherwise(overlapping)
    return (docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
                        F.posexplode(F.split("text", PARAGRAPH)).alias("paragraph", "text"))
            .withColumn("text", F.trim("text")).where("text != ''").withColumn("text", F.explode(pieces)))


def _worn_notices(spark: SparkSession) -> DataFrame:
    """(label, words) of every notice with different words missing in each copy."""
    notices = [F.struct(F.lit(float(FAMILIES.index(name))).alias("label"), F.lit(text).alias("text"))
               for name, texts in NOTICES.items() for text in texts]
    copies = (spark.range(1).select(F.explode(F.array(*notices)).alias("notice"))
              .select("notice.*", F.explode(F.sequence(F.lit(0), F.lit(COPIES - 1))).alias("copy")))
    left = F.filter(_words(F.col("text")), lambda w, i: F.pmod(F.xxhash64(w, i, "copy"), F.lit(10)) >= F.col("copy") % 4)
    return copies.select("label", left.alias("words"))


def fit(docs: DataFrame, background: int = 1000, max_mistaken: float = 0.001) -> LicenceModel:
    """Train on notices and on the paragraphs of ``background`` documents, those
    with the smallest hash of their doc_id.  Half of these only set the
    confidence that at most ``max_mistaken`` of ordinary paragraphs reach."""
    spark = docs.sparkSession
    checkpoint_root(spark)
    ordinary = (windows(docs.join(F.broadcast(chosen_ids(docs, background)), "doc_id", "left_semi"))
                .where(~F.col("text").rlike(TELLING) | (F.array_max(similarities(F.col("text"))) < ORDINARY))
                .select(_words(F.col("text")).alias("words"), (F.pmod(F.xxhash64("text"), F.lit(2)) == 0).alias("trained"))
                .checkpoint())
    known = ordinary.where("trained").select("words")
    alone = _worn_notices(spark)
    # each copy again, between the two halves of an ordinary text; both tables are small
    texts = known.count()
    numbered = [rows.withColumn("n", F.row_number().over(Window.orderBy(F.xxhash64("words"))) % max(texts, 1))
                for rows in (alone, known.withColumnRenamed("words", "others").withColumn("words", F.col("others")))]
    half = F.ceil(F.size("others") / 2).cast("int")
    amid = numbered[0].join(numbered[1].drop("words"), "n").select(
        "label", F.concat(F.slice("others", F.lit(1), half), "words", F.slice("others", half + 1, F.size("others"))).alias("words"))
    examples = alone.unionByName(amid).unionByName(known.select(F.lit(0.0).alias("label"), "words"))
    classifier = LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30).fit(
        _hashed(examples, F.col("words")).select("label", "features").coalesce(2))
    confidence = 1 - F.get(vector_to_array("probability"), F.lit(0))
    mistaken = (classifier.transform(_hashed(ordinary.where("not trained"), F.col("words")))
                .agg(F.percentile_approx(confidence, 1 - max_mistaken, 10_000)).first()[0])
    return LicenceModel(classifier, max(LEAST_CONFIDENCE, mistaken or 0.0))


def scan(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row for each paragraph and licence family with a notice there: doc_id,
    paragraph (from 0), family, confidence, similarity to the closest notice of
    that family, and the text around it.

    Documents without a notice, null and empty texts give no row; repeated rows
    give theirs again.
    """
    # of related families, such as the Creative Commons ones, the notice tells which it is
    families = F.slice("probabilities", 2, len(NOTICES))
    likely = F.zip_with("similarities", families, lambda fits, p: F.struct(
        F.when(p >= LIKELY * F.array_max(families), fits).otherwise(0.0).alias("similarity"), p.alias("probability")))
    best = F.array_max(F.transform(likely, lambda f, n: F.struct(f["similarity"], f["probability"], n.alias("family"))))
    known = model.predict(windows(docs))
    compared = _once(known.withColumn("similarities", similarities(F.col("text"))), known.columns)
    found = (_once(compared.withColumn("best", best), compared.columns)
             .where((F.col("best.similarity") >= CONFIRMED) & (F.col("best.similarity") >= F.array_max("similarities")))
             .select("row", "doc_id", "paragraph", F.get(F.array(*map(F.lit, NOTICES)), F.col("best.family")).alias("family"),
                     F.struct("best.similarity", "confidence", "text").alias("notice")))
    # windows overlap, so one notice may be found twice
    return (found.groupBy("row", "doc_id", "paragraph", "family").agg(F.max("notice").alias("notice"))
            .select("doc_id", "paragraph", "family", "notice.confidence", "notice.similarity", "notice.text"))
