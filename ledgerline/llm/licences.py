"""Licence notices in documents: a trained paragraph classifier whose findings a template must confirm.

A notice may run over several lines, so a paragraph is any run of neighbouring lines that a notice could fill;
of those that overlap, the one most like its template counts. Sparse logistic regression over the words and
word pairs of known notices tells licence families apart, and all of them from ordinary text. A paragraph is a
notice if it is less likely to be ordinary than 99 in 100 of all paragraphs that hold a marking word in documents of
the corpus without a known notice. Its family is the likeliest of those that a template confirms: the paragraph must
hold most of the template's terms, all of its names and version numbers, and no word that makes another licence of
it. Without such a template it is ``unknown``. Further text of a known licence is no notice of its own.

Every template holds a word that marks notices, and paragraphs without one aren't scored. The classifier learns
ordinary text from every line of the corpus without such a word; lines with the same terms of known notices are one
example with their number as its weight. So the result doesn't depend on the order or the partitions of the table,
but for the last digits of the probabilities.

Odd input: null and empty texts have no notices, and long texts are searched whole. Repeated rows have the same
notices each. An empty table gives an empty result. The columns of the input travel inside ``row``, so their names
can't clash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage, work_dir

#: Short notices and opening sentences, as their authors ask for them to be used.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("BSD", "Licensed under the BSD 2-Clause License."),
    ("BSD", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright under the CC0 1.0 license."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)
#: Names that stand in identifier lines, where they differ from the family's.
IDENTIFIERS = {"BSD": ("BSD-2-Clause", "BSD-3-Clause")}
TEMPLATES += tuple(
    (family, f"{field}: {name}")
    for family in dict.fromkeys(family for family, _ in TEMPLATES)
    for name in IDENTIFIERS.get(family, (family,))
    for field in ("SPDX-License-Identifier", "License")
)
#: Each template holds one of these.
MARKS = r"(?i)licen[sc]e|permission|permitted|copyright|public domain"
#: A template's words of this form must all stand in a paragraph that it confirms: names and version numbers.
TELLING = r"\d+|mit|apache|mozilla|bsd|isc|cc|cc0|[al]?gpl|mpl|unlicense"
#: Words and pairs that make another licence of the one named; a template confirms them only if it has them too.
CHANGING = ("lesser", "library general", "affero", "sharealike", "noncommercial", "noderivatives", "noderivs", "by sa", "by nc", "by nd", "nc sa", "nc nd")
#: What else stands in the texts of these licences, so that it isn't taken for another notice.
FURTHER = (
    """to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability""",
    """Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
    Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
    Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.
    This software is provided by the copyright holders and contributors "as is" and any express or implied warranties are disclaimed. In no event shall the copyright holder or contributors be liable for any damages""",
    "provided that the above copyright notice and this permission notice appear in all copies.",
    """You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
    Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    """This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose. See the GNU General Public License for more details.
    You should have received a copy of the GNU General Public License along with this program. If not, see https://www.gnu.org/licenses/""",
    "If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
)
#: Notices of licences without a template, by which others like them are known.
UNLISTED = (
    "The contents of this file are subject to the terms of the Common Development and Distribution License", "Distributed under the Boost Software License, Version 1.0.",
    "This software is released under the Artistic License 2.0.", "Licensed under the European Union Public Licence, version 1.2", "This file is made available under the terms of the Common Public License v1.0",
    "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License",
    "Everyone is permitted to copy and distribute verbatim or modified copies of this license document",
    "Permission is given to anyone to use, modify and redistribute this program freely for any purpose, including commercial use, provided that this notice is kept",
    "You may use, copy and redistribute this software, subject to the following restrictions and the license agreement",
    "Permission to use, copy, modify and distribute this software and its documentation for any purpose, without a written agreement, is hereby granted",
    "Permission is granted to copy and alter this program and to use it in commercial applications, subject to the terms below",
    "Anyone may use this software for any purpose and redistribute it freely", "Licensed under the Academic Free License version 3.0", "This program is made available under the PHP License",
    "SPDX-License-Identifier: EUPL-1.2", "SPDX-License-Identifier: CDDL-1.0", "License: Artistic-2.0", "License: BSL-1.0",
)
#: Ordinary sentences with words that also mark notices.
EVERYDAY = (
    "She asked for permission to leave early.", "You need a driving licence to rent a car.", "The restaurant lost its licence to sell alcohol.",
    "Smoking is not permitted in the building.", "Dogs are permitted on the beach in winter.", "The council gave planning permission for the new house.",
    "Copyright law protects the authors of books and songs.", "Copyright 2020 The Daily News. All rights reserved.", "He renewed his fishing license last week.",
    "The software license costs ten dollars a month.", "The court ruled that the singer had infringed copyright.", "The doctor's medical licence was taken away.",
    "Parking is permitted for any person with a badge.", "Applications for a license must be sent to the public office.",
    "The file permission was changed so that the program can write.", "No one was permitted to use the pool without a guard.",
    "The songs of that century are in the public domain.", "Her photographs entered the public domain last year.",
)
#: All ordinary lines of the corpus together weigh at most as much as this many, or known notices would hardly count.
ORDINARY = 2_000
#: The limit starts from an even chance, which counts as much as this many paragraphs.
PRIOR = 1_000
UNKNOWN = "unknown"
LEAST_MATCH = 0.7
WORD = r"[\p{L}\p{N}]+"
#: Words of the longest template. Between its first and its last line, a notice has fewer.
LONGEST = max(len(re.findall(r"\w+", template)) for _, template in TEMPLATES)


def terms(paragraph: Column, known: Sequence[str] = ()) -> Column:
    """The words of a paragraph in lower case, and its pairs of neighbouring words; if given, of ``known`` words only."""
    words = F.regexp_extract_all(F.lower(paragraph), F.lit(WORD), F.lit(0))
    if known:
        words = F.transform(words, lambda word: F.when(word.isin(*known), word))
    return F.get(F.transform(F.array(words), lambda found: F.array_compact(F.concat(found, pairs(found)))), F.lit(0))  # finds the words once


def pairs(words: Column) -> Column:
    """Neighbouring words; null where one is missing, as at the end."""
    return F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat(a, F.lit(" "), b))


def _once(df: DataFrame) -> DataFrame:
    """``df``, worked out once. Else its columns would be worked out again in each filter and for each template."""
    kept = df.persist()
    try:
        return cut_lineage(kept)
    finally:
        kept.unpersist()


def _paragraphs(docs: DataFrame, text: str) -> DataFrame:
    """Every run of lines that a notice could fill: ``item`` (one for each document), ``row``, ``first``, ``last``, ``words``.

    A run has no line without words and holds a marking word; it is made from the first line with such a word.
    """
    marked = docs.where(F.col(text).rlike(MARKS)).select(F.monotonically_increasing_id().alias("item"), F.struct(*(c for c in docs.columns if c != text)).alias("row"), F.split(text, "\n").alias("lines"))
    at = F.explode(F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.element_at("lines", i).rlike(MARKS))).alias("at")
    above = F.reverse(F.slice("lines", F.greatest(F.col("at") - LONGEST, F.lit(1)), F.least(F.col("at") - 1, F.lit(LONGEST))))
    near = marked.select("item", "row", "lines", at).select("item", "row", "at", F.element_at("lines", F.col("at")).alias("line"), above.alias("above"), F.slice("lines", F.col("at") + 1, F.lit(LONGEST)).alias("below"))

    def n_words(line: Column) -> Column:
        return F.regexp_count(line, F.lit(WORD))

    def inner(sizes: str, k: Column) -> Column:
        """Words of the first ``k`` lines but the last of them."""
        return F.aggregate(F.slice(sizes, F.lit(1), F.greatest(k - 1, F.lit(0))), F.lit(0), lambda total, n: total + n)

    def reach(sizes: str) -> Column:
        """How many lines a notice can hold on this side."""
        return F.filter(F.sequence(F.lit(0), F.size(sizes)), lambda k: F.forall(F.slice(sizes, F.lit(1), k), lambda n: n > 0) & (inner(sizes, k) < LONGEST))

    # A line above that holds a marking word ends the run: the run with both is made from that line.
    near = near.withColumns({"n_above": F.transform("above", lambda x: F.when(x.rlike(MARKS), 0).otherwise(n_words(x))), "n_below": F.transform("below", n_words)})
    near = near.withColumn("up", F.explode(reach("n_above"))).withColumn("down", F.explode(reach("n_below")))
    between = inner("n_above", F.col("up")) + inner("n_below", F.col("down")) + F.when((F.col("up") > 0) & (F.col("down") > 0), n_words(F.col("line"))).otherwise(0)
    words = F.concat_ws(" ", F.reverse(F.slice("above", F.lit(1), F.col("up"))), "line", F.slice("below", F.lit(1), F.col("down")))
    return near.where(between < LONGEST).select("item", "row", (F.col("at") - 1 - F.col("up")).alias("first"), (F.col("at") - 1 + F.col("down")).alias("last"), words.alias("words"))


def _apart(found: Column) -> Column:
    """The best of ``found`` (sorted, best first) that share no line; what adjoins a notice is no unknown one."""

    def touch(k: Column, x: Column) -> Column:
        gap = F.when(x.family == UNKNOWN, 1).otherwise(0)
        return (k.first <= x.last + gap) & (x.first <= k.last + gap)

    return F.aggregate(found, F.filter(found, lambda _: F.lit(False)), lambda kept, x: F.when(F.exists(kept, lambda k: touch(k, x)), kept).otherwise(F.array_append(kept, x)))


def _patterns() -> Column:
    """All templates as one constant: ``family``, its ``place`` among the classes, and the terms that decide."""
    families, patterns = _families(), []
    for family, template in TEMPLATES:
        words = re.findall(r"\w+", template.lower())
        own = sorted({*words, *map(" ".join, zip(words, words[1:]))})
        telling = sorted({word for word in words if re.fullmatch(TELLING, word)})
        patterns.append({"family": family, "place": families.index(family), "own": own, "telling": telling, "others": [term for term in CHANGING if term not in own]})
    return F.from_json(F.lit(json.dumps(patterns)), "array<struct<family string, place int, own array<string>, telling array<string>, others array<string>>>")


def _confirmed(chances: Column) -> Column:
    """Of all templates that confirm ``terms``, that of the likeliest family: ``chance``, ``likeness``, ``match``, ``family``; else null.

    ``match`` is the share of the template's terms that the paragraph holds, ``likeness`` the share of both texts'
    terms that they have in common. ``chances`` are those of the families, in order.
    """

    def weigh(template: Column) -> Column:
        common, size = F.size(F.array_intersect("terms", template.own)), F.size(template.own)
        told = F.size(F.array_intersect("terms", template.telling)) == F.size(template.telling)
        return F.struct(
            F.get(chances, template.place).alias("chance"), (2 * common / (size + F.size("terms"))).alias("likeness"), (common / size).alias("match"), template.family.alias("family"),
            (told & ~F.arrays_overlap("terms", template.others)).alias("fits"),
        )

    return F.array_max(F.filter(F.transform(_patterns(), weigh), lambda x: x.fits & (x.match >= LEAST_MATCH)))


def _families() -> list[str]:
    """The classifier's classes in order: ordinary text, the families, and unknown notices."""
    return ["", *dict.fromkeys(family for family, _ in TEMPLATES), UNKNOWN]


def _further() -> Column:
    """Whether most of ``terms`` stand in the further text of a known licence."""
    return F.greatest(*(F.size(F.array_intersect("terms", terms(F.lit(text)))) for text in FURTHER)) >= LEAST_MATCH * F.size("terms")


def _known() -> list[tuple[str, float, float]]:
    """Notices and everyday sentences with their class and weight."""
    examples = (*TEMPLATES, *((UNKNOWN, notice) for notice in UNLISTED), *(("", sentence) for sentence in EVERYDAY))
    return [(example, float(_families().index(family)), 20.0) for family, example in examples]


def fit(docs: DataFrame, text: str = "text") -> PipelineModel:
    """The classifier. It learns from known notices, everyday sentences with marking words and all ordinary lines of ``docs``."""
    spark = docs.sparkSession
    known = spark.createDataFrame(_known(), "words string, label double, weight double").withColumn("terms", terms(F.col("words")))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(known.where("label > 0"))

    lines = docs.select(F.explode(F.split(text, "\n")).alias("words")).where((F.length("words") > 20) & ~F.col("words").rlike(MARKS))
    words = sorted({word for term in vocabulary.vocabulary for word in term.split(" ")})
    path = work_dir(spark, "licences")
    vocabulary.transform(lines.select(terms(F.col("words"), words).alias("terms"))).groupBy("features").agg(F.count("*").alias("lines")).write.parquet(path)
    ordinary = spark.read.parquet(path)
    share = min(1.0, ORDINARY / (ordinary.agg(F.sum("lines")).first()[0] or 1))
    ordinary = ordinary.select("features", F.lit(0.0).alias("label"), (F.col("lines") * share).alias("weight"))

    regression = LogisticRegression(weightCol="weight", regParam=0.001, elasticNetParam=0.5, family="multinomial", maxIter=60)
    return PipelineModel([vocabulary, regression.fit(vocabulary.transform(known).select(ordinary.columns).unionByName(ordinary))])


def _least(model: PipelineModel, scored: DataFrame) -> float:
    """The least probability of a notice.

    Equal paragraphs count once, as notices are repeated, and no known notice may fall below the limit. Probabilities
    are counted to four decimals, so that their number is bounded.
    """
    spark = scored.sparkSession
    named = scored.where(F.col("further") | F.col("best").isNotNull()).select("item").distinct()
    unnamed = scored.join(named, "item", "left_anti").groupBy("hash").agg(F.round(F.max("notice"), 4).alias("notice"))
    prior = spark.createDataFrame([(0.5, PRIOR)], "notice double, times long")
    reached = unnamed.groupBy("notice").agg(F.count("*").alias("times")).unionByName(prior).agg(F.expr("percentile(notice, 0.99, times)")).first()[0]
    known = spark.createDataFrame(_known(), "words string, label double, weight double").where("label > 0").withColumn("terms", terms(F.col("words")))
    lowest = model.transform(known).agg(F.min(1 - vector_to_array("probability")[0])).first()[0]
    return min(lowest, max(0.5, reached))


def find_notices(docs: DataFrame, text: str = "text") -> DataFrame:
    """``row`` (the other columns of ``docs``), ``paragraph`` (the number of its first line), ``family``, ``probability`` and ``match``.

    The probability is that of the family, or for unknown notices that of any notice.
    """
    model = fit(docs, text)
    marked = model.transform(_paragraphs(docs, text).withColumn("terms", terms(F.col("words"))))
    scored = _once(marked.select("item", "row", "first", "last", F.xxhash64("words").alias("hash"), F.array_distinct("terms").alias("terms"), vector_to_array("probability").alias("chances")))
    judged = scored.select("item", "row", "first", "last", "hash", (1 - F.col("chances")[0]).alias("notice"), _confirmed(F.col("chances")).alias("best"), _further().alias("further"))
    judged = _once(judged)
    judged = judged.where((F.col("notice") >= _least(model, judged)) & (F.col("best").isNotNull() | ~F.col("further")))
    notice = F.struct(
        (-F.coalesce("best.likeness", F.lit(0.0))).alias("order"), (-F.col("notice")).alias("then"), "first", "last",
        F.coalesce("best.family", F.lit(UNKNOWN)).alias("family"), F.coalesce("best.chance", "notice").alias("probability"), "best.match",
    )
    notices = judged.groupBy("item").agg(F.first("row").alias("row"), F.sort_array(F.collect_list(notice)).alias("found"))
    return notices.select("row", F.explode(_apart(F.col("found"))).alias("n")).select("row", F.col("n.first").alias("paragraph"), "n.family", "n.probability", "n.match")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice found in a document: its paragraph, family, probability and likeness to a template."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return find_notices(docs).select("row.doc_id", "paragraph", "family", "probability", "match")
