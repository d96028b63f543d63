"""Finding licence notices in texts with a trained paragraph classifier.

A sparse logistic regression over words and word pairs tells which licence
family a paragraph names, that it names one outside the families, or that it is
no notice.  Paragraphs are single lines, and neighbouring lines that a notice
may be wrapped over.  The model learns from the notices below, each also with
words missing at either end, and from paragraphs of the corpus.  A prediction
counts if its probability is above what held-out ordinary paragraphs reach, and
if the paragraph holds most of the word pairs of one of the family's notices.

Everything runs as DataFrame operations and Spark ML transformers in the JVM.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadastra.sources.work import save_work

#: Usual notices of each licence family, as the licences' authors ask for them or projects shorten them.
NOTICES = {
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "This project is released under the Apache 2.0 license."],
    "MIT": [
        "Released under the MIT License.",
        "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Released under the GNU GPL version 2 or later.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "LGPL": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "AGPL": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0."],
    "CC-BY": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC0": [
        "To the extent possible under law, the author has waived all copyright and related rights to this work.",
        "Released into the public domain under CC0 1.0."],
    "All rights reserved": [
        "All rights reserved.",
        "All rights are reserved.",
        "The copyright holder reserves all rights.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher."],
}
#: Notices of licences outside the families, which teach the model what an unknown one looks like.
OTHER_NOTICES = [
    "Licensed under the European Union Public Licence 1.2.",
    "Licensed under the EUPL.",
    "This program is made available under the terms of the Eclipse Public License 2.0.",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Distributed under the Boost Software License, Version 1.0.",
    "Released under the zlib License.",
    "This library is licensed under the Artistic License 2.0.",
    "The contents of this file are subject to the terms of the Common Development and Distribution License.",
    "This font is licensed under the SIL Open Font License, Version 1.1.",
    "Use of this software is governed by the licence agreement of the vendor.",
]
#: Sentences that share words with notices and license nothing.
ORDINARY = [
    "She got her driving license in version two of the test.",
    "The general public may use the work of the foundation.",
    "The city licensed the new bar under the old bridge.",
    "Version 2.0 of the software was released to the public.",
    "Researchers at MIT released a new paper under the terms of the project.",
    "This file is subject to the following conditions.",
    "The international work of the free press is free of charge.",
    "A copy of this work is in the public library.",
    "The Apache helicopter is a version of the source design.",
    "Any person may use this form.",
    "All rights of the child are protected.",
    "All seats were reserved by the author.",
]
#: What a paragraph that is taught as ordinary text must not hold.
MAY_LICENSE = "(?i)licen[cs]|redistribut|hereby granted|copyright|public domain|rights (are )?reserved|reserves all rights|may be reproduced|gpl"
FAMILIES = sorted(NOTICES)
NONE, UNKNOWN = "none", "unknown"
MATCH = 0.8
#: Words of the longest notice, and so the most lines that one can be wrapped over: blank lines end a notice.
LONGEST = max(len(re.findall("[A-Za-z0-9]+", n)) for own in NOTICES.values() for n in own)
#: Ends the line number that each line carries while its text is cut.
MARK = "\x01"
#: The most that all ordinary passages weigh together in training, where a notice weighs 20:
#: the model must not doubt notices the more, the larger a corpus is.
ORDINARY_WEIGHT = 30_000


def _literal_rows(spark: SparkSession, rows: list[tuple[str, str]], *names: str) -> DataFrame:
    cells = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(row, names, strict=True)]) for row in rows])
    return spark.range(1).select(F.inline(cells))


def words(text: str | Column) -> Column:
    """Lower-case runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    """Add ``pairs`` of neighbouring words, and ``terms``: words and pairs."""
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(paragraphs.withColumn("words", words("paragraph")))
    return pairs.withColumn("terms", F.concat("words", "pairs"))


def _notice_pairs() -> Column:
    """Every notice's family and distinct word pairs, as one constant array."""
    notices = []
    for family in FAMILIES:
        for notice in NOTICES[family]:
            own = re.findall("[a-z0-9]+", notice.lower())
            pairs = sorted({f"{a} {b}" for a, b in zip(own, own[1:])})
            notices.append(F.struct(F.lit(family).alias("family"), F.split(F.lit("|".join(pairs)), "[|]").alias("pairs")))
    return F.array(*notices)


def telling_words() -> list[str]:
    """Words of which every text similar enough to a notice holds at least one."""
    notices = [re.findall("[a-z0-9]+", n.lower()) for f in FAMILIES for n in NOTICES[f]]
    chosen: set[str] = set()
    for own in notices:
        pairs = set(zip(own, own[1:]))
        left = pairs
        # Short words are frequent in other texts, whatever their language ("mit" is German for "with").
        for word in sorted(set(own), key=lambda w: (w not in chosen, len(w) < 6 and w not in ("cc", "gpl"), -len(w), w)):
            if len(left) < MATCH * len(pairs):
                break
            chosen.add(word)
            left = {p for p in left if word not in p}
    return sorted(chosen)


@dataclass(frozen=True)
class LicenceModel:
    """``threshold`` is the probability that a paragraph must exceed to be
    given a family."""

    terms: CountVectorizerModel
    classifier: LogisticRegressionModel
    threshold: float

    def score(self, with_terms: DataFrame) -> DataFrame:
        """Add ``p``, the probability of no notice, of each family in order and of another licence."""
        found = self.classifier.transform(self.terms.transform(with_terms))
        return found.withColumn("p", vector_to_array("probability")).drop("features", "rawPrediction", "probability", "prediction")


def split_paragraphs(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per line that has a letter: the other columns, ``position`` from 0, ``paragraph``."""
    kept = [c for c in docs.columns if c not in (text, "position", "paragraph")]
    return docs.select(*kept, F.posexplode(F.split(text, "\n")).alias("position", "paragraph")).where(
        F.col("paragraph").rlike("[A-Za-z]"))


def speaks_of_rights(text: Column) -> Column:
    """Whether a text can hold a notice: one of the telling words, or a word on licences."""
    return F.lower(text).rlike(f"licen[cs]|(?<![a-z0-9])({'|'.join(telling_words())})(?![a-z0-9])")


def split_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """The parts of texts that could be notices: the other columns, ``position``
    (number of the first line from 0), ``block`` and ``paragraph``.

    Each line with a word on rights is a paragraph.  So are the lines of each
    block, up to a blank line or one that ends a sentence.  Lines with nothing
    but comment marks are blank.  A longer block is cut into runs that overlap
    by as many lines as a notice can take, so one of them holds it whole.
    ``block`` is the first line of the block that a paragraph lies in.
    """
    kept = [c for c in docs.columns if c not in (text, "position", "block", "paragraph")]
    # Every line carries its number, so that blocks need no count of the lines before them.
    lines = F.split(F.translate(text, MARK, " "), "\n")
    numbered = F.array_join(F.transform(lines, lambda line, i: F.concat(i.cast("string"), F.lit(MARK), line)), "\n")
    ends = rf"(?<=[.!?][^\p{{L}}\p{{N}}\n]{{0,4}})\n|(?<=^|\n)\d+{MARK}[^\p{{L}}\p{{N}}\n]*(?:\n|$)"
    blocks = docs.where(speaks_of_rights(F.col(text))).select(*kept, F.explode(F.split(numbered, ends)).alias("text"))
    blocks = blocks.where(speaks_of_rights(F.col("text"))).select(*kept, F.split(F.rtrim("text", F.lit("\n")), "\n").alias("all_lines"))

    runs = F.transform(F.expr(f"sequence(0, greatest(size(all_lines) - {LONGEST} - 1, 0), {LONGEST})"),
                       lambda first: F.array_join(F.slice("all_lines", first + 1, 2 * LONGEST), "\n"))
    single = F.when(F.size("all_lines") > 1, F.col("all_lines")).otherwise(F.array().cast("array<string>"))
    number = F.substring_index("paragraph", MARK, 1).cast("int")
    return (blocks.select(*kept, F.substring_index(F.col("all_lines")[0], MARK, 1).cast("int").alias("block"),
                          F.explode(F.concat(runs, single)).alias("paragraph"))
            .where(speaks_of_rights(F.col("paragraph")))
            .select(*kept, number.alias("position"), "block", F.regexp_replace("paragraph", rf"(?m)^\d+{MARK}", "").alias("paragraph")))


def ordinary_passages(docs: DataFrame, vocabulary: list[str], text: str = "text") -> DataFrame:
    """The passages of all documents that are scored though they are no notices,
    as the model sees them: their distinct ``terms`` in the vocabulary, the
    number ``n`` of passages with these, and whether they are ``held`` back
    from training, as a quarter of the passages is.

    Passages are left out if they, or lines joined to them without a blank one
    between, may be notices.
    """
    told = docs.select(F.col(text).alias("text")).where(speaks_of_rights(F.col("text")))
    blocks = told.select(F.explode(F.split("text", r"\n[^\p{L}\p{N}\n]*\n")).alias("text"))
    blocks = blocks.where(~F.regexp_replace("text", r"[^\p{L}\p{N}]+", " ").rlike(MAY_LICENSE))
    known = F.array_sort(F.array_intersect("terms", F.split(F.lit("|".join(vocabulary)), "[|]")))
    held = F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0
    return _with_terms(split_passages(blocks).select("paragraph")).groupBy(known.alias("terms"), held.alias("held")).agg(
        F.count(F.lit(1)).alias("n"))


def train(docs: DataFrame, *, text: str = "text") -> LicenceModel:
    """Fit the classifier on the notices and on the ordinary passages of all
    documents.

    Passages with the same terms are one weighted example.  A quarter of the
    passages is held back to set the threshold, which all but one in a thousand
    of them stay under.
    """
    spark = docs.sparkSession
    notices = _literal_rows(spark, [(f, n) for f in FAMILIES for n in NOTICES[f]] + [(UNKNOWN, n) for n in OTHER_NOTICES],
                            "family", "paragraph")
    # Each notice whole, and without up to a fifth of its words at the start or the end.
    w = F.split("paragraph", " ")
    cut = F.explode(F.sequence(F.lit(0), F.floor(F.size(w) / 5).cast("int")))
    shorter = notices.select("family", w.alias("w"), cut.alias("cut"))
    shorter = shorter.select("family", F.explode(F.array(
        F.array_join(F.expr("slice(w, cut + 1, size(w) - cut)"), " "),
        F.array_join(F.expr("slice(w, 1, size(w) - cut)"), " "))).alias("paragraph")).distinct()
    ordinary = _literal_rows(spark, [(NONE, t) for t in ORDINARY], "family", "paragraph")

    terms = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=1 << 16).fit(_with_terms(notices))
    passages = save_work(ordinary_passages(docs, terms.vocabulary, text), "licence-ordinary").frame
    taught_passages = passages.where(~F.col("held")).agg(F.sum("n")).first()[0] or 0
    each = min(1.0, ORDINARY_WEIGHT / max(taught_passages, 1))
    label = F.coalesce(F.array_position(F.array(*map(F.lit, [*FAMILIES, UNKNOWN])), F.col("family")), F.lit(0)).cast("double")
    taught = _with_terms(shorter.unionByName(ordinary)).select("terms", label.alias("label"), F.lit(20.0).alias("weight"))
    negatives = passages.where(~F.col("held")).select("terms", F.lit(0.0).alias("label"), (F.col("n") * each).alias("weight"))
    examples = save_work(terms.transform(taught.unionByName(negatives)).select("features", "label", "weight"), "licence-examples").frame
    classifier = LogisticRegression(family="multinomial", weightCol="weight", regParam=1e-5, elasticNetParam=1.0,
                                    maxIter=40).fit(examples)
    model = LicenceModel(terms, classifier, 0.5)
    # Counted by rounded probability, so that few numbers are left to order.
    reached = model.score(passages.where("held")).groupBy(F.round(1 - F.col("p")[0], 4).alias("notice")).agg(F.sum("n").alias("n"))
    limit = reached.agg(F.percentile("notice", 0.999, F.col("n"))).first()[0]
    return LicenceModel(terms, classifier, max(0.5, limit or 0.0))


def _pairs(lines: Column) -> Column:
    """Distinct pairs of neighbouring words in lines that belong together."""
    own = words(F.array_join(lines, " "))
    return F.array_distinct(F.zip_with(own, F.slice(own, 2, F.greatest(F.size(own) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b)))


def _nearest_notice(pairs: Column, family: Column) -> Column:
    """``share`` of its word pairs that a paragraph holds, and ``pairs``, of the family's most similar notice."""
    own = F.filter(_notice_pairs(), lambda n: n["family"] == family)
    return F.array_max(F.transform(own, lambda n: F.struct(
        (F.size(F.array_intersect(n["pairs"], pairs)) / F.size(n["pairs"])).alias("share"), n["pairs"].alias("pairs"))))


def _without_overlaps(found: Column) -> Column:
    """Go through a block's notices, best first, and leave out those that
    share a line with a better one of the same family, and unknown ones that
    share a line with any."""
    def add(kept: Column, new: Column) -> Column:
        taken = F.exists(kept, lambda k: (k["position"] < new["position"] + new["lines"]) & (new["position"] < k["position"] + k["lines"])
                         & ((k["family"] == new["family"]) | new["unknown"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(new)))

    return F.aggregate(found, F.slice(found, 1, 0), add)


def find_licences(docs: DataFrame, model: LicenceModel, *, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage that reads like a licence notice: the document's id,
    ``position`` (number of its first line from 0), ``paragraph`` (its line, or
    lines if the notice is wrapped), ``family``, ``probability`` and
    ``similarity`` to the family's nearest notice.

    ``family`` is ``unknown`` if a passage is likelier a notice than not, but too
    unsure or too unlike the notices of its likeliest family.  Null and empty
    texts have no paragraphs.
    """
    row = f"{id_column}_row"  # ids may repeat
    own = docs.select(F.col(id_column), F.monotonically_increasing_id().alias(row), F.col(text).alias(f"{id_column}_text"))
    scored = model.score(_with_terms(split_passages(own, f"{id_column}_text"))).where(F.col("p")[0] < 0.5)
    # Stored, as Spark would otherwise repeat the model's calls in every expression below.
    scored = save_work(scored.select(id_column, row, "block", "position", "paragraph", "p"), "licence-candidates").frame
    families = F.slice("p", 2, len(FAMILIES))
    likely = (scored.withColumn("probability", F.array_max(families)).withColumn("all_lines", F.split("paragraph", "\n"))
              .withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position(families, F.col("probability")).cast("int")))
              .withColumn("nearest", _nearest_notice(_pairs(F.col("all_lines")), F.col("family"))))
    likely = save_work(likely.drop("p", "paragraph"), "licence-likely").frame

    def as_similar(lines: Column) -> Column:
        return F.size(F.array_intersect("nearest.pairs", _pairs(lines))) / F.size("nearest.pairs") >= F.col("nearest.share")

    # The lines that hold the notice: as many as possible are cut off before it, then after it.
    unsure = (F.col("probability") <= model.threshold) | (F.col("nearest.share") < MATCH)
    size = F.size("all_lines")
    before = F.when(unsure | (size == 1), 0).otherwise(F.array_max(F.filter(
        F.sequence(F.lit(0), size - 1), lambda n: as_similar(F.slice("all_lines", n + 1, size)))))
    judged = likely.withColumn("unknown", unsure).withColumn("before", before)
    left = F.when(F.col("unknown") | (size == 1), size).otherwise(F.array_min(F.filter(
        F.sequence(F.lit(1), size - F.col("before")), lambda n: as_similar(F.slice("all_lines", F.col("before") + 1, n)))))
    judged = judged.withColumn("lines", left)
    found = judged.groupBy(id_column, row, "block").agg(F.sort_array(F.collect_set(F.struct(
        "unknown", (-F.col("nearest.share")).alias("unlike"), "lines", (F.col("position") + F.col("before")).alias("position"),
        F.array_join(F.slice("all_lines", F.col("before") + 1, F.col("lines")), "\n").alias("paragraph"),
        F.when(F.col("unknown"), UNKNOWN).otherwise(F.col("family")).alias("family"), "probability"))).alias("found"))
    return found.select(id_column, F.explode(_without_overlaps(F.col("found"))).alias("n")).select(
        id_column, "n.position", "n.paragraph", "n.family", "n.probability", (-F.col("n.unlike")).alias("similarity"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Train on the documents' own ordinary text and scan all of them."""
    return find_licences(docs, train(docs))
