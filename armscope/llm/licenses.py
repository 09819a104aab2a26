"""License notices in texts, with how much of each is there and where.

Templates are known by their pairs of neighbouring words.  An inverted index
from pairs to templates picks candidates, and an alignment within a narrow band
reports the matched share and the span.  All pairs count: a notice that lacks or
changes three words in ten may share no longer run with its template, and only
one pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from armscope.llm.passages import PassageIndex
from armscope.llm.words import slices, words
from armscope.sources.tables import read_table

#: Words in a run that leads to a template.  k words of a template with e others missing or changed stand in e + 1 runs
#: at most, so one of them has two words while k > e + 1; that holds for all templates at MIN_COVERAGE.  A notice with
#: words inserted between all of its own is not seen.
RUN_WORDS = 2
BAND = 8
MIN_COVERAGE = 0.7

#: License name and the text that grants it.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", "This program is free software: you can redistribute it and/or modify it under the terms of "
                         "the GNU General Public License as published by the Free Software Foundation, either "
                         "version 3 of the License, or (at your option) any later version."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("all-rights-reserved", "All rights reserved."),
)


def template_index(texts: list[str]) -> PassageIndex:
    """The templates by their word pairs."""
    found = words(pa.array(texts, pa.string()), lower=True, symbols=True)
    passages = [found.hashes[a:b] for a, b in zip(found.bounds, found.bounds[1:])]
    starts, hashes = found.windows(RUN_WORDS)
    owner = np.searchsorted(found.bounds, starts, "right") - 1
    return PassageIndex(passages, RUN_WORDS, hashes, owner, starts - found.bounds[owner], BAND)


def with_licenses(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES, text: str = "text",
                  licenses: str = "licenses", min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """All rows and columns of docs with a column that lists the license templates found in the text.

    A template that stands in the text several times has an entry for each place.
    Each entry has the license's name, the template's number, the matched share
    of its words and the bytes of the text that it takes.  Letter case A-Z doesn't count.  A null or empty text has none.  A column of
    docs that already has the name of the new one is replaced.
    """
    docs = docs.drop(licenses)
    position = docs.columns.index(text)
    fields = [("license", pa.string()), ("template", pa.int32()), ("coverage", pa.float64()), ("start", pa.int32()),
              ("end", pa.int32())]
    kind = "array<struct<license:string,template:int,coverage:double,start:int,end:int>>"

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = template_index([t for _, t in templates])
        for batch in slices(batches, text):
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for f in index.find_all(words(batch.column(position), lower=True, symbols=True), min_coverage):
                rows[f.text].append(dict(zip([n for n, _ in fields], (templates[f.passage][0], f.passage, f.coverage,
                                                                      f.start, f.end))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rows, pa.list_(pa.struct(fields)))],
                                             [*batch.schema.names, licenses])

    return docs.mapInArrow(find, docs.withColumn(licenses, F.array().cast(kind)).schema)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every license notice found in a document, with its coverage and place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return (with_licenses(docs).select("doc_id", F.explode("licenses").alias("found"))
            .select("doc_id", "found.*"))
