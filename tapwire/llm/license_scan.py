"""Find licence statements with ordered signature rules.

Texts are folded to words with single spaces. A rule is a hand-written pattern
with a licence label and a priority; it runs only where its keyword occurs.
Detections are word intervals. One that lies inside another detection of a
higher priority, or of the same priority and greater length, is suppressed:
"gnu lesser general public license" is no statement of the plain licence.
Four phrases are always reported, suppressed or not, with their places.

Everything is built-in functions over the matching documents; the rules are a
small table that joins on the keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapwire.llm.storage import write_and_read
from tapwire.sources.tables import read_table

TOP_PRIORITY = 5
#: Phrases that are reported at every place, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: keyword, label, pattern of the licence's name in folded text. Every match of a pattern holds its keyword as a word.
NAMES = [
    ("general", "gpl", "(?:gnu )?general public licen[cs]e"),
    ("general", "lgpl", "(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("general", "agpl", "(?:gnu )?affero general public licen[cs]e"),
    ("documentation", "gfdl", "(?:gnu )?free documentation licen[cs]e"),
    ("apache", "apache", "apache (?:software )?licen[cs]e"),
    ("mit", "mit", "mit(?: x11)? licen[cs]e"),
    ("bsd", "bsd", "(?:new |modified |simplified |original )?bsd licen[cs]e"),
    ("mozilla", "mpl", "mozilla public licen[cs]e"),
    ("eclipse", "epl", "eclipse public licen[cs]e"),
    ("european", "eupl", "european union public licen[cs]e"),
    ("common", "cddl", "common development and distribution licen[cs]e"),
    ("common", "cpl", "common public licen[cs]e"),
    ("boost", "boost", "boost software licen[cs]e"),
    ("isc", "isc", "isc licen[cs]e"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e"),
    ("artistic", "artistic", "artistic licen[cs]e"),
    ("academic", "afl", "academic free licen[cs]e"),
    ("open", "osl", "open software licen[cs]e"),
    ("open", "ofl", "(?:sil )?open font licen[cs]e"),
    ("open", "odbl", "open (?:data commons open )?database licen[cs]e"),
    ("python", "psf", "python software foundation licen[cs]e"),
    ("php", "php", "php licen[cs]e"),
    ("ruby", "ruby", "ruby licen[cs]e"),
    ("microsoft", "ms-pl", "microsoft public licen[cs]e"),
    ("microsoft", "ms-rl", "microsoft reciprocal licen[cs]e"),
    ("cecill", "cecill", "cecill(?: free software)? licen[cs]e"),
    ("universal", "upl", "universal permissive licen[cs]e"),
    ("business", "busl", "business source licen[cs]e"),
    ("server", "sspl", "server side public licen[cs]e"),
    ("elastic", "elastic", "elastic licen[cs]e"),
    ("ibm", "ipl", "ibm public licen[cs]e"),
    ("openssl", "openssl", "openssl licen[cs]e"),
    ("unicode", "unicode", "unicode (?:data files and software )?licen[cs]e"),
    ("curl", "curl", "curl licen[cs]e"),
    ("postgresql", "postgresql", "postgresql licen[cs]e"),
    ("vim", "vim", "vim licen[cs]e"),
]
#: How a name is stated, from the strongest form on: (priority, text before, text after).
FORMS = [
    (4, "(?:is |are |be )?(?:licen[cs]ed|released|distributed|available|published|provided) (?:to you )?under (?:the )?(?:terms (?:and conditions )?of )?(?:the )?", "(?: (?:version|v) ?[0-9]+(?: [0-9]+)?)?"),
    (3, "", " (?:version|v) ?[0-9]+(?: [0-9]+)?"),
    (3, "(?:see|subject to|governed by|covered by|in accordance with) (?:the )?", ""),
    (2, "", ""),
]
#: Creative Commons variants by their letters; the name is written out or short.
COMMONS = {
    "cc-by": ("by", "attribution"),
    "cc-by-sa": ("by sa", "attribution share ?alike"),
    "cc-by-nd": ("by nd", "attribution no ?deriv(?:ative)?s"),
    "cc-by-nc": ("by nc", "attribution non ?commercial"),
    "cc-by-nc-sa": ("by nc sa", "attribution non ?commercial share ?alike"),
    "cc-by-nc-nd": ("by nc nd", "attribution non ?commercial no ?deriv(?:ative)?s"),
    "cc0": ("0|zero", "zero"),
}
#: keyword, label, priority, pattern: short names as they stand in headers and package files.
SHORT_NAMES = [
    *[(word, label, 3, f"(?:gnu )?{word}(?: v?[0-9](?: [0-9])?)?(?: (?:only|or later))?") for label in ("gpl", "lgpl", "agpl") for word in (label, f"{label}v2", f"{label}v3")],
    ("apache", "apache", 3, "apache (?:v|version )?2(?: 0)?"),
    ("bsd", "bsd", 3, "bsd [0234] clause|[234] clause bsd|(?:two|three|four) clause bsd"),
    ("mpl", "mpl", 3, "mpl v?[12](?: [01])?"),
    ("epl", "epl", 3, "epl v?[12](?: 0)?"),
    ("bsl", "boost", 3, "bsl 1 0"),
    ("cddl", "cddl", 3, "cddl(?: 1 [01])?"),
    ("eupl", "eupl", 3, "eupl(?: v?1 [0-2])?"),
    ("ofl", "ofl", 3, "ofl 1 [01]"),
    ("cc0", "cc0", 3, "cc0(?: 1 0)?(?: universal)?"),
]
#: label, pattern of the identifier after "SPDX-License-Identifier:".
IDENTIFIERS = [
    ("mit", "mit(?: 0)?"), ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"), ("apache", "apache [12] [01]"), ("bsd", "bsd [0-4] clause"),
    ("gpl", "gpl [1-3] 0(?: (?:only|or later))?"), ("lgpl", "lgpl [23] [01](?: (?:only|or later))?"), ("agpl", "agpl [13] 0(?: (?:only|or later))?"),
    ("mpl", "mpl [12] [01]"), ("epl", "epl [12] 0"), ("boost", "bsl 1 0"), ("cc0", "cc0 1 0"), ("cc-by", "cc by [1-4] [05]"), ("cc-by-sa", "cc by sa [1-4] [05]"),
    ("ofl", "ofl 1 [01]"), ("psf", "psf 2 0"), ("artistic", "artistic [12] 0"), ("wtfpl", "wtfpl"),
]
#: keyword, label, priority, pattern: sentences known from licence texts, and tags.
SENTENCES = [
    ("spdx", "spdx", 4, "spdx licen[cs]e identifier [a-z0-9]+(?: [0-9]+)*(?: (?:only|or later|clause))?"),
    ("permission", "mit", 3, "permission is hereby granted free of charge to any person obtaining a copy"),
    ("permission", "isc", 3, "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("redistribution", "bsd", 3, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("redistribute", "gpl", 2, "you can redistribute it and or modify it under the terms of the gnu general public licen[cs]e"),
    ("unencumbered", "unlicense", 3, "this is free and unencumbered software released into the public domain"),
    ("domain", "public-domain", 2, "(?:released into|dedicated to|placed in|is in) the public domain"),
    ("wtfpl", "wtfpl", 2, "wtfpl"),
    ("reserved", "all-rights-reserved", 1, "all rights reserved"),
    ("proprietary", "proprietary", 2, "proprietary and confidential"),
]


def rules() -> list[tuple[str, str, int, str]]:
    """All signature rules as (keyword, label, priority, pattern), in their order."""
    named = [(word, label, priority, before + name + after) for word, label, name in NAMES for priority, before, after in FORMS]
    commons = [
        (word, label, priority, before + head + f"(?:{short if word == 'cc' else full})" + "(?: [0-9]+ [0-9]+)?(?: (?:international|unported|universal))?" + tail)
        for label, (short, full) in COMMONS.items() for word, head, tail in (("cc", "cc ", ""), ("commons", "creative commons ", "(?: licen[cs]e)?"))
        for priority, before in ((5, FORMS[0][1] + "(?:a )?"), (3, ""))
    ]
    tagged = [("spdx", label, 5, f"spdx licen[cs]e identifier {pattern}") for label, pattern in IDENTIFIERS]
    return [*named, *commons, *SHORT_NAMES, *tagged, *SENTENCES]


def _n_words(folded: Column) -> Column:
    """Words of a text whose words stand between single spaces; it may begin and end with one."""
    trimmed = F.trim(folded)
    return F.when(trimmed == "", 0).otherwise(F.length(trimmed) - F.length(F.replace(trimmed, F.lit(" "))) + 1).cast("long")


def _joined(label: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(label)), ",")


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence statements of every document, one row per input row.

    Returns doc_id, n_words, n_base, first_word, last_word, base_labels, labels
    and score (the best priority among the detections, from 0 to 1). Null texts
    count as empty and get empty labels, zero counts and null places. Only
    doc_id and text are used, and each row is judged by its own text.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    # Words are ASCII letters and digits and everything outside ASCII.
    folded = F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    keywords = sorted({r[0] for r in rules()} | {p.split()[0] for p in PHRASES})
    base = documents.select("doc_id", folded.alias("folded")).select(
        "doc_id", _n_words(F.col("folded")).alias("n_words"),
        F.when(F.col("folded").rlike(rf"(?:^| )(?:{'|'.join(keywords)})(?: |$)"), F.col("folded")).alias("folded"))
    base = write_and_read(base.withColumn("row", F.monotonically_increasing_id()), "folded-texts")

    signatures = [(*rule, False) for rule in rules()] + [(p.split()[0], label, 0, p, True) for p, label in PHRASES.items()]
    table = spark.createDataFrame([(i, *x) for i, x in enumerate(signatures)], "rule int, keyword string, label string, priority int, pattern string, phrase boolean")
    gated = (base.where("folded is not null").withColumn("keyword", F.explode(F.array_intersect(F.split("folded", F.lit(" ")), F.array(*map(F.lit, keywords)))))
             .join(F.broadcast(table), "keyword"))
    pattern = F.concat(F.lit("(?<![^ ])(?:"), "pattern", F.lit(")(?![^ ])"))
    # Cutting a text at its matches gives their places: before a match stand the words of all earlier parts.
    cut = gated.withColumn("matches", F.regexp_extract_all("folded", pattern, F.lit(0))).where(F.size("matches") > 0)
    parts = cut.select("row", "rule", "label", "priority", "phrase", F.posexplode(F.arrays_zip(F.split("folded", pattern, F.lit(-1)).alias("gap"), F.col("matches").alias("match"))).alias("at", "part"))
    length = F.coalesce(_n_words(F.col("part.match")), F.lit(0))
    so_far = Window.partitionBy("row", "rule").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    found = (parts.withColumn("end", F.sum(_n_words(F.col("part.gap")) + length).over(so_far)).where("part.match is not null")
             .select("row", "rule", "label", "priority", "phrase", (F.col("end") - length).alias("start"), "end"))

    # In this order an interval comes after all that contain it, and equal ones after those of a higher rule.
    earlier = Window.partitionBy("row", "phrase").orderBy("start", F.desc("end"), F.desc("priority"), "rule").rowsBetween(Window.unboundedPreceding, -1)
    reach = F.array(*[F.max(F.when(F.col("priority") >= level, F.col("end"))).over(earlier) for level in range(TOP_PRIORITY + 1)])
    stands = F.col("phrase") | (F.coalesce(F.element_at("reach", F.col("priority") + 1), F.lit(-1)) < F.col("end"))
    report = found.withColumn("reach", reach).where(stands).groupBy("row").agg(
        F.count_if("phrase").alias("n_base"), F.min(F.when(F.col("phrase"), F.col("start"))).alias("first_word"),
        F.max(F.when(F.col("phrase"), F.col("start"))).alias("last_word"),
        _joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), _joined(F.col("label")).alias("labels"),
        (F.greatest(F.max("priority"), F.lit(1)) / TOP_PRIORITY).alias("score"))
    return base.select("row", "doc_id", "n_words").join(report, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the documents table for licence statements."""
    return scan_licenses(read_table(spark, folder, "documents"))
