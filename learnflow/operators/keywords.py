"""Search keywords from the page logs.

A search record is a page record whose ``item_type`` is ``keyword``; its
``item``, if a string, is the search text. Text is normalised with Unicode NFKC (full-width
letters and spaces become plain ones) and lower-cased. Keywords are the
maximal runs of ASCII letters and digits and the maximal runs of Han
ideographs; in dictionary mode each Han run is cut into lexicon words,
longest match first, left to right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learnflow.functions import day_of_millis
from learnflow.operators.logs import no_start

ASCII_RUN = r"[a-z0-9]+"
# CJK unified ideographs: the basic block, extension A and the supplementary
# extensions B to H.
HAN_RUN = r"[\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{323AF}]+"
STOP_KIND = "stop"


# ICU's static NFKC entry point (compose with compatibility mapping); ICU4J
# ships with Spark, and ``reflect`` keeps the call inside the JVM.
_ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"


def normalise(text: Column) -> Column:
    """NFKC-normalised, lower-cased text."""
    return F.lower(F.reflect(F.lit(_ICU_NORMALIZER), F.lit("compose"), text, F.lit(True)))


def searches(records: DataFrame) -> DataFrame:
    """Search records: ``seq, mid, ts, text`` with the normalised search text."""
    df = no_start(records).where(F.col("search_text").isNotNull())
    return df.select("seq", "mid", "ts", normalise(F.col("search_text")).alias("text"))


def search_keywords(searched: DataFrame) -> DataFrame:
    """One row per (search, keyword): ``seq, mid, ts, keyword``."""
    runs = F.regexp_extract_all(F.col("text"), F.lit(f"{ASCII_RUN}|{HAN_RUN}"), 0)
    return searched.select("seq", "mid", "ts", F.explode(F.array_distinct(runs)).alias("keyword"))


def keyword_daily_counts(keywords: DataFrame) -> DataFrame:
    """Per keyword and day: searches containing it and distinct devices."""
    df = keywords.withColumn("day", day_of_millis("ts"))
    per_device = df.groupBy("day", "keyword", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("day", "keyword").agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("devices"))


def dictionary_keywords(searched: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Keywords with Han runs cut into lexicon words: ``seq, mid, ts, keyword``.

    Each run is cut left to right: at each position the longest lexicon word
    that starts there is taken and the cut moves past it; where none starts,
    it moves one character on. Words of kind ``stop`` are left out.

    Candidate words are found with an equi-join of every (position, length)
    substring against the lexicon, so the lexicon may be of any size; only
    the greedy walk over one run's matches is done inside a row.
    """
    words = lexicon.select(normalise(F.col("word")).alias("word"), "kind")
    words = words.groupBy("word").agg(F.max(F.col("kind") == STOP_KIND).alias("is_stop"))
    longest = words.agg(F.max(F.length("word"))).first()[0] or 0

    ascii_words = searched.select(
        "seq", "mid", "ts", F.explode(F.regexp_extract_all(F.col("text"), F.lit(ASCII_RUN), 0)).alias("keyword")
    )

    runs = searched.select(
        "seq", "mid", "ts", F.posexplode(F.regexp_extract_all(F.col("text"), F.lit(HAN_RUN), 0)).alias("r", "run")
    )
    cuts = runs.select(
        "seq", "r", "run", F.explode(F.sequence(F.lit(1), F.length("run"))).alias("i")
    ).select(
        "seq", "r", "run", "i",
        F.explode(F.sequence(F.lit(1), F.least(F.lit(max(longest, 1)), F.length("run") - F.col("i") + 1))).alias("n"),
    ).withColumn("word", F.expr("substring(run, i, n)"))
    matches = cuts.join(words, "word")
    best = matches.groupBy("seq", "r", "i").agg(F.max_by(F.struct("n", "is_stop"), F.col("n")).alias("m"))
    per_run = best.groupBy("seq", "r").agg(F.map_from_entries(F.collect_list(F.struct("i", "m"))).alias("m"))
    walked = runs.join(per_run, ["seq", "r"]).select(
        "seq",
        "mid",
        "ts",
        F.expr(
            """
            aggregate(
              sequence(1, length(run)),
              named_struct('next', 1, 'out', cast(array() as array<struct<w: string, stop: boolean>>)),
              (acc, i) -> CASE
                WHEN i = acc.next AND m[i] IS NOT NULL THEN named_struct(
                  'next', i + m[i].n,
                  'out', concat(acc.out, array(named_struct('w', substring(run, i, m[i].n), 'stop', m[i].is_stop))))
                WHEN i = acc.next THEN named_struct('next', i + 1, 'out', acc.out)
                ELSE acc END,
              acc -> acc.out)
            """
        ).alias("cut"),
    )
    han_words = walked.select("seq", "mid", "ts", F.explode("cut").alias("c")).where(~F.col("c.stop")).select(
        "seq", "mid", "ts", F.col("c.w").alias("keyword")
    )
    return ascii_words.unionByName(han_words).dropDuplicates(["seq", "keyword"])
