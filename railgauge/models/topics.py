"""The themes hidden in alerts that were filed under a catch-all effect.

Agencies write alerts from stock phrases, so headers are clustered by the phrases they share. A
phrase is strong if it recurs and its words are telling and seldom appear without it. Each header
joins its strongest phrase, which also names the theme. The number of themes thus follows from the
texts, every word of every header counts, and the vocabulary never leaves the cluster. Letter case
plays no part: what is a place or a cause is told by where it stands in the sentence.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    flatten,
    length,
    lit,
    log,
    log1p,
    lower,
    posexplode,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    when,
)

from railgauge.functions.alert_rules import effect_in
from railgauge.functions.arithmetic import percent
from railgauge.models.wording import words
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.scans import with_running_aggregates, sum_before
from railgauge.scratch import checkpoint
from railgauge.settings import DEFAULTS, Settings

_PHRASE_WORDS = 5
_KEYWORDS = 5
# A word is a keyword of a theme that has more than this share of the headers with it.
_KEYWORD_SHARE = 1 / 3
# Places, causes and added advice say where, why and what to do, but not what happened. This is what
# is left of the weight of a word that stands in such side remarks only.
_SIDE_WEIGHT = 0.15
_LEAD_IN = r"^[^.!?:]*+:(?=\s+\p{L})"
_CAUSE = r"\b(?:owing to|due to|because|while)\b[^.,;!?]*+"
_PLACE = (
    r"\b(?:at|beside|between|beyond|from|near|outside|through|to|towards?|via)\b"
    r".*?(?=\b(?:are|has|have|is|was|were|will)\b|[.,;!?]|$)"
)
_FURTHER_SENTENCES = r"[.!?]\s++\p{L}.*"
_SIDE_REMARK = "(?sU)" + "|".join((_LEAD_IN, _CAUSE, _PLACE, _FURTHER_SENTENCES))
# Slightly negative, so that a phrase may span a stop word but does not begin or end with one.
_STOP_WORD_WEIGHT = -0.01
_CLAUSE_BREAK = r"[.,:;!?()\n]"
_UNNAMED_TOPIC = "(no wording)"


def _pieces(
    headers: DataFrame, split: Callable[[Column], Column], name: str
) -> DataFrame:
    """Each header's distinct words or phrases, ``central`` if they stand outside side remarks."""
    everywhere = split(col("header"))
    central = split(regexp_replace("header", _SIDE_REMARK, ","))
    by_role = array(
        array_except(everywhere, central), array_intersect(everywhere, central)
    )
    return headers.select("key", posexplode(by_role).alias("role", "pieces")).select(
        "key", (col("role") == 1).alias("central"), explode("pieces").alias(name)
    )


def _vocabulary(headers: DataFrame, n_headers: int) -> DataFrame:
    """Each ``word`` with its ``weight`` and its ``holders``, the number of headers with it."""
    stop_words = [*StopWordsRemover.loadDefaultStopWords("english"), "due", "owing"]
    rarity = log1p(n_headers / col("holders"))
    centrality = _SIDE_WEIGHT + (1 - _SIDE_WEIGHT) * col("central") / col("holders")
    weight = when(col("word").isin(stop_words), _STOP_WORD_WEIGHT)
    return (
        _pieces(headers, words, "word")
        .groupBy("word")
        .agg(count("*").alias("holders"), count_if("central").alias("central"))
        .select(
            "word", "holders", weight.otherwise(rarity * centrality).alias("weight")
        )
    )


def _phrases(header: Column) -> Column:
    """The distinct runs of up to a few words that stay within a clause."""

    def runs(clause: Column) -> Column:
        def starting_at(_: Column, index: Column) -> Column:
            lengths = sequence(lit(1), lit(_PHRASE_WORDS))
            return transform(
                lengths, lambda n: array_join(F.slice(clause, index + 1, n), " ")
            )

        return flatten(transform(clause, starting_at))

    clauses = transform(F.split(header, _CLAUSE_BREAK), words)
    return array_distinct(flatten(transform(clauses, runs)))


def _assign_topic_names(headers: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Give each distinct header the ``name`` of its theme.

    A stock phrase, of several telling words that recur together, comes first if it stands outside
    side remarks. A lone word would put "plans change" and "change trains" into one theme.

    A header's phrases carry its ``key`` and not its text, or a long one would cost its square.
    """
    offers = _pieces(headers, _phrases, "phrase")
    share_in_phrase = col("count") / col("holders")
    worth = (col("weight") * share_in_phrase).cast("decimal(18, 9)")
    strengths = (
        offers.groupBy("phrase")
        .count()
        .withColumn("word", explode(F.split("phrase", " ")))
        .join(vocabulary, "word")
        .groupBy("phrase")
        .agg(
            (F.sum(worth) * log(F.max("count") + 0.1)).alias("strength"),
            ((F.max("count") > 1) & (count_if(col("weight") > 0) > 1)).alias("stock"),
        )
    )
    is_second_choice = ~(col("stock") & col("central"))
    strongest = F.min(struct(is_second_choice, -col("strength"), "phrase"))["phrase"]
    chosen = offers.join(broadcast_if_small(strengths), "phrase").groupBy("key")
    named = headers.join(chosen.agg(strongest.alias("name")), "key", "left")
    return named.fillna(_UNNAMED_TOPIC, ["name"])


def _keywords(named: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per theme, the words that are common in it and rare elsewhere."""
    share = col("count") / col("holders")
    score = col("count") * share * col("weight")
    best_first = Window.partitionBy("name").orderBy(desc(score), "word")
    in_order = sort_array(collect_list(struct("place", "word")))["word"]
    return (
        named.select(
            "name", explode(array_distinct(words(col("header")))).alias("word")
        )
        .groupBy("name", "word")
        .count()
        .join(vocabulary, "word")
        .filter((col("weight") > 0) & (share > _KEYWORD_SHARE))
        .withColumn("place", row_number().over(best_first))
        .filter(col("place") <= _KEYWORDS)
        .groupBy("name")
        .agg(array_join(in_order, ", ").alias("keywords"))
    )


def catch_all_topics(alerts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """One row per theme, largest first, with a name, keywords, its size and an example.

    Alerts whose header has no word at all form a theme of their own, so that all are counted.
    Headers that differ only in case are one header.
    """
    written = coalesce("header", lit(""))
    headers = checkpoint(
        alerts.filter(effect_in(settings.catch_all_effects))
        .groupBy(lower(written).alias("header"))
        .agg(count("*").alias("occurrences"), F.max(written).alias("written"))
        .withColumn("key", sha2("header", 224))
    )
    n_headers, n_alerts = headers.agg(count("*"), F.sum("occurrences")).first()
    vocabulary = broadcast_if_small(_vocabulary(headers, n_headers))
    named = checkpoint(_assign_topic_names(headers, vocabulary))
    typical = struct(-col("occurrences"), length("header"), "header", "written")
    themes = checkpoint(
        named.groupBy("name")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            count("*").alias("distinct_headers"),
            F.min(typical)["written"].alias("example_header"),
        )
        .join(_keywords(named, vocabulary), "name", "left")
    )
    return with_running_aggregates(
        themes, [], "name", -col("occurrences"), larger=sum_before(lit(1))
    ).select(
        (col("larger") + 1).cast("int").alias("topic"),
        "name",
        coalesce("keywords", lit("")).alias("keywords"),
        "occurrences",
        percent(col("occurrences"), lit(n_alerts or 0)).alias("share_pct"),
        "distinct_headers",
        "example_header",
    )
