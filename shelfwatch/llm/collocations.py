"""Collocation mining: find frequent phrases whose words are strongly associated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.phrase_counts import count_phrases
from shelfwatch.operators.joins import join_aggregate
from shelfwatch.operators.ordering import with_row_number
from shelfwatch.session import checkpoint_table

_PHRASE_KEY_COLUMNS = ["lang", "phrase"]


def mine_collocations(
    docs_df: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    absorbing_percent: int = 100,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times per ``lang``.

    See :func:`score_phrases` for the output columns, and :func:`count_phrases` for the definition
    of a phrase and the handling of nulls, long texts, duplicate rows and empty input.
    """
    return score_phrases(
        count_phrases(docs_df, min_count, max_words), absorbing_percent
    )


def score_phrases(counts_df: DataFrame, absorbing_percent: int = 100) -> DataFrame:
    """Score each multi-word phrase by its minimum association score over all split points.

    Suppose a phrase occurs ``a`` times among ``n`` words, and the two sides of a split occur ``l``
    and ``r`` times. The split scores exactly ``floor(1000 a n / (l r))``, which is 1000 for
    independent sides. The lowest ``score`` is kept, with ties broken by the earliest ``cut``.

    A phrase is dropped if a longer phrase contains it and has at least ``absorbing_percent``
    percent of its count.
    """
    words, cut = F.col("words"), F.col("cut")
    phrases_df = counts_df.select(*_PHRASE_KEY_COLUMNS, F.col("count").alias("a"), "n")
    phrases_df = phrases_df.withColumn("words", F.split("phrase", " ")).filter(
        F.size(words) > 1
    )

    def select_counts(phrase_col: str, count_col: str) -> DataFrame:
        return counts_df.select(
            "lang", F.col("phrase").alias(phrase_col), F.col("count").alias(count_col)
        )

    score = F.call_function(
        "div", _decimal_product(F.lit(1000), "a", "n"), _decimal_product("l", "r")
    )
    return (
        _drop_subsumed_phrases(phrases_df, absorbing_percent)
        .withColumn("cut", F.explode(F.sequence(F.lit(1), F.size(words) - 1)))
        .withColumn("head", _slice_phrase(words, F.lit(1), cut))
        .withColumn("rest", _slice_phrase(words, cut + 1, F.size(words)))
        .join(select_counts("head", "l"), ["lang", "head"])
        .join(select_counts("rest", "r"), ["lang", "rest"])
        .groupBy(*_PHRASE_KEY_COLUMNS, "a", "n")
        .agg(F.min(F.struct(score.alias("score"), cut, "l", "r")).alias("weakest"))
        .select(
            *_PHRASE_KEY_COLUMNS,
            "a",
            "weakest.l",
            "weakest.r",
            "n",
            "weakest.score",
            "weakest.cut"
        )
    )


def rank_collocations(scored_df: DataFrame, limit: int = 2000) -> DataFrame:
    """Return the top ``limit`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by descending score, then descending count, then byte order. Row numbers
    come from one distributed sort, so no single task has to rank an entire language.
    """
    numbered_df = with_row_number(
        scored_df, ["lang", F.desc("score"), F.desc("a"), "phrase"], "rank"
    )
    offsets_df = checkpoint_table(
        numbered_df.groupBy("lang").agg((F.min("rank") - 1).alias("_before"))
    )
    rank = (F.col("rank") - F.col("_before")).alias("rank")
    ranked_df = numbered_df.join(offsets_df, "lang").select(
        "lang", rank, *scored_df.drop("lang").columns
    )
    return ranked_df.filter(F.col("rank") <= limit)


def _drop_subsumed_phrases(phrases_df: DataFrame, min_percent: int) -> DataFrame:
    words, length = F.col("words"), F.col("length")
    superphrase_counts_df = (
        phrases_df.filter(F.size(words) > 2)
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size(words) - 1)))
        .withColumn(
            "first", F.explode(F.sequence(F.lit(1), F.size(words) - length + 1))
        )
        .groupBy("lang", _slice_phrase(words, F.col("first"), length).alias("phrase"))
        .agg(F.max("a").alias("around"))
    )
    is_subsumed = _decimal_product(F.lit(100), "around") >= _decimal_product(
        F.lit(min_percent), "a"
    )
    return (
        join_aggregate(phrases_df, superphrase_counts_df, _PHRASE_KEY_COLUMNS)
        .filter(~is_subsumed.eqNullSafe(True))
        .drop("around")
    )


def _slice_phrase(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def _decimal_product(first: Column | str, *others: str) -> Column:
    """Multiply integer columns as ``decimal(38)`` to avoid 64-bit overflow."""
    product = (F.col(first) if isinstance(first, str) else first).cast("decimal(38)")
    for name in others:
        product *= F.col(name)
    return product
