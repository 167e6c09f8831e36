"""Collocations: phrases whose parts rarely occur without each other, such as names, terms and boilerplate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.frequent_phrases import PhraseCounts, count_phrases
from trackspark.llm.ranking import top_k_per_group
from trackspark.llm.staging import stage
from trackspark.operators.joins import join_skewed

# Squared counts can overflow 64 bits. DECIMAL(38) keeps the score exact for counts below 10^16.
_SCORE_EXPR = "(1000000 * CAST(a AS DECIMAL(38)) * a) div (CAST(l AS DECIMAL(38)) * r)"


@dataclass(frozen=True)
class CollocationOptions:
    """Thresholds and limits for collocation extraction.

    Attributes:
        max_words: Maximum number of words in a candidate phrase. The minimum is two.
        min_count: Minimum number of occurrences within a language.
        absorbed_percent: Drop a candidate if a single longer candidate that contains it accounts for at least this
            percentage of its occurrences.
        top: Maximum number of phrases to return per language.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    top: int = 2000

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1 or self.top < 1:
            raise ValueError(
                f"max_words must be at least 2, and min_count and top at least 1: {self}"
            )


def find_collocations(
    docs: DataFrame, options: CollocationOptions = CollocationOptions()
) -> DataFrame:
    """Return the top collocations per language, computed over the full text of every document.

    The result has ``lang``, ``rank``, ``phrase`` and five exact metrics. ``a`` is the phrase count and ``n`` is the
    language's word count. Splitting the phrase in two gives parts with counts ``l`` and ``r``, and a ``score`` of
    ``floor(1000000 * a * a / (l * r))``. The lowest-scoring split is used, with ties going to the first. Ranks start
    at 1 and are ordered by descending score, then descending ``a``, then the phrase's bytes.

    Null text is treated as empty, a null ``lang`` defaults to ``und``, and duplicate rows are counted separately.
    Other columns are ignored. An empty input or a language without candidates produces no rows.
    """
    return rank_collocations(
        count_phrases(docs, options.max_words, options.min_count), options
    )


def rank_collocations(
    counts: PhraseCounts, options: CollocationOptions = CollocationOptions()
) -> DataFrame:
    """Score and rank frequent phrases. Their subphrases are also frequent, so ``counts`` already includes them."""
    phrases = stage(counts.phrases)
    candidates = phrases.where("n_words > 1").withColumnRenamed("count", "a")
    scored = _find_weakest_splits(
        _drop_subsumed_phrases(candidates, options.absorbed_percent), phrases
    )
    ranked = top_k_per_group(
        scored, "lang", [F.desc("score"), F.desc("a"), "phrase"], options.top
    )
    output_cols = ("phrase", "a", "l", "r", "n", "score")
    return ranked.join(counts.totals, "lang").select(
        "lang", F.col("rank").cast("long"), *output_cols
    )


def _words(count: Column) -> Column:
    """Return the first ``count`` words of ``phrase``, or the last ``-count`` words if ``count`` is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count)


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates that have at least ``percent`` percent of their occurrences within a single longer candidate.

    Extending a phrase never increases its count, so only candidates that are one word longer need to be checked.
    """
    subphrase = F.explode(
        F.array(_words(F.col("n_words") - 1), _words(1 - F.col("n_words")))
    ).alias("phrase")
    parent_counts = candidates.where("n_words > 2").select("lang", subphrase, "a")
    max_parent_counts = parent_counts.groupBy("lang", "phrase").agg(
        F.max("a").alias("around")
    )
    is_subsumed = 100 * F.zeroifnull("around") >= percent * F.col("a")
    return candidates.join(max_parent_counts, ["lang", "phrase"], "left").where(
        F.isnull("around") | ~is_subsumed
    )


def _find_weakest_splits(candidates: DataFrame, phrases: DataFrame) -> DataFrame:
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))
    )
    for side, part in (
        ("l", _words(F.col("cut"))),
        ("r", _words(F.col("cut") - F.col("n_words"))),
    ):
        part_counts = phrases.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(side)
        )
        splits = join_skewed(
            splits.withColumn("part", part), part_counts, ["lang", "part"], "inner"
        )
    weakest_split = F.min(
        F.struct(F.expr(_SCORE_EXPR).alias("score"), "cut", "l", "r")
    ).alias("weakest")
    return (
        splits.groupBy("lang", "phrase", "a")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "weakest.*")
    )


# DuckDB reference query for the default options over a documents table. Not designed to scale.
TOP_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                        '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), numbered AS MATERIALIZED (
    SELECT lang, row_number() OVER () AS piece_no, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), triples AS (
    SELECT lang, [word, lead(word) OVER piece, lead(word, 2) OVER piece] AS words
    FROM (SELECT lang, piece_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM numbered)
    WINDOW piece AS (PARTITION BY piece_no ORDER BY place)
), counts AS MATERIALIZED (
    SELECT lang, words[:size] AS phrase, count(*) AS f
    FROM (SELECT *, unnest([1, 2, 3]) AS size FROM triples)
    WHERE words[size] IS NOT NULL
    GROUP BY ALL
), candidates AS (
    SELECT lang, phrase, f AS a FROM counts WHERE len(phrase) > 1 AND f >= 10
), inside AS (
    SELECT lang, unnest([phrase[:2], phrase[2:]]) AS phrase, a FROM candidates WHERE len(phrase) = 3
), cuts AS (
    SELECT c.*, unnest(range(1, len(c.phrase))) AS k
    FROM candidates c ANTI JOIN inside i ON c.lang = i.lang AND c.phrase = i.phrase AND 100 * i.a >= 50 * c.a
), scored AS (
    SELECT c.lang, array_to_string(c.phrase, ' ') AS phrase, a, head.f AS l, rest.f AS r,
           (1000000 * a::HUGEINT * a // (l::HUGEINT * r))::BIGINT AS score
    FROM cuts c
    JOIN counts head ON head.lang = c.lang AND head.phrase = c.phrase[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.phrase = c.phrase[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE len(phrase) = 1 GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
