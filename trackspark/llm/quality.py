"""Rule-based quality filtering, with threshold rules compiled into a single projection of built-in functions.

The rules follow Rae et al., "Scaling Language Models" (2021). Evaluation runs entirely in the JVM, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackspark.llm.expressions import let, text_or_empty


@dataclass(frozen=True)
class QualityRule:
    """A threshold check on the count ``measure``, or on the ratio ``measure / per`` if ``per`` is set.

    Bounds are inclusive. A ratio with a zero denominator passes.
    """

    name: str
    measure: str
    per: str | None = None
    at_least: float | None = None
    at_most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        value = (
            F.try_divide(counts[self.measure], counts[self.per])
            if self.per
            else counts[self.measure]
        )
        return F.coalesce(
            (value < F.lit(self.at_least)) | (value > F.lit(self.at_most)), F.lit(False)
        )


QUALITY_RULES = (
    QualityRule("length", "n_words", at_least=50),
    QualityRule("repetition", "n_repeat_words", per="n_words", at_most=0.5),
    QualityRule("word_length", "word_chars", per="n_words", at_least=3, at_most=10),
    QualityRule("symbols", "n_symbols", per="n_words", at_most=0.1),
    QualityRule("stop_words", "n_stop_words", per="n_words", at_least=0.03),
    QualityRule("duplicate_lines", "n_dup_lines", per="n_lines", at_most=0.5),
    QualityRule("bullet_lines", "n_bullet_lines", per="n_lines", at_most=0.9),
    QualityRule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", at_most=0.3),
)

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = frozenset("""
    a and are as at be by for from has have he in is it not of on or she that the they this to was we were with you
    als auch auf das dem den der des die ein eine für im in ist mit nicht sich sie und von zu
    au avec ce dans de des du en est et il la le les par pas pour que qui sur un une
    al como con de del el en es la las lo los no para por que se su un una y
    """.split())

_WORD = r"[^\x20\x09-\x0D]+"
_SYMBOL = r"[#*$%&|<>]"
_BULLET = r"^\s*[-*•‣◦]\s"
_REPEAT_NGRAM_SIZE = 3


def assess_text(
    text: Column,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> Column:
    """Return a struct of text statistics, the names of any ``failed_rules``, and a ``kept`` flag.

    Words are split on ASCII whitespace. Lines are split on ``\\n``, and blank lines are ignored.

    ====================  ===============================================================
    ``n_words``           words
    ``word_chars``        code points in words
    ``n_symbols``         characters among ``#*$%&|<>``
    ``n_dup_lines``       lines that duplicate an earlier line
    ``n_repeat_words``    words covered by a trigram that occurs more than once
    ``n_stop_words``      stop words, in lower case or capitalised
    ``n_lines``           lines
    ``n_bullet_lines``    lines that begin with a bullet
    ``n_ellipsis_lines``  lines that end in an ellipsis
    ====================  ===============================================================
    """

    def apply_rules(counts: Column) -> Column:
        rule_names = F.array(
            *(F.when(rule.is_broken(counts), rule.name) for rule in rules)
        ).cast("array<string>")
        failed_rules = F.filter(rule_names, lambda name: name.isNotNull())
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", F.size(failed_rules) == 0
        )

    return let(
        _compute_text_stats(F.coalesce(text, F.lit("")), stop_words), apply_rules
    )


def assess_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`assess_text` for each row.

    Each row is evaluated independently on its full text, including duplicates and rows with a null id. Null text is
    treated as empty, so all its counts are 0. Other columns are ignored, and empty input returns no rows.
    """
    assessed = docs.select(
        "doc_id", assess_text(text_or_empty(), rules, stop_words).alias("quality")
    )
    return assessed.select("doc_id", "quality.*")


def filter_by_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that :func:`assess_documents` flags as ``kept``, preserving all columns."""
    return docs.where(assess_text(text_or_empty(), rules, stop_words)["kept"])


def _compute_text_stats(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {variant for word in stop_words for variant in (word, word.capitalize())}
    )

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = F.rtrim(line, F.lit(" \t\r"))
        return trimmed.endswith("...") | trimmed.endswith("…")

    def compute_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": let(_build_ngrams(words), _count_repeated_ngram_words),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_lines": F.size(lines),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(_BULLET))),
            "n_ellipsis_lines": F.size(F.filter(lines, ends_with_ellipsis)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = F.regexp_extract_all(text, F.lit(_WORD), 0)
    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: compute_counts(words, lines)),
    )


def _build_ngrams(words: Column) -> Column:
    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - _REPEAT_NGRAM_SIZE + 1, F.lit(0))
    )
    return F.transform(
        start_words,
        lambda _, i: F.concat_ws(
            " ", *(words[i + offset] for offset in range(_REPEAT_NGRAM_SIZE))
        ),
    )


def _count_repeated_ngram_words(ngrams: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting makes duplicates adjacent and is skipped if there are none."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, index - 1)["window"],
                F.get(sorted_ngrams, index + 1)["window"],
            )

        spans = F.transform(
            F.filter(sorted_ngrams, is_duplicate)["at"],
            lambda i: F.sequence(i, i + _REPEAT_NGRAM_SIZE - 1),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    indexed_ngrams = F.transform(
        ngrams, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("at"))
    )
    all_distinct = F.size(F.array_distinct(ngrams)) == F.size(ngrams)
    return F.when(all_distinct, 0).otherwise(
        let(F.sort_array(indexed_ngrams), count_covered_words)
    )


# DuckDB SQL that computes each document's statistics and filter result under the default rules.
DOCUMENT_QUALITY_SQL = rf"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), triples AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS triple
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM triples WHERE triple IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, triple) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word_place) AS n_covered
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS word_place FROM repeated) GROUP BY doc_id
), stops AS (
    SELECT doc_id, count(*) AS n_stops FROM placed
    WHERE lower(word[1]) || word[2:] IN {tuple(sorted(STOP_WORDS))} GROUP BY doc_id
), judged AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_covered, 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           concat_ws(',',
               if(n_words < 50, 'length', NULL),
               if(2 * n_repeat_words > n_words, 'repetition', NULL),
               if(word_chars NOT BETWEEN 3 * n_words AND 10 * n_words, 'word_length', NULL),
               if(10 * n_symbols > n_words, 'symbols', NULL),
               if(100 * coalesce(n_stops, 0) < 3 * n_words, 'stop_words', NULL),
               if(2 * n_dup_lines > len(lines), 'duplicate_lines', NULL),
               if(10 * len([1 FOR line IN lines IF regexp_matches(line, '^\s*[-*•‣◦]\s')]) > 9 * len(lines),
                  'bullet_lines', NULL),
               if(10 * len([1 FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')]) > 3 * len(lines),
                  'ellipsis_lines', NULL)
           ) AS reasons
    FROM split LEFT JOIN covered USING (doc_id) LEFT JOIN stops USING (doc_id)
)
SELECT * EXCLUDE (reasons), reasons = '' AS kept, reasons FROM judged
"""
