"""Text statistics (counts and ratios) computed with built-in Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
)

from headroom.llm.rows import WORD_PATTERN, let

WINDOW_WORDS = 3

# Ratio name -> (numerator column, denominator column).
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_counts(text: Column) -> Column:
    """Return a struct of counts for non-null text. Words are split on ASCII whitespace.

    Only lines containing a word are counted, and a line is a duplicate if it equals an earlier one.
    `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    """

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_digits": regexp_count(text, lit("[0-9]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def ratio_columns() -> dict[str, Column]:
    """Return the `RATIOS` expressions over columns named as in `text_counts`. A zero denominator gives 0."""
    return {
        name: col(numerator) / greatest(denominator, lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Sorting the position-tagged n-grams within each row makes duplicates adjacent without a shuffle.
    """
    first_words = F.slice(words, 1, greatest(size(words) - (WINDOW_WORDS - 1), lit(0)))
    tagged_ngrams = transform(
        first_words,
        lambda word, i: concat_ws(
            " ",
            word,
            *(get(words, i + k) for k in range(1, WINDOW_WORDS)),
            i.cast("string"),
        ),
    )

    def find_duplicates(sorted_ngrams: Column) -> Column:
        def has_adjacent_duplicate(entry: Column, i: Column) -> Column:
            return let(
                concat(substring_index(entry, " ", WINDOW_WORDS), lit(" ")),
                lambda ngram: get(sorted_ngrams, i - 1).startswith(ngram)
                | get(sorted_ngrams, i + 1).startswith(ngram),
            )

        return F.filter(sorted_ngrams, has_adjacent_duplicate)

    duplicates = let(sort_array(tagged_ngrams), find_duplicates)
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    covered_positions = flatten(
        transform(
            starts, lambda start: array(*(start + k for k in range(WINDOW_WORDS)))
        )
    )
    return size(array_distinct(covered_positions))
