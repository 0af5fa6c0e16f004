"""What quality rules count in a text, as SQL expressions that never leave the JVM or the row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from millrace.llm.spans import let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
NGRAM_SIZE = 3
POSITION_MASK = 2**32 - 1


def split_words(text: Column) -> Column:
    """The runs of anything but ASCII white space. A null text has none."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def compute_text_metrics(text: Column) -> Column:
    """A struct of counts over the whole text, all of which are 0 for a null or empty one.

    - `n_words`, and `word_chars`, the code points in them
    - `n_symbols`, the characters that markup and decoration leave behind
    - `n_lines` that hold a word, and `n_dup_lines`, those that equal an earlier one
    - `n_repeat_words`, the words in any three-word window that occurs more than once, its first time included
    """
    text = coalesce(text, lit(""))

    def counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        measures = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_covered_words(_find_repeated_ngrams(words)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in measures.items())
        )

    filled_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(split_words(text).alias("words"), filled_lines.alias("lines")), counts
    )


def _find_repeated_ngrams(words: Column) -> Column:
    """Where the windows start that occur more than once.

    Sorting numbers is far cheaper than sorting words. So each window first becomes one number, its
    hash above its place, and only those that share a hash are then sorted and compared as words.
    """

    def window(start: Column) -> list[Column]:
        return [get(words, start + step) for step in range(NGRAM_SIZE)]

    def hashed(start: Column) -> Column:
        return xxhash64(*window(start)).bitwiseAND(~POSITION_MASK) + start

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(POSITION_MASK).cast("int")
        return struct(
            concat_ws(" ", *window(start)).alias("words"), start.alias("start")
        )

    last = size(words) - NGRAM_SIZE
    starts = when(last >= 0, sequence(lit(0), last)).otherwise(
        array().cast("array<int>")
    )
    suspects = _keep_duplicates_by_key(
        transform(starts, hashed), lambda entry: entry.bitwiseAND(~POSITION_MASK)
    )
    return _keep_duplicates_by_key(
        transform(suspects, spelled), lambda entry: entry["words"]
    )["start"]


def _keep_duplicates_by_key(entries: Column, key: Callable[[Column], Column]) -> Column:
    """The entries whose key another entry has too. Entries must sort by that key first."""

    def twins(ordered: Column) -> Column:
        def has_twin(entry: Column, place: Column) -> Column:
            return (key(entry) == key(get(ordered, place - 1))) | (
                key(entry) == key(get(ordered, place + 1))
            )

        return F.filter(ordered, has_twin)

    return let(sort_array(entries), twins)


def _count_covered_words(starts: Column) -> Column:
    places = transform(
        starts, lambda start: array(*(start + step for step in range(NGRAM_SIZE)))
    )
    return size(array_distinct(flatten(places)))
