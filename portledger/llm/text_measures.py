"""Per-document text metrics as native column expressions, with no shuffles or Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from portledger.llm.expressions import let

SPACE = r"[\x20\x09-\x0D]"
NON_SPACE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5


def extract_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(f"{NON_SPACE}+"), 0)


def extract_nonblank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(NON_SPACE))


def count_matches(text: Column, pattern: str) -> Column:
    """Count the matches of a regular expression."""
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def count_chars_not_matching(text: Column, char_class: str) -> Column:
    """Count characters outside a regex character class; cheap when the class matches long runs."""
    return F.length(F.regexp_replace(text, f"{char_class}+", ""))


def count_chars(strings: Column) -> Column:
    """Count the code points across all strings in an array."""
    return F.length(F.array_join(strings, "")).cast("bigint")


def count_duplicates(values: Column) -> Column:
    """Count duplicate array elements, excluding first occurrences."""
    return let(values, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))).cast(
        "bigint"
    )


def hash_windows(words: Column) -> Column:
    """Compute a 64-bit hash of each five-word sliding window."""

    def compute_hashes(bound_words: Column) -> Column:
        n_windows = F.greatest(F.size(bound_words) - (WINDOW_WORDS - 1), F.lit(0))
        shifted = (
            F.slice(bound_words, start, n_windows)
            for start in range(1, WINDOW_WORDS + 1)
        )
        return F.transform(F.arrays_zip(*shifted), lambda window: F.xxhash64(window))

    return let(words, compute_hashes)


def count_repeated_words(windows: Column) -> Column:
    """Count words covered by repeated windows from `hash_windows`, including first occurrences."""
    indexed = F.transform(
        windows, lambda window, i: F.struct(window.alias("w"), i.alias("at"))
    )
    n_covered = let(
        let(F.sort_array(indexed), _repeated_window_starts), _count_covered_words
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(n_covered).cast("bigint")


def _repeated_window_starts(ordered: Column) -> Column:
    def has_equal_neighbour(entry: Column, i: Column) -> Column:
        return (entry.w == F.get(ordered, i - 1).w) | (
            entry.w == F.get(ordered, i + 1).w
        )

    return F.sort_array(F.filter(ordered, has_equal_neighbour).getField("at"))


def _count_covered_words(starts: Column) -> Column:
    # Count each window's words up to the next start; `least` ignores the null after the last one.
    word_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda total, n: total + n)
