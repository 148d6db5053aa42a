"""Language-independent statistics of a text's structure, computed as per-row column expressions."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    concat_ws,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    xxhash64,
)

from billwright.functions.columns import let
from billwright.llm.corpus import WORD_PATTERN

# Character classes, each reported as a fraction of the characters in words.
_CHARACTER_CLASSES = {
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "full_stops": ".。",
    "pauses": ",;:、，",
    "exclamations": "!?",
    "symbols": r"\p{S}#*%&@_\\",
}
_LINE_STATISTICS = ("line_words", "distinct_lines", "closed_lines")
STATISTICS = (
    "n_words",
    "word_length",
    "distinct_words",
    "distinct_pairs",
    "stutters",
    *_LINE_STATISTICS,
    *_CHARACTER_CLASSES,
)


def text_statistics(text: Column, names: Sequence[str] = STATISTICS) -> Column:
    """Compute only the named `STATISTICS` of a whole text and return them as a struct. All are 0 for an empty text.

    Besides the character class ratios, these are the word count; the mean word length; the ratios of distinct
    words, distinct bigrams and words that repeat the previous word; the mean number of words per line; and
    the ratios of distinct lines and of lines that end with terminal punctuation.
    """

    def compute_statistics(parsed: Column) -> Column:
        words = parsed["words"]
        lines = parsed["lines"]
        stripped_text = parsed["marks"]
        n_words = size(words)
        n_lines = size(lines)
        n_chars = parsed["n_chars"]
        bigrams = transform(words, lambda word, i: xxhash64(get(words, i - 1), word))
        counts = {
            "n_words": (n_words, lit(1)),
            "word_length": (n_chars, n_words),
            "distinct_words": (size(array_distinct(words)), n_words),
            "distinct_pairs": (size(array_distinct(bigrams)), n_words),
            "stutters": (
                size(F.filter(words, lambda word, i: word == get(words, i - 1))),
                n_words,
            ),
            "line_words": (n_words, n_lines),
            "distinct_lines": (size(array_distinct(lines)), n_lines),
            "closed_lines": (
                size(
                    F.filter(lines, lambda line: right(line, lit(3)).rlike("[.!?。]"))
                ),
                n_lines,
            ),
            **{
                name: (regexp_count(stripped_text, lit(f"[{char_class}]")), n_chars)
                for name, char_class in _CHARACTER_CLASSES.items()
            },
        }
        ratios = {
            name: numerator / greatest(denominator, lit(1))
            for name, (numerator, denominator) in counts.items()
        }
        return struct(*(ratios[name].alias(name) for name in names))

    def get_text_if_needed(statistics: Collection[str]) -> Column:
        return text if any(name in statistics for name in names) else lit("")

    def parse_text(words: Column) -> Column:
        # Most of a text is lowercase letters. Strip them once so that each character class scans a short string.
        return struct(
            words.alias("words"),
            length(concat_ws("", words)).alias("n_chars"),
            F.filter(
                split(get_text_if_needed(_LINE_STATISTICS), "\n"),
                lambda line: line.rlike(WORD_PATTERN),
            ).alias("lines"),
            regexp_replace(
                get_text_if_needed(_CHARACTER_CLASSES), r"[a-z\s]++", ""
            ).alias("marks"),
        )

    return let(
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), parse_text),
        compute_statistics,
    )
