"""An n-gram index that uses an equi-join to select each text's candidate rules from a large rule table.

Nearly every rule has *literals*: substrings that any matching text must contain. Each rule is indexed by one n-gram
of its literals, preferring long n-grams that few other rules share. Each text is split into all its n-grams of the
indexed widths and joined on that key, so the cost scales with the texts and their hits, not with texts times rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from billwright.errors import InputError
from billwright.functions.columns import let
from billwright.operators.grouping import first_per_key, join_aggregate
from billwright.sources.storage import materialize

# Rules without a literal are effectively cross-joined with the texts.
MAX_RULES_WITHOUT_LITERAL = 20_000
# A key uses the largest width that fits its literal. Having few widths limits the passes over each text.
_WIDTHS = (8, 4, 2, 1, 0)


def _pieces(text: Column, width: int) -> Column:
    """Return the distinct hashes of the text's character n-grams of the given width."""
    ngrams = (
        regexp_extract_all(text, lit(f"(?s)(?=(.{{{width}}}))."), 1)
        if width
        else array(lit(""))
    )
    return array_distinct(transform(ngrams, lambda ngram: xxhash64(ngram)))


def _index(rules: DataFrame) -> DataFrame:
    """Return each ``rule`` with its most selective join ``key`` and that key's ``width``.

    When ranking keys, one extra character is worth as much as being shared by a quarter as many rules.
    """
    literal = col("literal")
    widest_ngrams = coalesce(
        *(
            when(
                length(literal) >= width,
                struct(
                    lit(width).alias("width"), _pieces(literal, width).alias("keys")
                ),
            )
            for width in _WIDTHS
        )
    )
    ngrams = rules.withColumn(
        "literal", explode(array_distinct("literals"))
    ).withColumn("cut", widest_ngrams)
    candidate_keys = materialize(
        ngrams.select("rule", "literals", "cut.width", explode("cut.keys").alias("key"))
    )
    with_counts = join_aggregate(
        candidate_keys, candidate_keys.groupBy("key").count(), ["key"]
    )
    order_by = [col("width") == 0, expr("count / pow(4, width)"), "key"]
    return materialize(
        first_per_key(with_counts, ["rule", "literals"], order_by).select(
            "rule", "key", "width"
        )
    )


def with_candidate_rules(
    files: DataFrame, text: Column, rules: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: a sorted array of every ``rule`` whose ``literals`` all occur in the file's text.

    The array may include false positives. ``files`` must have one row per ``file_id``. A rule may have
    several rows, and is a candidate if any of them matches.
    """
    index = _index(rules)
    width_counts = dict(index.groupBy("width").count().collect())
    if width_counts.get(0, 0) > MAX_RULES_WITHOUT_LITERAL:
        raise InputError(
            f"Of so many rules, at most {MAX_RULES_WITHOUT_LITERAL} may lack a piece of plain text."
        )
    keys = let(
        text,
        lambda value: concat(
            *(_pieces(value, width) for width in sorted(width_counts) or [0])
        ),
    )
    joined = files.select("file_id", explode(keys).alias("key")).join(index, "key")
    candidates = joined.groupBy("file_id").agg(
        sort_array(collect_set("rule")).alias(output_col)
    )
    return files.join(candidates, "file_id", "left").withColumn(
        output_col, coalesce(output_col, array())
    )
