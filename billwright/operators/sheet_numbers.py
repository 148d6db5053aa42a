"""Assign each sheet, in order, the first free numbered name, without collecting all colliding sheets in one task.

Sheets that request the same name form a *group*, which is assigned the numbers 0 (no suffix), 1, 2 and so on.
A number is *reserved* from the ``turn`` of the first sheet that requests it explicitly, as 'A_7' does in group 'A'.
The group *skips* a number that is already reserved when it is reached. A sheet's number is therefore its position
in the group plus the preceding skips, and both are running totals.

Whether a number is skipped depends on the preceding skip count. The numbers are split into slices that are scanned
in parallel from estimates of that count, and the estimates are refined by fixed-point iteration until every slice
starts with the count at which the previous one ended.

A name assigned in one group can only collide with requested names that have more suffixes, so groups are processed
in order of suffix *depth*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    element_at,
    expr,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    posexplode,
    regexp_count,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
)

from billwright.functions.columns import typed_literal, let
from billwright.functions.sheet_names import (
    ITEMS_SUFFIX,
    add_number_suffix,
    strip_suffixes,
)
from billwright.operators.grouping import join_aggregate, running_total, union_all
from billwright.sources.storage import materialize

NUMBERS_PER_SLICE = 2**14

_REQUESTED_NAME_KEY = ["workbook_id", "wanted"]
_SLICE_KEY = [*_REQUESTED_NAME_KEY, "slice"]
# Offsets from the estimate at which a slice is also scanned, so that a better estimate can be interpolated.
_DEVIATIONS = sorted({sign * 4**power for sign in (-1, 0, 1) for power in range(21)})


def _suffix_depth() -> Column:
    suffixes = substr("wanted", length(strip_suffixes("wanted")) + 1)
    return regexp_count(suffixes, lit("_"))


def _skips_after(skips_before: Column) -> Column:
    """Return the skip count at the end of a slice, given the count at its start.

    A number's ``lead`` is the number minus the count of sheets that precede its reservation.
    """
    return aggregate(
        "numbers.lead",
        skips_before,
        lambda skips, lead: skips + (skips <= lead).cast("long"),
    )


def _interpolate_slice_end(samples: Column, start: Column) -> Column:
    """Return a slice's final skip count from ``start``: exact if sampled, otherwise linearly interpolated."""

    def interpolate(index: Column) -> Column:
        low = samples[index]
        high = get(samples, index + 1)
        delta = floor(
            (high.end - low.end) * ((start - low.start) / (high.start - low.start))
        )
        return low.end + coalesce(delta, lit(0))

    return let(
        size(F.filter(samples, lambda sample: sample.start <= start)) - 1, interpolate
    )


def _corrected(slices: DataFrame, guesses: DataFrame) -> DataFrame:
    """Refine the estimated ``skips`` before each slice. A group's first incorrect estimate always becomes exact."""
    starts = array_distinct(
        transform(
            typed_literal(_DEVIATIONS, "array<long>"),
            lambda deviation: least(
                greatest(col("skips") + deviation, lit(0)), expr("numbers[0].number")
            ),
        )
    )
    samples = transform(
        starts,
        lambda start: struct(start.alias("start"), _skips_after(start).alias("end")),
    )
    sampled = slices.join(guesses, _SLICE_KEY).select(
        *_SLICE_KEY, "skips", samples.alias("walks")
    )

    def append_slice_end(acc: Column, current_slice: Column) -> Column:
        return array_append(
            acc, _interpolate_slice_end(current_slice.walks, element_at(acc, -1))
        )

    groups = sampled.groupBy(_REQUESTED_NAME_KEY).agg(
        sort_array(collect_list(struct("slice", "skips", "walks"))).alias("all")
    )
    refined = arrays_zip(
        "all", aggregate("all", expr("array(0L)"), append_slice_end).alias("better")
    )
    return (
        groups.select(*_REQUESTED_NAME_KEY, inline(refined))
        .where("all IS NOT NULL")
        .selectExpr(
            *_REQUESTED_NAME_KEY,
            "all.slice",
            "better AS skips",
            "better != all.skips AS moved",
        )
    )


def _find_skipped_numbers(reservations: DataFrame, numbers_per_slice: int) -> DataFrame:
    """Return each skipped ``number`` with the position (``place``) of the first sheet that must skip it."""
    slices = materialize(
        reservations.groupBy(
            *_REQUESTED_NAME_KEY, expr(f"number DIV {numbers_per_slice} AS slice")
        ).agg(
            sort_array(
                collect_list(expr("struct(number, number - place AS lead)"))
            ).alias("numbers")
        )
    )
    guesses = slices.selectExpr(*_SLICE_KEY, "0L AS skips", "slice > 0 AS moved")
    while not guesses.where("moved").isEmpty():
        guesses = materialize(_corrected(slices, guesses))

    def mark_skipped(acc: Column, lead: Column) -> Column:
        is_skipped = (acc.skips <= lead).cast("long")
        marks = concat(acc.marks, is_skipped.cast("string"))
        return struct((acc.skips + is_skipped).alias("skips"), marks.alias("marks"))

    scan_result = aggregate(
        "numbers.lead", struct("skips", lit("").alias("marks")), mark_skipped
    )
    marked = slices.join(guesses, _SLICE_KEY).withColumn(
        "marks", split(scan_result.marks, "")
    )
    skipped = posexplode(
        expr("filter(numbers.number, (number, at) -> marks[at] = '1')")
    ).alias("more", "number")
    return marked.select(*_REQUESTED_NAME_KEY, "skips", skipped).selectExpr(
        *_REQUESTED_NAME_KEY, "number", "number - skips - more AS place"
    )


def _allocate_names(
    claims: DataFrame, reservations: DataFrame, numbers_per_slice: int
) -> DataFrame:
    """Add the allocated ``name`` to each claim. A reservation with a null ``turn`` precedes all claims."""
    events = union_all(
        claims.withColumn("is_claim", lit(1)),
        reservations.withColumn("is_claim", lit(0)),
    )
    ranked = materialize(
        running_total(events, _REQUESTED_NAME_KEY, ["turn"], {"place": "is_claim"})
    )
    upper_bounds = ranked.groupBy(_REQUESTED_NAME_KEY).agg(
        (count("*") * F.max("is_claim")).alias("reach")
    )
    reachable = join_aggregate(
        ranked.where("is_claim = 0"), upper_bounds, _REQUESTED_NAME_KEY
    ).where("number < reach")
    skipped = _find_skipped_numbers(reachable, numbers_per_slice).withColumn(
        "is_claim", lit(0)
    )
    combined = union_all(ranked.where("is_claim = 1"), skipped).withColumn(
        "is_skip", expr("1 - is_claim")
    )
    allocated = running_total(
        combined,
        _REQUESTED_NAME_KEY,
        ["place", "is_claim", "number"],
        {"skips": "is_skip"},
    ).where("is_claim = 1")
    return allocated.select(
        *claims.columns,
        add_number_suffix("wanted", expr("place + skips")).alias("name"),
    )


def claim_names(
    sheets: DataFrame, numbers_per_slice: int = NUMBERS_PER_SLICE
) -> DataFrame:
    """Add ``summary_sheet`` and ``items_sheet``, allocating names in ``first_record_id`` order."""
    pending = sheets.selectExpr(
        "workbook_id",
        "clean_name AS wanted",
        "first_record_id AS turn",
        "has_items",
        "false AS is_detail",
    )
    digits = regexp_extract("wanted", r"_([1-9][0-9]{0,17})\z", 1)
    stem = left("wanted", length("wanted") - length(digits) - 1)
    reservations = materialize(
        pending.where(digits != "")
        .groupBy(
            "workbook_id", stem.alias("wanted"), digits.cast("long").alias("number")
        )
        .agg(F.min("turn").alias("turn"))
    )
    allocations = [pending.limit(0).withColumn("name", col("wanted"))]
    while (depth := pending.agg(F.min(_suffix_depth())).first()[0]) is not None:
        at_depth = _suffix_depth() == depth
        named = materialize(
            _allocate_names(
                pending.where(at_depth), reservations.where(at_depth), numbers_per_slice
            )
        )
        detail_claims = named.where("has_items AND NOT is_detail").withColumns(
            {
                "wanted": concat("name", lit(ITEMS_SUFFIX)),
                "is_detail": lit(True),
            }
        )
        pending = pending.where(~at_depth).unionByName(detail_claims.drop("name"))
        new_reservations = named.where("name != wanted").selectExpr(
            "workbook_id", "name AS wanted", "0L AS number"
        )
        reservations = union_all(reservations, new_reservations)
        allocations.append(named)
    names = (
        union_all(*allocations)
        .groupBy(col("turn").alias("first_record_id"))
        .agg(
            expr("max(if(is_detail, NULL, name)) AS summary_sheet"),
            expr("max(if(is_detail, name, NULL)) AS items_sheet"),
        )
    )
    return sheets.join(names, "first_record_id")
