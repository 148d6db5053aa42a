"""Parsing and exact arithmetic for invoice amounts."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    concat,
    concat_ws,
    expr,
    get,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rpad,
    sequence,
    size,
    split_part,
    struct,
    substr,
    transform,
    translate,
    when,
)

from billwright.functions.columns import ColumnOrName, as_column, let
from billwright.functions.text import WHITE_SPACE, matches

AMOUNT_TYPE = "decimal(18,4)"
SUM_TYPE = "decimal(28,4)"

_UNSIGNED_AMOUNT_PATTERN = (
    r"[€£$]?(?:[0-9]{1,9}|[0-9]{1,3}(?:,[0-9]{3}){1,2})(?:\.[0-9]{1,4})?%?"
)
_PLAIN_AMOUNT_PATTERN = r"\A[0-9]{1,9}(?:\.[0-9]{1,4})?\z"
_NUMBER_PATTERN = r"\A\d+(?:\.\d+)?\z"
_SHORT_NUMBER_PATTERN = r"\A[0-9]{1,12}(?:\.[0-9]{1,6})?\z"

# Numbers that exceed the decimal precision are multiplied in limbs (digit groups) of this many digits.
_LIMB_DIGITS = 4
_LIMB_BASE = 10**_LIMB_DIGITS

# Non-ASCII Unicode decimal digits and their ASCII equivalents.
_NON_ASCII_DIGITS = "".join(filter(str.isdecimal, map(chr, range(0x80, 0x20000))))
_NON_ASCII_DIGIT_VALUES = "".join(
    str(unicodedata.decimal(digit)) for digit in _NON_ASCII_DIGITS
)


def to_ascii_digits(text: ColumnOrName) -> Column:
    """Replace Unicode decimal digits with ASCII 0-9."""
    return translate(text, _NON_ASCII_DIGITS, _NON_ASCII_DIGIT_VALUES)


def parse_amount(value: ColumnOrName) -> Column:
    """Parse an amount such as '€1,234.50', '(12.00)' or '23%' as a decimal. Return null if invalid.

    A valid amount has at most nine integer digits and four decimal places.
    """
    is_amount = matches(
        value,
        rf"\A\s*+(?:-?{_UNSIGNED_AMOUNT_PATTERN}|\({_UNSIGNED_AMOUNT_PATTERN}\))\s*+\z",
    )
    plain_amount = when(matches(value, _PLAIN_AMOUNT_PATTERN), as_column(value))
    return plain_amount.when(
        is_amount, translate(value, "(€£$,%)" + WHITE_SPACE, "-")
    ).cast(AMOUNT_TYPE)


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum the non-null amounts in a group, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(SUM_TYPE)


def _split_into_limbs(number: Column) -> Column:
    """Split a number into ``limbs``, least significant first. ``fraction`` counts the fractional limbs (at least 1)."""
    integer, fraction = (split_part(number, lit("."), lit(part)) for part in (1, 2))
    fraction_limbs = (length(fraction) / _LIMB_DIGITS).cast("int") + 1
    digits = to_ascii_digits(
        concat(integer, rpad(fraction, fraction_limbs * _LIMB_DIGITS, "0"))
    )
    reversed_chunks = regexp_extract_all(
        reverse(digits), lit(f".{{1,{_LIMB_DIGITS}}}"), 0
    )
    limbs = transform(reversed_chunks, lambda chunk: reverse(chunk).cast("long"))
    return struct(limbs.alias("limbs"), fraction_limbs.alias("fraction"))


def _long_multiply(left: Column, right: Column) -> Column:
    """Multiply arbitrary-precision numbers using long multiplication, rounding to two decimal places."""

    def multiply_limbs(pair: Column) -> Column:
        left_limbs = pair[0].limbs
        right_limbs = pair[1].limbs
        fraction_limbs = pair[0].fraction + pair[1].fraction

        def accumulate_limb(state: Column, position: Column) -> Column:
            rounding_offset = when(
                position == fraction_limbs - 1, _LIMB_BASE // 200
            ).otherwise(0)
            left_indices = sequence(
                greatest(position - size(right_limbs), lit(0)),
                least(position, size(left_limbs) - 1),
            )
            total = aggregate(
                left_indices,
                state.carry + rounding_offset,
                lambda acc, i: acc
                + left_limbs[i] * coalesce(get(right_limbs, position - i), lit(0)),
            )
            return let(
                total,
                lambda limb_sum: struct(
                    call_function("div", limb_sum, lit(_LIMB_BASE)).alias("carry"),
                    concat(
                        lpad((limb_sum % _LIMB_BASE).cast("string"), _LIMB_DIGITS, "0"),
                        state.digits,
                    ).alias("digits"),
                ),
            )

        def format_decimal(state: Column) -> Column:
            integer_length = length(state.digits) - fraction_limbs * _LIMB_DIGITS
            formatted = concat_ws(
                ".",
                F.left(state.digits, integer_length),
                substr(state.digits, integer_length + 1, lit(2)),
            )
            return regexp_replace(formatted, r"\A0+(?=[0-9])", "")

        positions = sequence(lit(0), size(left_limbs) + size(right_limbs) - 1)
        return aggregate(
            positions,
            expr("named_struct('carry', 0L, 'digits', '')"),
            accumulate_limb,
            format_decimal,
        )

    return let(transform(array(left, right), _split_into_limbs), multiply_limbs)


def rounded_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two unsigned numeric strings exactly and round half up to two decimal places.

    Return a string, omitting the second decimal place if it is zero: '45.0', '45.5', '45.25'.
    Return null unless both inputs are numeric.
    """
    left, right = as_column(left), as_column(right)
    decimal_product = F.round(
        left.try_cast("decimal(18,6)") * right.try_cast("decimal(18,6)"), 2
    ).cast("string")
    both_fit_decimal = matches(left, _SHORT_NUMBER_PATTERN) & matches(
        right, _SHORT_NUMBER_PATTERN
    )
    both_numeric = matches(left, _NUMBER_PATTERN) & matches(right, _NUMBER_PATTERN)
    product = when(both_fit_decimal, decimal_product).when(
        both_numeric, _long_multiply(left, right)
    )
    return regexp_replace(product, r"0\z", "")
