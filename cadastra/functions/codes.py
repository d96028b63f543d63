"""Registry code semantics: status descriptions and establishment check digits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastra.functions.text import fixed_digits
from cadastra.tables import STATUS_DESCRIPTIONS, STATUS_OTHERWISE

# Weights of the registry's modulo-11 check: the first digit is computed over
# the 12 digits of root and number, the second over those and the first digit.
FIRST_DIGIT_WEIGHTS = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
SECOND_DIGIT_WEIGHTS = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)


def status_description(c: Column | str, descriptions: dict[int, str] | None = None,
                       otherwise: str = STATUS_OTHERWISE) -> Column:
    """Describe a registration status; unknown values read as ``otherwise``."""
    col = F.col(c) if isinstance(c, str) else c
    mapping = STATUS_DESCRIPTIONS if descriptions is None else descriptions
    expr = None
    for code, text in mapping.items():
        expr = (F.when(col == F.lit(code), F.lit(text)) if expr is None
                else expr.when(col == F.lit(code), F.lit(text)))
    return expr.otherwise(F.lit(otherwise))


def _mod11_digit(digits: Column, weights: tuple[int, ...]) -> Column:
    """0 when the weighted digit sum leaves a remainder below 2 modulo 11,
    else 11 minus the remainder, written as ((11 - r) mod 11) mod 10."""
    products = F.zip_with(digits, F.array(*[F.lit(w) for w in weights]), lambda d, w: d * w)
    total = F.aggregate(products, F.lit(0), lambda acc, x: acc + x)
    return F.pmod(F.pmod(F.lit(11) - F.pmod(total, F.lit(11)), F.lit(11)), F.lit(10))


def check_digits(root: Column | str, number: Column | str) -> Column:
    """The two check digits of an 8-digit root and 4-digit establishment number.

    NULL unless both parts are exactly 8 and 4 ASCII digits.  The digits are
    an array and the weighted sums array folds, which keeps the expression
    small wherever the optimizer copies it (a filter on the result is pushed
    below the projection that computes it).
    """
    r = F.col(root) if isinstance(root, str) else root
    n = F.col(number) if isinstance(number, str) else number
    valid = fixed_digits(r, 8) & fixed_digits(n, 4)
    digits = F.transform(F.split(F.concat(r, n), ""), lambda c: F.ascii(c) - F.lit(48))
    first = _mod11_digit(digits, FIRST_DIGIT_WEIGHTS)
    second = _mod11_digit(F.concat(digits, F.array(first)), SECOND_DIGIT_WEIGHTS)
    return F.when(valid, F.concat(first.cast("string"), second.cast("string")))
