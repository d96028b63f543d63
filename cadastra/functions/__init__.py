"""``Column -> Column`` helpers built from Spark's own expressions.

Every helper stays inside whole-stage code generation: no Python runs per row.
"""

from cadastra.functions.codes import check_digits, status_description
from cadastra.functions.dates import compact_date, days_between, month_label
from cadastra.functions.text import (
    ACCENTED,
    UNACCENTED,
    all_digits,
    code_list,
    decimal_comma_number,
    edit_distance,
    email_domain,
    fixed_digits,
    fold_accents,
    has_valid_email,
    normalised_company_name,
    state_of,
)

__all__ = [
    "ACCENTED",
    "UNACCENTED",
    "all_digits",
    "check_digits",
    "code_list",
    "compact_date",
    "days_between",
    "decimal_comma_number",
    "edit_distance",
    "email_domain",
    "fixed_digits",
    "fold_accents",
    "has_valid_email",
    "month_label",
    "normalised_company_name",
    "state_of",
    "status_description",
]
