"""Text predicates and normalisations used by the cleaning rules and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin-1 letters folded by ``fold_accents`` and their plain letters,
# position by position: lower case first, then the capitals.
ACCENTED = "áàâãäéèêëíìîïóòôõöúùûüçñ" "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ"
UNACCENTED = "aaaaaeeeeiiiiooooouuuucn" "AAAAAEEEEIIIIOOOOOUUUUCN"

# Trailing words of a legal name that only state the company type.
LEGAL_SUFFIX_WORDS = ("LTDA", "ME", "EPP", "EIRELI", "SA")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_digits(c: Column | str, n: int) -> Column:
    """True when the text is exactly ``n`` ASCII digits; NULL for NULL.

    ``\\A`` and ``\\z`` anchor the whole string: Java's ``$`` would also accept
    a final newline.
    """
    return _col(c).rlike(rf"\A[0-9]{{{n}}}\z")


def all_digits(c: Column | str) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return _col(c).rlike(r"\A[0-9]+\z")


def fold_accents(c: Column | str, accented: str = ACCENTED, plain: str = UNACCENTED) -> Column:
    """Replace each accented letter by its plain letter; other characters stay.

    The two maps are parameters so that another character map can be applied.
    """
    return F.translate(_col(c), accented, plain)


def decimal_comma_number(c: Column | str) -> Column:
    """Parse a decimal-comma amount such as ``1866,75`` or ``-1,00`` as a double.

    Every comma becomes a dot; the result must then be a plain signed decimal,
    so thousands separators (``1.000,50``), ``N/D``, exponents or ``Infinity``
    give NULL instead of failing the job.
    """
    dotted = F.replace(_col(c), F.lit(","), F.lit("."))
    return F.when(dotted.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), dotted.try_cast("double"))


def state_of(c: Column | str = "uf") -> Column:
    """The state a row belongs to in reports: ``uf`` upper-cased, not trimmed."""
    return F.upper(_col(c))


def code_list(c: Column | str) -> Column:
    """Split a comma-separated code list into distinct trimmed, non-empty codes.

    NULL gives an empty array, so exploding it yields no row.
    """
    pieces = F.transform(F.split(F.coalesce(_col(c), F.lit("")), ","), lambda p: F.trim(p))
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def email_domain(c: Column | str) -> Column:
    """Domain of an e-mail address: the text after its last ``@``, trimmed and
    lower-cased.  NULL when the address has no ``@`` or the domain is empty."""
    e = _col(c)
    domain = F.lower(F.trim(F.substring_index(e, "@", -1)))
    return F.when(e.contains("@") & (domain != F.lit("")), domain)


def has_valid_email(c: Column | str) -> Column:
    """Exactly one ``@``, text on both sides and no white space."""
    return F.coalesce(_col(c).rlike(r"\A[^@\s]+@[^@\s]+\z"), F.lit(False))


def normalised_company_name(c: Column | str) -> Column:
    """Key under which legal names that differ only in form compare equal.

    Upper-cases, folds accents, deletes ``.`` and ``/``, turns every other
    character outside ``A-Z0-9`` into a space, collapses spaces, trims, and
    strips trailing company-type words (``LTDA``, ``ME``, ``EPP``, ``EIRELI``,
    ``SA``) repeatedly.  An empty result becomes NULL.
    """
    s = fold_accents(F.upper(_col(c)))
    s = F.regexp_replace(s, r"[./]", "")
    s = F.regexp_replace(s, r"[^A-Z0-9]", " ")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    words = "|".join(LEGAL_SUFFIX_WORDS)
    s = F.regexp_replace(s, rf"(^| )(({words})( |$))+$", "")
    return F.when(s != F.lit(""), s)


def edit_distance(a: Column | str, b: Column | str) -> Column:
    """The fewest edits that turn one text into the other, an edit inserting,
    deleting or replacing a character or swapping two neighbouring ones; no
    character is edited twice.

    The table of distances is filled row by row, keeping the last two rows.
    Meant for pairs that a cheaper test has left.
    """
    x, y = F.split(_col(a), ""), F.split(_col(b), "")
    columns = F.when(F.length(_col(b)) > 0, F.sequence(F.lit(1), F.length(_col(b)))).otherwise(F.array().cast("array<int>"))
    rows = F.when(F.length(_col(a)) > 0, F.sequence(F.lit(1), F.length(_col(a)))).otherwise(F.array().cast("array<int>"))

    def at(cells: Column, i: Column) -> Column:
        return F.get(cells, i)

    def next_row(state: Column, i: Column) -> Column:
        before, last = state["before"], state["last"]

        def cell(row: Column, j: Column) -> Column:
            changed = F.when(at(x, i - 1) == at(y, j - 1), 0).otherwise(1)
            swapped = F.when((i > 1) & (j > 1) & (at(x, i - 1) == at(y, j - 2)) & (at(x, i - 2) == at(y, j - 1)), at(before, j - 2) + 1)
            return F.concat(row, F.array(F.least(at(last, j) + 1, at(row, j - 1) + 1, at(last, j - 1) + changed, swapped)))

        return F.struct(last.alias("before"), F.aggregate(columns, F.array(i), cell).alias("last"))

    first = F.concat(F.array(F.lit(0)), columns)
    return F.aggregate(rows, F.struct(first.alias("before"), first.alias("last")), next_row, lambda s: F.element_at(s["last"], -1))
