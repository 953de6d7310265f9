"""Native column expressions used by the basket and prompt steps.

All of them stay inside Spark's code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_leading_zeros(c: ColumnOrName) -> Column:
    """Remove every leading '0': '00120' -> '120', '000' -> '', NULL -> NULL.

    Nothing else changes: '0 12' -> ' 12' and ' 012' stays ' 012'. Article numbers
    are compared as text, never as numbers.
    """
    return F.ltrim(_col(c), F.lit("0"))


# Escapes applied inside a quoted item, in this order (backslash first), so that
# the printed list reads like a Python list literal.
_ESCAPES = [("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")]


def python_string_literal(c: ColumnOrName) -> Column:
    """Print a text value the way Python's ``repr`` prints a ``str``; NULL prints None.

    Double quotes are used when the text has a single quote and no double quote;
    otherwise single quotes, with inner single quotes escaped. Backslash, newline,
    carriage return and tab are escaped; every other character is kept.
    """
    x = _col(c)
    esc = x
    for src, dst in _ESCAPES:
        esc = F.replace(esc, F.lit(src), F.lit(dst))
    use_double = x.contains("'") & ~x.contains('"')
    return (
        F.when(x.isNull(), F.lit("None"))
        .when(use_double, F.concat(F.lit('"'), esc, F.lit('"')))
        .otherwise(F.concat(F.lit("'"), F.replace(esc, F.lit("'"), F.lit("\\'")), F.lit("'")))
    )


def render_item_list(items: ColumnOrName) -> Column:
    """Print an array of names as a Python list: ``['milk', "baker's yeast", None]``."""
    body = F.array_join(F.transform(_col(items), python_string_literal), ", ")
    return F.concat(F.lit("["), F.coalesce(body, F.lit("")), F.lit("]"))


def fill_template(template: ColumnOrName, items_text: ColumnOrName, n_extra: ColumnOrName) -> Column:
    """Replace ``{n_extra}`` and then ``{items}`` in the template.

    ``{n_extra}`` goes first so braces inside product names are never read as
    placeholders.
    """
    t = F.replace(_col(template), F.lit("{n_extra}"), _col(n_extra).cast("string"))
    return F.replace(t, F.lit("{items}"), _col(items_text))


def digest_reply(system: ColumnOrName, user: ColumnOrName) -> Column:
    """The reply of :class:`offerchef.models.DigestModel`, as a column expression.

    Used to check staged replies without calling a model.
    """
    return F.concat(
        F.lit("stub:"), F.md5(F.concat(_col(system), F.lit("\n"), _col(user)).cast("binary"))
    )


def code_point_length(c: ColumnOrName) -> Column:
    """Length in Unicode code points (Spark's ``char_length`` counts code points)."""
    return F.char_length(_col(c))
