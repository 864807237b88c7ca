"""Column expressions shared by the flatteners, metrics and exporters.

All of these are built from native Spark functions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Defaults the dashboard uses for a missing dimension; the two spellings
# differ in case on purpose and must stay exactly as written.
DEFAULT_CATEGORY = "Not Set"
DEFAULT_DEPARTMENT = "Not set"

AMOUNT = T.DecimalType(38, 12)

_DAY_SHAPE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_of(text: Column | str) -> Column:
    """The calendar day written in the first ten characters of ``text``.

    The text is cut before it is parsed, so no time-zone shift applies
    (``2024-03-01T23:30:00-08:00`` stays on 03-01).  Anything that is not a
    real ``yyyy-MM-dd`` day (``03/01/2024``, ``2024-13-45``, ``n/a``, NULL)
    gives NULL.
    """
    head = F.substring(_col(text), 1, 10)
    return F.when(head.rlike(_DAY_SHAPE), F.try_to_date(head, "yyyy-MM-dd"))


def is_valid_day(text: Column | str) -> Column:
    """True when ``day_of(text)`` is a date; false for NULL or malformed text."""
    return F.coalesce(day_of(text).isNotNull(), F.lit(False))


def name_or(ref: Column | str, default: str) -> Column:
    """The ``name`` of a reference struct, or ``default`` when it or its name is NULL."""
    return F.coalesce(_col(ref).getField("name"), F.lit(default))


def is_true(flag: Column | str) -> Column:
    """True only for a true flag; NULL counts as false."""
    return _col(flag).eqNullSafe(F.lit(True))


def open_amount(quantity: Column | str, shipped: Column | str, unit_price: Column | str,
                closed: Column | str) -> Column:
    """Unshipped value of an order line: 0 once the order is closed.

    Over-shipped lines give a negative amount, which is kept.  A NULL operand
    on an open line gives NULL; a NULL ``closed`` counts as open.
    """
    backlog = (_col(quantity) - _col(shipped)) * _col(unit_price)
    return F.when(is_true(closed), F.lit(0).cast(AMOUNT)).otherwise(backlog).cast(AMOUNT)


def is_open(closed: Column | str) -> Column:
    """1 for an open work order (closed false, NULL or absent), 0 for a closed one."""
    return F.when(is_true(closed), F.lit(0)).otherwise(F.lit(1)).cast("int")


def round_half_up(value: Column | str, scale: int) -> Column:
    """Round a decimal half away from zero and type it ``DECIMAL(38, scale)``."""
    return F.round(_col(value), scale).cast(T.DecimalType(38, scale))


def json_string(text: Column | str) -> Column:
    """``text`` as a JSON string literal (``null`` for NULL).

    Only the quote, the backslash and control characters are escaped; other
    characters stay as they are, so the byte size is that of the UTF-8 text.
    """
    wrapped = F.to_json(F.array(_col(text)))
    return wrapped.substr(F.lit(2), F.length(wrapped) - 2)


def plain_number(value: Column | str, scale: int) -> Column:
    """A number in plain decimal notation with exactly ``scale`` decimals."""
    if scale == 0:
        return _col(value).cast("decimal(38,0)").cast("string")
    return _col(value).cast(T.DecimalType(38, scale)).cast("string")
