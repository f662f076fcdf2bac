"""Parsing the raw comma-separated export of order lines.

Each line should hold six fields: item id, order id, product id, quantity,
subtotal and unit price. The export is dirty (blank lines, repeated headers,
comment lines, short and long lines, ``N/A`` in number fields, carriage
returns, blanks around commas), so parsing never fails: every line comes out
either as a typed row or with the reason it was set aside.

Everything is a column expression (split, trim, pattern checks, casts), so
parsing runs inside Spark's generated code, line by line, in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import MONEY, ORDER_ITEMS

FIELDS = ORDER_ITEMS.fieldNames()
HEADER_FIRST_FIELD = "order_item_id"

_INT = r"^[+-]?[0-9]+$"
# Money: digits with at most two decimals.
_MONEY = r"^[+-]?[0-9]+(\.[0-9]{0,2})?$"

# Reasons a line is set aside, in the order they are checked.
BLANK, COMMENT, HEADER, FIELD_COUNT, BAD_ID, BAD_NUMBER = (
    "blank", "comment", "header", "field_count", "bad_id", "bad_number",
)


def _strip(c: Column) -> Column:
    return F.trim(c, F.lit(" \t"))


def _fits(text: str, pattern: str, type_name: str) -> Column:
    """Empty, or matching ``pattern`` and within range of ``type_name``."""
    c = F.col(text)
    return (c == "") | (c.rlike(pattern) & c.try_cast(type_name).isNotNull())


def _line_pattern(strict: bool) -> str:
    """One pattern for a whole valid line whose numbers are short enough to fit their types.

    Ids of up to 18 digits always fit a bigint, quantities of up to 9 digits
    an int, and money of up to 16 whole digits a decimal(18,2); a line with
    longer numbers is checked field by field instead.
    """
    blank = r"[ \t]*"
    ident = r"[+-]?[0-9]{1,18}"
    qty = r"[+-]?[0-9]{1,9}"
    cash = r"[+-]?[0-9]{1,16}(\.[0-9]{0,2})?"
    other = r"[^,]*"
    if strict:
        parts = [ident, ident, f"({ident})?", f"({qty})?", f"({cash})?", f"({cash})?"]
    else:
        parts = [ident, ident, other, other, f"({cash})?", other]
    return "^" + ",".join(blank + x + blank for x in parts) + r"\r?$"


def parse_lines(lines: DataFrame, column: str = "line", strict: bool = True) -> DataFrame:
    """The six typed fields, the raw line, ``valid``, and ``reason`` (null for a valid line).

    A trailing carriage return and blanks around fields are ignored, and an
    empty field is null. A line is valid with exactly six fields and integer
    ids. With ``strict`` every other non-empty field must also parse as its
    type (money with at most two decimals); otherwise only the subtotal is
    checked, which is all a revenue total needs.

    Validity is one pattern match over the whole line for the usual case, so
    a filter on it stays cheap even where Spark moves it next to the scan;
    fields are split and trimmed once, in projections above any filter, and
    the reason is worked out only for lines that fail.
    """
    text = F.regexp_replace(F.col(column), "\r$", "")
    split = lines.select(
        F.col(column).alias("raw_line"), text.alias("_text"), F.split(text, ",", -1).alias("_parts")
    )
    fields = split.select(
        "raw_line",
        F.size("_parts").alias("_n"),
        _strip(F.col("_text")).alias("_trimmed"),
        *[_strip(F.get("_parts", i)).alias(f"_f{i}") for i in range(6)],
    )
    ids_ok = (
        F.col("_f0").rlike(_INT) & F.col("_f0").try_cast("bigint").isNotNull()
        & F.col("_f1").rlike(_INT) & F.col("_f1").try_cast("bigint").isNotNull()
    )
    subtotal_ok = _fits("_f4", _MONEY, "decimal(18,2)")
    if strict:
        values_ok = (
            _fits("_f2", _INT, "bigint") & _fits("_f3", _INT, "int") & subtotal_ok
            & _fits("_f5", _MONEY, "decimal(18,2)")
        )
    else:
        values_ok = subtotal_ok
    field_checks = (
        ~F.col("_f0").startswith("#") & (F.lower("_f0") != HEADER_FIRST_FIELD)
        & (F.col("_n") == 6) & ids_ok & values_ok
    )
    quick = F.col("raw_line").rlike(_line_pattern(strict))
    judged = fields.withColumn("valid", quick | F.coalesce(field_checks, F.lit(False)))
    reason = (
        F.when(F.col("valid"), F.lit(None).cast("string"))
        .when(F.col("_trimmed") == "", F.lit(BLANK))
        .when(F.col("_trimmed").startswith("#"), F.lit(COMMENT))
        .when(F.lower("_f0") == HEADER_FIRST_FIELD, F.lit(HEADER))
        .when(F.col("_n") != 6, F.lit(FIELD_COUNT))
        .when(~ids_ok, F.lit(BAD_ID))
        .otherwise(F.lit(BAD_NUMBER))
    )
    types = ["bigint", "bigint", "bigint", "int", MONEY.simpleString(), MONEY.simpleString()]
    typed = [
        F.when(F.col("valid") & (F.col(f"_f{i}") != ""), F.col(f"_f{i}").try_cast(t)).alias(name)
        for i, (t, name) in enumerate(zip(types, FIELDS))
    ]
    return judged.select(*typed, "raw_line", "valid", reason.alias("reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, repeats kept."""
    return parsed.where(F.col("valid")).select(*FIELDS)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Lines set aside, with their reason."""
    return parsed.where(~F.col("valid")).select(F.col("raw_line").alias("line"), "reason")
