"""Numeric expressions: French amounts and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The first run of digits and commas in an amount text such as "-1005,00 €".
AMOUNT_RUN = r"(?U)[\d,]+"


# Thousands in groups of three, with white space or a point between them.
GROUPING = r"(?U)(?<=\d)[\s.](?=\d{3}(?!\d))"


def parse_french_amount(text: Column, scale: int = 4, grouped: bool = False) -> Column:
    """Unsigned amount from broker text: first run of digits and commas, comma as point.

    The sign is dropped, and grouping spaces end the run, so "1 234,56" reads
    as 1 unless ``grouped`` joins the groups first.  Text without digits, or a run
    that is not a number, gives NULL.
    """
    if grouped:
        text = F.regexp_replace(text, GROUPING, "")
    run = F.regexp_extract(text, AMOUNT_RUN, 0)
    has_digit = run.rlike(r"(?U)\d")
    return F.when(has_digit, F.translate(run, ",", ".").try_cast(f"decimal(18,{scale})"))


def parse_fee(text: Column, grouped: bool = False) -> Column:
    """Fee from broker text: an empty field is 0, otherwise as ``parse_french_amount``."""
    return F.when(F.trim(text) == "", F.lit(0).cast("decimal(18,2)")).otherwise(
        parse_french_amount(text, 2, grouped))


def is_integer_text(text: Column) -> Column:
    """True when the text is an optionally signed run of ASCII digits."""
    return text.rlike(r"^[+-]?[0-9]+$")
