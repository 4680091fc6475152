"""Inbox records that the store refuses, with the place and the rule, so that files can be repaired.

Plan shape: every file is parsed and checked in its own row. Only labels long enough to
break the limit of the clean payee go through the payee join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.functions.numbers import is_integer_text, parse_french_amount
from foyer.operators.cleaning import clean_labels
from foyer.session import saved
from foyer.sources import broker, ofx

# What the store's columns hold: characters of a text, and the first amount that is too large.
LONGEST_TEXT, LONGEST_CLEAN_PAYEE = 256, 128
TOO_LARGE_STATEMENT, TOO_LARGE_EXPORT = 100_000_000, 1_000_000
# Upper-casing can make a text up to three times as long.
SHORTEST_SUSPECT = LONGEST_CLEAN_PAYEE // 3


def _broken(*rules: tuple[str, Column, Column]) -> Column:
    """The rules whose condition holds, as an array of ``rule, value``."""
    return F.array_compact(F.array(*[F.when(F.coalesce(bad, F.lit(False)), F.struct(
        F.lit(rule).alias("rule"), value.cast("string").alias("value"))) for rule, bad, value in rules]))


def _listed(rows: DataFrame, position: Column, broken: Column) -> DataFrame:
    return rows.select("path", position.cast("int").alias("position"), F.explode(broken).alias("b")).select(
        "path", "position", "b.rule", "b.value")


def statement_rejects(files: DataFrame, payee_rules: DataFrame) -> DataFrame:
    """Refused records of parsed statement files."""
    text = F.col("content").cast("string")
    valid = F.is_valid_utf8(text)
    balance = F.get(F.filter(F.transform("blocks", lambda b: b["balance_text"]), lambda v: v.isNotNull()
                             & v.try_cast(ofx.AMOUNT).isNull()), F.lit(0))
    whole = _listed(files, F.lit(0), _broken(
        ("encoding", ~valid, F.lit(None)), ("truncated", valid & F.col("blocks").isNull(), F.right(text, F.lit(80))),
        ("balance", balance.isNotNull(), balance)))
    records = files.select("path", F.posexplode(F.flatten(F.transform("blocks", lambda b: b["transactions"]))).alias(
        "i", "t")).select("path", (F.col("i") + 1).alias("position"), "t.*")
    single = _listed(records, F.col("position"), _broken(
        ("id", F.col("fitid").try_cast("bigint").isNull(), F.col("fitid")),
        ("date", F.col("dtposted").isNotNull() & F.col("date").isNull(), F.col("dtposted")),
        ("amount", F.col("amount").isNull() | (F.abs("amount") >= TOO_LARGE_STATEMENT), F.col("trnamt")),
        ("payee", F.length("payee") > LONGEST_TEXT, F.col("payee")),
        ("memo", F.length("memo") > LONGEST_TEXT, F.col("memo"))))
    suspects = records.filter(F.length("payee") > SHORTEST_SUSPECT).select("path", "position", "payee")
    too_long = clean_labels(suspects, payee_rules).filter(F.length("clean_payee") > LONGEST_CLEAN_PAYEE)
    cleaned = suspects.join(too_long, ["payee"]).select(
        "path", "position", F.lit("clean_payee").alias("rule"), F.col("clean_payee").alias("value"))
    return whole.unionByName(single).unionByName(cleaned)


def export_rejects(files: DataFrame) -> DataFrame:
    """Refused records of parsed broker exports; rows without an ISIN aren't checked."""
    third_line = F.try_element_at(F.split(F.col("content").cast("string"), "\n"), F.lit(broker.ACCOUNT_LINE))
    whole = _listed(files, F.lit(0), _broken(
        ("encoding", ~F.col("valid_utf8"), F.lit(None)),
        ("account", F.col("valid_utf8") & F.col("account_id").isNull(), F.regexp_replace(third_line, "\r$", ""))))
    records = broker.export_rows(files).filter(F.coalesce("isin", F.lit("")) != "")
    amount = parse_french_amount(F.col("montant_net"), 4)
    is_date = F.coalesce(F.col("date").rlike(broker.ISO_DATE), F.lit(False)) & F.try_to_date(
        "date", "yyyy-MM-dd").isNotNull()
    is_quantity = F.coalesce(is_integer_text(F.col("quantite")), F.lit(False)) & F.col(
        "quantite").try_cast("int").isNotNull()
    return whole.unionByName(_listed(records, F.col("line"), _broken(
        ("date", ~is_date, F.col("date")), ("quantity", ~is_quantity, F.col("quantite")),
        ("amount", amount.isNull() | (amount >= TOO_LARGE_EXPORT), F.col("montant_net")))))


def inbox_rejects(landed: DataFrame, payee_rules: DataFrame) -> DataFrame:
    """One row per inbox file, position and broken rule: ``path, position, rule, value``.

    Position 0 is the whole file; others count a statement's transactions or name an
    export's line. A file that can't be read as text, or a statement that breaks off,
    gets that one rule alone. ``value`` is the offending text, NULL where it is missing
    or can't be shown. Every file whose load fails has a row.
    """
    return statement_rejects(saved(ofx.parsed_statements(landed), "parsed"), payee_rules).unionByName(
        export_rejects(saved(broker.parsed_exports(landed), "parsed")))
