"""Broker exports: semicolon-separated operation histories.

Lines 1-4 are a preamble (line 3 carries the 11-digit account number),
line 5 is the header and each later non-empty line is one operation.  Fields
are taken by header name, so column order may vary between files.  Each file
is parsed and checked within its own row, so its content never moves between
tasks; operations are exploded from that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.functions.numbers import is_integer_text, parse_fee, parse_french_amount
from foyer.sources.inbox import inbox_files

# Header names of the columns read, and the output name of each.
COLUMNS = (
    ("Date", "date"),
    ("Opération", "operation"),
    ("Valeur", "valeur"),
    ("ISIN", "isin"),
    ("Quantité", "quantite"),
    ("Montant Net", "montant_net"),
    ("Frais", "frais"),
)
HEADER_LINE = 5
ACCOUNT_LINE = 3
ACCOUNT_NUMBER = r"[0-9]{11}"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _lines(text: Column) -> Column:
    """Lines of a file, without their line-ending CR."""
    return F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


def _rows(lines: Column, header: Column) -> Column:
    """The file's data lines as structs of the columns read, with their line numbers."""
    def row(line: Column, i: Column) -> Column:
        fields = F.split(line, ";")

        def field(name: str) -> Column:
            pos = F.array_position(header, F.lit(name)).cast("int")
            return F.when(pos > 0, F.try_element_at(fields, pos))

        return F.struct((i + 1).cast("int").alias("line"), (line == "").alias("is_empty"),
                        *[field(h).alias(c) for h, c in COLUMNS])

    return F.filter(F.transform(lines, row), lambda r: (r["line"] > HEADER_LINE) & ~r["is_empty"])


def parsed_exports(landed: DataFrame) -> DataFrame:
    """Inbox broker exports, one row each: ``path, modified_at, content, account_id, rows, error``.

    ``rows`` holds the data lines as text (NULL when the file is not valid
    UTF-8).  ``error`` tells why the file fails, or is NULL when it loads: it
    is not valid UTF-8, has no account number on line 3, or a row with an ISIN
    has a Montant Net without digits, a non-integer Quantité or a Date not in
    yyyy-MM-dd.
    """
    lines = F.col("lines")
    account = F.regexp_extract(F.coalesce(F.try_element_at(lines, F.lit(ACCOUNT_LINE)), F.lit("")),
                               ACCOUNT_NUMBER, 0)
    header = F.split(F.coalesce(F.try_element_at(lines, F.lit(HEADER_LINE)), F.lit("")), ";")
    parsed = (inbox_files(landed, "csv")
              .withColumn("lines", F.when(F.col("valid_utf8"), _lines(F.col("text"))))
              .withColumn("header", header)
              .select("path", "modified_at", "content", "valid_utf8",
                      F.when(F.col("valid_utf8") & (account != ""), account.cast("bigint")).alias("account_id"),
                      _rows(lines, F.col("header")).alias("rows")))

    def any_operation(bad) -> Column:
        return F.exists("rows", lambda r: (F.coalesce(r["isin"], F.lit("")) != "") & bad(r))

    row_error = F.concat_ws(
        "; ",
        F.when(any_operation(lambda r: ~F.coalesce(r["date"].rlike(ISO_DATE), F.lit(False))
                             | F.try_to_date(r["date"], "yyyy-MM-dd").isNull()), F.lit("Date is not yyyy-MM-dd")),
        F.when(any_operation(lambda r: parse_french_amount(r["montant_net"], 4).isNull()),
               F.lit("Montant Net without digits")),
        F.when(any_operation(lambda r: ~F.coalesce(is_integer_text(r["quantite"]), F.lit(False))
                             | r["quantite"].try_cast("int").isNull()), F.lit("Quantité is not an integer")))
    error = (F.when(~F.col("valid_utf8"), F.lit("not valid UTF-8"))
             .when(F.col("account_id").isNull(), F.lit("no account number on line 3"))
             .otherwise(F.nullif(row_error, F.lit(""))))
    return parsed.select("path", "modified_at", "content", "valid_utf8", "account_id", "rows", error.alias("error"))


def broker_account_id(landed: DataFrame) -> DataFrame:
    """Account number of each valid UTF-8 broker export: first run of 11 digits on line 3."""
    return parsed_exports(landed).filter("valid_utf8").select("path", "account_id")


def export_rows(files: DataFrame) -> DataFrame:
    """Data rows of parsed exports as raw text, columns taken by header name."""
    # A plain explode makes Spark add a filter that parses the whole file again for every field of every line.
    exploded = files.select("path", "modified_at", "account_id", F.explode_outer("rows").alias("r"))
    return exploded.filter(F.col("r").isNotNull()).select(
        "path", "modified_at", "r.line", "account_id", *[f"r.{c}" for _, c in COLUMNS])


def broker_rows(landed: DataFrame) -> DataFrame:
    """Data rows of the valid UTF-8 broker exports as raw text."""
    return export_rows(parsed_exports(landed)).drop("modified_at")


def _operation_type(operation: Column) -> Column:
    label = F.upper(operation)
    return (F.when(label.contains("ACHAT"), F.lit("purchase"))
            .when(label.contains("VENTE"), F.lit("sale"))
            .otherwise(F.lit("tax")))


def export_operations(files: DataFrame, grouped: bool = False) -> DataFrame:
    """Rows of parsed exports with a non-empty ISIN, classified and priced.

    ``gross_amount`` is net + fees for a sale and net - fees otherwise; unit
    prices are amount / quantity rounded half to even to 4 places, NULL when
    the quantity is 0.  ``grouped`` tells how amounts such as "1 234,56" are read
    (see ``parse_french_amount``).
    """
    rows = export_rows(files).filter(F.coalesce(F.col("isin"), F.lit("")) != "")
    op_type = _operation_type(F.col("operation"))
    quantity = F.col("quantite").try_cast("int")
    net = parse_french_amount(F.col("montant_net"), 4, grouped)
    fees = parse_fee(F.coalesce(F.col("frais"), F.lit("")), grouped)
    priced = rows.select(
        "path", "modified_at", "line", "account_id", "date", "valeur", "isin", "quantite", "montant_net",
        op_type.alias("operation_type"), quantity.alias("quantity"),
        net.alias("net_amount"), fees.alias("fees"))
    gross = F.when(F.col("operation_type") == "sale", F.col("net_amount") + F.col("fees")).otherwise(
        F.col("net_amount") - F.col("fees")).cast("decimal(18,4)")

    def unit(amount: Column) -> Column:
        return F.bround(F.try_divide(amount, F.nullif(F.col("quantity"), F.lit(0))), 4).cast("decimal(18,4)")

    return priced.select(
        "*", gross.alias("gross_amount"),
        unit(F.col("net_amount")).alias("net_unit_price"),
        unit(gross).alias("gross_unit_price"),
        F.try_to_date(F.col("date"), "yyyy-MM-dd").alias("trade_date"))


def operation_rows(landed: DataFrame) -> DataFrame:
    """Operations of the valid UTF-8 broker exports, classified and priced."""
    return export_operations(parsed_exports(landed)).drop("modified_at")
