"""Bank statements in OFX: SGML (version 1, unclosed leaf tags) or XML (version 2).

Tag values are read with regular expressions on the decoded text, which
covers both dialects: a leaf value runs from its opening tag to the next
``<``.  Aggregates (``STMTRS``, ``STMTTRN``, ``LEDGERBAL``) are closed in
both dialects, so statement blocks and transactions are cut on their closing
tags.  Each file is parsed and checked within its own row, so its content
never moves between tasks; blocks and transactions are exploded from that row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.functions.dates import ofx_date
from foyer.functions.text import strip_spaces, unescape
from foyer.sources.inbox import inbox_files

STATEMENT = r"(?s)<STMTRS>(.*?)</STMTRS>"
TRANSACTION = r"(?s)<STMTTRN>(.*?)</STMTTRN>"
CLOSING_TAG = r"(?i)</OFX>"
AMOUNT = "decimal(18,2)"


def tag_value(text: Column, tag: str) -> Column:
    """Trimmed value of the first ``<tag>`` in ``text``; NULL when the tag is absent."""
    pattern = f"<{tag}>([^<]*)"
    return F.when(text.contains(f"<{tag}>"), strip_spaces(F.regexp_extract(text, pattern, 1)))


def _balance_text(block: Column) -> Column:
    ledger = F.regexp_extract(block, r"(?s)<LEDGERBAL>(.*?)</LEDGERBAL>", 1)
    return tag_value(ledger, "BALAMT")


def _transaction(text: Column) -> Column:
    posted, amount = tag_value(text, "DTPOSTED"), tag_value(text, "TRNAMT")
    return F.struct(
        posted.alias("dtposted"), ofx_date(posted).alias("date"),
        amount.alias("trnamt"), amount.try_cast(AMOUNT).alias("amount"),
        tag_value(text, "FITID").alias("fitid"),
        unescape(tag_value(text, "NAME")).alias("payee"),
        unescape(tag_value(text, "MEMO")).alias("memo"))


def _block(text: Column) -> Column:
    return F.struct(
        tag_value(text, "BANKID").alias("routing_number"),
        tag_value(text, "ACCTID").try_cast("bigint").alias("account_id"),
        tag_value(text, "ACCTTYPE").alias("account_type"),
        tag_value(text, "CURDEF").alias("currency"),
        _balance_text(text).alias("balance_text"),
        ofx_date(tag_value(text, "DTSTART")).alias("covers_from"), ofx_date(tag_value(text, "DTEND")).alias("covers_to"),
        F.transform(F.regexp_extract_all(text, F.lit(TRANSACTION), 1), _transaction).alias("transactions"))


def parsed_statements(landed: DataFrame) -> DataFrame:
    """Inbox statement files, one row each: ``path, modified_at, content, date, blocks, error``.

    ``blocks`` holds the statements with their transactions (NULL when the file
    is unreadable).  ``error`` tells why the file fails, or is NULL when it
    loads: it is not valid UTF-8, lacks the closing OFX tag, or has a FITID
    that is not an integer or a TRNAMT, DTPOSTED or BALAMT that does not parse.
    """
    text = F.col("text")
    file_error = (F.when(~F.col("valid_utf8"), F.lit("not valid UTF-8"))
                  .when(~text.rlike(CLOSING_TAG), F.lit("no closing OFX tag")))
    parsed = inbox_files(landed, "ofx").withColumn("file_error", file_error).select(
        "path", "modified_at", "content", "file_error", ofx_date(tag_value(text, "DTSERVER")).alias("date"),
        F.when(F.col("file_error").isNull(),
               F.transform(F.regexp_extract_all(text, F.lit(STATEMENT), 1), _block)).alias("blocks"))

    def unparsed(source: Column, value: Column) -> Column:
        return source.isNotNull() & value.isNull()

    def in_transactions(bad) -> Column:
        return F.exists("blocks", lambda b: F.exists(b["transactions"], bad))

    content_error = F.concat_ws(
        "; ",
        F.when(F.exists("blocks", lambda b: unparsed(b["balance_text"], b["balance_text"].try_cast(AMOUNT))),
               F.lit("BALAMT does not parse")),
        F.when(in_transactions(lambda t: unparsed(t["dtposted"], t["date"])), F.lit("DTPOSTED does not parse")),
        F.when(in_transactions(lambda t: unparsed(t["fitid"], t["fitid"].try_cast("bigint"))),
               F.lit("FITID is not an integer")),
        F.when(in_transactions(lambda t: unparsed(t["trnamt"], t["amount"])), F.lit("TRNAMT does not parse")))
    return parsed.select("path", "modified_at", "content", "date", "blocks",
                         F.coalesce("file_error", F.nullif(content_error, F.lit(""))).alias("error"))


def statement_blocks(files: DataFrame) -> DataFrame:
    """One row per statement block of parsed files.

    ``date`` is the calendar date (UTC) of the file's server time, not of the
    balance itself.
    """
    exploded = files.select("path", "modified_at", "date", F.posexplode("blocks").alias("i", "b"))
    return exploded.select(
        "path", "modified_at", (F.col("i") + 1).cast("int").alias("block"), "b.routing_number", "b.account_id",
        "b.account_type", "b.currency", F.col("b.balance_text").try_cast(AMOUNT).alias("balance"), "date")


def statement_periods(files: DataFrame) -> DataFrame:
    """The days that each statement block of parsed files covers: ``account_id, covers_from, covers_to``."""
    return files.select(F.explode("blocks").alias("b")).select("b.account_id", "b.covers_from", "b.covers_to")


def statement_transactions(files: DataFrame) -> DataFrame:
    """One row per transaction of parsed files, with its account's attributes.

    ``position`` counts the file's transactions from 1 over all its blocks.
    """
    flat = F.flatten(F.transform("blocks", lambda b: F.transform(b["transactions"], lambda t: F.struct(
        b["account_id"].alias("account_id"), b["routing_number"].alias("routing_number"),
        b["account_type"].alias("account_type"), b["currency"].alias("currency"),
        b["balance_text"].alias("balance_text"), t.alias("t")))))
    exploded = files.select("path", "modified_at", F.posexplode(flat).alias("i", "r"))
    return exploded.select(
        "path", "modified_at", (F.col("i") + 1).cast("int").alias("position"), "r.account_id", "r.routing_number",
        "r.account_type", "r.currency", F.col("r.balance_text").try_cast(AMOUNT).alias("balance"),
        "r.t.date", "r.t.payee", "r.t.memo", "r.t.amount", F.col("r.t.fitid").alias("transaction_id"))


def ofx_accounts(landed: DataFrame) -> DataFrame:
    """One row per statement block of the readable statement files."""
    return statement_blocks(parsed_statements(landed)).drop("modified_at")


def ofx_transactions(landed: DataFrame) -> DataFrame:
    """One row per transaction of the readable statement files, with its account's attributes.

    ``amount`` is signed; ``transaction_id`` is the FITID as written.  A FITID
    repeated within or across files gives repeated rows.
    """
    return statement_transactions(parsed_statements(landed)).drop("modified_at")
