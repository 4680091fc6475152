"""Incremental loads: insert rows whose key the store lacks, never change stored rows.

Every loader is a ``left_anti`` join of the batch against the stored keys,
so replaying a batch inserts nothing and user edits on stored rows survive a
reload.  Within one batch, rows are first reduced to one per key, the first
file winning (or, for trade operations, all rows of the first file that holds
the key).  Files are ordered by path, or by arrival when the caller asks for
it.  Both steps are keyed shuffles; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foyer.operators.ordering import numbered
from foyer.operators.statements import BROKER_CURRENCY, CHECKING, UNDEFINED
from foyer.session import saved

DEFAULT_COUNTRY = "FR"
# Columns that tell which of a batch's files comes first.
BY_PATH = ("path",)
BY_ARRIVAL = ("modified_at", "path")
OPERATION_KEY = ("date", "isin", "quantity", "account_id")


def _first_per_key(df: DataFrame, keys: list[str], order: list[str], cols: list[str]) -> DataFrame:
    """One row per key: the smallest ``order`` wins (an aggregate, with map-side combine)."""
    pick = F.min(F.struct(*order, *cols)).alias("first")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"first.{c}").alias(c) for c in cols])


def load_account_types(blocks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Account types seen in statements that the store does not know, compared without case."""
    batch = blocks.select(F.lower("account_type").alias("name_key")).filter(
        F.col("name_key").isNotNull()).distinct()
    known = accounts.select(F.lower("account_type").alias("name_key"))
    return batch.join(known, ["name_key"], "left_anti").withColumn(
        "is_checking_account", F.col("name_key").contains(CHECKING))


def load_banks(blocks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Banks (routing numbers) seen in statements but not in the store."""
    batch = blocks.select(F.col("routing_number").try_cast("int").alias("id")).filter(
        F.col("id").isNotNull()).distinct()
    known = accounts.select(F.col("bank_id").alias("id")).filter(F.col("id").isNotNull())
    return batch.join(known, ["id"], "left_anti").select(
        "id", F.lit(UNDEFINED).alias("name"), F.lit(DEFAULT_COUNTRY).alias("country"))


def load_currencies(blocks: DataFrame, accounts: DataFrame) -> DataFrame:
    """Currency codes seen in statements that the store lacks, compared without case."""
    batch = blocks.select(F.lower("currency").alias("code_key")).filter(F.col("code_key").isNotNull()).distinct()
    known = accounts.select(F.lower("currency").alias("code_key"))
    return batch.join(known, ["code_key"], "left_anti").select(
        "code_key", F.lit(UNDEFINED).alias("name"), F.lit("-").alias("symbol"))


def load_accounts(blocks: DataFrame, accounts: DataFrame, order: tuple[str, ...] = BY_PATH) -> DataFrame:
    """Accounts seen in statements that the store lacks; the first file's first block wins."""
    batch = blocks.filter(F.col("account_id").isNotNull()).select(
        F.col("account_id").alias("id"), *order, "block",
        F.col("routing_number").try_cast("int").alias("bank_id"),
        F.lower("account_type").alias("type_key"), F.lower("currency").alias("currency_key"))
    first = _first_per_key(batch, ["id"], [*order, "block"], ["bank_id", "type_key", "currency_key"])
    return first.join(accounts.select("id"), ["id"], "left_anti").select(
        "id", F.lit(UNDEFINED).alias("name"), "bank_id", "type_key", "currency_key")


def load_balances(blocks: DataFrame, snapshots: DataFrame, order: tuple[str, ...] = BY_PATH) -> DataFrame:
    """One balance per new (account, day); the first file wins."""
    batch = blocks.filter(F.col("account_id").isNotNull() & F.col("date").isNotNull()).select(
        "account_id", "date", *order, "block", F.col("balance").alias("value"))
    first = _first_per_key(batch, ["account_id", "date"], [*order, "block"], ["value"])
    return first.join(snapshots.select("account_id", "date"), ["account_id", "date"], "left_anti")


def assign_ids(new_rows: DataFrame, stored: DataFrame, keys: tuple[str, str] = ("account_id", "date")) -> DataFrame:
    """Surrogate ids for new (account, day) rows that never collide with the ids in ``stored``.

    The id encodes the key itself: ``-(account_id * 2^16 + days since 1970) - 1``.
    It is negative, so it cannot meet the positive sequence of stored ids, it is
    the same on every rerun, and two keys never share it. The few keys that don't
    fit (account ids of 2^46 or more, dates outside 1970-2149) are numbered in
    their order, downwards from -2^62 or from the smallest stored id below that.
    """
    account, day = F.col(keys[0]), F.datediff(F.col(keys[1]), F.lit("1970-01-01").cast("date"))
    fits = (account >= 0) & (account < F.lit(1 << 46)) & (day >= 0) & (day < 1 << 16)
    encoded = (-(account * F.lit(1 << 16) + day) - 1).cast("bigint")
    lowest = stored.agg(F.least(F.min("id"), F.lit(-(1 << 62))))
    others = saved(new_rows.filter(~fits).select(*keys), "unusual-keys")
    rest = numbered(others, [account, F.col(keys[1])]).select(
        *keys, (lowest.scalar() - F.col("position") - 1).alias("id"))
    return new_rows.filter(fits).select(*keys, encoded.alias("id")).unionByName(rest)


def load_transactions(normalized: DataFrame, ledger: DataFrame, order: tuple[str, ...] = BY_PATH) -> DataFrame:
    """New statement transactions with default user fields; stored rows never change.

    A repeated id keeps its first occurrence: first file, then position.
    """
    cols = ["account_id", "date", "payee", "clean_payee", "memo", "amount", "is_expense"]
    first = _first_per_key(normalized.filter(F.col("id").isNotNull()), ["id"], [*order, "position"], cols)
    return first.join(ledger.select("id"), ["id"], "left_anti").select(
        "id", *cols, F.lit(None).cast("bigint").alias("user_tag_category_id"),
        F.lit(False).alias("user_ignore_transaction"))


def load_securities(operations: DataFrame, instruments: DataFrame, order: tuple[str, ...] = BY_PATH) -> DataFrame:
    """Securities named in broker exports that the store lacks, keyed by ISIN; first name wins."""
    rows = operations.filter(F.coalesce(F.col("isin"), F.lit("")) != "").select(
        "isin", *order, "line", F.col("valeur").alias("name"))
    first = _first_per_key(rows, ["isin"], [*order, "line"], ["name"])
    return first.join(instruments.select("isin"), ["isin"], "left_anti").select(
        "isin", "name", F.lit(UNDEFINED).alias("ticker"), F.lit(UNDEFINED).alias("type"),
        F.lit(BROKER_CURRENCY).alias("currency"), F.lit(None).cast("string").alias("market"))


def load_security_operations(operations: DataFrame, trades: DataFrame, order: tuple[str, ...] = BY_PATH) -> DataFrame:
    """Broker operations whose key the store lacks.

    The key is (date, isin, quantity, account); a key takes all its rows, twins
    included, from the first file that holds it.
    """
    ops = operations.select(
        F.col("trade_date").alias("date"), "isin", "operation_type", "quantity", "net_amount", "gross_amount",
        "net_unit_price", "gross_unit_price", "fees", "account_id", F.struct(*order).alias("file"))
    first_file = F.min("file").over(Window.partitionBy(*OPERATION_KEY))
    kept = ops.withColumn("first_file", first_file).filter(F.col("file").eqNullSafe(F.col("first_file")))
    stored = trades.select(*OPERATION_KEY)
    return kept.join(stored, list(OPERATION_KEY), "left_anti").select(
        "date", "isin", "operation_type", "quantity", "net_amount", "gross_amount", "net_unit_price",
        "gross_unit_price", "fees", "account_id")


def load_security_prices(bars: DataFrame, stored: DataFrame) -> DataFrame:
    """Landed daily bars whose (isin, date) is not stored; stored bars are never revised."""
    return bars.join(stored.select("isin", "date"), ["isin", "date"], "left_anti").select(
        "isin", "date", "open_price", "close_price", "high", "low", "volume")


def update_security_info(instruments: DataFrame, info: DataFrame, to_enrich: DataFrame) -> DataFrame:
    """New version of the instruments table with type and market filled in.

    For instruments awaiting enrichment that have a profile, ``type`` becomes
    the profile's (kept when that is NULL) and ``market`` the profile's.
    """
    pending = to_enrich.select("isin", F.lit(True).alias("pending"))
    profile = info.select(F.col("ticker").alias("ticker_key"), F.col("type").alias("new_type"),
                          F.col("market").alias("new_market"), F.lit(True).alias("has_profile"))
    joined = (instruments.join(pending, ["isin"], "left")
              .join(profile, instruments["ticker"] == F.col("ticker_key"), "left"))
    update = F.coalesce(F.col("pending"), F.lit(False)) & F.coalesce(F.col("has_profile"), F.lit(False))
    return joined.select(
        "isin", "ticker", "name",
        F.when(update, F.coalesce("new_type", "type")).otherwise(F.col("type")).alias("type"),
        "currency",
        F.when(update, F.col("new_market")).otherwise(F.col("market")).alias("market"))
