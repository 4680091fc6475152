"""Ingestion flows: inbox files into the store, dimensions before facts.

Each flow reads all of its files in one batch: statements and exports are
parsed by Spark from the inbox listing, checked, reduced to one row per key
and anti-joined against the store, then appended.  A file that fails a check
adds nothing and is recorded as failed, so the next run retries it; a file
that loaded is recorded with a hash of its content and skipped next time.
Appends are committed in dependency order, those of independent tables at
the same time, and every load skips keys already stored, so a run stopped anywhere can be started
again without inserting anything twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foyer.operators import loaders, portfolio, statements
from foyer.plans.store import Store
from foyer.session import saved
from foyer.sources import broker, market, ofx
from foyer.sources.inbox import scan_inbox

SUCCESS = "success"
FAILED = "failed"


def _hashed_id(*cols: Column) -> Column:
    """Negative surrogate id from a hash of the natural key; stored sequences are positive."""
    return -F.xxhash64(*cols).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)) - 1


def _together(store: Store, *steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """Run steps that don't need each other at the same time: small loads mostly wait for Spark to plan and commit them."""
    with ThreadPoolExecutor(len(steps)) as pool:
        started = [pool.submit(inheritable_thread_target(store.spark)(step)) for step in steps]
    return [step.result() for step in started]


def _outcomes(files: DataFrame, kind: str) -> DataFrame:
    return files.select(
        "path", F.lit(kind).alias("kind"),
        F.when(F.col("error").isNull(), F.lit(SUCCESS)).otherwise(F.lit(FAILED)).alias("outcome"), "error", "content")


def checked_files(landed: DataFrame) -> DataFrame:
    """Outcome of each inbox file for a run, with its content: ``path, kind, outcome, error, content``."""
    return _outcomes(ofx.parsed_statements(landed), "ofx").unionByName(
        _outcomes(broker.parsed_exports(landed), "csv"))


def file_status(landed: DataFrame) -> DataFrame:
    """Outcome of each inbox file for a run: ``path, kind, outcome, error``."""
    return checked_files(landed).drop("content")


def record_status(store: Store, checked: DataFrame, run: str) -> DataFrame:
    """Persist each checked file's outcome with its path and content."""
    rows = checked.select(
        "path", F.sha2(F.col("content"), 256).alias("content_sha256"), "content", "kind", "outcome", "error",
        F.lit(run).alias("run"), F.current_timestamp().alias("recorded_at"))
    return store.append("file_status", rows, run)


def loadable_statements(landed: DataFrame) -> DataFrame:
    """Parsed statement files that pass their checks, saved so that each file is parsed once."""
    return saved(ofx.parsed_statements(landed), "parsed").filter(F.col("error").isNull())


def loadable_exports(landed: DataFrame) -> DataFrame:
    """Parsed broker exports that pass their checks, saved so that each file is parsed once."""
    return saved(broker.parsed_exports(landed), "parsed").filter(F.col("error").isNull())


def pending_files(store: Store, landed: DataFrame) -> DataFrame:
    """Inbox listing rows not yet loaded: already-successful (path, content) pairs are skipped."""
    done = store.read("file_status").filter(F.col("outcome") == SUCCESS).select("path", "content_sha256")
    return (landed.withColumn("content_sha256", F.sha2(F.col("content"), 256))
            .join(done, ["path", "content_sha256"], "left_anti").drop("content_sha256"))


def known_dimensions(store: Store) -> DataFrame:
    """Account-type, currency and bank keys already stored, shaped like bank_accounts."""
    accounts = store.read("bank_accounts").select("account_type", "currency", "bank_id")
    banks = store.read("banks").select(F.lit(None).cast("string").alias("account_type"),
                                       F.lit(None).cast("string").alias("currency"), F.col("id").alias("bank_id"))
    currencies = store.read("currencies").select(F.lit(None).cast("string").alias("account_type"),
                                                 F.col("code_key").alias("currency"),
                                                 F.lit(None).cast("int").alias("bank_id"))
    types = store.read("account_types").select(F.col("name_key").alias("account_type"),
                                               F.lit(None).cast("string").alias("currency"),
                                               F.lit(None).cast("int").alias("bank_id"))
    return accounts.unionByName(banks).unionByName(currencies).unionByName(types)


def account_rows(new_accounts: DataFrame, blocks: DataFrame, order: tuple[str, ...] = loaders.BY_PATH) -> DataFrame:
    """New accounts as the store keeps them, with type and currency as their first statement writes them."""
    raw = blocks.groupBy(F.col("account_id").alias("id")).agg(
        F.min(F.struct(*order, "block", "account_type", "currency")).alias("first"))
    return new_accounts.join(raw, ["id"]).select(
        "id", "name", F.col("first.account_type").alias("account_type"),
        F.lower("first.account_type").contains(statements.CHECKING).alias("is_checking_account"),
        F.col("first.currency").alias("currency"), "bank_id")


def append_balances(store: Store, blocks: DataFrame, run: str = "load",
                    order: tuple[str, ...] = loaders.BY_PATH) -> DataFrame:
    """Append the statements' new balances with their ids; returns them as written."""
    stored = store.read("balance_snapshots")
    balances = loaders.load_balances(blocks, stored, order)
    return store.append("balance_snapshots", balances.join(
        loaders.assign_ids(balances, stored), ["account_id", "date"]), run)


def with_bar_ids(bars: DataFrame) -> DataFrame:
    """Ids for new daily bars, from their security and day."""
    return bars.withColumn("id", _hashed_id(F.col("isin"), F.col("date")))


def ingest_bank_statements(store: Store, landed: DataFrame, run: str = "statements",
                           order: tuple[str, ...] = loaders.BY_PATH) -> DataFrame:
    """Load every readable statement of the inbox; returns the inserted transactions.

    ``order`` decides which file wins when several hold the same new key.
    """
    files = saved(ofx.parsed_statements(landed), "parsed")
    written = load_statements(store, files, run, order)
    record_status(store, _outcomes(files, "ofx"), run)
    return written


def load_statements(store: Store, files: DataFrame, run: str, order: tuple[str, ...] = loaders.BY_PATH) -> DataFrame:
    """Append what parsed statement files add, dimensions first; returns the inserted transactions."""
    accepted = files.filter(F.col("error").isNull())
    blocks = ofx.statement_blocks(accepted)
    known = known_dimensions(store)
    _together(store,
              lambda: store.append("banks", loaders.load_banks(blocks, known), run),
              lambda: store.append("currencies", loaders.load_currencies(blocks, known), run),
              lambda: store.append("account_types", loaders.load_account_types(blocks, known), run))
    new_accounts = loaders.load_accounts(blocks, store.read("bank_accounts"), order)
    store.append("bank_accounts", account_rows(new_accounts, blocks, order), run)

    def transactions() -> DataFrame:
        normalized = statements.normalize_transactions(ofx.statement_transactions(accepted), store.read("payee_rules"))
        return store.append("ledger_entries", loaders.load_transactions(
            normalized, store.read("ledger_entries"), order), run)

    _, written = _together(store, lambda: append_balances(store, blocks, run, order), transactions)
    return written.select("id", "account_id", "date", "payee", "clean_payee", "memo", "amount", "is_expense")


def ingest_broker_exports(store: Store, landed: DataFrame, run: str = "exports",
                          order: tuple[str, ...] = loaders.BY_PATH) -> DataFrame:
    """Load every valid broker export of the inbox; returns the inserted operations.

    ``order`` decides which file wins when several hold the same new key.
    """
    files = saved(broker.parsed_exports(landed), "parsed")
    written = load_exports(store, files, run, order)
    record_status(store, _outcomes(files, "csv"), run)
    return written


def load_exports(store: Store, files: DataFrame, run: str, order: tuple[str, ...] = loaders.BY_PATH) -> DataFrame:
    """Append what parsed broker exports add, dimensions first; returns the inserted operations."""
    accepted = files.filter(F.col("error").isNull())
    ops = broker.export_operations(accepted)
    ids = accepted.select("path", "account_id")
    new_accounts = statements.derive_broker_accounts(ids).join(
        store.read("bank_accounts").select("id"), ["id"], "left_anti")
    # The investment account type, the broker "bank" and the currency exist first.
    known = known_dimensions(store)
    broker_dims = new_accounts.select(F.col("bank_id").cast("string").alias("routing_number"),
                                      "account_type", "currency")
    _together(store,
              lambda: store.append("banks", loaders.load_banks(broker_dims, known), run),
              lambda: store.append("currencies", loaders.load_currencies(broker_dims, known), run),
              lambda: store.append("account_types", loaders.load_account_types(broker_dims, known), run),
              lambda: store.append("instruments", loaders.load_securities(ops, store.read("instruments"), order), run))
    store.append("bank_accounts", new_accounts.select(
        "id", "name", "account_type", F.lit(False).alias("is_checking_account"), "currency", "bank_id"), run)
    new_ops = loaders.load_security_operations(ops, store.read("security_trades"), order)
    written = store.append("security_trades", with_operation_ids(new_ops), run)
    return written.select("date", "isin", "operation_type", "quantity", "net_amount", "gross_amount",
                          "net_unit_price", "gross_unit_price", "fees", "account_id")


def with_operation_ids(ops: DataFrame) -> DataFrame:
    """Ids for new operations: a hash of the key and the row's rank among its twins."""
    rank = F.row_number().over(Window.partitionBy(*loaders.OPERATION_KEY).orderBy(
        "operation_type", "net_amount", "fees"))
    ranked = ops.withColumn("twin", rank)
    return ranked.withColumn("id", _hashed_id(*[F.col(c) for c in loaders.OPERATION_KEY], F.col("twin"))).drop(
        "twin")


def refresh_market_data(store: Store, landed: DataFrame, as_of: dt.date, run: str = "market") -> DataFrame:
    """Append landed bars inside each security's fetch window; enrich type and market.

    Returns the inserted bars.  Stored bars are never revised.
    """
    instruments = store.read("instruments")
    windows = portfolio.price_fetch_windows(instruments, store.read("security_trades"),
                                            store.read("daily_bars"), as_of)
    quotes = market.normalize_quotes(landed, instruments)
    in_window = quotes.join(windows.select("isin", "start_import_date", "end_import_date"), ["isin"]).filter(
        (F.col("date") >= F.col("start_import_date")) & (F.col("date") < F.col("end_import_date")))
    new_bars = loaders.load_security_prices(in_window, store.read("daily_bars"))
    written = store.append("daily_bars", with_bar_ids(new_bars), run)
    to_enrich = portfolio.securities_to_enrich(instruments)
    info = market.normalize_security_info(landed, to_enrich)
    store.replace("instruments", loaders.update_security_info(instruments, info, to_enrich), run)
    return written.select("isin", "date", "open_price", "close_price", "high", "low", "volume")


def _load_inbox(store: Store, candidates: DataFrame, market_files: DataFrame, as_of: dt.date, run: str,
                order: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """Load statements, then exports, then market data; returns the parsed statements and exports."""
    statement_files, export_files = _together(
        store, lambda: saved(ofx.parsed_statements(candidates), "parsed"),
        lambda: saved(broker.parsed_exports(candidates), "parsed"))
    load_statements(store, statement_files, run + "-ofx", order)
    load_exports(store, export_files, run + "-csv", order)
    refresh_market_data(store, market_files, as_of, run + "-market")
    return statement_files, export_files


def process_inbox(store: Store, landed: DataFrame, as_of: dt.date, run: str = "inbox") -> DataFrame:
    """One full pass: statements, then broker exports, then the market refresh.

    Candidates are inbox files not yet loaded with the same content; each
    candidate's outcome is recorded.  Returns the number of candidate files
    per flow and outcome for this run.
    """
    statement_files, export_files = _load_inbox(
        store, pending_files(store, landed), landed, as_of, run, loaders.BY_PATH)
    outcomes = _outcomes(statement_files, "ofx").unionByName(_outcomes(export_files, "csv"))
    return (record_status(store, outcomes, run).groupBy(F.col("kind").alias("flow"), "outcome")
            .agg(F.count(F.lit(1)).alias("files")))


# Arrivals -------------------------------------------------------------------------
# A stream hands files over in portions. What each file holds is kept in ``file_keys``, so that the
# rows that the store gained can be traced to files whatever the portions were.

def _operation_key(**renamed: str) -> Column:
    return F.concat_ws("|", *[F.col(renamed.get(c, c)).cast("string") for c in loaders.OPERATION_KEY])


def _file_keys(statement_files: DataFrame, export_files: DataFrame) -> DataFrame:
    """How often each loadable file holds each key: a transaction id, or what identifies an operation."""
    ids = ofx.statement_transactions(statement_files.filter(F.col("error").isNull())).select(
        F.lit("ofx").alias("flow"), "path", "modified_at",
        F.col("transaction_id").try_cast("bigint").cast("string").alias("key")).filter("key IS NOT NULL").distinct()
    operations = broker.export_operations(export_files.filter(F.col("error").isNull())).select(
        F.lit("csv").alias("flow"), "path", "modified_at",
        _operation_key(date="trade_date").alias("key"))
    return ids.withColumn("rows", F.lit(1).cast("bigint")).unionByName(
        operations.groupBy("flow", "path", "modified_at", "key").agg(F.count(F.lit(1)).alias("rows")))


def process_arrivals(store: Store, arrived: DataFrame, as_of: dt.date, run: str) -> None:
    """Load one portion of arriving files as ``process_inbox`` does, the earliest arrival first.

    The market refresh considers every quote file that has arrived so far. A
    portion that is handed over again after a stop adds nothing twice.
    """
    store.append("market_files", arrived.filter(
        F.col("path").startswith(market.QUOTES) | F.col("path").startswith(market.PROFILES)), run)
    arrivals = store.read("market_files").dropDuplicates(["path", "modified_at"])
    statement_files, export_files = _load_inbox(store, arrived, arrivals, as_of, run, loaders.BY_ARRIVAL)
    store.append("file_keys", _file_keys(statement_files, export_files), run)
    record_status(store, _outcomes(statement_files, "ofx").unionByName(_outcomes(export_files, "csv")), run)


def latest_outcomes(store: Store) -> DataFrame:
    """Each recorded file's latest outcome: ``path, flow, outcome``."""
    return store.read("file_status").groupBy("path").agg(
        F.max_by(F.struct(F.col("kind").alias("flow"), "outcome"), "recorded_at").alias("last")).select("path", "last.*")


def rows_gained_per_file(store: Store) -> DataFrame:
    """One row per arrived inbox file: ``path, flow, outcome, inserted``.

    ``inserted`` is the number of transactions or operations that the store gained
    from the file. Of several loaded files with the same new key, the earliest one
    counts.
    """
    gained = store.appended("ledger_entries").select(F.lit("ofx").alias("flow"), F.col("id").cast("string").alias("key"))
    gained = gained.unionByName(store.appended("security_trades").select(
        F.lit("csv").alias("flow"), _operation_key().alias("key"))).distinct()
    outcomes = latest_outcomes(store)
    loaded = store.read("file_keys").join(outcomes.filter(F.col("outcome") == SUCCESS), ["path", "flow"], "left_semi")
    first = loaded.join(gained, ["flow", "key"]).groupBy("flow", "key").agg(
        F.min(F.struct("modified_at", "path", "rows")).alias("file"))
    inserted = first.groupBy("file.path").agg(F.sum("file.rows").alias("inserted"))
    return outcomes.join(inserted, ["path"], "left").select(
        "path", "flow", "outcome", F.coalesce("inserted", F.lit(0)).cast("bigint").alias("inserted"))
