"""Ingestion flows: reloading inserts nothing, user edits survive, failures are isolated."""

import datetime as dt
import os
import tempfile
import time

from pyspark.sql import functions as F

from compare import data_dir
from foyer.plans import ingest, reports
from foyer.plans.store import Store
from foyer.sources.tables import read_table


def _store(spark, root):
    return Store(spark, root, tempfile.mkdtemp(prefix="foyer-store-", dir=spark.conf.get("spark.checkpoint.dir")))


def test_second_pass_inserts_nothing(spark):
    root = data_dir("sf0.001")
    store = _store(spark, root)
    landed = store.read("landed_files")
    first = ingest.process_inbox(store, landed, dt.date(2026, 12, 31)).collect()
    ledger_rows = store.read("ledger_entries").count()
    trades = store.read("security_trades").count()
    assert {r.flow for r in first} <= {"ofx", "csv"}
    again_tx = ingest.ingest_bank_statements(store, landed, "again").count()
    again_ops = ingest.ingest_broker_exports(store, landed, "again").count()
    assert again_tx == 0 and again_ops == 0
    assert store.read("ledger_entries").count() == ledger_rows
    assert store.read("security_trades").count() == trades
    second = ingest.process_inbox(store, landed, dt.date(2026, 12, 31))
    # Only failed files are candidates again.
    assert second.filter(F.col("outcome") == ingest.SUCCESS).count() == 0


def test_inserted_ids_are_new_and_edits_survive(spark):
    root = data_dir("sf0.001")
    store = _store(spark, root)
    stored = read_table(spark, root, "ledger_entries")
    inserted = ingest.ingest_bank_statements(store, store.read("landed_files"))
    assert inserted.join(stored, ["id"], "left_semi").count() == 0
    assert inserted.groupBy("id").count().filter("count > 1").count() == 0
    edited = stored.filter(F.col("user_tag_category_id").isNotNull() | F.col("user_ignore_transaction"))
    after = store.read("ledger_entries")
    assert edited.exceptAll(after.select(*stored.columns)).count() == 0


def test_failed_files_add_nothing(spark):
    root = data_dir("sf0.001")
    store = _store(spark, root)
    landed = store.read("landed_files")
    # Made-up statement for the test: valid OFX with a non-integer FITID.
    bad = ("<OFX><SIGNONMSGSRSV1><SONRS><DTSERVER>20240315120000</SONRS></SIGNONMSGSRSV1><STMTRS><CURDEF>EUR"
           "<BANKACCTFROM><BANKID>99999<ACCTID>99999999999<ACCTTYPE>CHECKING</BANKACCTFROM><STMTTRN>"
           "<DTPOSTED>20240120<TRNAMT>-5.00<FITID>A1<NAME>TEST</STMTTRN><LEDGERBAL><BALAMT>1.00</LEDGERBAL>"
           "</STMTRS></OFX>").encode()
    extra = spark.createDataFrame([("to_process/made_up.ofx", dt.datetime(2024, 3, 15), len(bad), bytearray(bad))],
                                  landed.schema)
    status = {r.path: r.outcome for r in ingest.file_status(extra).collect()}
    assert status == {"to_process/made_up.ofx": ingest.FAILED}
    inserted = ingest.ingest_bank_statements(store, landed.unionByName(extra))
    assert inserted.filter(F.col("account_id") == 99999999999).count() == 0


def test_publish_reports_counts(spark):
    root = data_dir("sf0.001")
    store = _store(spark, root)
    counts = {r.report: r.rows for r in reports.publish_reports(store, dt.date(2026, 12, 31)).collect()}
    assert set(counts) == set(reports.REPORTS)
    assert counts["transactions_monthly_details"] == store.read("transactions_monthly_details").count()
    assert os.path.isdir(store.root)


def test_published_reports_leave_no_shuffle_files(spark):
    def shuffle_files():
        folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()
        return {f for top in folders for folder, _, names in os.walk(top) for f in names if f.startswith("shuffle_") and f.endswith(".data")}

    before = shuffle_files()
    reports.publish_reports(_store(spark, data_dir("sf0.001")), dt.date(2026, 12, 31))
    end = time.monotonic() + 20  # Spark removes them in the background
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.2)
    assert not left
