"""The statement stream: arrival order within a micro-batch, and restarts."""

import datetime as dt
import os

import pytest
from foyer.plans.store import Store

# Made-up statement for the test, with one transaction.
STATEMENT = ("<OFX><DTSERVER>20240315120000<STMTRS><CURDEF>EUR<BANKID>99999<ACCTID>99999999999<ACCTTYPE>CHECKING"
             "<STMTTRN><DTPOSTED>20240120<TRNAMT>{amount}<FITID>{id}<NAME>TEST</STMTTRN>"
             "<LEDGERBAL><BALAMT>1.00</LEDGERBAL></STMTRS></OFX>")


def _land(folder, name, modified, **values):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(STATEMENT.format(**values))
    os.utime(folder / name, (modified, modified))


# Made-up broker export for the test, with twin rows.
EXPORT = ("Made up\n\nCompte 88888888888\n\nDate;Opération;Valeur;ISIN;Quantité;Montant Net;Frais;\n"
          + 2 * "2024-01-20;Achat comptant;FUND;XX0000000001;3;-30,00 €;0,00;\n" + "2024-01-21;Versement;;;;5,00;;\n")


def test_reading_what_was_appended_runs_no_job_before_the_rows_are_used(spark, tmp_path):
    store = Store(spark, None, os.fspath(tmp_path))
    store.append("currencies", spark.createDataFrame([("EUR", "euro", "€")], store.schema("currencies")))
    spark.sparkContext.setJobGroup("store-reads", "reads of a store")
    try:
        appended = store.read("currencies")
        assert list(spark.sparkContext.statusTracker().getJobIdsForGroup("store-reads")) == []
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r.code_key for r in appended.collect()] == ["EUR"]
