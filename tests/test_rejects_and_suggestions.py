"""Refused inbox records and learned payee categories, on small rows built here and on the stored tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import data_dir
from foyer import jobs
from foyer.functions.text import fold
from foyer.operators import payee_categories, rejects
from foyer.plans import ingest
from foyer.sources.tables import read_table

LANDED = "path string, modified_at timestamp_ntz, length long, content binary"
RULES = "id long, payee string, is_expense boolean, category_id long"


def landed(spark, files):
    rows = [(f"to_process/{name}", dt.datetime(2024, 1, 1), len(body), bytearray(body)) for name, body in files.items()]
    return spark.createDataFrame(rows, LANDED)


def test_each_broken_rule_is_listed_with_its_place(spark):
    # Made-up statements and exports for the test, with faults on purpose.
    def entry(date="20240120", amount="-5.00", fitid="1", name="A", memo="B"):
        fields = {"DTPOSTED": date, "TRNAMT": amount, "FITID": fitid, "NAME": name, "MEMO": memo}
        return "<STMTTRN>" + "".join(f"<{k}>{v}\n" for k, v in fields.items() if v is not None) + "</STMTTRN>"

    def statement(*entries, balance="1.00", end="</OFX>"):
        blocks = "".join(f"<STMTRS><ACCTID>1{e}<LEDGERBAL><BALAMT>{balance}</LEDGERBAL></STMTRS>" for e in entries)
        return f"<OFX>{blocks}{end}".encode()

    header = "a\nb\nCompte {}\nd\nDate;Opération;Valeur;ISIN;Quantité;Montant Net;Frais;\n"
    long_name, long_memo = "&amp;" + "n" * 255, "m" * 257
    files = {
        "good.ofx": statement(entry(), entry(fitid="2", name="&amp;" * 256)),
        "latin.ofx": "é".encode("cp1252"), "cut.ofx": statement(entry(fitid="x"), end=""),
        "many.ofx": statement(entry() + entry(fitid="A1", date="junk"), entry(fitid=None, amount="100000000", date=None),
                              entry(amount=None, memo=long_memo) + entry(amount="99999999.99", name=long_name + "x"),
                              balance="much"),
        "label.OFX": statement(entry(name="x" * 129)),
        "good.csv": (header.format("12345678901") + "2024-01-02;Achat;V;I1;3;-999999,99;;\n;;;;x;y;;\n").encode(),
        "bad.csv": (header.format("123") + "2024-13-02;Achat;V;I1;3,5;1000000,00 €;;\n"
                    "2024-01-02;Achat;V;I1;3;N/A;;\n").encode()}
    rules = spark.createDataFrame([(1, "ZZ", True, 1)], RULES)
    table = landed(spark, files)
    got = {(r.path[11:], r.position, r.rule): r.value for r in rejects.inbox_rejects(table, rules).collect()}
    values = {k: v for k, v in got.items() if k[2] not in ("payee", "memo", "clean_payee", "truncated")}
    assert values == {
        ("latin.ofx", 0, "encoding"): None, ("many.ofx", 0, "balance"): "much", ("many.ofx", 2, "id"): "A1",
        ("many.ofx", 2, "date"): "junk", ("many.ofx", 3, "id"): None, ("many.ofx", 3, "amount"): "100000000",
        ("many.ofx", 4, "amount"): None, ("bad.csv", 0, "account"): "Compte 123", ("bad.csv", 6, "date"): "2024-13-02",
        ("bad.csv", 6, "quantity"): "3,5", ("bad.csv", 6, "amount"): "1000000,00 €", ("bad.csv", 7, "amount"): "N/A"}
    assert set(got) - set(values) == {
        ("cut.ofx", 0, "truncated"), ("many.ofx", 4, "memo"), ("many.ofx", 5, "payee"), ("many.ofx", 5, "clean_payee"),
        ("good.ofx", 2, "clean_payee"), ("label.OFX", 1, "clean_payee")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_failed_file_has_a_reject(spark, scale):
    root = data_dir(scale)
    found = jobs.inbox_rejects(spark, root)
    failed = ingest.file_status(read_table(spark, root, "landed_files")).filter("outcome = 'failed'")
    assert failed.count() > 0 and failed.join(found, ["path"], "left_anti").count() == 0
    assert found.groupBy("path", "position", "rule").count().filter("count > 1").count() == 0


def test_words_decide_and_an_unknown_payee_gets_the_usual_category(spark):
    rules = [(f"BOULANGERIE {i}", True, 5) for i in range(8)] + [(f"Garage {i}", True, 6) for i in range(3)]
    rules += [("GARAGE X", True, 5), (None, True, 9), ("SALAIRE", False, 7)]
    rules = spark.createDataFrame([(i, *r) for i, r in enumerate(rules)], RULES)
    asked = [("Bôulangerie du coin", True), ("garage Y", True), ("INCONNU", True), ("INCONNU", False), (None, True), ("", True)]
    got = payee_categories.suggest_payee_categories(
        spark.createDataFrame(asked, "clean_payee string, is_expense boolean"), rules).collect()
    assert {(r.clean_payee, r.is_expense): r.category_id for r in got} == {
        ("Bôulangerie du coin", True): 5, ("garage Y", True): 6, ("INCONNU", True): 5, ("INCONNU", False): 7, ("", True): 5}
    assert all(0 <= r.confidence <= 1 for r in got)
    none = payee_categories.suggest_payee_categories(
        spark.createDataFrame(asked[:1], "clean_payee string, is_expense boolean"), rules.limit(0)).first()
    assert (none.category_id, none.confidence) == (None, 0)


def test_payees_with_one_telling_word_get_its_category(spark):
    root = data_dir("sf0.01")
    rules = [r for r in read_table(spark, root, "payee_rules").select(
        fold("payee").alias("payee"), "is_expense", "category_id").collect() if r.payee]
    by_word = {}
    for rule in rules:
        for word in set(rule.payee.split()):
            by_word.setdefault((rule.is_expense, word), []).append(rule.category_id)
    telling = {k: max(set(v), key=v.count) for k, v in by_word.items()
               if len(v) >= 5 and max(map(v.count, set(v))) >= 0.9 * len(v)}
    known = {word for _, word in by_word}
    rows = jobs.suggest_payee_categories(spark, root).withColumn("words", F.split(fold("clean_payee"), r"\s+")).collect()
    right = []
    for row in rows:
        words = {w for w in row.words if w in known}
        if len(words) == 1 and (key := (row.is_expense, *words)) in telling:
            right.append(row.category_id == telling[key])
    assert sum(right) >= 0.9 * len(right)
    measured = payee_categories.held_out_share(read_table(spark, root, "payee_rules")).first()
    assert measured.measured_on > 50 and measured.value > 0.4, measured
