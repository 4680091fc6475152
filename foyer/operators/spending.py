"""Spending reports: payment methods, categories and monthly totals.

The monthly report gives every kept transaction a payment method from the
memo patterns, a category from the user's tag or the payee rules, and a parent
category one level up the tree, then sums amounts per account, month,
direction, category, parent and method.

Plan shape: the ledger is read once; memo patterns are compiled into the
projection (see ``rules``); payee rules and categories are small dimensions
that Spark broadcasts once its size estimate allows it (otherwise it falls back
to a sort-merge join); the only shuffle is the final partial/final aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.functions.dates import month_end, month_start
from foyer.functions.text import fold
from foyer.operators.rules import each_match, with_memo_matches

# Category and payment-method names with a meaning in the reports.
UNCATEGORISED = "Non catégorisé"
WITHDRAWAL_CATEGORY = "Retrait"
WITHDRAWAL_METHOD = "RETRAIT"
INTERNAL_TRANSFERS = "Virements internes"
SAVINGS = "Epargne"


def category_id_named(categories: DataFrame, name: str) -> Column:
    """Scalar subquery: id of the category with this name, ignoring case and accents."""
    return categories.filter(fold(F.col("name")) == fold(F.lit(name))).agg(F.min("id")).scalar()


def tag_payment_method(ledger: DataFrame, memo_rules: DataFrame) -> DataFrame:
    """One row per (transaction, memo rule) whose pattern the memo matches.

    Ignored transactions are included; a NULL memo matches nothing.
    """
    return (with_memo_matches(ledger.select("id", "memo"), memo_rules)
            .select("id", each_match(F.col("memo_matches")).alias("m")).filter("m IS NOT NULL")
            .select("id", "m.memo_rule_id", "m.payment_method_id", "m.method_name"))


RESOLVED = ("id", "memo_rule_id", "payee_rule_id", "account_id", "date", "amount", "is_expense", "payment_method_id",
            "category_id", "parent_category_id")


def resolve_category(ledger: DataFrame, memo_rules: DataFrame, payee_rules: DataFrame, categories: DataFrame,
                     columns: tuple[str, ...] = RESOLVED, first_match_only: bool = False) -> DataFrame:
    """Payment method, category and parent category of each kept transaction.

    Rows: kept transactions, times each matching memo rule (no match drops
    the row), times each payee rule with the same clean payee and direction
    (or once with a NULL rule).  A withdrawal goes to the withdrawal category;
    otherwise the category is the user tag, then the rule's category, then
    uncategorised, and the parent is the tag's parent, the rule category's
    parent, the rule category, then uncategorised.

    With ``first_match_only``, the memo rule with the smallest id counts alone, and
    a transaction that matches none stays, without a payment method.
    """
    kept = ledger.filter(~F.col("user_ignore_transaction")).select(
        "id", "account_id", "date", "amount", "is_expense", "memo", "clean_payee",
        "user_tag_category_id")
    matched = with_memo_matches(kept, memo_rules)
    matches = F.slice("memo_matches", 1, 1) if first_match_only else F.col("memo_matches")
    tagged = matched.select("*", each_match(matches).alias("m")).drop("memo_matches", "memo")
    if not first_match_only:
        tagged = tagged.filter("m IS NOT NULL")
    rules = payee_rules.select(
        F.col("id").alias("payee_rule_id"), fold(F.col("payee")).alias("payee_key"),
        F.col("is_expense").alias("rule_is_expense"), F.col("category_id").alias("rule_category_id"))
    with_rule = tagged.join(
        rules,
        (fold(F.col("clean_payee")) == F.col("payee_key")) & (F.col("is_expense") == F.col("rule_is_expense")),
        "left")
    parents = categories.select("id", "parent_id")
    tag_parent = parents.select(F.col("id").alias("tag_id"), F.col("parent_id").alias("tag_parent_id"))
    rule_parent = parents.select(F.col("id").alias("rc_id"), F.col("parent_id").alias("rule_parent_id"))
    joined = (with_rule
              .join(tag_parent, F.col("user_tag_category_id") == F.col("tag_id"), "left")
              .join(rule_parent, F.col("rule_category_id") == F.col("rc_id"), "left"))
    withdrawal = category_id_named(categories, WITHDRAWAL_CATEGORY)
    uncategorised = category_id_named(categories, UNCATEGORISED)
    is_withdrawal = fold(F.col("m.method_name")) == fold(F.lit(WITHDRAWAL_METHOD))
    category = F.when(is_withdrawal, withdrawal).otherwise(
        F.coalesce("user_tag_category_id", "rule_category_id", uncategorised))
    parent = F.when(is_withdrawal, withdrawal).otherwise(
        F.coalesce("tag_parent_id", "rule_parent_id", "rule_category_id", uncategorised))
    return joined.select(
        "*", "m.memo_rule_id", "m.payment_method_id", category.cast("bigint").alias("category_id"),
        parent.cast("bigint").alias("parent_category_id")).select(*columns)


def transactions_monthly_details(ledger: DataFrame, memo_rules: DataFrame, payee_rules: DataFrame,
                                 categories: DataFrame, first_match_only: bool = False) -> DataFrame:
    """Total amount per account, month, direction, category, parent and payment method.

    A memo matching k patterns counts k times, and a payee with two rules
    counts twice, as in the category resolution, which also explains
    ``first_match_only``.
    """
    resolved = resolve_category(ledger, memo_rules, payee_rules, categories, first_match_only=first_match_only)
    keys = ["account_id", "month_last_day", "is_expense", "category_id", "parent_category_id",
            "payment_method_id"]
    monthly = (resolved.withColumn("month_last_day", month_end("date"))
               .groupBy(*keys).agg(F.sum("amount").alias("amount")))
    return monthly.select(
        "account_id", "month_last_day", month_start("month_last_day").alias("month_first_day"),
        "amount", "is_expense", "category_id", "parent_category_id", "payment_method_id")


def memos_without_method(ledger: DataFrame, memo_rules: DataFrame) -> DataFrame:
    """Kept transactions the monthly report drops (no memo match) or counts twice.

    ``matches`` is the number of matching memo rules: 0, or 2 and more.
    """
    kept = ledger.filter(~F.col("user_ignore_transaction")).select(
        "id", "account_id", "date", "memo", "amount", "is_expense")
    counted = with_memo_matches(kept, memo_rules).withColumn(
        "matches", F.size("memo_matches").cast("int"))
    return counted.filter(F.col("matches") != 1).select(
        "id", "account_id", "date", "memo", "amount", "is_expense", "matches")


def uncategorised_payees(ledger: DataFrame, memo_rules: DataFrame, payee_rules: DataFrame,
                         categories: DataFrame) -> DataFrame:
    """Clean payees whose transactions still fall in the uncategorised bucket.

    Counts each transaction once, whatever the number of its memo or payee
    rule matches, to guide which payee rules to add next.
    """
    resolved = resolve_category(ledger, memo_rules, payee_rules, categories,
                                ("id", "clean_payee", "is_expense", "amount", "date", "category_id"))
    uncategorised = category_id_named(categories, UNCATEGORISED)
    return (resolved.filter(F.col("category_id") == uncategorised).distinct()
            .groupBy("clean_payee", "is_expense")
            .agg(F.count(F.lit(1)).alias("transactions"),
                 F.sum("amount").alias("total_amount"),
                 F.min("date").alias("first_date"),
                 F.max("date").alias("last_date")))


def monthly_income_expense(monthly: DataFrame, accounts: DataFrame, categories: DataFrame) -> DataFrame:
    """Monthly income and expense of checking accounts, without transfers and savings.

    ``monthly`` is the output of ``transactions_monthly_details``.
    """
    checking = accounts.filter(F.col("is_checking_account")).select(F.col("id").alias("account_id")).distinct()
    excluded = categories.filter(
        fold(F.col("name")).isin(fold(F.lit(INTERNAL_TRANSFERS)), fold(F.lit(SAVINGS)))
    ).select(F.col("id").alias("parent_category_id"))
    flows = (monthly.join(checking, ["account_id"], "left_semi")
             .join(excluded, ["parent_category_id"], "left_anti"))
    return (flows.groupBy("month_last_day", "is_expense")
            .agg(F.sum("amount").alias("amount"))
            .select("month_last_day", "is_expense", "amount"))


# Reference SQL (DuckDB) for the category resolution and the reports above,
# over the stored tables registered as views under their own names.
_FOLD = "strip_accents(lower({}))"

RESOLVE_CATEGORY_SQL = f"""
WITH kept AS (SELECT * FROM ledger_entries WHERE NOT user_ignore_transaction),
m AS (
  SELECT k.*, r.id AS memo_rule_id, r.payment_method_id, r.method_name
  FROM kept k JOIN memo_rules r ON {_FOLD.format('k.memo')} LIKE {_FOLD.format('r.memo_pattern')}
),
p AS (
  SELECT m.*, pr.id AS payee_rule_id, pr.category_id AS rule_category_id
  FROM m LEFT JOIN payee_rules pr
    ON {_FOLD.format('pr.payee')} = {_FOLD.format('m.clean_payee')} AND pr.is_expense = m.is_expense
),
named AS (
  SELECT
    (SELECT min(id) FROM spend_categories WHERE {_FOLD.format('name')} = 'retrait') AS withdrawal,
    (SELECT min(id) FROM spend_categories WHERE {_FOLD.format('name')} = 'non categorise') AS uncategorised
)
SELECT p.id, p.memo_rule_id, p.payee_rule_id, p.account_id, p.date, p.amount, p.is_expense,
       p.payment_method_id,
       CASE WHEN {_FOLD.format('p.method_name')} = 'retrait' THEN named.withdrawal
            ELSE coalesce(p.user_tag_category_id, p.rule_category_id, named.uncategorised) END AS category_id,
       CASE WHEN {_FOLD.format('p.method_name')} = 'retrait' THEN named.withdrawal
            ELSE coalesce(tc.parent_id, rc.parent_id, p.rule_category_id, named.uncategorised) END
         AS parent_category_id
FROM p CROSS JOIN named
LEFT JOIN spend_categories tc ON tc.id = p.user_tag_category_id
LEFT JOIN spend_categories rc ON rc.id = p.rule_category_id
"""

TAG_PAYMENT_METHOD_SQL = f"""
SELECT l.id, r.id AS memo_rule_id, r.payment_method_id, r.method_name
FROM ledger_entries l JOIN memo_rules r ON {_FOLD.format('l.memo')} LIKE {_FOLD.format('r.memo_pattern')}
"""

TRANSACTIONS_MONTHLY_DETAILS_SQL = f"""
WITH r AS ({RESOLVE_CATEGORY_SQL})
SELECT account_id, last_day(date) AS month_last_day, CAST(date_trunc('month', date) AS DATE) AS month_first_day,
       sum(amount) AS amount, is_expense, category_id, parent_category_id, payment_method_id
FROM r GROUP BY account_id, last_day(date), date_trunc('month', date), is_expense, category_id,
                parent_category_id, payment_method_id
"""

MEMOS_WITHOUT_METHOD_SQL = f"""
SELECT l.id, l.account_id, l.date, l.memo, l.amount, l.is_expense, CAST(count(r.id) AS INTEGER) AS matches
FROM ledger_entries l LEFT JOIN memo_rules r ON {_FOLD.format('l.memo')} LIKE {_FOLD.format('r.memo_pattern')}
WHERE NOT l.user_ignore_transaction
GROUP BY l.id, l.account_id, l.date, l.memo, l.amount, l.is_expense
HAVING count(r.id) <> 1
"""

UNCATEGORISED_PAYEES_SQL = f"""
WITH r AS ({RESOLVE_CATEGORY_SQL}),
ids AS (
  SELECT DISTINCT id FROM r
  WHERE category_id = (SELECT min(id) FROM spend_categories WHERE {_FOLD.format('name')} = 'non categorise')
)
SELECT l.clean_payee, l.is_expense, count(*) AS transactions, sum(l.amount) AS total_amount,
       min(l.date) AS first_date, max(l.date) AS last_date
FROM ledger_entries l JOIN ids USING (id)
GROUP BY l.clean_payee, l.is_expense
"""

MONTHLY_INCOME_EXPENSE_SQL = f"""
WITH monthly AS ({TRANSACTIONS_MONTHLY_DETAILS_SQL})
SELECT m.month_last_day, m.is_expense, sum(m.amount) AS amount
FROM monthly m
WHERE m.account_id IN (SELECT id FROM bank_accounts WHERE is_checking_account)
  AND m.parent_category_id NOT IN (
    SELECT id FROM spend_categories WHERE {_FOLD.format('name')} IN ('virements internes', 'epargne'))
GROUP BY m.month_last_day, m.is_expense
"""
