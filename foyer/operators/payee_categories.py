"""Categories for payees that no rule knows, learned from the payee rules.

A naive Bayes model over the words of the rules' payees, one for expenses and one for
incomes. What a word says in favour of a category is its logarithm of how much more often
the category's rules hold it than rules do at large. Categories without a word's support
need no row, so the model is as small as the rules, and scoring is one join on words.

Plan shape: payees are distinct already; their words meet the model by an equi-join, and
one aggregate adds up the support per payee and category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.functions.text import WS, fold

SMOOTHING = 0.5  # rules that a word is taken to have in every category, in proportion to the category's size
HELD_OUT_PARTS = 4  # one of so many payees is kept from learning when the model is measured


def _words(payee: Column) -> Column:
    """Distinct words of a payee, without case and accents."""
    return F.array_distinct(F.filter(F.split(fold(payee), f"(?U){WS}+"), lambda w: w != ""))


def _model(rules: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What each word adds to each category's score, and each direction's categories with their shares."""
    known = rules.filter(F.col("payee").isNotNull() & F.col("category_id").isNotNull() & F.col("is_expense").isNotNull())
    sizes = known.groupBy("is_expense", "category_id").agg(F.count(F.lit(1)).alias("rules"))
    totals = sizes.groupBy("is_expense").agg(F.sum("rules").alias("all_rules"))
    shares = sizes.join(totals, ["is_expense"]).select(
        "is_expense", "category_id", (F.col("rules") / F.col("all_rules")).alias("share"))
    held = known.select("is_expense", "category_id", F.explode(_words(F.col("payee"))).alias("word")).groupBy(
        "is_expense", "word", "category_id").agg(F.count(F.lit(1)).alias("n"))
    support = F.log(1 + F.col("n") / (SMOOTHING * F.col("share")))
    return held.join(shares, ["is_expense", "category_id"]).select(
        "is_expense", "word", "category_id", support.alias("support")), shares


def suggest_payee_categories(payees: DataFrame, rules: DataFrame) -> DataFrame:
    """The likeliest category of each payee: ``clean_payee, is_expense, category_id, confidence``.

    ``payees`` has one row per ``clean_payee`` and ``is_expense``; NULL payees are left
    out. A payee without a word that the rules know gets the category with most rules.
    ``confidence`` is the model's probability; the category is NULL only if no rule has
    the payee's direction.
    """
    support, shares = _model(rules)
    asked = payees.filter(F.col("clean_payee").isNotNull()).select("clean_payee", "is_expense")
    found = asked.select("*", F.explode(_words(F.col("clean_payee"))).alias("word")).join(
        support, ["is_expense", "word"]).groupBy("clean_payee", "is_expense", "category_id").agg(
        F.sum("support").alias("support")).join(shares, ["is_expense", "category_id"])
    weight = F.col("share") * F.exp("support")
    best = found.groupBy("clean_payee", "is_expense").agg(
        F.max(F.struct(weight.alias("weight"), (-F.col("category_id")).alias("order"))).alias("best"),
        F.sum(weight).alias("weights"), F.sum("share").alias("shares"))
    usual = shares.groupBy("is_expense").agg(
        F.max(F.struct("share", (-F.col("category_id")).alias("order"))).alias("usual"))
    chosen = asked.join(best, ["clean_payee", "is_expense"], "left").join(usual, ["is_expense"], "left")
    # Categories that no word supports keep their shares.
    rest = F.greatest(1 - F.col("shares"), F.lit(0.0))
    return chosen.select(
        "clean_payee", "is_expense", (-F.coalesce("best.order", "usual.order")).alias("category_id"),
        F.coalesce(F.col("best.weight") / (F.col("weights") + rest), F.col("usual.share"), F.lit(0.0)).alias("confidence"))


def held_out_share(rules: DataFrame) -> DataFrame:
    """How often the model is right on payees that it hasn't learned from: ``measure, value, measured_on``.

    All rules of one payee are kept back together, whatever their case and accents.
    A proposal is right if one of the payee's rules has it.
    """
    part = F.pmod(F.xxhash64(fold("payee")), F.lit(HELD_OUT_PARTS)) == 0
    kept_back = rules.filter(part)
    right = kept_back.groupBy(fold("payee").alias("clean_payee"), "is_expense").agg(
        F.collect_set("category_id").alias("right"))
    proposed = suggest_payee_categories(right, rules.filter(~part)).join(right, ["clean_payee", "is_expense"])
    return proposed.agg(
        F.lit("share of right proposals").alias("measure"),
        F.avg(F.coalesce(F.array_contains("right", F.col("category_id")), F.lit(False)).cast("double")).alias("value"),
        F.count(F.lit(1)).alias("measured_on"))
