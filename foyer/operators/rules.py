"""Matching transactions against rule tables (memo patterns).

Rule tables are small dimensions edited by hand.  When a size check proves a
rule table small, its rows become one expression with literal ``LIKE``
patterns: every pattern is compiled once, the big side is read in a single
narrow pass, and nothing is shuffled or joined.  A larger rule table goes
through a join keyed on the first literal character of each pattern.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from foyer.functions.text import fold

# Rule tables up to this many rows are compiled into the query plan.
MAX_INLINE_RULES = 2000

MATCH_TYPE = T.StructType([
    T.StructField("memo_rule_id", T.LongType()),
    T.StructField("payment_method_id", T.LongType()),
    T.StructField("method_name", T.StringType()),
])


def bounded_rows(df: DataFrame, max_rows: int) -> list | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, else None."""
    rows = df.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def with_memo_matches(tx: DataFrame, memo_rules: DataFrame, key: str = "id",
                      memo: str = "memo", out: str = "memo_matches") -> DataFrame:
    """Add ``out``: the memo rules whose pattern the memo matches, by rule id.

    Matching is SQL ``LIKE`` (``%`` any run, ``_`` one character) on text
    folded to lower case without accents.  A NULL memo matches nothing.
    ``key`` must identify rows of ``tx``; it is only used for large rule tables.
    """
    rules = memo_rules.select(
        F.col("id").alias("memo_rule_id"), "payment_method_id", "method_name", "memo_pattern")
    rows = bounded_rows(rules.orderBy("memo_rule_id"), MAX_INLINE_RULES)
    if rows is not None:
        # A column of its own, so that a memo is folded once and not for every pattern.
        return tx.withColumn(f"{out}_key", fold(F.col(memo))).withColumn(
            out, _inline_matches(F.col(f"{out}_key"), rows)).drop(f"{out}_key")
    return _joined_matches(tx, rules, key, memo, out)


def _literal_backslash(pattern: Column) -> Column:
    """In a memo pattern only ``%`` and ``_`` are special; ``LIKE`` would take a backslash for an escape."""
    return F.replace(pattern, F.lit("\\"), F.lit("\\\\"))


def each_match(matches: Column) -> Column:
    """One row per match, and one with a null where there is none.

    A plain ``explode`` would make Spark test first whether there are matches, which
    runs all patterns twice. Drop the rows without a match afterwards.
    """
    return F.explode_outer(matches)


def _inline_matches(folded: Column, rows: list) -> Column:
    candidates = [
        F.when(F.like(folded, _literal_backslash(fold(F.lit(r["memo_pattern"])))), F.struct(
            F.lit(r["memo_rule_id"]).cast("bigint").alias("memo_rule_id"),
            F.lit(r["payment_method_id"]).cast("bigint").alias("payment_method_id"),
            F.lit(r["method_name"]).cast("string").alias("method_name")))
        for r in rows if r["memo_pattern"] is not None
    ]
    if not candidates:
        return F.array().cast(T.ArrayType(MATCH_TYPE))
    return F.filter(F.array(*candidates), lambda m: m.isNotNull())


def _joined_matches(tx: DataFrame, rules: DataFrame, key: str, memo: str, out: str) -> DataFrame:
    """Keyed match for large rule tables: equi-join on the pattern's first character."""
    folded_rules = rules.withColumn("pattern_key", fold(F.col("memo_pattern"))).withColumn(
        "like_pattern", _literal_backslash(F.col("pattern_key")))
    literal_first = ~F.substring("pattern_key", 1, 1).isin("%", "_")
    keyed = folded_rules.filter(literal_first).withColumn("first_char", F.substring("pattern_key", 1, 1))
    wild = folded_rules.filter(~literal_first)
    probe = tx.select(key, fold(F.col(memo)).alias("memo_key")).filter(F.col("memo_key").isNotNull())
    by_key = probe.withColumn("first_char", F.substring("memo_key", 1, 1)).join(
        keyed, ["first_char"]).filter(F.like(F.col("memo_key"), F.col("like_pattern")))
    # A leading wildcard leaves no key to join on: each different memo meets these patterns once.
    memos = probe.select("memo_key").distinct().join(wild, F.like(F.col("memo_key"), F.col("like_pattern"))).select(
        "memo_key", "memo_rule_id", "payment_method_id", "method_name")
    by_wild = probe.join(memos, "memo_key").select(key, "memo_rule_id", "payment_method_id", "method_name")
    hits = by_key.select(key, "memo_rule_id", "payment_method_id", "method_name").unionByName(by_wild)
    grouped = hits.groupBy(key).agg(F.array_sort(F.collect_list(
        F.struct("memo_rule_id", "payment_method_id", "method_name"))).alias(out))
    return tx.join(grouped, [key], "left").withColumn(
        out, F.coalesce(F.col(out), F.array().cast(T.ArrayType(MATCH_TYPE))))
