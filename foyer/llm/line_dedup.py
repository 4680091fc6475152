"""Near-duplicate lines, found with an exact set-similarity join in DataFrame operations.

A line is the set of its words. Words are ordered from rare to common by a table of
word counts. Two lines with a Jaccard similarity of at least ``similar`` share a word
among the first ones of that order, so only those words are joined. The positions of
the shared word, the lengths and a bitmap of each line rule out most pairs before the
words themselves are compared. Lines of so few words that only equal sets are similar
are grouped by their words instead. A line that resembles an earlier one is removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foyer.llm.common import free_name, written

SIMILAR = 0.8
COUNTERS = 1 << 18  # words are counted by this many values of their hash; only the order depends on it

SKETCH_LONGS = 2  # a power of two
FILTER_LONGS = 1 << 17  # 64 bits each; the more lines are asked for, the more others pass too


def _words(line: Column) -> Column:
    """The words of a line, with empty ones where blanks meet (splitting by a single character is much faster)."""
    return F.split(line, " ")


def _codes(line: Column) -> Column:
    """Hashes of a line's different words."""
    return F.array_distinct(F.array_remove(F.transform(_words(line), lambda word: F.xxhash64(word)), F.xxhash64(F.lit(""))))


def _plain(text: Column) -> Column:
    """The text in lower case, with spaces for all blanks inside its lines."""
    blanks, spaced = "\t\r\f\v", text
    for blank in blanks:
        spaced = F.replace(spaced, F.lit(blank), F.lit(" "))
    # Looking for a blank is much faster than replacing it.
    return F.lower(F.when(reduce(Column.__or__, [text.contains(blank) for blank in blanks]), spaced).otherwise(text))


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.posexplode_outer(F.split(_plain(F.col(text_col)), "\n")).alias("line", "content"))


def _numbers(rows: DataFrame, size: int, missing: int, kind: str) -> Column:
    """``value`` of each ``slot`` below ``size`` as a constant array: its size is fixed, whatever the input."""
    listed = rows.agg(F.collect_list(F.concat("slot", F.lit(":"), "value")).alias("all"))
    numbers = [str(missing)] * size
    for pair in filter(None, (listed.select(F.array_join("all", ",")).first()[0] or "").split(",")):
        slot, _, value = pair.partition(":")
        numbers[int(slot)] = value
    return F.split(F.lit(",".join(numbers)), ",").cast(f"array<{kind}>")  # a constant once the query is planned


def rarity_levels(texts: DataFrame) -> Column:
    """An array with a number from 1 to 127 for each counter: how often its words occur in the texts (column
    ``content``), on a scale of square roots of two."""
    # An outer explode keeps Spark from adding a filter that would split every text once more.
    words = texts.select(F.explode_outer(_words(F.replace(_plain(F.col("content")), F.lit("\n"), F.lit(" ")))).alias("word"))
    counted = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(COUNTERS)).alias("slot")).count()
    level = F.least(F.lit(127), 1 + F.floor(2 * F.log2("count"))).cast("int")
    return _numbers(counted.select("slot", level.alias("value")), COUNTERS, 1, "int")


def _first_words(size: Column, similar: float) -> Column:
    """How many of a set's rarest words any similar set must share one of."""
    return size - F.ceil(size * F.lit(similar) - F.lit(1e-9)).cast("int") + 1


def _ranked(codes: Column, levels: Column) -> Column:
    """The words as numbers in the order of rarity: the counter's level, then 56 bits of the word's hash."""
    def number(code: Column) -> Column:
        counter = F.pmod(code, F.lit(COUNTERS)).cast("int")
        level = F.coalesce(F.get(levels, counter), F.lit(1))  # arrays that can't hold nulls are sorted much faster
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(code.bitwiseAND(F.lit((1 << 56) - 1)))

    return F.sort_array(F.transform(codes, number))


def _sketch(codes: Column) -> Column:
    """``SKETCH_LONGS`` times 64 bits, of which every word flips one: two sets differ in at least as many words as
    their bits differ."""
    def part(i: int) -> Column:
        return F.aggregate(codes, F.lit(0).cast("long"), lambda bits, x: F.when(
            F.shiftright(x, 6).bitwiseAND(F.lit(SKETCH_LONGS - 1)) == i, bits.bitwiseXOR(_bit(x))).otherwise(bits))

    return F.array(*[part(i) for i in range(SKETCH_LONGS)])


def _bit(number: Column) -> Column:
    """A long with one bit set, chosen by the lowest six bits of ``number``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(F.lit(63)).cast("int"))


def _sets(lines: DataFrame, levels: Column, similar: float) -> DataFrame:
    """The word set of each different line: where the line comes first, the set's size, rarest words, and bitmaps
    that every word flips one bit of; for short lines also a hash of all words."""
    coded = lines.select("doc_id", "line", _key(), _codes(F.col("content")).alias("codes"))
    sets = coded.select("doc_id", "line", "key", F.size("codes").alias("n"), _sketch(F.col("codes")).alias("sketch"), F.slice(
        _ranked(F.col("codes"), levels), F.lit(1), _first_words(F.size("codes"), similar)).alias("rarest"),
        # Similar lines mostly agree in the extremes of their hashes.
        F.array(F.array_min("codes"), F.array_max("codes")).alias("marks"),
        F.when(_only_like_equals(F.size("codes"), similar), F.xxhash64(F.sort_array("codes"))).alias("words"))
    all_bits = reduce(Column.bitwiseXOR, [F.col("sketch")[i] for i in range(SKETCH_LONGS)])
    return sets.groupBy("key").agg(
        F.min(F.struct("doc_id", "line")).alias("first"),
        F.any_value(F.struct("n", "sketch", "rarest", "marks", "words")).alias("set")).select(
        "key", "first", "set.*").filter("n > 0").withColumn("bits", all_bits)


def _only_like_equals(size: Column, similar: float) -> Column:
    """Whether one word more or less already makes a set of this size too different."""
    return size < (size + 1) * F.lit(similar) - F.lit(1e-9)


def equal_sets(sets: DataFrame) -> DataFrame:
    """For each short line whose words an earlier one has too: its place ``first``, and that of the earliest, ``earlier``."""
    short = sets.filter("words IS NOT NULL").select("words", F.struct("first.doc_id", "first.line", "key").alias("first"))
    earliest = short.groupBy("words").agg(F.min("first").alias("earlier"))
    return short.join(earliest, "words").filter(F.col("first") != F.col("earlier")).select("first", "earlier")


def _key() -> Column:
    return F.xxhash64("content").alias("key")


def _may_be_similar(size_a: Column, size_b: Column, similar: float) -> Column:
    """Whether rows ``a`` and ``b`` can be similar by their sizes and bitmaps."""
    needed = F.ceil((size_a + size_b) * F.lit(similar / (1 + similar)) - F.lit(1e-9))
    return (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= size_a + size_b - 2 * needed) & (
        F.least(size_a, size_b) >= F.greatest(size_a, size_b) * similar - 1e-9)


def leading_pairs(sets: DataFrame, similar: float) -> DataFrame:
    """Pairs ``a``, ``b`` of keys: each set, and the first line's set of all that have a mark in common with it."""
    marked = sets.select("first", "key", "bits", "n",
                         F.explode(F.array_union("marks", F.slice("rarest", 1, 1))).alias("mark"))
    leaders = marked.groupBy("mark").agg(F.min(F.struct("first", "key", "bits", "n")).alias("lead"), F.count("*").alias(
        "members")).filter("members > 1").select("mark", "lead.key", "lead.bits", "lead.n")
    return marked.alias("a").join(leaders.alias("b"), (F.col("a.mark") == F.col("b.mark")) & (
        F.col("a.key") != F.col("b.key")) & _may_be_similar(F.col("a.n"), F.col("b.n"), similar)).select(
        F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def similar_sets(sets: DataFrame, similar: float) -> DataFrame:
    """Pairs ``a``, ``b`` of keys whose word sets may be similar, without pairs of two ``settled`` ones."""
    # Size, position and state share a number: these rows are most of what is shuffled.
    packed = F.col("n").cast("long") * (1 << 32) + F.col("at") * 2 + F.col("settled").cast("int")
    shared = sets.select("key", "bits", "n", "settled", F.posexplode("rarest").alias("at", "word")).select(
        "word", "key", "bits", packed.alias("n_at"))
    a, b = shared.alias("a"), shared.alias("b")
    size = {x: F.shiftright(f"{x}.n_at", 32) for x in "ab"}
    at = {x: F.shiftright(F.col(f"{x}.n_at").bitwiseAND(F.lit((1 << 32) - 1)), 1) for x in "ab"}
    needed = F.ceil((size["a"] + size["b"]) * F.lit(similar / (1 + similar)) - F.lit(1e-9))
    before = F.least(at["a"], at["b"])
    after = F.least(size["a"] - at["a"], size["b"] - at["b"])  # with the shared word itself
    # Stated for both sides together, so that they stay alike and are shuffled once.
    settled = {x: F.col(f"{x}.n_at") % 2 for x in "ab"}
    once = (settled["a"] < settled["b"]) | ((settled["a"] + settled["b"] == 0) & (F.col("a.key") < F.col("b.key")))
    return a.join(b, (F.col("a.word") == F.col("b.word")) & once & _may_be_similar(size["a"], size["b"], similar)
                  & (before + after >= needed)).select(F.col("a.key").alias("a"), F.col("b.key").alias("b")).distinct()


def perhaps_asked(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """``lines`` without most of those that aren't at the places ``first`` of ``asked``; no line at such a place is lost."""
    def slot(place: Column) -> Column:
        return F.pmod(F.shiftright(place, 6), F.lit(FILTER_LONGS)).cast("int")

    place, here = F.xxhash64("first.doc_id", "first.line"), F.xxhash64("doc_id", "line")
    bits = _numbers(asked.groupBy(slot(place).alias("slot")).agg(F.bit_or(_bit(place)).alias("value")), FILTER_LONGS, 0, "bigint")
    return lines.filter(F.get(bits, slot(here)).bitwiseAND(_bit(here)) != 0)


def _texts(lines: DataFrame, asked: DataFrame) -> DataFrame:
    """The lines at the places ``first`` of ``asked``, with their ``content``."""
    # Only lines that may be asked for are sent: all lines together are as large as the texts.
    return perhaps_asked(lines, asked).select("*", _key()).join(asked.select("first.*"), ["doc_id", "line", "key"]).select(
        F.struct("doc_id", "line", "key").alias("first"), "content")


def _first_alike(pairs: DataFrame, sets: DataFrame, lines: DataFrame, similar: float) -> DataFrame:
    """For each line with a similar one before it: its place ``first``, and that of the first similar line, ``earlier``.

    A line is compared with its earliest candidate alone at first. Copies of copies are
    settled by that, so only the remaining lines are compared with all their candidates.
    """
    place = sets.select("key", F.struct("first.doc_id", "first.line", "key").alias("first"), "n", "sketch")
    both = pairs.join(place.toDF("a", "first_a", "n", "sketch"), "a").join(place.toDF("b", "first_b", "m", "other"), "b")
    # Larger bitmaps rule out most of the long lines that aren't similar.
    different = sum(F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other")[i])) for i in range(SKETCH_LONGS))
    needed = (F.col("n") + F.col("m")) * F.lit(similar / (1 + similar)) - 1e-9
    likely = written(both.filter(different <= F.col("n") + F.col("m") - 2 * needed).select(
        F.greatest("first_a", "first_b").alias("first"), F.least("first_a", "first_b").alias("earlier"),
        needed.alias("needed")), "likely-lines")
    texts = written(_texts(lines, likely.select(F.explode(F.array("first", "earlier")).alias("first")).distinct()), "line-texts")

    def alike(asked: DataFrame) -> DataFrame:
        both = asked.join(texts.select("first", "content"), "first").join(
            texts.select(F.col("first").alias("earlier"), F.col("content").alias("other")), "earlier")
        common = F.size(F.array_intersect(_codes(F.col("content")), _codes(F.col("other"))))
        return both.filter(common >= F.col("needed")).groupBy("first").agg(F.min("earlier").alias("earlier"))

    closest = likely.groupBy("first").agg(F.min(F.struct("earlier", "needed")).alias("to")).select("first", "to.*")
    settled = written(alike(closest), "settled-lines")
    return settled.unionByName(alike(likely.join(settled, "first", "left_anti")))


def near_duplicate_lines(docs: DataFrame, similar: float = SIMILAR, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Every line that resembles an earlier line of any document.

    Lines stand in the order of ``doc_id`` and line number (from 0). A line is
    listed if the Jaccard similarity of its words (lower case, between white space)
    and those of an earlier line is at least ``similar``, whether or not the earlier
    one is listed too. Returns ``doc_id``, ``line``, and such an earlier line as
    ``like_doc_id`` and ``like_line``.

    Lines are first compared with the first line of those that share a mark with them.
    In a large group of near copies that settles almost every line, so the full search
    only pairs the others with the group.

    Lines without words, null texts and rows without an id have no part. Rows that repeat an id count as one document whose lines
    coincide. An empty table gives an empty result.
    """
    lines = _lines(docs, id_col, text_col).filter(F.col("doc_id").isNotNull())
    levels = rarity_levels(docs.select(F.col(text_col).alias("content")))
    every = written(_sets(lines, levels, similar), "line-sets")
    sets = every.filter("words IS NULL")
    led = written(_first_alike(written(leading_pairs(sets, similar), "leading-pairs"), sets, lines, similar), "led-lines")
    known = led.select("first.key", F.lit(True).alias("settled"))
    open_sets = sets.join(known, "key", "left").withColumn("settled", F.coalesce("settled", F.lit(False)))
    pairs = written(similar_sets(open_sets, similar), "line-pairs")
    more = _first_alike(pairs, sets, lines, similar)
    alike = led.unionByName(more).unionByName(equal_sets(every)).groupBy("first").agg(F.min("earlier").alias("earlier"))
    groups = every.select("key", "first").join(alike.select("first.key", "earlier"), "key", "left")
    place = F.struct("doc_id", "line")
    earlier = F.when(F.col("earlier").isNotNull(), F.struct("earlier.doc_id", "earlier.line"))
    return lines.select("doc_id", "line", _key()).join(groups, "key").filter(
        F.col("earlier").isNotNull() | (place != F.col("first"))).select(
        "doc_id", "line", F.coalesce(earlier, "first").alias("like")).select(
        "doc_id", "line", F.col("like.doc_id").alias("like_doc_id"), F.col("like.line").alias("like_line"))


def line_duplicates_by_document(docs: DataFrame, **options) -> DataFrame:
    """One row per ``doc_id``: ``n_lines``, and the numbers of its near-duplicate lines in ``removed_lines``."""
    id_col, text_col = options.get("id_col", "doc_id"), options.get("text_col", "text")
    removed = near_duplicate_lines(docs, **options).groupBy("doc_id").agg(
        F.array_sort(F.collect_set("line")).alias("removed_lines"))
    counted = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(
        F.size(F.split(text_col, "\n")), F.lit(0)).alias("n_lines"))
    return counted.join(removed, "doc_id", "left").select(
        "doc_id", "n_lines", F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"))


def without_lines(docs: DataFrame, by_document: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the lines that ``by_document`` lists taken out of their texts."""
    id_name, removed = free_name(docs, "line_doc_id"), free_name(docs, "removed_lines")
    found = by_document.filter(F.size("removed_lines") > 0).select(
        F.col("doc_id").alias(id_name), F.col("removed_lines").alias(removed)).dropDuplicates([id_name])
    kept = F.array_join(F.filter(F.split(text_col, "\n"), lambda _, at: ~F.array_contains(removed, at)), "\n")
    joined = docs.join(found, docs[id_col].cast("long") == found[id_name], "left")
    return joined.withColumn(text_col, F.when(F.col(id_name).isNull(), F.col(text_col)).otherwise(kept)).drop(
        id_name, removed)
