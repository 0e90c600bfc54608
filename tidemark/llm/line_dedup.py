"""Near-duplicate lines by an exact set-similarity join, in built-in expressions only.

A line's tokens are its distinct five-word shingles, ordered by how rare they
are in the corpus. Two lines with a Jaccard similarity of 0.8 or more share one
of their rarest tokens, so only lines that share such a token are compared, and
only if their lengths and the token's places leave room for enough overlap.
Every line that is similar to an earlier one is removed. Within a shared token
each line is first compared with the earliest one; only lines not removed by
that are compared with the others. A line of fewer than five words has its whole
word sequence as its only token. Only its exact repeats share that, and those
have the same key, so such lines need no comparing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import Scratch, join_ids, read_corpus

WIDTH = 5
PERCENT = 80
# Tokens are counted in this many buckets; a bucket's count stands for its tokens' frequency.
BUCKETS = 1 << 14
BROADCAST_LINES = 200_000
# Lines to compare are picked by a broadcast of their keys up to this many (16 MB); beyond, by a shuffle.
BROADCAST_KEYS = 1_000_000
PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]
# Lines of more tokens have four times as many parity bits, since more of their tokens may differ.
LONG_LINE = 64
SPACES = "\t\r\x0b\x0c"


def _joined(left: F.Column, right: F.Column) -> F.Column:
    return F.xxhash64(left, right)


def _lines(texts: DataFrame) -> DataFrame:
    """(id, line_no, key, tokens) of every line; tokens are null for lines of fewer than WIDTH words, keys for lines without words.

    A shingle's hash is built from its words' hashes in three steps: of pairs, of
    fours and of fives. Each step reads two arrays
    side by side, which is cheaper than five look-ups for every shingle. Tokens
    are only compared between two lines at a time, for which 32 bits are enough.
    """
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    plain = F.lower("line")
    for space in SPACES:
        plain = F.replace(plain, F.lit(space), F.lit(" "))
    words = lines.select("id", "line_no", F.array_remove(F.split(plain, " "), "").alias("words"))
    ones = words.select(
        "id", "line_no", F.transform("words", lambda w: F.xxhash64(w)).alias("ones"), F.greatest(F.size("words") - WIDTH + 1, F.lit(0)).alias("n")
    )
    twos = ones.select("*", F.zip_with("ones", F.slice("ones", 2, F.size("ones")), _joined).alias("twos"))
    fours = twos.select("*", F.zip_with("twos", F.slice("twos", 3, F.size("twos")), _joined).alias("fours"))
    fives = F.slice(F.zip_with("fours", F.slice("ones", WIDTH, F.col("n")), lambda four, one: F.hash(four, one)), 1, F.col("n"))
    key = F.when(F.size("ones") > 0, F.xxhash64("ones"))
    return fours.select("id", "line_no", key.alias("key"), F.when(F.col("n") > 0, F.array_distinct(fives)).alias("tokens"))


def _parity() -> list[F.Column]:
    """For each of 64 token buckets, or 256 for a long line, whether the line has an odd number of tokens in it.

    Every bit in which two lines differ takes a token that only one of them has.
    A long line's four columns combined by exclusive or are its 64 buckets.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    is_long = F.size("tokens") > LONG_LINE

    def flip(bits: F.Column, token: F.Column) -> F.Column:
        return bits.bitwiseXOR(F.call_function("shiftleft", one, token.bitwiseAND(F.lit(63))))

    def bits_of(quarter: int) -> F.Column:
        return F.aggregate(F.filter("tokens", lambda t: t.bitwiseAND(F.lit(192)) == quarter * 64), zero, flip)

    short = [F.aggregate("tokens", zero, flip), zero, zero, zero]
    return [F.when(is_long, bits_of(k)).otherwise(short[k]).alias(name) for k, name in enumerate(PARITY)]


def _least_difference() -> F.Column:
    """How many tokens at least are in only one of the lines x and y, by their parity bits."""
    differ = [F.col(f"x_{name}").bitwiseXOR(F.col(f"y_{name}")) for name in PARITY]
    apart = sum((F.bit_count(bits) for bits in differ[1:]), F.bit_count(differ[0]))
    together = F.bit_count(differ[0].bitwiseXOR(differ[1]).bitwiseXOR(differ[2]).bitwiseXOR(differ[3]))
    return F.when((F.col("x_n") > LONG_LINE) == (F.col("y_n") > LONG_LINE), apart).otherwise(together)


def _rarity(lines: DataFrame) -> list[int]:
    """Frequency class (binary logarithm of the count) of each token bucket."""
    counts = lines.select(F.explode("tokens").alias("token")).groupBy(F.pmod("token", F.lit(BUCKETS)).alias("bucket")).count()
    classes = [0] * BUCKETS
    for row in counts.collect():
        classes[row["bucket"]] = row["count"].bit_length()
    return classes


def _side(df: DataFrame, side: str) -> DataFrame:
    return df.select([F.col(c).alias(f"{side}_{c}") for c in df.columns])


def _may_match() -> F.Column:
    """Length, positional and parity filters for rows x and y that share a token: enough overlap must be possible."""
    most = F.least("x_place", "y_place") + 1 + F.least(F.col("x_n") - F.col("x_place"), F.col("y_n") - F.col("y_place")) - 1
    return (F.least("x_n", "y_n") * 100 >= F.greatest("x_n", "y_n") * PERCENT) & (
        most * (100 + PERCENT) >= (F.col("x_n") + F.col("y_n")) * PERCENT
    ) & (_least_difference() * (100 + PERCENT) <= (F.col("x_n") + F.col("y_n")) * (100 - PERCENT))


def _matched(pairs: DataFrame, lines: DataFrame, scratch: Scratch) -> DataFrame:
    """Keys of the later lines (y_key) whose tokens are similar to the earlier line's (x_key)."""
    pairs = scratch.write(pairs)
    keys = scratch.write(pairs.select(F.explode(F.array("x_key", "y_key")).alias("key")).distinct())
    sets = scratch.write(join_ids(lines.select("key", "tokens"), keys, "key", most=BROADCAST_KEYS).dropDuplicates(["key"]))
    both = pairs.join(_side(sets, "x"), "x_key").join(_side(sets, "y"), "y_key")
    common = F.size(F.array_intersect("x_tokens", "y_tokens"))
    similar = common * 100 >= (F.size("x_tokens") + F.size("y_tokens") - common) * PERCENT
    return both.where(similar).select(F.col("y_key").alias("key")).distinct()


def repeated_lines(docs: DataFrame, scratch: Scratch, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, line_numbers) of the lines that repeat an earlier one; see ``remove_repeated_lines``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).where("id is not null")
    every = scratch.write(_lines(texts)).where("key is not null")
    lines = every.where("tokens is not null")
    firsts = every.select("id", "line_no", "key", *_parity()).groupBy("key").agg(
        F.min(F.struct("id", "line_no")).alias("first"), F.count("*").alias("copies"), *[F.first(name).alias(name) for name in PARITY]
    )
    firsts = scratch.write(firsts)

    classes = F.split(F.lit(",".join(map(str, _rarity(lines)))), ",").cast("array<long>")
    # A token's frequency class goes above its own 32 bits, so that sorting puts the rarest first.
    ranked = F.transform("tokens", lambda t: F.shiftleft(F.get(classes, F.pmod(t, F.lit(BUCKETS)).cast("int")), 32) + t)
    size = F.size("tokens")
    rarest = F.slice(F.sort_array(ranked), 1, size - F.ceil(size * PERCENT / 100).cast("int") + 1)
    prefixes = lines.select("key", size.alias("n"), F.posexplode(rarest).alias("place", "token"))
    # Both uses read every column and want no nulls, so that Spark shuffles the prefixes once.
    prefixes = prefixes.where("token is not null and key is not null")
    prefixes = prefixes.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "token")
    shared = prefixes.groupBy("token").agg(F.min("key").alias("low"), F.max("key").alias("high"), F.max("n").alias("n"), F.max("place").alias("place"))
    shared = shared.where("low < high and n >= 0 and place >= 0")
    buckets = prefixes.join(shared.select("token").hint("shuffle_hash"), "token").distinct()
    buckets = scratch.write(buckets.join(firsts.select("key", "first", *PARITY), "key"))

    earliest = buckets.groupBy("token").agg(F.min(F.struct("first", "key", "n", "place", *PARITY)).alias("e")).select("token", "e.*")
    pairs = _side(buckets, "y").join(_side(earliest, "x"), F.col("x_token") == F.col("y_token"))
    pairs = pairs.where("x_key <> y_key").where(_may_match()).select("x_key", "y_key").distinct()
    removed = scratch.write(_matched(pairs, lines, scratch))
    left = buckets.join(removed, "key", "left_anti")
    rest = _side(left, "y").join(
        _side(buckets, "x"), (F.col("x_token") == F.col("y_token")) & (F.col("x_first") < F.col("y_first")) & _may_match()
    )
    removed = removed.unionByName(_matched(rest.select("x_key", "y_key").distinct(), lines, scratch)).withColumn("similar", F.lit(True))

    repeats = scratch.write(firsts.join(removed, "key", "left").where("copies > 1 or similar"))
    found = join_ids(every.select("key", "id", "line_no"), repeats, "key", "inner")
    found = found.where("similar or id <> first.id or line_no <> first.line_no")
    return found.groupBy("id").agg(F.collect_set("line_no").alias("line_numbers"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", only_changed: bool = False) -> DataFrame:
    """``docs`` without the lines that repeat an earlier line of the corpus.

    Lines are compared as sets of five-word shingles in lower case; similarity
    counts from 0.8. Earlier means a smaller id, or the same document further
    up. Lines of fewer than five words go if they repeat an earlier line word
    for word; lines without words stay. All columns and rows are kept, and null
    and empty texts as they are; a document may end up empty. Ids must be
    unique; a row with a null id is neither changed nor compared.
    ``only_changed`` returns the changed documents alone, with n_removed added.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        ranges = repeated_lines(docs, scratch, id_col, text_col)
        ranges = scratch.write(ranges.select(F.col("id").alias(id_col), F.col("line_numbers").alias("_repeated")), keep=True)
    joined = join_ids(docs, ranges, id_col, "inner" if only_changed else "left", BROADCAST_LINES)
    kept = F.filter(F.split(text_col, "\n"), lambda _, k: ~F.array_contains("_repeated", k))
    changed = joined.withColumn(text_col, F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(F.array_join(kept, "\n")))
    if only_changed:
        return changed.select(*docs.columns, F.size("_repeated").alias("n_removed"))
    return changed.select(*docs.columns)


def documents_with_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with a line that repeats an earlier line, without that line."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs, only_changed=True)
