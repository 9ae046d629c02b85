"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The characters that separate words: space, tab, newline, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"
# Characters of a text, and items of an array, that are handled together where each step copies what it has so far.
PIECE_CHARS = 4096
BLOCK_ITEMS = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with value worked out once, however often use refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def in_blocks(items: Column, use: Callable[[Column, Column], Column], size: Callable[[Column], Column]) -> Column:
    """The arrays use(block, offset) of an array's blocks of BLOCK_ITEMS items, as one array.

    offset is the sum of size(item) over all items before the block, as an int.
    """
    total = lambda values, of: F.aggregate(values, F.lit(0), lambda acc, x: acc + of(x))
    numbers = F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK_ITEMS).cast("int"))
    blocks = F.transform(numbers, lambda k: F.slice(items, k * BLOCK_ITEMS + 1, F.lit(BLOCK_ITEMS)))

    def placed(blocks: Column) -> Column:
        return let(
            F.transform(blocks, lambda block: total(block, size)),
            lambda sums: F.flatten(F.transform(blocks, lambda block, k: use(block, total(F.slice(sums, F.lit(1), k), lambda x: x)))),
        )

    return let(blocks, placed)


def words_of(text: Column) -> Column:
    """The words of a text: runs of characters other than BLANKS. A null or blank text has none."""
    inner = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \\t\\n\\x0B\\f\\r]+"))


def cut_spans(text: Column, spans: Column, mark: str = "") -> Column:
    """text with its spans, sorted structs of start and end, replaced by a mark; overlapping spans count as one.

    The text is taken in pieces of PIECE_CHARS characters, so that no cut copies more than a piece.
    """

    def cut(piece: Column, number: Column) -> Column:
        first = number * PIECE_CHARS
        size = F.length(piece)
        own = F.filter(spans, lambda s: (s["start"] < first + size) & (s["end"] > first))
        done = F.aggregate(
            own,
            F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
            lambda acc, s: let(
                s["start"] - first,
                lambda start: F.struct(
                    F.greatest(acc["at"], F.least(s["end"] - first, size)).alias("at"),
                    # A span that begins in an earlier piece has its mark there.
                    F.when(start < acc["at"], acc["out"])
                    .otherwise(F.concat(acc["out"], F.substring(piece, acc["at"] + 1, start - acc["at"]), F.lit(mark)))
                    .alias("out"),
                ),
            ),
        )
        return let(done, lambda d: F.concat(d["out"], F.substring(piece, d["at"] + 1, size)))

    pieces = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE_CHARS}}}"), F.lit(0))
    return F.array_join(F.transform(pieces, cut), "")


def free_name(df: DataFrame, base: str) -> str:
    """A column name starting with base that df does not have yet (Spark compares names without case)."""
    taken = {c.lower() for c in df.columns}
    name = base
    while name.lower() in taken:
        name += "_"
    return name


def sample_rows(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """About n rows of df, chosen by a hash of the key columns, so that a rerun takes the same rows."""
    total = df.count()
    if total <= n:
        return df
    return df.filter(F.pmod(F.xxhash64(F.lit("sample"), *keys), F.lit(1 << 30)) < int(n / total * (1 << 30)))
