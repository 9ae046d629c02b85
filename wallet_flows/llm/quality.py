"""Rule-based quality filter for documents.

A table of thresholds over a text's ratios (length, symbols, stop words,
repeated lines) is compiled into one projection of Spark built-ins, so a scan
measures and judges each document where it reads it: no shuffle, no Python.

Cases: a null, empty or blank text has no words and is rejected as too short.
Repeated rows are judged alike, row by row. An empty table gives an empty
result. Other columns, whatever their names, pass through ``keep_good``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.llm.columns import BLANKS, let, words_of

SYMBOLS = "#*$%&|<>"

# Frequent function words of English, French, German and Spanish, in lower case:
# a text in capitals or a list of names has few of them.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au aux dans de des du en est et il la le les ne pas pour que qui sur un une "
    "auf das dem den der des die ein eine im ist mit nicht sich und von zu "
    "al como con del el es las lo los no para por se su una y"
).split()

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Ratio, least and greatest value of a good document (None: open).
THRESHOLDS: list[tuple[str, float | None, float | None]] = [
    ("chars_per_word", 2.0, 15.0),
    ("symbols_per_word", None, 0.25),
    ("stop_words_per_word", 0.05, None),
    ("repeated_lines_per_line", None, 0.5),
]


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def count(s: Column) -> Column:
            # Equal windows are neighbours in s; the starts of those with an equal neighbour, in text order.
            same = lambda x, other: F.coalesce(F.get(s, other)["h"] == x["h"], F.lit(False))
            starts = F.sort_array(
                F.transform(F.filter(s, lambda x, k: same(x, k - 1) | same(x, k + 1)), lambda x: x["i"])
            )
            return F.aggregate(
                starts,
                F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
                lambda acc, x: F.struct(x.alias("last"), (acc["n"] + F.least(F.lit(3), x - acc["last"])).alias("n")),
                lambda acc: acc["n"],
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, count))

    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)),
    )
    return F.when(F.size(words) < 4, F.lit(0)).otherwise(let(windows, covered))


def text_stats(text: Column) -> Column:
    """The counts that the rules use, as one struct."""
    text = F.coalesce(text, F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(BLANKS)) != "")

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, f"[{SYMBOLS}]+", ""))).cast("long").alias("n_symbols"),
            let(full_lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("own"))).alias(
                "lines"
            ),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        )

    return let(words_of(text), count)


def _within(value: Column, least: float | None, greatest: float | None) -> Column:
    ok = F.lit(True)
    if least is not None:
        ok = ok & (value >= least)
    if greatest is not None:
        ok = ok & (value <= greatest)
    return ok


def verdict(stats: Column, thresholds=tuple(THRESHOLDS)) -> Column:
    """Counts, ratios, the base rules' verdict and the final one, as one struct."""

    def judge(s: Column) -> Column:
        words, lines = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["lines"]["all"], F.lit(1))
        ratios = {
            "chars_per_word": s["word_chars"] / words,
            "symbols_per_word": s["n_symbols"] / words,
            "stop_words_per_word": s["n_stop_words"] / words,
            "repeated_lines_per_line": (s["lines"]["all"] - s["lines"]["own"]) / lines,
        }
        failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEATED_PERCENT * s["n_words"])
        good = ~failed
        for name, least, greatest in thresholds:
            good = good & _within(ratios[name], least, greatest)
        return F.struct(
            s["n_words"].alias("n_words"),
            s["word_chars"].alias("word_chars"),
            s["n_symbols"].alias("n_symbols"),
            (s["lines"]["all"] - s["lines"]["own"]).cast("long").alias("n_dup_lines"),
            s["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            good.alias("kept"),
            *[ratio.alias(name) for name, ratio in ratios.items()],
        )

    return let(stats, judge)


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, ratios and verdict."""
    return docs.select(F.col(id_col), verdict(text_stats(F.col(text_col))).alias("v")).select(id_col, "v.*")


def keep_good(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that pass every rule, with all their columns."""
    return docs.filter(verdict(text_stats(F.col(text_col)))["kept"])
