"""Mines phrases whose words occur together more often than apart, exactly and in few passes over the texts.

A sample of the documents proposes phrases that may be frequent. One pass then counts these in all documents, together
with their border: the phrases that were not proposed although all their parts were. If a phrase of the border proves
frequent, the sample missed it, and longer phrases around it were not counted either; a further pass counts just those.
This repeats until no border phrase is frequent that was not proposed, which takes at most one pass per phrase length.

The proposed phrases are sent to the tasks as a bit map of fixed size. When phrases share a bit, some are counted in vain,
but none is missed. Counts are summed in every task before they are shuffled.

Texts are split at punctuation and line ends into pieces, and those at blanks and tabs into words; only A-Z are
lower-cased. Cases: a null text has no words; a null language counts as ``und``; copies of a document each count; an empty
table gives no phrases. Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wallet_flows.storage import materialize

SAMPLED_DOCS = 5_000
# Proposed phrases occur in the sample at least this part as often as frequent ones are expected to.
SAMPLE_MARGIN = 0.5
BITS = 26
# Words that are counted at a time.
WORDS_AT_ONCE = 1 << 18
UNKNOWN_LANGUAGE = "und"
RANKED_PARTS = 256

# Lower-cases A-Z, and puts a full stop for everything that ends a piece.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else ord(".") if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))
_END = b"."
_STEP = np.uint64(0x9E3779B97F4A7C15)
COUNTS = "lang string, phrase string, words int, count long"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, with _END after every piece."""
    return [*(text or "").encode().translate(_FOLD).replace(_END, b" . ").split(), _END]


def _chain(hashes: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The hashes of phrases, each one word longer."""
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _STEP + word
    return mixed ^ (mixed >> np.uint64(32))


def _word_hashes(words: list[bytes], lang: str) -> np.ndarray:
    seed = xxhash.xxh32_intdigest(lang)
    return np.array([xxhash.xxh64_intdigest(w, seed) for w in words], np.uint64)


def _hash_bits(hashes: np.ndarray) -> np.ndarray:
    return hashes & np.uint64((1 << BITS) - 1)


def _in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = _hash_bits(hashes)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_stretch(lang: str, words: list[bytes], starts: int, longest: int, maps: list[np.ndarray]):
    """Phrases, their length and their counts, for those at the first starts places that a pass has to count.

    maps are the proposed phrases of this pass and, in a further pass, of the one before, which counted what those led to.
    """
    number = dict(zip(dict.fromkeys(words), count()))
    distinct = list(number)
    spelled = pa.array(distinct, pa.binary()).cast(pa.string())
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    is_word = ids != number.get(_END, -1)
    if len(maps) == 1:
        found, counts = np.unique(ids[:starts][is_word[:starts]], return_counts=True)
        yield spelled.take(pa.array(found)), 1, counts
        yield pa.array([""]), 0, counts.sum(keepdims=True)
    hashes = _word_hashes(distinct, lang)[ids]
    phrase, pairs = hashes, ids[:-1] << 21 | ids[1:]
    proposed = [is_word & _in_map(bits, hashes) for bits in maps]
    for length in range(2, longest + 1):
        # A phrase is counted if its parts, without the last and without the first word, are both proposed.
        proposed = [p[:-1] & p[1:] for p in proposed]
        at = np.flatnonzero(proposed[0][:starts] & ~proposed[-1][:starts] if len(maps) > 1 else proposed[0][:starts])
        if length == 2:
            keys = pairs[at]
        elif length == 3:
            keys = pairs[at] << 21 | ids[at + 2]
        else:
            keys = np.unique(pairs[at], return_inverse=True)[1] << 42 | pairs[at + 2]
        _, first, counts = np.unique(keys, return_index=True, return_counts=True)
        yield pc.binary_join_element_wise(*[spelled.take(pa.array(ids[at[first] + i])) for i in range(length)], " "), length, counts
        phrase = _chain(phrase[:-1], hashes[length - 1 :])
        proposed = [p & _in_map(bits, phrase) for p, bits in zip(proposed, maps)]


def _counted(docs: DataFrame, longest: int, maps: list[np.ndarray]) -> DataFrame:
    """Counts of all phrases that maps[0] proposes and of their border, without those that maps[1] led to.

    The first pass, with one map, also counts the words: each by itself, and all of them as the phrase of length 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(maps)

    def tables(lang: str, words: list[bytes], starts: int) -> Iterator[pa.RecordBatch]:
        for phrases, length, counts in _count_stretch(lang, words, starts, longest, shared.value):
            same = [pa.repeat(pa.scalar(value, kind), len(phrases)) for value, kind in ((lang, pa.string()), (length, pa.int32()))]
            yield pa.RecordBatch.from_arrays([same[0], phrases, same[1], pa.array(counts)], ["lang", "phrase", "words", "count"])

    def count_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[bytes]] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = waiting.setdefault(lang, [])
                words += words_of(text.as_py())
                while len(words) > WORDS_AT_ONCE + longest:
                    # The last phrases of a stretch reach into the next one.
                    yield from tables(lang, words[: WORDS_AT_ONCE + longest - 1], WORDS_AT_ONCE)
                    del words[:WORDS_AT_ONCE]
        for lang, words in waiting.items():
            yield from tables(lang, words, len(words))

    return docs.mapInArrow(count_all, COUNTS).groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))


def _bit_map(phrases: DataFrame) -> np.ndarray:
    """The phrases of a table as a map of 2**BITS bits, however many they are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                first, *rest = _word_hashes(phrase.encode().split(b" "), lang).reshape(-1, 1)
                found.append(_hash_bits(reduce(_chain, rest, first))[0])
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.uint64()).cast(pa.int64())], ["place"])

    place = phrases.select("lang", "phrase").mapInArrow(places, "place long")
    filled = place.groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place & 63 as int))")).alias("bits")
    ).toPandas()
    bits = np.zeros(1 << (BITS - 6), np.uint64)
    bits[filled["word"].to_numpy()] = filled["bits"].to_numpy().astype(np.int64).view(np.uint64)
    return bits


def frequent_phrases(docs: DataFrame, least: int, longest: int = 4, sampled_docs: int = SAMPLED_DOCS) -> DataFrame:
    """lang, phrase, words and count of all phrases of up to longest (at most 4) words with a count of least or more.

    docs has the columns lang and text. The phrase of length 0 has the number of all words of its language.
    """
    rows = docs.count()
    share = min(1.0, sampled_docs / max(rows, 1))
    sample = docs.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    everything = np.full(1 << (BITS - 6), np.iinfo(np.uint64).max, np.uint64)
    likely = F.col("count") >= max(2, SAMPLE_MARGIN * least * share)
    can_grow = F.col("words").between(1, longest - 1)
    maps = [_bit_map(_counted(sample, longest, [everything]).filter(likely & can_grow))]
    passes = []
    while True:
        counts = _counted(docs, longest, maps)
        all_words = F.col("words") == 0 if not passes else F.lit(False)
        passes.append(materialize(counts.filter(((F.col("count") >= least) & (F.col("words") > 0)) | all_words)))
        found = _bit_map(passes[-1].filter(can_grow))
        if not (found & ~maps[0]).any():
            return reduce(DataFrame.union, passes)
        maps = [maps[0] | found, maps[0]]


def collocations(
    docs: DataFrame, least: int = 30, top: int = 2000, text_col: str = "text", lang_col: str = "lang", **options
) -> DataFrame:
    """Each language's best phrases of 2 to 4 words: lang, rank, phrase, a, l, r, n and score.

    a is the phrase's count and n that of all words. Cut in two, a phrase scores floor(2,000,000 a / (l + r)), where l and r are
    the counts of its parts; its worst cut counts, the earliest of equal ones. A phrase that mostly (in 80 of 100 cases)
    occurs within one longer phrase is left out.
    """
    docs = docs.select(F.coalesce(lang_col, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_col).alias("text"))
    counts = frequent_phrases(docs, least, **options)
    known = counts.filter("words > 0").select("lang", "phrase", "count")
    phrases = counts.filter("words > 1").select("lang", "phrase", "words", F.split("phrase", " ").alias("w"), F.col("count").alias("a"))

    def joined(start, size):
        return F.array_join(F.slice("w", start, size), " ")

    cuts = phrases.select("lang", "phrase", "words", "w", "a", F.explode(F.expr("sequence(1, words - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"), joined(F.col("k") + 1, F.col("words") - F.col("k")).alias("right")
    )
    part = lambda side, name: known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name))
    score = F.expr("cast(a as decimal(19, 0)) * 2000000 div (cast(l as decimal(19, 0)) + r)")
    scored = (
        cuts.join(part("left", "l"), ["lang", "left"])
        .join(part("right", "r"), ["lang", "right"])
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )
    inner = phrases.filter("words > 2").select(
        "lang", F.col("a").alias("longer"), "w", F.explode(F.expr("sequence(2, words - 1)")).alias("size"), "words"
    ).select("lang", "longer", "w", "size", F.explode(F.expr("sequence(1, words - size + 1)")).alias("start"))
    around = inner.groupBy("lang", joined(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("longer").alias("longer"))
    stands_alone = F.expr("longer is null or cast(longer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * 80")
    best_first = lambda *groups: Window.partitionBy("lang", *groups).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    # A language's phrases are ranked in parts first, so that only the best of each part come together.
    part_of = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    ranked = (
        scored.join(around, ["lang", "phrase"], "left").filter(stands_alone).withColumn("part", part_of)
        .withColumn("place", F.row_number().over(best_first("part"))).filter(F.col("place") <= top)
        .withColumn("rank", F.row_number().over(best_first())).filter(F.col("rank") <= top)
    )
    all_words = counts.filter("words = 0").select("lang", F.col("count").alias("n"))
    return ranked.join(all_words, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
