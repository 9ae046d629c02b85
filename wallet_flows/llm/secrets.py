"""Finds credentials in documents.

Fixed patterns catch the forms that are known (``password = ...``, access key
ids, long hex digests). Two first-order Markov models of characters, one of random
strings and one of ordinary identifiers, catch the rest: a long token whose
log-likelihood ratio favours the random model is reported too. Both models are
counted by Spark from labelled samples; searching and scoring are one
projection of built-ins. UUIDs are random too, but name things and open nothing, so the models pass over them.

Cases: a null or empty text has no spans. Repeated rows are searched alike.
Without labelled samples both models are uniform, no ratio exceeds the
threshold, and only the patterns report. Positions count code points; ends are
exclusive. Columns of other names are left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wallet_flows.llm.columns import cut_spans, in_blocks, let, sample_rows, words_of

# Kind, pattern, group whose length counts, and its least length, in reporting order.
PATTERNS = [
    (
        "assign",
        r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in PATTERNS] + [RANDOM]

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
UUID = r"(?i)[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
# Least log-likelihood ratio, in nats, of a token reported by the models.
MIN_LOG_RATIO = 12.0
# Documents from which the query's labelled samples are taken.
SECRET_SAMPLE_DOCS = 20_000
WORD_SAMPLE_DOCS = 1_000
# Random strings made for each document of the smaller sample.
RANDOM_PER_DOC = 20


def _located(text: Column, pattern: str, kind: int, group: int, least: int) -> Column:
    """Matches of a pattern as structs (start, kind, end, value), left to right."""
    none = F.array().cast("array<struct<start:int,kind:int,end:int,value:string>>")

    def place(found: Column) -> Column:
        # The text between the matches, cut by the same pattern, gives their positions.
        gaps = F.split(text, pattern, -1)
        values = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        steps = F.zip_with(
            F.zip_with(gaps, found, lambda gap, m: F.struct(F.length(gap).alias("gap"), F.length(m).alias("size"))),
            values,
            lambda x, v: F.struct(x["gap"].alias("gap"), x["size"].alias("size"), v.alias("value")),
        )

        def located(block: Column, offset: Column) -> Column:
            def step(acc: Column, x: Column) -> Column:
                start = acc["at"] + x["gap"]
                here = F.struct(
                    start.alias("start"), F.lit(kind).alias("kind"), (start + x["size"]).alias("end"), x["value"].alias("value")
                )
                return F.struct((start + x["size"]).alias("at"), F.concat(acc["spans"], F.array(here)).alias("spans"))

            return F.aggregate(block, F.struct(offset.alias("at"), none.alias("spans")), step, lambda acc: acc["spans"])

        matches = F.filter(steps, lambda x: x["size"].isNotNull())
        spans = let(matches, lambda m: in_blocks(m, located, lambda x: x["gap"] + x["size"]))
        return F.filter(spans, lambda s: F.length(s["value"]) >= least)

    return let(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda m: F.when(F.size(m) == 0, none).otherwise(place(m))
    )


def pattern_spans(text: Column) -> Column:
    """Spans of the fixed patterns, by start and then by kind."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_located(text, p, k, group, least) for k, (_, p, group, least) in enumerate(PATTERNS)]))


def _pairs(token: Column) -> Column:
    """The cell of each pair of neighbouring characters in the table of the models."""
    code = lambda i: F.instr(F.lit(ALPHABET), F.substring(token, i, F.lit(1)))
    return F.transform(
        F.sequence(F.lit(1), F.length(token) - 1), lambda i: code(i) * F.lit(len(ALPHABET) + 1) + code(i + 1)
    )


def train(samples: DataFrame) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled samples (token string, secret boolean).

    The counts are gathered by Spark; only the tables over the alphabet reach the driver.
    """
    width = len(ALPHABET) + 1
    counts = (
        samples.filter(F.length("token") > 1)
        .select("secret", F.explode(_pairs(F.col("token"))).alias("pair"))
        .groupBy("secret", "pair")
        .count()
        .collect()
    )
    tables = {True: [1.0] * width * width, False: [1.0] * width * width}
    for row in counts:
        if row["secret"] is not None:
            tables[row["secret"]][row["pair"]] += row["count"]
    random, ordinary = (_transitions(tables[label], width) for label in (True, False))
    return [math.log(a / b) for a, b in zip(random, ordinary)]


def _transitions(cells: list[float], width: int) -> list[float]:
    """The chance of each character after each other one.

    Half of it is the pair's own frequency and half that of its classes (small letter, capital, digit, sign), so that
    an identifier in a language that the samples lack still looks like one.
    """
    classes = [next(k for k, test in enumerate((str.islower, str.isupper, str.isdigit, lambda _: True)) if test(c)) for c in "=" + ALPHABET]
    sizes = [classes.count(k) for k in range(4)]
    moves = [[0.0] * 4 for _ in range(4)]
    for i, count in enumerate(cells):
        moves[classes[i // width]][classes[i % width]] += count
    totals = [sum(cells[i * width : (i + 1) * width]) for i in range(width)]

    def chance(i: int) -> float:
        a, b = classes[i // width], classes[i % width]
        return 0.5 * cells[i] / totals[i // width] + 0.5 * moves[a][b] / sum(moves[a]) / sizes[b]

    return [chance(i) for i in range(width * width)]


def log_ratio(token: Column, model: list[float]) -> Column:
    """How much likelier the token is as a random string than as an identifier, in nats."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in model)), ",").cast("array<double>")
    return F.aggregate(_pairs(token), F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def identifiers(text: Column) -> Column:
    """Names of the kinds that code and addresses hold, made of each three words of a text in turn."""
    words = F.transform(F.filter(words_of(text), lambda w: w.rlike("^[A-Za-z]{2,12}$")), F.lower)

    def name(own: Column, i: Column) -> Column:
        year = F.concat_ws("/", 1990 + i % 40, F.lpad((i % 12 + 1).cast("string"), 2, "0"), F.lpad((i % 28 + 1).cast("string"), 2, "0"))
        capital = F.array_join(F.transform(own, F.initcap), "")
        return (
            F.when(i % 6 == 0, F.array_join(own, "_"))
            .when(i % 6 == 1, F.upper(F.array_join(own, "_")))
            .when(i % 6 == 2, F.concat_ws("/", own, capital))
            .when(i % 6 == 3, F.concat_ws("/", own[0], year, F.array_join(own, "-")))
            .when(i % 6 == 4, F.concat(own[0], capital, i % 100))
            .otherwise(F.concat_ws("-", own, year.substr(1, 4), i % 10))
        )

    def names(words: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(words) / 3).cast("int") - 1)
        return F.when(F.size(words) >= 3, F.transform(numbers, lambda i: name(F.slice(words, i * 3 + 1, F.lit(3)), i)))

    return let(words, names)


def random_strings(seed: Column, n: int = RANDOM_PER_DOC) -> Column:
    """n strings of 43 random characters that follow from a seed, half of them without signs."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(n)),
        lambda k: F.regexp_replace(F.base64(F.unhex(F.sha2(F.concat_ws(" ", k, seed), 256))), F.when(k % 2 == 0, "=").otherwise("[=+/]"), F.lit("")),
    )


def labelled_tokens(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Labelled samples (token, secret) from the documents themselves.

    What the fixed patterns capture counts as secret, and so do random strings. The words of texts without
    any such capture count as ordinary, and so do identifiers, constants, paths and
    addresses made of them. About SECRET_SAMPLE_DOCS and WORD_SAMPLE_DOCS documents are read for them.
    """
    text = F.col(text_col)
    spans = pattern_spans(text)
    secret = sample_rows(docs.select(id_col, text_col), SECRET_SAMPLE_DOCS, id_col).select(
        F.explode(spans["value"]).alias("token"), F.lit(True).alias("secret")
    )
    plain = sample_rows(docs.select(id_col, text_col), WORD_SAMPLE_DOCS, id_col).filter(F.size(spans) == 0)
    ordinary = plain.select(
        F.explode(F.concat(words_of(text), F.coalesce(identifiers(text), F.array().cast("array<string>")))).alias("token"), F.lit(False).alias("secret")
    ).filter(F.col("token").rlike("^[A-Za-z0-9+/_=-]{6,}$") & F.col("token").rlike("[A-Za-z]"))
    random = plain.select(F.explode(random_strings(F.sha2(text, 256))).alias("token"), F.lit(True).alias("secret"))
    return secret.union(ordinary).union(random)


def all_spans(text: Column, model: list[float], min_log_ratio: float = MIN_LOG_RATIO) -> Column:
    """Pattern spans and, apart from them, the tokens that the models take for random strings."""
    text = F.coalesce(text, F.lit(""))

    def add(base: Column) -> Column:
        likely = F.filter(
            _located(text, TOKEN, len(PATTERNS), 0, 0),
            lambda s: s["value"].rlike("[A-Za-z]")
            & let(F.regexp_replace(s["value"], UUID, "-"), lambda v: (F.length(v) >= 20) & (log_ratio(v, model) >= min_log_ratio))
            & ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])),
        )
        return F.sort_array(F.concat(base, likely))

    return let(pattern_spans(text), add)


def count_kind(spans: Column, kind: int) -> Column:
    """How many of the spans are of the kind at this place in KINDS."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def describe(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def find_secrets(docs: DataFrame, model: list[float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, kind, end, value)."""
    return docs.select(F.col(id_col), all_spans(F.col(text_col), model).alias("spans"))


def redact(docs: DataFrame, model: list[float], text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """The documents with every secret's value replaced by a mark; other columns stay as they are.

    Overlapping spans are replaced as one. A null text stays null.
    """

    text = F.col(text_col)
    return docs.withColumn(
        text_col,
        F.when(text.isNotNull(), let(all_spans(text, model), lambda s: F.when(F.size(s) == 0, text).otherwise(cut_spans(text, s, mark)))),
    )
