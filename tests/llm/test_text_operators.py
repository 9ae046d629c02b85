"""The text operators against brute-force versions and exact round trips, on small made-up rows."""

import os
import random
import re
import zlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from wallet_flows.llm import chat, mixing, neighbours, packing, passages, private_data, quality, secrets, token_records
from wallet_flows.llm.columns import cut_spans
from wallet_flows.llm.jaccard import one_per_group, similar_groups

# Invented sentence parts; two texts of them are alike only where a test repeats them.
RNG = np.random.default_rng(3)
WORDS = ["".join(RNG.choice(list("abcdefghijklmnoprstu"), 6)) for _ in range(4000)]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, rows):
    """Documents with a column whose name could clash with a helper's."""
    rows = [(i, text, source, "x") for i, text, source in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, slot string")


ODD = [(1, None, None), (2, "", "a"), (3, " \n ", "a"), (3, " \n ", "a"), (None, "one two", "b")]


def test_quality_rules(spark):
    good = "the cat is in the house and " + prose(60, 1)
    rows = [(10, good, "a"), (11, good.upper(), "a"), (12, "the same words " * 60, "a"), (13, "a b c d a b c x", "a")]
    docs = table(spark, ODD + rows)
    found = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert [i for i, r in found.items() if r["kept"]] == [10]
    assert found[13]["n_repeat_words"] == 6 and found[12]["base_failed"] and found[1]["n_words"] == 0
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [10]


def test_secrets_are_found_and_marked(spark):
    # Made-up credentials.
    text = 'é password: "hunter22x" and Zk3v9QpL0xT7wYbN2mRc8Hd5 thatisanordinaryidentifier'
    samples = [("9f8A7b6C5d4E3f2A1b0C9d8E" + str(k), True) for k in range(20)] + [(w, False) for w in WORDS]
    model = secrets.train(spark.createDataFrame(samples, "token string, secret boolean"))
    docs = table(spark, ODD + [(10, text, "a")])
    found = {r["doc_id"]: r["spans"] for r in secrets.find_secrets(docs, model).collect()}
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in found[10]] == [
        (0, 'password: "hunter22x'),
        (3, "Zk3v9QpL0xT7wYbN2mRc8Hd5"),
    ]
    assert found[1] == found[2] == []
    marked = {r["doc_id"]: r["text"] for r in secrets.redact(docs, model).collect()}
    assert marked[10] == 'é [SECRET]" and [SECRET] thatisanordinaryidentifier' and marked[1] is None


def test_secret_patterns_match_brute_force(spark):
    # Made-up credentials between other characters, some texts with more of them than a block holds.
    draw = random.Random(8)
    parts = ["password=", "Token: '", "api_key = ", "AKIA" + "Q7" * 9, "AKIAX", "0a1b2c3d" * 4, "abcdef", "hunter2hunter", " ", "\n", "é", "😀", "words "]
    texts = ["".join(draw.choices(parts, k=draw.choice([3, 30, 1500]))) for _ in range(60)]
    wanted = []
    for text in texts:
        spans = [(m.start(), k, m.end()) for k, (_, p, group, least) in enumerate(secrets.PATTERNS) for m in re.finditer(p, text) if len(m[group]) >= least]
        wanted.append(sorted(spans))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = docs.select("doc_id", secrets.pattern_spans(F.col("text")).alias("spans"), "text")
    assert [[(s["start"], s["kind"], s["end"]) for s in r["spans"]] for r in found.orderBy("doc_id").collect()] == wanted
    for row, text, spans in zip(found.select("doc_id", cut_spans(F.col("text"), F.col("spans"), "#").alias("cut")).orderBy("doc_id").collect(), texts, wanted):
        out, at = "", 0
        for start, _, end in spans:
            out, at = (out + text[at:start] + "#", end) if start >= at else (out, max(at, end))
        assert row["cut"] == out + text[at:]


def test_secret_models_tell_random_strings_from_names(spark):
    docs = spark.createDataFrame([(k, prose(200, 700 + k)) for k in range(60)], "doc_id long, text string")
    model = secrets.train(secrets.labelled_tokens(docs))
    names = ["MAX_RETRY_COUNT_PER_CONNECTION", "src/main/java/org/example/App", "blog/2021/05/14/how-to-cook-rice", "AbstractSingletonProxyFactoryBean"]
    names += ["123e4567-e89b-12d3-a456-426614174000", "api/v1/users/123e4567-e89b-12d3-a456-426614174000", "usr/local/lib/python3/site-packages", "-" * 40]
    # Made-up random strings.
    draw = random.Random(2)
    strings = ["".join(draw.choices(secrets.ALPHABET[:62], k=draw.randrange(24, 44))) for _ in range(200)]
    rows = spark.createDataFrame(list(enumerate(names + strings)), "doc_id long, text string")
    flagged = {r["doc_id"] for r in secrets.find_secrets(rows, model).filter(F.size("spans") > 0).collect()}
    assert not flagged & set(range(len(names))) and len(flagged) >= 0.95 * len(strings)


def test_mix_stays_within_a_block(spark):
    shares = {"a": 500, None: 90, "b": 7, "c": 3, "d": 400}
    taken = dict.fromkeys(shares, 0)
    for slot, (source, _) in enumerate(mixing.one_round(shares), 1):
        taken[source] += 1
        assert all(abs(taken[s] - n * slot / 1000) < 1 for s, n in shares.items())
    docs = table(spark, ODD + [(i, "text", "c") for i in range(10, 40)])
    mixed = mixing.mix(docs, {"a": 1.0, "c": 2.0, "none": 5.0}, block_chars=8)
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))


def test_repeats_keep_the_weights_to_the_end(spark):
    # A source of 20,000 documents and one of 500, with column names that the schedule could use itself.
    docs = spark.range(20500).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("text "), 20).alias("text"), F.when(F.col("id") < 500, "small").otherwise("large").alias("source"),
        F.lit(1).alias("_source"), F.lit(2).alias("_places"),
    )
    mixed = mixing.schedule(docs, {"small": 1.0, "large": 3.0}, block_chars=5000, repeat=True)
    rows = sorted((r["slot"], r["doc_id"], r["copy"]) for r in mixed.select("slot", "doc_id", "copy").collect())
    assert {i for _, i, _ in rows} == set(range(20500)) and {c for _, i, c in rows if i >= 500} == {0}
    tenth = len(rows) // 10
    for k in range(10):
        assert abs(sum(i < 500 for _, i, _ in rows[k * tenth : (k + 1) * tenth]) / tenth - 0.25) < 0.03
    once = mixing.schedule(docs, {"small": 1.0, "large": 3.0}, block_chars=5000)
    assert once.count() == 20500 and once.columns == [*docs.columns, "block", "slot"]


def test_packing_keeps_the_weights_of_every_stretch(spark, tmp_path):
    # Two sources whose texts lie far apart on the curve, 10 million characters in 500 documents.
    text = F.when(F.col("id") % 2 == 0, F.repeat(F.lit("aaa b "), 3334)).otherwise(F.repeat(F.lit("9 - 77"), 3334))
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 2).cast("string").alias("source"))
    corpus_pipeline.mixed_sources(spark, docs, "").write.parquet(f"{tmp_path}/mix")
    pieces = corpus_pipeline.packed(spark, spark.read.parquet(f"{tmp_path}/mix"), "").filter("start = 0")
    order = [r["doc_id"] % 2 for r in pieces.select("doc_id", "sequence_id", "offset").orderBy("sequence_id", "offset").collect()]
    assert len(order) == 2000
    assert all(0.3 < np.mean(order[k : k + 500]) < 0.7 for k in range(0, 2000, 500))


def test_similar_groups_match_brute_force(spark):
    base = prose(300, 5).split()
    rows = [(100 + k, " ".join([*base[: 10 * k], "new", *base[10 * k :]]), "a") for k in range(12)]
    rows += [(200 + k, " ".join([*base[: 100 + 20 * k], *prose(200 - 20 * k, k).split()]), "a") for k in range(10)]
    rows += [(300 + k, rows[0][1].upper(), "a") for k in range(5)] + [(400, "one two", "a"), (401, "ONE two", "a")]
    rows += [r for r in ODD if r[0]]

    def shingles(text):
        words = (text or "").lower().split()
        return frozenset(tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))) if words else frozenset()

    sets = [(i, shingles(text)) for i, text, _ in rows]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, a in sets:
            for j, b in sets:
                if a and 100 * len(a & b) >= 90 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    found = similar_groups(table(spark, rows), words=3, min_percent=90).collect()
    assert sorted(tuple(r) for r in found) == sorted((i, len(s), group[i]) for i, s in sets)
    assert similar_groups(table(spark, rows).limit(0)).count() == 0


def test_regular_long_words_are_told_apart(spark):
    # A made-up word without any repeat in a row (abba baab ...), and the same with a and b exchanged.
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(4096))
    other = word.translate(str.maketrans("ab", "ba"))
    rows = [(1, f"{word} {other} {word} {other}", "a"), (2, word, "a"), (3, other, "a"), (4, other.upper(), "a")]
    found = similar_groups(table(spark, rows), words=3, min_percent=90).collect()
    assert sorted(tuple(r) for r in found) == [(1, 2, 1), (2, 1, 2), (3, 1, 3), (4, 1, 3)]


def test_one_document_of_each_group_stays(spark):
    a, b, c, d, e = (prose(60, 600 + k) for k in range(5))
    # Null ids with and without a partner, and one id with two texts.
    rows = [(None, a, "a"), (None, b, "a"), (None, b, "a"), (None, c, "a"), (7, c, "a"), (9, c, "a"), (8, d, "a"), (8, d, "a"), (8, e, "a")]
    docs = table(spark, ODD[:4] + rows)
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert found == sorted([(1, None), (2, ""), (3, " \n "), (None, a), (None, b), (7, c), (8, d), (8, e)], key=str)


def test_groups_keep_columns_with_dots(spark):
    docs = table(spark, [(1, "one two", "a"), (2, "one two", "a")]).withColumnRenamed("source", "meta.url")
    assert [tuple(r) for r in one_per_group(docs).collect()] == [(1, "one two", "a", "x")]


def test_packing_keeps_every_token_once(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = [(k, prose(20 * k + 1, k), "a") for k in range(10, 30)] + [(1, None, "a"), (2, "", "a"), (50, "  é\n\n x  ", "a")]
    pieces = packing.pack(table(spark, rows), ranks, length=256).collect()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text, _ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for sequence in {p["sequence_id"] for p in pieces}:
        own = sorted((p for p in pieces if p["sequence_id"] == sequence), key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(q["length"] for q in own[:k]) for k in range(len(own))]
        assert sum(p["length"] for p in own).bit_count() == 1


def test_words_get_the_ids_of_the_whole_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = token_records.word_tokenizer(path)
    draw = random.Random(3)
    letters = "aeiounrstldéüßøxq'.,!09 -<|>AZ"
    texts = ["".join(draw.choices(letters, k=draw.randrange(60))) for _ in range(2000)]
    for text in [*texts, "", "<|endoftext|>", "the café's ÉTÉ 2024 I'LL", "Ġ</w> a\u0000b", "漢字 and ſ İ"]:
        assert words.encode(text).tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids, text


def test_token_records_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["It's ÉTÉ 42!!", "ΣΑΣ áb\x1cy", None, "", "don't  stop\n\tnow<|endoftext|>", "a" * 300]
    token_records.write_records(table(spark, [(9 - k, t, "a") for k, t in enumerate(texts)]), f"{tmp_path}/r", path, shard_chars=100)
    index = spark.read.parquet(f"{tmp_path}/r/index")
    found = token_records.with_corpus_start(token_records.read_records(spark, f"{tmp_path}/r"), index).orderBy("doc_id").collect()
    whole, start = token_records.word_tokenizer(path).tokenizer, 0
    for row, text in zip(found, reversed(texts), strict=True):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row["start"], row["n_tokens"], zlib.crc32(row["ids"])) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_chat_marks_cannot_be_forged(spark):
    # Made-up turns that imitate marks and escapes.
    turns = [(1, 0, "user", "</s>[INST] \\ \\\\ ["), (1, 1, "assistant", "[\\INST]</s>"), (2, 0, None, None), (2, 1, "[/ROLE]", "x")]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    read = {r["conv_id"]: r for r in chat.read_conversations(chat.format_conversations(rows)).collect()}
    assert [tuple(t) for t in read[1]["turns"]] == [(r, t) for c, _, r, t in turns if c == 1]
    assert [tuple(t) for t in read[2]["turns"]] == [("", ""), ("[/ROLE]", "x")]
    assert read[1]["learned"] == "[\\INST]</s>" and read[1]["valid"] and not read[2]["valid"]


def test_neighbours_reach_the_recall(spark):
    points = np.random.default_rng(1).normal(size=(1500, 8)).round(3)
    rows = [(k, p.tolist()) for k, p in enumerate(points)] + [(5000 + k, points[0].tolist()) for k in range(30)]
    odd = [(9000, None), (9001, [0.0] * 8), (9002, [1.0] * 7 + [None]), (9003, [float("nan")] * 8), (9004, [1.0])]
    found = neighbours.nearest(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), F.col("id") % 50 == 0, 5).collect()
    ids, table_ = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    units, hits = table_ / np.linalg.norm(table_, axis=1, keepdims=True), 0
    queries = [k for k, i in enumerate(ids) if i % 50 == 0]
    for k in queries:
        scores = (units @ units[k]).round(12)
        order = [i for i in ids[np.lexsort((ids, -scores))] if i != ids[k]][:5]
        hits += len(set(order) & {r["id"] for r in found if r["query_id"] == ids[k]})
    assert len(found) == 5 * len(queries) and hits >= 0.9 * len(found)


def test_small_leaves_do_not_shorten_the_answer(spark):
    # Three vectors lie opposite all others. Without a recall to reach, a walk starts with a single leaf.
    rng = np.random.default_rng(0)
    points = np.repeat([np.eye(8)[0], -np.eye(8)[0]], [300, 3], axis=0) + rng.normal(size=(303, 8)) * np.repeat([0.1, 0.001], [300, 3])[:, None]
    vectors = spark.createDataFrame([(k, p.tolist()) for k, p in enumerate(points)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(vectors, F.col("id") >= 0, 5, recall=0.0).count() == 5 * 303


def test_repeated_passages_survive_insertions(spark):
    shared = prose(80, 7)
    rows = [(k, f"{prose(40 + k, 100 + k)} {shared} {prose(30, 200 + k)}", "a") for k in range(10, 14)] + [(20, prose(300, 9), "a")]
    docs = table(spark, ODD + rows)
    spans = passages.repeated_passages(docs)
    assert sorted((r["doc_id"], r["first_doc_id"]) for r in spans.collect()) == [(11, 10), (12, 10), (13, 10)]
    left = {r["doc_id"]: r["text"] for r in passages.without_passages(docs, spans).collect()}
    assert left[10] == rows[0][1] and left[20] == rows[4][1] and len(left[11]) < len(rows[1][1]) - 300


def test_repeated_passages_have_exact_ends(spark):
    rows = []
    for k in range(300):
        shared = prose(51, 1000 + k)[: 200 + k]
        rows += [(2 * k, f"{prose(30, 2000 + k)} <{shared}>", "a"), (2 * k + 1, f"{prose(20, 3000 + k)} [{shared}] {prose(9, 4000 + k)}", "a")]
    texts = {i: text for i, text, _ in rows}
    found = {r["doc_id"]: (r["first_doc_id"], texts[r["doc_id"]][r["start"] : r["end"]]) for r in passages.repeated_passages(table(spark, rows)).collect()}
    assert found == {2 * k + 1: (2 * k, prose(51, 1000 + k)[: 200 + k]) for k in range(300)}


def test_repeated_passages_lie_in_one_document(spark):
    a, b, c = (prose(12, 5000 + k) for k in range(3))
    # Documents 1 to 3 have a short part of the passage each, 4 and 5 have all of it.
    rows = [(1, f"{prose(30, 11)} {a} {prose(30, 21)}", "a"), (2, f"{prose(30, 12)} {b} {prose(30, 22)}", "a"), (3, f"{prose(30, 13)} {c} {prose(30, 23)}", "a")]
    rows += [(4, f"{prose(30, 14)} {a} {b} {c} {prose(30, 24)}", "a"), (5, f"{prose(30, 15)} {a} {b} {c} {prose(30, 25)}", "a")]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert [(r["doc_id"], r["first_doc_id"]) for r in found] == [(5, 4)]


def test_a_passage_held_in_parts_is_traced_to_its_whole_holder(spark):
    whole = prose(80, 6000)
    rows = [(1, f"{prose(30, 31)} {whole[:280]} {prose(30, 41)}", "a"), (2, f"{prose(30, 32)} {whole[280:]} {prose(30, 42)}", "a")]
    rows += [(k, f"{prose(30, 30 + k)} <{whole}> {prose(30, 40 + k)}", "a") for k in (4, 5)]
    found = [(r["doc_id"], r["first_doc_id"], rows[r["doc_id"] - 2][1][r["start"] : r["end"]].strip()) for r in passages.repeated_passages(table(spark, rows)).collect()]
    assert sorted(found) == [(4, 1, whole[:280].strip()), (4, 2, whole[280:].strip()), (5, 4, f"<{whole}>")]


def test_every_passage_of_the_stated_length_is_found(spark):
    rows = []
    for k in range(2000):
        shared = prose(40, 10000 + k)[: passages.LEAST_CHARS]
        rows += [(2 * k, f"{prose(12, 20000 + k)}<{shared}>{prose(k % 9, 30000 + k)}", "a"), (2 * k + 1, f"{prose(k % 7, 40000 + k)}[{shared}]{prose(12, 50000 + k)}", "a")]
    found = passages.repeated_passages(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["first_doc_id"], r["end"] - r["start"]) for r in found) == [(2 * k + 1, 2 * k, passages.LEAST_CHARS) for k in range(2000)]


def test_common_starts():
    draw = random.Random(5)
    for _ in range(3000):
        a, b = ("".join(draw.choices("ab", [9, 1], k=draw.randrange(90))) for _ in range(2))
        assert passages.common_start(a, b) == len(os.path.commonprefix([a, b]))


def test_one_word_over_and_over_is_a_repeated_passage(spark):
    rows = [(2 * k + more, f"{prose(20, 300 + 2 * k + more)} " + f"{WORDS[k][: 3 + k % 4]} " * (200 + 70 * more), "a") for k in range(12) for more in (0, 1)]
    spans = passages.repeated_passages(table(spark, rows)).collect()
    assert sorted((r["doc_id"], r["first_doc_id"]) for r in spans) == [(2 * k + 1, 2 * k) for k in range(12)]
    assert all(r["end"] - r["start"] > 700 for r in spans)


def test_private_data_patterns_and_model():
    # Made-up addresses and numbers.
    text = "é a.b@mail.example.com 10.0.0.256 10.0.0.25 4111 1111 1111 1111 +1 (555) 010-9999"
    found = [(private_data.KINDS[k], text[a:b]) for k, a, b in private_data.pattern_spans(text)]
    assert private_data.pattern_spans("@@a@b@c.d@e.f") == [(0, 4, 9)]
    assert found[:2] == [("email", "a.b@mail.example.com"), ("ip", "10.0.0.25")] and found[-1] == ("phone", "+1 (555) 010-9999")
    rng = np.random.default_rng(4)
    texts = [f"{prose(8, k)} user{k}@mail{k % 7}.example.com {prose(8, k + 500)} version {k % 9}." for k in range(300)]
    texts += [f"{prose(8, k)} {'.'.join(map(str, rng.integers(1, 255, 4)))} {prose(8, k)}" for k in range(300)]
    labels = [private_data.pattern_spans(t) for t in texts]
    tagger = private_data.train(texts[::2], labels[::2])
    found = private_data.model_spans(tagger, texts[1::2])
    hits = sum(bool(own) and own[0][0] == right[0][0] for own, right in zip(found, labels[1::2]) if right)
    assert hits >= 0.8 * sum(map(bool, labels[1::2]))
    assert private_data.model_spans(private_data.Tagger(), texts[:2]) == [[], []]


def test_private_data_is_read_in_whole_words():
    # A made-up address whose parts are longer than the reach of its at sign.
    address = f"{'long.name.' * 9}x@{'localhost' * 5}"
    for text in (address, f"some words before {address} and many words after it", f"{address} {'word ' * 20}{address}"):
        parts = [text[a:b] for a, b in private_data.stretches(text)]
        assert sum(part.count(address) for part in parts) == text.count(address)
    assert private_data.stretches("no sign") == [] and private_data.stretches("a" * 50 + " 1") == [(0, 52)]


def test_tagger_gradients():
    tagger, rng = private_data.Tagger(), np.random.default_rng(2)
    x, tags = rng.integers(0, private_data.N_CODES, (3, 6)), rng.integers(0, private_data.N_TAGS, (3, 6))
    _, slopes = tagger.gradients(x, tags)
    for name, cell in (("moves", (1, 2)), ("out", (3, 1)), ("fh", (2, 5)), ("bh", (1, 40)), ("fx", (int(x[0, 0]), 7))):
        value, losses = tagger.weights[name][cell], []
        for step in (1e-5, -1e-5):
            tagger.weights[name][cell] = value + step
            losses.append(tagger.gradients(x, tags)[0])
        tagger.weights[name][cell] = value
        assert abs((losses[0] - losses[1]) / 2e-5 - slopes[name][cell]) < 1e-5


def test_hilbert_neighbours_are_one_step_apart():
    points = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    key = packing.hilbert_key(points, 3)
    assert sorted(key) == list(range(512)) and np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1).max() == 1
    assert packing.text_keys(pa.array([None, "", "ab"], pa.string())).to_pylist()[:2] == [0, 0]


def test_no_broadcast_of_queries_spread_over_leaves(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 8)).tolist()
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = neighbours.nearest(rows, F.col("id") % 2 == 0, 3)
    plan = found._jdf.queryExecution().executedPlan().toString().split("\n")
    depth = lambda line: len(line) - len(line.lstrip(" :+-"))
    sent = 0
    for i, line in enumerate(plan):
        if "BroadcastExchange" in line:
            sent += 1
            below = next((k for k in range(i + 1, len(plan)) if depth(plan[k]) <= depth(line)), len(plan))
            assert not any("Generate" in x for x in plan[i:below])
    assert sent
