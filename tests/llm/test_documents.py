"""Each operator on small texts against a plain version of its definition, odd rows included."""

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import functions as F

from racemart.llm import passages, quality
from racemart.llm.components import components
from racemart.llm.contamination import find_benchmark_passages
from racemart.llm.licenses import scan_licenses
from racemart.llm.passages import remove_repeated_passages
from racemart.llm.secrets import find, redact, secret_spans
from racemart.llm.simhash import fingerprint, keep_one_of_each, link_near, near_duplicates
from racemart.llm.toxicity import toxicity, train_chain

SCHEMA = "doc_id long, text string, words string, row string, label string, count int"


def table(spark, texts):
    """Documents with columns whose names the operators also use inside."""
    return spark.createDataFrame([(i, text, "w", "r", "l", 1) for i, text in texts], SCHEMA)


def prose(seed, n):
    random = np.random.default_rng(seed)
    return ["".join(random.choice(list("abdeginorst"), random.integers(2, 9))) for _ in range(n)]


def test_every_operator_takes_an_empty_table(spark):
    none = table(spark, [])
    assert scan_licenses(none).count() == near_duplicates(none).count() == remove_repeated_passages(none).count() == 0
    assert quality.judge(none).count() == find_benchmark_passages(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_licence_phrases_and_reworded_notices(spark):
    texts = [
        (1, "x CC-BY y cc by"), (2, "Licensed, under the APACHE license (version 2.0)"), (3, None), (4, ""),
        (5, "the version of the apache helicopter"), (6, "é all rights reserved " * 2), (None, "Released under the MIT License."),
    ]
    found = {row["doc_id"]: row for row in scan_licenses(table(spark, texts)).collect()}
    assert [place["start"] for place in found[1]["places"]] == [1, 4]
    assert {i: row["labels"] for i, row in found.items()} == {
        1: ["cc-by"], 2: ["apache"], 3: [], 4: [], 5: [], 6: ["reserved"], None: ["mit"]}
    assert found[3]["n_words"] == found[4]["n_words"] == 0 and found[3]["score"] == 0


def test_licence_scan_reads_each_text_once(spark):
    reads = spark.sparkContext.accumulator(0)

    def read(text):
        reads.add(1)
        return text

    texts = table(spark, [(i, "All rights reserved, released under the MIT license") for i in range(20)])
    traced = texts.withColumn("text", F.udf(read)("text"))
    found = scan_licenses(traced).select("doc_id", F.size("places"), F.array_min("places.start"), F.array_join("labels", ","), "score")
    assert {tuple(row)[1:] for row in found.collect()} == {(1, 0, "mit,reserved", 1.0)}
    assert reads.value == 20


def test_licence_scan_needs_no_python_on_executors(spark, monkeypatch):
    texts = spark.range(1, 3).select(F.col("id").alias("doc_id"), F.when(F.col("id") == 1, "x\tAll RIGHTS reserved; all rights reserved").otherwise(
        "wor\u212a released under the MIT license" + " x" * 40).alias("text"))
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/python/here")
    found = {row["doc_id"]: row for row in scan_licenses(texts).collect()}
    assert [place["start"] for place in found[1]["places"]] == [1, 4]
    assert (found[1]["n_words"], found[2]["n_words"], found[2]["labels"]) == (7, 46, ["mit"])


def test_components_are_those_of_a_plain_search(spark):
    random = np.random.default_rng(3)
    links = [tuple(map(int, pair)) for pair in random.integers(0, 120, (90, 2))] + [(i, i + 1) for i in range(200, 230)]
    least = {node: node for link in links for node in link}
    for _ in least:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    found = {row["node"]: row["component"] for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {node: low for node, low in least.items() if low != node}


def test_fingerprints_within_the_radius_are_linked(spark):
    random = np.random.default_rng(5)
    centres = random.integers(-(2**63), 2**63 - 1, 30, dtype=np.int64)
    codes = {int(c) for c in centres}
    for c in centres[:10]:  # a dense group of near fingerprints around each
        for _ in range(20):
            flips = random.choice(64, random.integers(1, 5), replace=False)
            codes.add(int(np.int64(c) ^ np.bitwise_or.reduce(np.left_shift(np.uint64(1), flips.astype(np.uint64))).view(np.int64)))
    codes = np.array(sorted(codes))
    least = codes.copy()
    near = np.bitwise_count((codes[:, None] ^ codes).view(np.uint64)) <= 3
    for _ in range(len(codes)):
        least = np.array([least[row].min() for row in near])
    frame = spark.createDataFrame([(int(c), i) for i, c in enumerate(codes)], "code long, first long")
    found = {row["node"]: row["component"] for row in link_near(frame).collect()}
    assert found == {int(c): int(low) for c, low in zip(codes, least) if c != low}


def test_near_duplicates_of_odd_texts(spark):
    text = " ".join(prose(1, 400))
    texts = [(4, text), (2, text.upper()), (2, text.upper()), (9, text + " end"), (7, None), (8, " \t"), (None, ""), (5, " ".join(prose(2, 50)))]
    found = {row["doc_id"]: (row["fingerprint"], row["component_id"]) for row in near_duplicates(table(spark, texts)).collect()}
    assert {i: c for i, (_, c) in found.items()} == {4: 2, 2: 2, 9: 2, 7: 7, 8: 7, None: 7, 5: 5}
    assert found[7][0] == fingerprint("") == 0
    assert sorted(row["doc_id"] for row in keep_one_of_each(table(spark, texts)).collect()) == [2, 5, 7]


def test_benchmark_passages_are_found_whole_or_nearly(spark):
    item, other = prose(7, 60), prose(8, 40)
    edited = item[:-1] + ["changed"]
    texts = [
        (1, " ".join(prose(9, 300) + item + prose(10, 99))), (2, "A; " + ", ".join(edited).upper()),
        (3, " ".join(item[:25] + prose(11, 50))), (4, None), (5, ""), (6, " ".join(prose(12, 5000))),
    ]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "")], "item_id long, text string")
    rows = find_benchmark_passages(table(spark, texts), benchmark).collect()
    assert {(row["doc_id"], row["item_id"]) for row in rows} == {(1, 1), (2, 1)}
    assert {row["doc_id"]: row["start"] for row in rows}[1] == 300


def test_texts_shorter_than_a_benchmark_passage_are_compared_whole(spark):
    item = prose(7, 60)
    texts = [(1, " ".join(item[:-1])), (2, " ".join(item[5:54])), (3, " ".join(item[:40])), (4, " ".join(item[:3]))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    rows = find_benchmark_passages(table(spark, texts), benchmark).collect()
    assert {row["doc_id"]: (row["similarity"], row["start"]) for row in rows} == {1: (55 / 56, 0), 2: (45 / 56, 0)}


def test_secrets_and_what_only_looks_like_one(spark):
    # All credentials here are made up for the test.
    random_string = "q9Zx7TfL2vKp8RwY4mNs6BhD1cJg"
    harmless = "0123456789ABCDEF0123456789ABCDEF getUserAccountNameFromTable some_long_identifier_in_snake_case"
    texts = [
        (1, 'é API-KEY="x" password = "hunter2hunter2"'), (2, "see " + random_string), (3, harmless), (4, None), (5, "secret: token = abcdefghijklmnop"),
        (6, "ſecret=abcdefghijklmnop"),
    ]
    docs = table(spark, texts)
    found = {row["doc_id"]: [tuple(s) for s in row["s"]] for row in docs.select("doc_id", secret_spans(F.col("text")).alias("s")).collect()}
    assert found == {1: [("assign", 14, 40)], 2: [("random", 4, 32)], 3: [], 4: [], 5: [], 6: []}
    clean = {row["doc_id"]: row["t"] for row in docs.select("doc_id", redact(F.col("text")).alias("t")).collect()}
    assert clean[2] == "see [secret]" and clean[4] is None and "hunter2" not in clean[1]


def test_random_letters_of_one_case_are_secrets():
    # All credentials here are made up for the test.
    keys = ["xkqzvbwpqjztmmxkplqzwvhd", "XKQZVBWPQJZTMMXKPLQZWVHD", "xkqz-bvwp-qjzt-mmxk-plqz", "XKQZ_BVWP_QJZT_MMXK_PLQZ"]
    words = ["internationalization", "MAXIMUM_CONNECTION_TIMEOUT", "some-long-name-in-lower-case", "a-b-c-d-e-f-g-h-i-j-k", "2024-01-02-2024-01-03"]
    assert [find(key, os.environ["TOKENIZER_DIR"]) for key in keys] == [[("random", 0, len(key))] for key in keys]
    assert not any(find(word, os.environ["TOKENIZER_DIR"]) for word in words)


def test_passages_of_earlier_documents_are_cut(spark):
    shared, long = prose(20, 70), prose(21, 400)
    texts = [
        (3, prose(22, 30) + shared + prose(23, 30)), (1, prose(24, 80) + shared), (7, shared[:50]), (8, shared[:49]),
        (4, long), (9, long), (5, long[:200] + ["edit"] + long[200:]), (2, ["a"] * 120), (6, ["a"] * 60), (10, []),
    ]
    found = {row["doc_id"]: row for row in remove_repeated_passages(table(spark, [(i, " \n".join(w)) for i, w in texts] + [(11, None)])).collect()}
    first = {}
    for i, words in sorted(texts):
        for at in range(len(words) - 49):
            first.setdefault(tuple(words[at : at + 50]), i)
    for i, words in texts:
        gone = {k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < i for k in range(at, at + 50)}
        kept = " ".join(word for k, word in enumerate(words) if k not in gone)
        assert (found[i]["n_words"], found[i]["n_removed"], found[i]["kept"]) == (len(words), len(gone), kept)
    assert found[11]["n_words"] == 0


def test_a_line_in_very_many_texts_is_not_held_by_one_task(spark, monkeypatch):
    line, locate = prose(40, 45), passages._located

    def watched(batches):
        frames = list(batches)
        assert not frames or pd.concat(frames).groupby("phrase").size().max() <= 1000
        yield from locate(iter(frames))

    monkeypatch.setattr(passages, "_located", watched)
    texts = {i: [f"a{i}x{k}" for k in range(20)] + line + [f"b{i}x{k}" for k in range(20)] for i in range(1500)}
    texts |= {2000: ["new"] * 9 + texts[7][10:70] + ["end"], 2001: texts[8][:50], 2002: texts[9][36:] + ["end"], 2003: texts[9][35:] + ["last"]}
    found = remove_repeated_passages(table(spark, [(i, " ".join(words)) for i, words in texts.items()])).where("n_removed > 0").collect()
    assert {row["doc_id"]: (row["n_removed"], row["kept"]) for row in found} == {
        2000: (60, "new " * 9 + "end"), 2001: (50, ""), 2003: (50, "last")}


def test_quality_counts_and_cascade(spark):
    a = prose(30, 60)
    texts = [(1, " ".join(a)), (2, " ".join(a[:10] * 5 + a)), (3, "x y\nx y\n\n \nz #$%"), (4, None), (5, " ".join(["#*$"] * 40)), (6, "w " * 9)]
    words, text = quality.words(F.coalesce("text", F.lit(""))), F.coalesce("text", F.lit(""))
    docs = table(spark, texts)
    rows = docs.select("doc_id", quality.n_repeat_words(words), quality.n_dup_lines(text), quality.n_symbols(text), quality.word_chars(text)).collect()
    for row, (_, value) in zip(sorted(rows), sorted(texts)):
        tokens, lines = (value or "").split(), [line for line in (value or "").split("\n") if line.strip()]
        windows = Counter(tuple(tokens[at : at + 8]) for at in range(len(tokens) - 7))
        covered = {k for at in range(len(tokens) - 7) if windows[tuple(tokens[at : at + 8])] > 1 for k in range(at, at + 8)}
        assert tuple(row)[1:] == (len(covered), len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", value or "")), sum(map(len, tokens)))
    judged = quality.judge(docs)
    assert judged.columns == [*docs.columns, "rejected_by"]
    assert {row["doc_id"] for row in judged.where("rejected_by IS NULL").collect()} == {1}


def test_toxic_documents_are_told_apart_on_held_out_rows(spark):
    # Invented words stand for insults; half of the toxic documents are junk besides.
    insults = ["grombal", "grombalo", "vekkur", "vekkura"]
    texts, labels = [], []
    for i in range(240):
        words, toxic = prose(100 + i, 40), i % 4 == 0
        words[5:7] = [insults[i // 4 % 4], insults[i // 8 % 4]] if toxic else words[5:7]
        texts.append((i, " ".join(words)))
        labels.append((i, int(toxic and i % 8 == 0), int(toxic)))
    labelled = spark.createDataFrame(labels[:160], "doc_id long, junk int, toxic int")
    docs = table(spark, [*texts, (999, None)])
    chain = train_chain(docs, labelled, ("junk", "toxic"))
    found = {row["doc_id"]: row["p"] for row in docs.select("doc_id", toxicity(F.col("text"), chain)[1].alias("p")).collect()}
    right = [(found[i] >= 0.5) == bool(toxic) for i, _, toxic in labels[160:]]
    assert np.mean(right) > 0.95 and found[999] < 0.5
    untrained = train_chain(docs, labelled.limit(0), ("junk", "toxic"))
    assert docs.select(F.max(toxicity(F.col("text"), untrained)[1])).first()[0] < 0.01


def test_fingerprint_follows_its_definition():
    words = "The quick brown fox  jumps\nover the lazy dog".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert fingerprint("The quick brown fox  jumps\nover the lazy dog") % 2**64 == expected


def test_long_runs_of_letters_are_judged_at_once():
    import time
    start = time.monotonic()
    for run in ("A-" * 10_000 + "A1", "A" * 10_000 + "-b1B", "-" * 10_000 + "aB1", "Ab" * 10_000 + "_", "a1-" * 10_000):
        find(run, os.environ["TOKENIZER_DIR"])
    assert time.monotonic() - start < 5


def test_a_large_batch_is_taken_apart_in_small_parts():
    sizes = [len(part[0]) for part in passages._parts(iter([pd.Series(["word"] * 10_000), (pd.Series(["a"] * 65), pd.Series([1] * 65))]))]
    assert sum(sizes) == 10_065 and max(sizes) <= passages.PART_ROWS


def test_different_texts_with_one_id_all_stay(spark):
    words = np.random.default_rng(2).permutation([f"w{i}" for i in range(3000)])
    texts = [" ".join(words[i * 300 : i * 300 + 300]) for i in range(4)]
    rows = [(7, texts[0], "a"), (7, texts[1], "b"), (8, texts[0], "c"), (9, texts[2], "d"), (9, texts[2], "d"), (None, texts[2], "e"), (None, texts[3], "f")]
    kept = keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, row string")).collect()
    assert sorted(r["row"] for r in kept) == ["a", "b", "d", "f"]


def test_texts_around_shared_phrases_are_measured_before_they_are_joined(spark):
    texts = [(1, prose(1, 80)), (2, prose(1, 80)), (3, prose(2, 80))]
    plan = remove_repeated_passages(table(spark, [(i, " ".join(words)) for i, words in texts]))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    measured = [at for at, line in enumerate(plan) if "size(split(words" in line]
    assert measured
    for at in measured:
        below = next(i for i in range(at, len(plan)) if "LogicalRDD" in plan[i])
        assert not any("Join" in line for line in plan[at:below])
