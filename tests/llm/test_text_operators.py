"""SimHash groups, quality rules, source mixing and byte-level BPE against plain Python versions."""

import base64
import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from fleetlake.llm import byte_bpe, components, mixing, quality_rules, simhash

SCHEMA = "doc_id long, text string, source string, fingerprint string, words int"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, odd white space, empty, null and long ones."""
    draw = random.Random(5)
    words = [f"w{i}é" for i in range(300)] + ["the", "of", "and", "Le", "###", "a|b"]
    out = [" ".join(draw.choices(words, k=draw.choice([1, 2, 3, 9, 60, 400]))) for _ in range(60)]
    base = " ".join(draw.choices(words, k=3000))
    out += [base + f" end{i}" for i in range(12)] + [base.upper(), base]
    out += ["", None, " \t\n", "one", "two words", "a\x0bb\x0cc d e", "x " * 30000, out[4], out[4]]
    return out


@pytest.fixture(scope="module")
def rows(spark, texts):
    data = [(i if i % 17 else None, text, None if i % 5 == 0 else f"s{i % 4}", "clash", 1)
            for i, text in enumerate(texts, 1)]
    data.append(data[3])
    return data, spark.createDataFrame(data, SCHEMA).repartition(3)


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(pairs, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_near_duplicates_match_all_pairs(rows):
    data, frame = rows
    prints = [plain_fingerprint(row[1]) for row in data]
    nodes = sorted(set(prints))
    label = plain_components([(a, b) for a in nodes for b in nodes if (a ^ b).bit_count() <= 2], nodes)
    first = {}
    for row, value in zip(data, prints):
        if row[0] is not None:
            first[label[value]] = min(first.get(label[value], row[0]), row[0])
    want = sorted((row[0] or -1, value, first.get(label[value]) or -1) for row, value in zip(data, prints))
    got = simhash.near_duplicates(frame).collect()
    assert sorted((r.key_id or -1, r.fingerprint % 2**64, r.component_id or -1) for r in got) == want


def test_crowded_blocks_keep_every_connection(spark, monkeypatch):
    draw = random.Random(3)
    values = {draw.getrandbits(63) & ~0xFFF | sum(1 << b for b in draw.sample(range(12), draw.randint(0, 3)))
              for _ in range(3)}
    base = draw.getrandbits(63)
    values |= {base ^ sum(1 << b for b in draw.sample(range(20), draw.randint(0, 4))) for _ in range(300)}
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    want = plain_components([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2], values)
    for limit in (1, 64, 10**6):
        monkeypatch.setattr(simhash, "PAIRED_BLOCK", limit)
        links = simhash.link_fingerprints(frame)
        got = {r.node: r.component for r in components.connected_components(links).collect()}
        assert {v: got.get(v, v) for v in values} == want


def test_components_by_one_task_and_by_joins_agree(spark):
    draw = random.Random(1)
    pairs = [(draw.randrange(400), draw.randrange(400)) for _ in range(220)]
    pairs += [(1000 + i, 1001 + i) for i in range(40)] + [(5000, 5001 + i) for i in range(90)] + [(7, 7)]
    frame = spark.createDataFrame([*pairs, (None, 3)], "a long, b long")
    linked = {n for a, b in pairs if a != b for n in (a, b)}
    want = plain_components(pairs, linked | {7})
    for task_links in (0, 10**6):
        got = components.connected_components(frame, task_links).collect()
        assert {r.node: r.component for r in got} == {n: want[n] for n in linked} and len(got) == len(linked)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert simhash.near_duplicates(empty).count() == 0
    assert quality_rules.measure_quality(empty).count() == 0
    assert mixing.mix_sources(empty).count() == 0


def plain_quality(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = {}
    for window in windows:
        seen[window] = seen.get(window, 0) + 1
    covered = {i + k for i, window in enumerate(windows) if seen[window] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered), failed)


def test_quality_counts(rows):
    data, frame = rows
    loop = "one two three four five six seven eight nine " * 4 + "\nlast line of it\n\nlast line of it"
    frame = frame.union(frame.sparkSession.createDataFrame([(900, loop, None, "", 0)], SCHEMA))
    got = quality_rules.measure_quality(frame).select(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert sorted(map(tuple, got)) == sorted([plain_quality(row[1]) for row in data] + [plain_quality(loop)])


def test_quality_verdicts(spark):
    clean = "It was on the way to the city that she wrote a long letter, and he read it with care in the garden."
    texts = {1: clean, 2: " ".join(w + "%%%" for w in clean.split()), 3: clean.upper(), 4: "zq " * 5 + clean[:20],
             5: "\n".join(clean.split()), 6: " ".join(f"qx{i}zv" for i in range(40))}
    got = quality_rules.measure_quality(spark.createDataFrame(list(texts.items()), "doc_id int, text string"))
    assert {r.doc_id for r in got.collect() if r.kept} == {1}


def test_apportionment_follows_the_highest_quotients():
    draw = random.Random(2)
    for _ in range(200):
        weights = [float(draw.randint(1, 40)) for _ in range(draw.randint(1, 7))]
        limits = [draw.randint(0, 30) for _ in weights]
        blocks = draw.randint(0, 60)
        held = [0] * len(weights)
        for _ in range(min(blocks, sum(limits))):
            open_ = [i for i in range(len(weights)) if held[i] < limits[i]]
            held[max(open_, key=lambda i: (weights[i] / (2 * held[i] + 1), -i))] += 1
        assert mixing.apportion(blocks, weights, limits) == held


def test_capped_targets_share_the_excess():
    assert mixing.capped_targets(60.0, [1.0, 2.0, 3.0], [90.0, 6.0, 90.0]) == [13.5, 6.0, 40.5]


def test_mix_meets_its_targets_and_repeats(rows):
    data, frame = rows
    got = mixing.mix_sources(frame).collect()
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(frame.repartition(5)).collect()))
    assert len(got) == len(data)
    taken = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.target <= 3 * r.source_size + 1e-6
        taken[r.target, r.source_size] = taken.get((r.target, r.source_size), 0) + r.taken
    assert len(taken) == 5
    for (target, _), words in taken.items():
        assert abs(words - target) <= 2 * mixing.BLOCK_WORDS


def test_taken_words_are_whole_copies_and_an_opening(spark):
    frame = spark.createDataFrame([(1, " a b\n c d ", 10), (2, "x y", 0), (3, "p q", 2), (4, "p q r", 2)],
                                  "doc_id int, text string, taken long")
    got = sorted(map(tuple, mixing.take_words(frame).collect()))
    assert got == [(1, " a b"), (1, " a b\n c d "), (1, " a b\n c d "), (3, "p q"), (4, "p q")]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def encoding(rank_file):
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


ODD_TEXTS = ["", None, "  a   b \n\n c\n  \nd  ", "   x  y \x1c z \x85 \x1c\x1c w", "日本語 🙂🙂 <|endoftext|>",
             "don't  DON'T 12345 ½", "aaaa" * 50, "\n \n  \n", "tail ", "tail  ", "a\t b \t c"]


def test_encoding_equals_the_reference_library_and_round_trips(rows, rank_file, encoding):
    data, frame = rows
    odd = frame.sparkSession.createDataFrame([(1000 + i, t, None, "", 0) for i, t in enumerate(ODD_TEXTS)], SCHEMA)
    encoded = byte_bpe.encode_documents(frame.union(odd), rank_file)
    got = encoded.select("token_ids", byte_bpe.decode("token_ids", rank_file).cast("string").alias("text")).collect()
    want = [row[1] or "" for row in data] + [t or "" for t in ODD_TEXTS]
    assert sorted((r.text, list(r.token_ids)) for r in got) == sorted((t, encoding.encode_ordinary(t)) for t in want)


def test_pieces_never_change_the_ids(rank_file, encoding):
    draw = random.Random(9)
    encoder = byte_bpe.Encoder(byte_bpe.build_tokenizer(byte_bpe.read_ranks(rank_file)).to_str())
    for _ in range(4000):
        text = "".join(draw.choices([" ", " ", "\n", "\t", " ", "\x1c", "ab", "é", "'s", "1", ".", "日"], k=12))
        assert encoder.encode(text).tolist() == encoding.encode_ordinary(text)


def test_offsets_and_split_characters(spark, rank_file):
    text = "Añb 🙂 日本"
    frame = spark.createDataFrame([(text,)], "text string").withColumn("ids", byte_bpe.encode("text", rank_file))
    row = frame.select(byte_bpe.token_offsets("text", "ids", rank_file).alias("spans"),
                       byte_bpe.decode_text(F.slice("ids", 1, 5), rank_file).alias("part"), "ids").first()
    assert row.spans[0].start == 0 and row.spans[-1].end == len(text) and len(row.spans) == len(row.ids)
    assert all(a.end >= b.start for a, b in zip(row.spans, row.spans[1:]))
    assert "�" in row.part


def test_digest_of_ids(spark, monkeypatch, encoding):
    from fleetlake.llm.queries import encoded_digests

    row = encoded_digests(spark.createDataFrame([(1, "to be")], "doc_id long, text string")).first()
    ids = encoding.encode_ordinary("to be")
    assert row.n_tokens == len(ids) and row.decoded_sha256 == hashlib.sha256(b"to be").hexdigest()
    assert row.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_entries_of_null_empty_and_sliced_id_rows():
    entries = pa.array([b"a", b"", b"\xc3\xa9"], pa.large_binary())
    ids = pa.array([[0, 2], None, [], [2, 1, 0]], pa.list_(pa.int32()))
    want = [b"a\xc3\xa9", b"", b"", b"\xc3\xa9a"]
    assert [bytes(row) for row in byte_bpe.joined_entries(entries, ids)] == want
    assert [bytes(row) for row in byte_bpe.joined_entries(entries, ids.slice(2))] == want[2:]
    assert list(byte_bpe.joined_entries(entries, ids.slice(0, 0))) == []
    assert [bytes(row) for row in byte_bpe.joined_entries(entries, ids.slice(1, 2))] == [b"", b""]
