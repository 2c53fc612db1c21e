"""Passages, lines, neighbours, chat examples, toxicity, scoring and the pipeline on small made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fleetlake.llm import chat, lines, mixing, nearest, passages, pseudo_likelihood, toxicity


def sentence(draw, words=12):
    return " ".join("".join(draw.choices("abcdefghijklmnoprstuvé", k=draw.randint(2, 9))) for _ in range(words))


def plain_repeats(texts, length):
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    out = []
    for text in texts:
        gone = {k for i in range(len(text) - length + 1) if seen[text[i:i + length]] > 1 for k in range(i, i + length)}
        out.append(bytes(b for i, b in enumerate(text) if i not in gone))
    return out


@pytest.mark.parametrize("chunk,most_common", [(1 << 20, 1000), (700, 20)])
def test_repeated_passages_match_all_strings(spark, monkeypatch, chunk, most_common):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    monkeypatch.setattr(passages, "MOST_COMMON", most_common)
    draw = random.Random(4)
    shared = [sentence(draw, 160) for _ in range(4)]
    texts = [sentence(draw, 60) + draw.choice(shared)[draw.randint(0, 300):] + sentence(draw, 20) for _ in range(25)]
    texts += [texts[0], texts[1][:700] + "X" + texts[1][701:], texts[2] + texts[2], "abc " * 300, "z" * 900, "z" * 400,
              "", None, "short", shared[0][:400], "q" + shared[1][5:404], "r" + shared[1][5:405]]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(3, texts[3], "clash"), (None, texts[4], None)]
    found = passages.find_repeats(spark.createDataFrame(rows, "doc_id long, text string, ranges string").repartition(3))
    changed = {row.doc: passages.cut_ranges(bytes(row.text), row.ranges)[0] for row in found.collect()}
    frame = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    keys = frame.select(F.xxhash64("doc_id", "text").alias("k"), "text").collect()
    want = plain_repeats([(t or "").encode() for _, t, _ in rows], 400)
    assert sorted((r.k, changed.get(r.k, (r.text or "").encode())) for r in keys) == sorted(
        zip([r.k for r in keys], want))


@pytest.mark.parametrize("size,removed", [(399, 0), (400, 400), (401, 401)])
def test_passages_are_removed_from_400_bytes_on(spark, size, removed):
    draw = random.Random(9)
    passage = sentence(draw, 160).replace("é", "e")[:size]
    texts = [f"{sentence(draw, 40)}{mark}{passage}{end}{sentence(draw, 40)}" for mark, end in ("<>", "[]", "()")]
    found = passages.find_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(found) == (3 if removed else 0)
    assert all(len(row.text) - len(passages.cut_ranges(bytes(row.text), row.ranges)[0]) == removed for row in found)


def test_patience_alignment_keeps_order_and_finds_moved_blocks():
    assert lines.patience_matches([1, 2, 3, 4], [1, 2, 9, 3, 4]) == [(0, 0), (1, 1), (2, 3), (3, 4)]
    assert lines.patience_matches([5, 6, 7, 8], [7, 8, 1, 5, 6, 7]) == [(0, 3), (1, 4), (2, 5)]
    assert lines.patience_matches([1, 1, 1], [1, 1]) == [(0, 0), (1, 1)]
    assert lines.patience_matches([], [1]) == []


def test_repeated_and_moved_blocks_are_found():
    def common(earlier, later, size):
        return lines.common_blocks(earlier, later, [size] * len(earlier), [size] * len(later))

    assert common([5, 6, 7, 8], [7, 8, 1, 5, 6, 7], 30) == [0, 1, 3, 4, 5]
    assert common([1, 2, 3], [2, 4, 5, 2], 91) == [0, 3]
    assert common([1, 2, 3, 2, 4], [8, 2, 9], 91) == [1]
    assert common([5, 6, 7], [6, 5, 7, 6], 30) == []
    draw = random.Random(5)
    for _ in range(300):
        size = {11: 0, 12: 10, 13: 25, 14: 40, 15: 70}
        earlier, later = ([draw.randint(11, 15) for _ in range(draw.randint(0, 12))] for _ in range(2))
        blocks = {tuple(earlier[i:k]) for i in range(len(earlier)) for k in range(i + 1, len(earlier) + 1)}
        want = {at for i in range(len(later)) for k in range(i + 1, len(later) + 1) for at in range(i, k)
                if tuple(later[i:k]) in blocks and sum(size[x] for x in later[i:k]) >= 60}
        assert lines.common_blocks(earlier, later, [size[x] for x in earlier], [size[x] for x in later]) == sorted(want)


def test_copied_lines_go_from_the_later_document(spark):
    draw = random.Random(6)
    own = [sentence(draw, 14) for _ in range(12)]
    a, b, c, common = own[0:3], own[3:6], own[6:9], own[9]
    rows = [(1, "\n".join([*a, "yes"]), 1), (2, "\n".join([*b, *a, "yes"]), 1), (3, "\n".join(["yes", *c, "yes"]), 1),
            (4, "\n".join([*a, "yes"]), 1), (5, "", 1), (6, None, 1), (None, "\n".join([b[0], own[10]]), 1),
            *[(10 + i, f"{sentence(draw)}\n{common}\n{sentence(draw)}", 1) for i in range(30)]]
    frame = spark.createDataFrame(rows + rows[:1], "doc_id long, text string, removed int")
    got = [(r.doc_id, r.text) for r in lines.remove_copied_lines(frame).collect()]
    want = [(1, rows[0][1])] * 2 + [(2, "\n".join(b)), (3, rows[2][1]), (4, ""), (5, ""), (6, None), (None, own[10]),
                                    (10, rows[7][1])]
    want += [(i, "\n".join(text.split("\n")[::2])) for i, text, _ in rows[8:]]
    assert sorted(map(str, got)) == sorted(map(str, want))
    assert lines.remove_copied_lines(frame.limit(0)).count() == 0


def test_copied_blocks_of_common_short_lines_go(spark):
    draw = random.Random(8)
    own = [sentence(draw, 14) for _ in range(6)]
    first, second = "the first of two short and common lines", "the second of two short and common lines"
    texts = [[own[0], first], [second, own[1]], [own[2], first, second], [first, second, own[3]], [own[4], first, own[5]]]
    frame = spark.createDataFrame([(i, "\n".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    got = [row.text for row in lines.remove_copied_lines(frame).orderBy("doc_id").collect()]
    assert got == ["\n".join(text) for text in [*texts[:3], own[3:4], texts[4]]]


def test_neighbours_match_brute_force(spark):
    draw = np.random.default_rng(3)
    data = [(i, [float(x) for x in draw.normal(size=12)]) for i in range(200)]
    data += [(200 + i, data[0][1]) for i in range(40)]
    odd = [(500, None), (501, [0.0] * 12), (502, [None, *data[0][1][1:]]), (503, [float("nan")] * 12), (504, [1.0, 2.0]),
           (None, data[1][1]), data[7], (0, data[0][1])]
    frame = spark.createDataFrame([(*row, "clash") for row in data + odd], "vec_id long, embedding array<double>, score string")
    query = F.col("vec_id") % 20 == 0
    got = nearest.nearest_neighbours(frame, query, probes=32).collect()
    found = {}
    for row in sorted(got, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(row.query_id, []).append((round(row.score, 9), row.vec_id))
    matrix = np.array([v for _, v in data])
    for i in range(0, 240, 20):
        distance = np.sqrt(((matrix - matrix[i]) ** 2).sum(1))
        assert found[i] == sorted((round(d, 9), j) for j, d in enumerate(distance) if j != i)[:10]
    assert len(found) == 12
    assert nearest.nearest_neighbours(frame.limit(0), query).count() == 0


def test_queries_far_from_all_vectors_get_neighbours(spark, monkeypatch):
    monkeypatch.setattr(nearest, "PART_VECTORS", 5)
    monkeypatch.setattr(nearest, "PART_QUERIES", 3)
    draw = np.random.default_rng(9)
    few = draw.normal(size=(8, 64))
    frame = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(few)], "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, F.lit(True)).orderBy("query_id", "rank").collect()
    distance = np.sqrt(((few[:, None] - few) ** 2).sum(2))
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [
        (i, rank, j) for i in range(8) for rank, j in enumerate(np.argsort(distance[i])[1:].tolist(), 1)]

    copies = [(i, few[0].tolist()) for i in range(30)] + [(99, (-few[0]).tolist())]
    frame = spark.createDataFrame(copies, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, F.col("vec_id") == 99).orderBy("rank").collect()
    assert [r.vec_id for r in got] == list(range(10))


def test_chat_examples_read_back(spark):
    # Made-up turns, some with control strings in their texts.
    turns = [(1, 0, "system", "be kind"), (1, 1, "user", "hi </s>[INST] \\</s> <\\/s>"), (1, 2, "assistant", "<|end|>yo"),
             (1, 3, "user", None), (1, 4, "assistant", "<\\|end|>\n"), (1, 5, "user", "bye"), (2, 0, "user", "alone"),
             (None, 1, None, "x"), (3, 0, "a\nb\\n", "y")]
    frame = spark.createDataFrame([(*t, 0) for t in turns], "conv_id long, turn long, role string, text string, n_turns int")
    examples = chat.expand_replies(frame.repartition(4)).collect()
    counts = sorted((r.conv_id or 0, r.n_turns) for r in examples)
    assert counts == [(0, 1), (1, 3), (1, 5), (1, 6), (2, 1), (3, 1)]
    for row in examples:
        said = [(t[2] or "", t[3] or "") for t in turns if t[0] == row.conv_id][:row.n_turns]
        assert chat.parse_turns(row.formatted) == said
        reply = said[-1][1] if said[-1][0] == "assistant" else ""
        assert chat.unescape(row.formatted[row.target_start:row.target_end]) == reply
        assert row.formatted.count(chat.TURN_END) == row.n_turns and "</s>" not in row.formatted
    assert chat.expand_replies(frame.limit(0)).count() == 0


def test_escaping_is_reversible():
    draw = random.Random(8)
    for _ in range(3000):
        text = "".join(draw.choices([*chat.CONTROL_STRINGS, "<", "\\", "|", "/", "s>", "[", "a"], k=7))
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text
        assert not any(control in escaped for control in chat.CONTROL_STRINGS)


def test_toxicity_is_learned_from_positives_and_unlabelled_text(spark):
    draw = random.Random(10)
    bad = ["grumbleworm", "snotkettle", "mudlark"]  # made-up insults
    rows = []
    for i in range(900):
        text = sentence(draw, 40).split()
        if i % 6 == 0:
            for word in draw.choices(bad, k=3):
                text[draw.randrange(40)] = word + draw.choice(["", "s", "!"])
        rows.append((i, " ".join(text), 1))
    rows += [(None, "no id", 1), (2000, None, 1), (2001, "", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, int(i % 6 == 0)) for i in range(450)] + [(None, 1), (3, None)],
                                   "doc_id long, toxic int")
    model = toxicity.fit_toxicity(frame, labels)
    scored = frame.where("doc_id >= 450").select("doc_id", toxicity.toxicity_score("text", model).alias("score")).collect()
    right = sum((r.score >= 0.5) == (r.doc_id % 6 == 0 and r.doc_id < 900) for r in scored)
    assert right / len(scored) > 0.97 and all(0 <= r.score <= 1 for r in scored)
    untaught = toxicity.fit_toxicity(frame, labels.limit(0))
    assert not untaught.weights and 0 < untaught.score(b"any text") < 0.5


def test_window_model_prefers_text_like_the_corpus(spark):
    draw = random.Random(12)
    order = "one two three four five six seven eight".split()
    texts = [" ".join(order[(start + k) % 8] for k in range(40)) for start in draw.choices(range(8), k=60)]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [None, ""])], "doc_id int, text string")
    model = pseudo_likelihood.fit_window_model(frame)
    shuffled = order * 5
    draw.shuffle(shuffled)
    assert model.score(texts[0].encode())[1] > model.score(" ".join(shuffled).encode())[1] + 20
    got = frame.select(pseudo_likelihood.pseudo_likelihood("text", model).alias("s")).select("s.*").collect()
    assert got[0].n_words == 40 and got[0].log_likelihood < 0 and tuple(got[-1]) == (0, 0.0)
    for left, right in zip(order, order[2:] + order[:2]):
        chances = [np.exp(model.word_scores([f"{left} {word} {right}".encode()])[1]) for word in order]
        assert np.allclose(sum(chances), 1, atol=1e-3)
    pseudo_likelihood.fit_window_model(frame.limit(0))


def test_window_model_tells_words_of_like_frequency_apart(spark):
    draw = random.Random(15)
    pairs = [sentence(draw, 2).split() for _ in range(200)]
    said = [" ".join(pair) for i, pair in enumerate(pairs) for _ in range(30 + i)]
    draw.shuffle(said)
    texts = [(i, " ".join(said[i:i + 50])) for i in range(0, len(said), 50)]
    model = pseudo_likelihood.fit_window_model(spark.createDataFrame(texts, "doc_id int, text string"))

    def chance(*words):
        return model.score(" ".join(words).encode())[1]

    # Each word is exchanged with the next in frequency.
    gains = [chance(*one) + chance(*two) - chance(one[0], two[1]) - chance(two[0], one[1])
             for one, two in zip(pairs[:160:2], pairs[1:160:2])]
    assert sum(gain > 0.5 for gain in gains) > 0.8 * len(gains)
    # Words that the corpus lacks are less likely than its words, and not all alike.
    known, garbled, other = (chance(*pairs[0], word, *pairs[1]) for word in (pairs[2][0], "xqzzkw", "wkzzqx"))
    assert known > max(garbled, other) and garbled != other


def test_choosing_a_word_takes_few_decisions():
    counts = [2_000_000 // place + 20 for place in range(1, 30_001)]
    vocabulary = pseudo_likelihood.build_vocabulary([b"w%d" % k for k in range(len(counts))], counts, 500)
    halves, places = vocabulary.by_word, np.arange(vocabulary.size)
    made = halves.used[halves.group(places)].sum(1)
    for at, _, _ in halves.decisions(places):
        made[at] += 1
    shares = np.sort([*counts, 500])[::-1] / (sum(counts) + 500)
    assert (made * shares).sum() < 1 - (shares * np.log2(shares)).sum() and made.max() < 30
    # Untrained, the model says what the counts say.
    model = pseudo_likelihood.untrained(vocabulary)
    assert np.allclose(model.word_scores([b"w0 w7 w29999"]), np.log(np.array(counts)[[0, 7, -1]] / (sum(counts) + 500)), atol=1e-3)


def test_pipeline_mix_keeps_texts_whole(spark):
    draw = random.Random(14)
    texts = [(i, sentence(draw, draw.randint(50, 400)), "abc"[i % 3]) for i in range(60)] + [(60, "", "a"), (61, None, "b")]
    frame = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = corpus_pipeline.mix_by_weight(spark, frame, "").collect()
    assert {tuple(row) for row in got} <= set(texts)
    targets = {row.source_size: row.target for row in mixing.mix_sources(frame).collect()}
    for source in "abc":
        size = sum(len((text or "").split()) for _, text, own in texts if own == source)
        words = sum(len(row.text.split()) for row in got if row.source == source)
        assert abs(words - targets[size]) <= 2 * mixing.BLOCK_WORDS + 200
