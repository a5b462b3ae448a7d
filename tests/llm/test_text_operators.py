"""Document operators against brute force, on small invented texts and odd rows."""

import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import language_model, mixing, near_dedup, packing, repeated_spans, sharding, token_counts, toxicity
from tessera.llm.words import word_hashes

SCHEMA = "doc_id long, text string, source string, node int"  # node: a name that operators also use


def sentence(draw, words):
    return " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(words)).capitalize() + ". "


@pytest.fixture(scope="module")
def docs(spark):
    """Invented texts: plain ones, copies, a near copy, a shared passage, and odd rows."""
    draw = random.Random(5)
    plain = ["".join(sentence(draw, 9) for _ in range(8)) for _ in range(12)]
    passage = "".join(sentence(draw, 12) for _ in range(5))
    words = plain[0].split()
    near = " ".join([*words[:30], "changed", *words[31:]])
    texts = [*plain, plain[0], near, plain[1] + passage, passage + plain[2], None, "", "x", "é\n\t " * 50, "long " * 20_000]
    rows = [(i, text, f"s{i % 3}" if i % 7 else None, i) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[3], (None, "no id", None, None)], SCHEMA)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(docs):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    found = {r.doc_id: r for r in token_counts.count_tokens(docs, tokenizer("piece_bpe_32k.model")).collect()}
    for row in docs.collect():
        assert found[row.doc_id].n_tokens == len(model.encode(row.text or ""))
        assert found[row.doc_id].over_limit == (found[row.doc_id].n_tokens > 4096)
    assert token_counts.count_tokens(docs.limit(0), tokenizer("piece_bpe_32k.model")).count() == 0


def test_piece_counter_handles_spaces_and_special_strings():
    counter = token_counts.PieceCounter(tokenizer("piece_bpe_32k.model"))
    for text in ["a  b", "  a ", " ", "<s> x</s>", "a▁b", "\n\n a", "ab" * 500]:
        assert counter.count(text) == len(counter._model.encode(text))


def test_shards_are_exact_and_gapless(docs):
    placed = sharding.shuffle_into_shards(docs.select("doc_id"), 5).collect()
    slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(5)}
    assert len(placed) == docs.count()
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(docs.select("doc_id").limit(0), 5).count() == 0


def test_communication_matrix_has_exact_sums():
    matrix = sharding.communication_matrix([7, 0, 20, 3], 4, seed=1)
    assert matrix.sum(axis=1).tolist() == [7, 0, 20, 3]
    assert sorted(matrix.sum(axis=0).tolist()) == [7, 7, 8, 8]


def test_large_draws_follow_the_same_law():
    draw, good, bad = np.random.default_rng(3), 2 * 10**8, 18 * 10**8
    few = np.bincount([sharding._hypergeometric(draw, good, bad, 3) for _ in range(20_000)], minlength=4) / 20_000
    assert few == pytest.approx([0.729, 0.243, 0.027, 0.001], abs=0.015)
    many = np.array([sharding._hypergeometric(draw, good, bad, 10**6) for _ in range(4_000)])
    assert many.mean() == pytest.approx(10**5, abs=25) and many.std() == pytest.approx(300, rel=0.06)
    assert sharding._hypergeometric(draw, good, bad, good + bad) == good
    assert sharding._hypergeometric(draw, 10**9, 0, 5) == 5


def test_packing_is_an_exact_round_trip(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    packed = packing.pack_documents(docs, capacity=64).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in packed:
        ids = np.array([*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())
    ends = {}
    for row in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 64
    assert len(ends) <= -(-sum(r.length for r in packed) // 64) + 1


def test_special_strings_are_encoded_as_the_library_does():
    encode = packing.ByteLevelIds(tokenizer("byte_bpe_50k.json"))
    for text in ["a<|endoftext|>b", "it's 12 \n\n x　é", ""]:
        assert encode(text) == encode._library.encode(text, add_special_tokens=False).ids


def test_dominating_pairs_are_fixed():
    counts = np.zeros(11, dtype=np.int64)
    counts[[10, 7, 3, 6, 2]] = 1, 2, 2, 1, 2
    assert packing.plan_packing(counts)[1] == 4


def test_repeated_passages_go_from_all_but_the_first(docs):
    rows = repeated_spans.remove_repeated_sentences(docs).collect()
    before = {r.doc_id: r.text for r in docs.collect()}
    after = {r.doc_id: r.text for r in rows}
    assert len(rows) == docs.count()
    assert after[14].endswith(before[15][:-len(before[2])])  # the first keeps the passage
    assert before[15][:40] not in after[15]
    assert after[4] == before[4] and after[16] is None and after[17] == ""


def test_repeated_passages_go_whatever_their_sentences(spark):
    """Invented texts that share 60 words, which begin and end within a sentence."""
    draw = random.Random(8)
    words = lambda n: sentence(draw, n)[:-2].lower()
    for passage in (words(60), f"{words(25)}. {words(35)}"):
        texts = [f"{words(a)} {passage} {words(b)}." for a, b in ((0, 9), (7, 0), (30, 40), (3, 80))]
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        after = {r.doc_id: r for r in repeated_spans.remove_repeated_sentences(rows).collect()}
        assert after[0].text == texts[0]
        for i in (1, 2, 3):
            left = set(after[i].text.split())
            assert len(left & set(passage.split())) <= 2 * (repeated_spans.UNIT_WORDS - 1)
            assert set(texts[i].split()) - set(texts[0].split()) <= left and after[i].n_removed > 0


def test_each_passage_holds_a_whole_run():
    draw = random.Random(9)
    for _ in range(300):
        passage = sentence(draw, repeated_spans.PASSAGE_WORDS)[:-2]
        runs = [set(repeated_spans.text_runs([f"{sentence(draw, 30)[:-2]} {passage} {sentence(draw, 30)}"])[0]) for _ in range(2)]
        assert runs[0] & runs[1]


def test_a_row_of_equal_words_keeps_its_first_run(spark):
    rows = spark.createDataFrame([(1, "ha " * 300), (2, "ha " * 300)], "doc_id long, text string")
    after = {r.doc_id: r.text.split() for r in repeated_spans.remove_repeated_sentences(rows).collect()}
    assert len(after[1]) == repeated_spans.RUN_WORDS and len(after[2]) < repeated_spans.UNIT_WORDS


def test_removed_passages_equal_brute_force(spark):
    """Of invented texts, exactly the runs of units that an earlier place has are removed, found here by comparing words."""
    draw = random.Random(10)
    pool = [sentence(draw, draw.randrange(2, 30)) for _ in range(40)]
    texts = ["".join(draw.choice(pool) if draw.random() < 0.9 else "\n\n" for _ in range(draw.randrange(12))) for _ in range(40)]
    rows = spark.createDataFrame([(i, t, 7, 8) for i, t in enumerate(texts)], "doc_id long, text string, n_removed int, _spans int")
    got = {r.doc_id: r for r in repeated_spans.remove_repeated_sentences(rows).collect()}
    seen = {}
    for i, text in enumerate(texts):
        words, gone = text.split(), set()
        _, starts, ends = repeated_spans.text_runs(repeated_spans.sentences(text))
        for start, end in sorted(zip(starts.tolist(), ends.tolist(), strict=True)):
            first = seen.setdefault(tuple(w.lower() for w in words[start:end]), (i, end))
            if first != (i, end):
                gone |= set(range(max(start, first[1] if first[0] == i else 0), end))
        assert got[i].text.split() == [w for at, w in enumerate(words) if at not in gone], i
        assert (got[i].text == text) == (not gone) and got[i]._spans == 8 and (got[i].n_removed > 0) == bool(gone)


def test_sentences_join_to_the_text():
    for text in ["A b. C d!\n\nE", "...", "\n\n a", "no end", 'He said "x." Then?']:
        assert "".join(repeated_spans.sentences(text)) == text


def test_mix_meets_targets_and_bounds(docs):
    mixed = mixing.mix_sources(docs)
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert all(0 <= r.copies <= 2 for r in rows)
    targets = {r.source: r.target for r in rows}
    total = sum(r.size for r in rows)
    sizes = {r.source: r.source_size for r in rows}
    assert sum(targets.values()) == pytest.approx(min(1.5 * total, 2 * total))
    assert all(targets[s] <= 2 * sizes[s] + 1e-6 for s in targets)


def test_near_duplicates_equal_brute_force(docs):
    rows = near_dedup.near_duplicate_classes(docs).collect()
    found = {r.doc_id: r.class_id for r in rows}
    assert found[0] == found[12] == found[13] == 0
    assert found[16] == found[17] == 16  # a null text counts as empty
    assert all(found[i] == i for i in (1, 2, 4, 5, 14, 15, 18))
    assert sum(r.kept for r in rows) == len(set(found.values()))
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(found.values()))


def test_aligned_similarity_follows_the_order():
    words = word_hashes([" ".join(map(str, range(200)))])[0]
    swapped = np.concatenate((words[100:], words[:100]))
    assert near_dedup.aligned_similarity(words, words, 0.8) == 1
    assert near_dedup.aligned_similarity(words, swapped, 0.8) < 0.8


def test_toxicity_sees_through_disguise():
    terms = tuple((toxicity.fold(t), 2.0) for t in toxicity.INSULTS)
    model = toxicity.ToxicityModel(terms)
    # Disguised insults, made up for this test.
    assert all(model.score(t) > 0.5 for t in ["you 1d10t", "іdiot", "LOSER!!", "moron$$$"])
    assert all(model.score(t) < 0.5 for t in ["idiotic", "a sore loser", "", None, "plain words"])


def test_toxicity_learns_terms(spark):
    texts = [(i, f"word{'abcdefghij'[i % 10]} plain {'grobnik' if i % 4 == 0 else 'fine'} text") for i in range(200)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in texts], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels)
    assert model.score("some grobnik here") > 0.5 > model.score("some fine text")
    assert toxicity.fit_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), labels.limit(0)).weights


def test_language_model_beats_single_words_on_held_out_text(spark):
    draw = random.Random(1)
    pairs = [(f"a{i}", f"b{i}") for i in range(20)]
    texts = [(i, " ".join(w for _ in range(40) for w in draw.choice(pairs))) for i in range(60)]
    rows = language_model.score_texts(
        spark.createDataFrame([*texts, (60, None), (None, "new A1")], "doc_id long, text string"), F.col("doc_id") % 5 == 0
    ).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == 62 and sum(r.score for r in held) > sum(r.base_score for r in held) + 100
    empty = next(r for r in rows if r.doc_id == 60)
    assert (empty.n_tokens, empty.n_known) == (1, 1)


@pytest.mark.parametrize("sizes", [{}, {"frequent_words": 9, "common_words": 4, "bucket_bytes": 20_000}])
def test_single_word_scores_equal_direct_counts(docs, sizes):
    held_out = F.col("doc_id") % 4 == 0
    found = {r.doc_id: r for r in language_model.score_texts(docs, held_out, **sizes).collect()}

    def tokens(text):
        return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]

    rows = docs.collect()
    counts = Counter(t for r in rows if r.doc_id is None or r.doc_id % 4 for t in tokens(r.text))
    total = sum(counts.values())
    for row in rows:
        words, got = tokens(row.text), found[row.doc_id]
        expected = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert got.base_score == pytest.approx(expected, rel=1e-12)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert -1e6 < got.score < 0


def test_rare_words_predict_what_follows_them(spark):
    """Each of 300 words has one follower: more contexts than the model keeps codes for, each learned by itself."""
    draw = random.Random(2)
    texts = [(i, " ".join(f"a{n} b{n}" for n in draw.choices(range(300), k=60))) for i in range(200)]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    small = {"frequent_words": 9, "common_words": 4, "bucket_bytes": 20_000}
    for sizes in ({}, small):
        held = [r for r in language_model.score_texts(table, F.col("doc_id") % 5 == 0, **sizes).collect() if r.held_out]
        per_token = sum(r.score for r in held) / sum(r.n_tokens for r in held)
        # The first word of a pair is one of 300, and the second is nearly certain.
        assert -1.5 < per_token < -math.log10(300) / 2 + 0.01
    assert language_model.score_texts(table.limit(0), F.lit(False)).count() == 0


def test_restaurants_of_rare_words_are_seated_like_frequent_ones(spark):
    """Scores hardly depend on how many words have small codes, over one bucket or many."""
    draw = random.Random(3)
    texts = [(i, " ".join(f"w{int(40 * draw.random() ** 3)}" for _ in range(100))) for i in range(100)]
    table = spark.createDataFrame(texts, "doc_id long, text string")

    def per_token(**sizes):
        rows = language_model.score_texts(table, F.col("doc_id") % 5 == 0, common_words=2, **sizes).collect()
        return sum(r.score for r in rows) / sum(r.n_tokens for r in rows)

    expected = per_token()
    for bucket_bytes in (20_000_000, 2000):
        assert per_token(frequent_words=2, bucket_bytes=bucket_bytes) == pytest.approx(expected, abs=4e-4)


def test_predictions_sum_to_one():
    """In a restaurant with 30 of 40 known words, over all words and the event of a new one."""
    words, customers = np.arange(1, 41, dtype=np.uint64), np.maximum(np.arange(-9, 31), 0)
    contexts, one = np.ones(40, np.uint64), np.ones(2, np.int64)
    served = np.where(np.arange(41) > 0, 2, 0)
    totals = language_model.Totals(one * customers.sum(), one * 60, served * 3, served, 240, 80, 40, 5, 3, 0, 40)
    for tables, of_word in language_model.sample_tables(words, contexts, customers, totals, 0):
        back_off = totals.back_off(customers.sum(), tables.sum())
        known = (customers - totals.discount * tables) / (1 + customers.sum()) + back_off * totals.parent(of_word)
        assert (tables[customers > 0] >= 1).all() and not tables[customers == 0].any()
        assert known.sum() + back_off * totals.parent(np.zeros(1))[0] == pytest.approx(1)
