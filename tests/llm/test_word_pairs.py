import numpy as np
import pytest

from tessera.llm import language_model as L


@pytest.mark.parametrize("end", [1 << 20, 1 << 62])
def test_order_is_stable_whether_or_not_places_fit_beside_the_numbers(end):
    numbers = np.random.default_rng(1).integers(0, 50, 5000) * (end // 64)
    assert (L._stable_order(numbers, end) == np.argsort(numbers, kind="stable")).all()


def test_each_distinct_word_of_a_chunk_is_looked_up_once(monkeypatch):
    looked_up = []
    encode = L.Vocabulary.encode
    monkeypatch.setattr(L.Vocabulary, "encode", lambda self, words: looked_up.extend(words) or encode(self, words))
    monkeypatch.setattr(L.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    vocabulary = L.Vocabulary(L.word_hashes(["a"])[0], np.array([1], np.uint64), 2, 1)
    rows = {"doc_id": [1, 2, 3], "held_out": [False, True, False], "text": ["a b a b", None, "b a"]}
    (chunk,) = L._chunks(iter(L.pa.table(rows).to_batches()), vocabulary)
    assert len(looked_up) == len(set(looked_up)) == 3  # a, b and the border
    assert chunk.ids == [1, 3, 2] and chunk.tokens.tolist() == [5, 3, 1] and chunk.times.sum() == 9
    assert chunk.words[0] == 0 and set(chunk.words.tolist()) == {0, 1, int(L.word_hashes(["b"])[0][0] | L.RARE)}
