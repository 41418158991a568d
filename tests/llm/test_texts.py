import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pesoledger.llm.fitting import LogisticFit, sigmoid
from pesoledger.llm.texts import Words, byte_ngrams, iter_slices
from tests.llm.support import split_words

TEXTS = st.lists(st.text("aB é\n\t\0 😀", max_size=30), min_size=2, max_size=6)


@settings(max_examples=300)
@given(TEXTS)
def test_splits_and_hashes_words_from_sliced_array(texts):
    words = Words.split(pa.array(texts)[1:])
    expected = [split_words(text) for text in texts[1:]]
    expected_words = [word + b" " for text in expected for word in text]
    assert words.each().to_pylist() == expected_words
    assert words.texts().to_pylist() == [b" ".join(text).decode() for text in expected]
    assert (
        len(set(words.hashes()))
        == len(set(expected_words))
        == len(set(zip(expected_words, words.hashes())))
    )


@settings(max_examples=300)
@given(TEXTS, st.integers(1, 8))
def test_byte_ngrams_do_not_cross_text_boundaries(texts, length):
    ngrams, offsets = byte_ngrams(pa.array(texts), length, b"^", b"$")
    for text, text_ngrams in zip(texts, np.split(ngrams, offsets[1:-1]), strict=True):
        padded = b"^" * (length - 1) + text.encode() + b"$"
        ends = range(length, len(padded) + 1)
        assert text_ngrams.tolist() == [
            int.from_bytes(padded[end - length : end]) for end in ends
        ]


def test_iter_slices_keeps_texts_whole_and_isolates_oversized_text():
    texts = pa.array(["abc", "", "de", "f" * 50, "g"])
    assert list(iter_slices(texts, 10)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_logistic_fit_converges_and_approximates_leave_one_out_logits():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(120, 5))
    labels = rng.random(120) < sigmoid(features @ [2, -1, 0, 0, 1])
    fit = LogisticFit.of(features, labels, 0.5)
    assert (
        np.abs(
            features.T @ (sigmoid(features @ fit.weights) - labels) + fit.weights / 2
        ).max()
        < 0.05
    )
    for row in range(0, 120, 10):
        leave_one_out_fit = LogisticFit.of(
            np.delete(features, row, 0), np.delete(labels, row), 0.5
        )
        assert abs(fit.left_out[row] - features[row] @ leave_one_out_fit.weights) < 0.05
