import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.suffix_automaton import RepeatAutomaton
from skyledger.llm.words import CHUNK_BYTES, TokenisedTexts, iter_chunk_slices
from tests.llm.corpora import split_words

SMALL_VOCAB_WORD_LISTS = st.lists(st.sampled_from("abc"), min_size=1, max_size=25)


@settings(deadline=None, database=None)
@given(
    st.lists(st.none() | st.text("aB \n\0é😀") | st.text("ab", min_size=30), min_size=1)
)
def test_tokens_match_regex_split_and_are_hashed_by_content(texts):
    tokens = TokenisedTexts(pa.array(texts, pa.string()))
    expected = [word.encode() for text in texts for word in split_words(text)]
    assert tokens.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        tokens.spelled(np.arange(len(tokens)), np.arange(len(tokens)) + 1) == expected
    )
    assert (
        len(set(zip(expected, tokens.hashes)))
        == len(set(expected))
        == len(set(tokens.hashes))
    )


@settings(deadline=None, database=None)
@given(
    SMALL_VOCAB_WORD_LISTS, SMALL_VOCAB_WORD_LISTS, SMALL_VOCAB_WORD_LISTS, st.data()
)
def test_window_fingerprint_is_independent_of_context(prefix, window, suffix, data):
    tokens = TokenisedTexts(
        pa.array([" ".join(window), " ".join(prefix + window + suffix)])
    )
    fingerprints = tokens.winnow(data.draw(st.integers(1, len(window))), len(window))
    assert (
        fingerprints.hash[0],
        fingerprints.position[0] + len(window) + len(prefix),
    ) in zip(fingerprints.hash, fingerprints.position)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(SMALL_VOCAB_WORD_LISTS, st.integers(1, 2)), min_size=1, max_size=4
    ),
    st.text("abcd", min_size=1),
)
def test_matching_statistics_return_longest_repeated_suffix_lengths(reference, query):
    def count_occurrences(substring):
        return sum(
            copies
            for text, copies in reference
            for i in range(len(text))
            if "".join(text).startswith(substring, i)
        )

    passages = TokenisedTexts(pa.array([" ".join(text) for text, _ in reference]))
    automaton = RepeatAutomaton.of(
        passages, np.array([copies for _, copies in reference])
    )
    query_tokens = TokenisedTexts(pa.array([" ".join(query)]))
    expected = [
        max(
            (
                length
                for length in range(1, end + 1)
                if count_occurrences(query[end - length : end]) > 1
            ),
            default=0,
        )
        for end in range(1, len(query) + 1)
    ]
    assert (
        automaton.matching_statistics(query_tokens.hashes, query_tokens.counts).tolist()
        == expected
    )


def test_chunks_cover_all_texts_and_split_after_oversized_text():
    texts = pa.array(["a", None, "b" * 3 * CHUNK_BYTES, "c", ""])
    assert list(iter_chunk_slices(texts)) == [slice(0, 3), slice(3, 5)]
    assert list(iter_chunk_slices(texts[:0])) == []
