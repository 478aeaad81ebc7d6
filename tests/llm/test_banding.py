import pyarrow as pa
import pytest

from skyledger.llm.minhash import MAX_FALSE_NEGATIVE_RATE, Similarity
from tests.llm.corpora import generate_varied_words


def test_banding_bounds_false_negative_rate_at_every_threshold():
    assert Similarity.at(80) == Similarity()
    for percent in range(1, 101):
        similarity = Similarity.at(percent)
        assert (
            1 - (percent / 100) ** similarity.band_rows
        ) ** similarity.bands <= MAX_FALSE_NEGATIVE_RATE
    with pytest.raises(ValueError, match="percent"):
        Similarity.at(0)


def test_pairs_exactly_at_low_threshold_share_a_bucket():
    def count_false_negatives(similarity: Similarity) -> int:
        # Each text has 60 shingles and each pair shares 40 of 80 distinct ones, for a Jaccard similarity of 0.5.
        pairs = (
            [" ".join(words[:64]), " ".join(words[20:])]
            for words in (generate_varied_words(seed, 84) for seed in range(300))
        )
        return sum(
            not (left == right).any()
            for left, right in (similarity.sign(pa.array(pair))[2] for pair in pairs)
        )

    assert (
        count_false_negatives(Similarity.at(50))
        == 0
        < count_false_negatives(Similarity())
    )
