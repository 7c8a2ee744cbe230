import re

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tillhouse.llm.words import (
    NOT_WHITE_SPACE,
    iter_shingle_sets,
    iter_slices,
    hash_words,
)

TEXTS = st.lists(st.text("aAbÉé\x00 \n\x0b\xa0", max_size=40), max_size=6)


def split_reference_words(text: str) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower())


@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(
        pa.array(["skipped", *texts], pa.string())[1:], NOT_WHITE_SPACE
    )
    words = [word for text in texts for word in split_reference_words(text)]
    assert list(offsets[1:] - offsets[:-1]) == [
        len(split_reference_words(text)) for text in texts
    ]
    assert (
        len(set(zip(words, hashes, strict=True))) == len(set(words)) == len(set(hashes))
    )


@given(TEXTS, st.integers(1, 5))
def test_hashed_shingle_sets_preserve_intersection_sizes(texts, width):
    def build_shingles(text):
        words = split_reference_words(text)
        starts = range(max(len(words) - width + 1, 1)) if words else ()
        return {tuple(words[start : start + width]) for start in starts}

    hashed_sets = [
        set(hashes) for hashes in iter_shingle_sets(pa.array(texts, pa.string()), width)
    ]
    reference_sets = list(map(build_shingles, texts))
    expected = [len(a & b) for a in reference_sets for b in reference_sets]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == expected


def test_slices_preserve_every_text_without_splitting():
    texts = ["a" * 3_000_000, "", "b" * 700_000, "c" * 700_000, ""]
    assert [
        text for batch in iter_slices(pa.array(texts)) for text in batch.to_pylist()
    ] == texts
