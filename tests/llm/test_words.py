import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from echoless.llm import pieces
from echoless.llm.words import Words, ngram_hashes
from tests.llm.support import split_words

TEXTS = st.lists(
    st.text("aAb1 .\n\x00é😀", max_size=60) | st.text("ab", max_size=40), max_size=6
)


@settings(deadline=None)
@given(TEXTS, st.integers(1, 7))
def test_hashes_are_equal_iff_ngrams_are_equal(texts, width):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    tokenized = [split_words(text) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    ngrams = [
        tuple(w[n : n + width]) for w in tokenized for n in range(len(w) - width + 1)
    ]
    hashes = ngram_hashes(words.hashes(), width)[words.gram_starts(width)[0]].tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_memo_caches_pieces_and_recomputes_after_eviction(monkeypatch):
    computed_pieces = []

    def compute_lengths(uncached: list[bytes]) -> pa.Array:
        computed_pieces.extend(uncached)
        return pa.array([[len(piece)] for piece in uncached], pa.list_(pa.int32()))

    def lookup(*values: bytes) -> list[int]:
        return memo(pa.array(values, pa.large_binary())).flatten().to_pylist()

    memo = pieces.PieceMemo(compute_lengths)
    assert lookup(b"ccc", b"a", b"ccc") == [3, 1, 3]
    assert lookup(b"bb", b"a") == [2, 1]
    assert computed_pieces == [b"", b"a", b"ccc", b"bb"]
    for _ in range(2):
        assert lookup(b"x" * 17, b"x" * 18, b"x" * 17) == [17, 18, 17]
    monkeypatch.setattr(pieces, "_MEMO_BYTES", 0)
    assert lookup(b"ccc", b"bb") == [3, 2] and computed_pieces[-2:] == [b"bb", b"ccc"]
    assert lookup() == []
