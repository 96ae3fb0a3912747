"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of text blocks. Each block is encoded as a feature vector of its tag path and
hashed words, and a bidirectional LSTM labels it using the whole page as context (Leonhardt, Anand
and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model", 2020).

No manual labelling is needed. The labeller is trained on sampled pages whose markup identifies the
article, and on synthetic layouts that reuse their text. Extraction is map-only and requires no
shuffle.
"""

from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoless.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    to_lists,
)
from echoless.llm.frames import annotate, sanitize_text
from echoless.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    FURNITURE,
    HEADER,
    HEADING,
    PATH_FLAGS,
    Block,
    page_blocks,
)
from echoless.llm.html_layouts import LayoutGenerator
from echoless.llm.lstm import BiLstm
from echoless.llm.training import Adam, SampleLimit, take_bounded_sample
from echoless.llm.words import Words

_WORD_BUCKETS, _MEASURES = 64, 4
_WIDTH, _STATE = 24, 16
_BLOCK_BATCH_SIZE = 1 << 14
# Longer paragraphs are excluded from synthetic layouts to bound the page size.
_MAX_PROSE_CHARS = 2000
# Sequences per training batch, and the maximum sequence length in blocks.
_BATCH, _STRETCH = 24, 48


def train_block_labeller(
    pages: DataFrame,
    sample_limit: SampleLimit = SampleLimit(rows=400, text_bytes=8 << 20),
    n_layouts: int = 1500,
    n_steps: int = 300,
) -> BiLstm:
    """Train on a bounded sample of the ``html`` column plus ``n_layouts`` synthetic pages.

    If no page's markup identifies its article, e.g. for empty input, only synthetic pages are used.
    """
    hashed_pages = pages.select(sanitize_text("html").alias("text")).withColumn(
        "draw", F.xxhash64("text")
    )
    sample = (
        take_bounded_sample(hashed_pages, sample_limit)
        .dropDuplicates(["draw"])
        .toArrow()
        .sort_by("draw")
    )
    parsed_pages = map(page_blocks, sample["text"].to_pylist())
    examples = [
        (blocks, labels)
        for blocks in parsed_pages
        if any(labels := _labels_from_markup(blocks))
    ]
    paragraphs = [
        block.text for blocks, labels in examples for block in compress(blocks, labels)
    ]
    generator = LayoutGenerator(
        [text for text in paragraphs if len(text) < _MAX_PROSE_CHARS]
    )
    for html, labels in (generator.page() for _ in range(n_layouts)):
        examples.append((page_blocks(html), labels))

    blocks = [block for page, _ in examples for block in page]
    features = np.concatenate(
        [batch.astype(np.float16) for batch in _iter_feature_batches(blocks)]
    )
    labels = np.fromiter(chain.from_iterable(labels for _, labels in examples), bool)
    page_lengths = np.array([len(page) for page, _ in examples if page])
    return _fit(features, labels, page_lengths, n_steps)


def extract_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Extract the main content of ``html``, adding ``text``, ``n_blocks`` and ``n_main_blocks``.

    ``text`` has one main block per line, with entities decoded and whitespace collapsed. Scripts,
    styles and hidden elements produce no blocks. Each row is labelled independently on its full
    page, however long or malformed. A null or empty page yields an empty string.
    """

    def kernel(html: pa.Array) -> list:
        blocks_by_page = [page_blocks(page) for page in html.to_pylist()]
        offsets = lengths_to_offsets(np.fromiter(map(len, blocks_by_page), int))
        blocks = list(chain.from_iterable(blocks_by_page))
        embeddings = np.concatenate(
            [labeller.embed(batch) for batch in _iter_feature_batches(blocks)]
        )
        main_indices = np.flatnonzero(labeller.logits(embeddings, offsets) > 0)
        main_offsets = np.searchsorted(main_indices, offsets)
        lines = to_lists(
            pa.array([blocks[i].text for i in main_indices], pa.string()), main_offsets
        )
        return [pc.binary_join(lines, "\n"), np.diff(offsets), np.diff(main_offsets)]

    schema = "text string, n_blocks long, n_main_blocks long"
    return annotate(pages, kernel, schema, sanitize_text("html"), slice_bytes=2 << 20)


def _labels_from_markup(blocks: list[Block]) -> list[bool]:
    """Derive main-content labels from the page's markup; all False if it has no content hints."""
    paths = [block.path for block in blocks]
    paths = [
        0 if p & FURNITURE or p & (HEADER | HEADING) == HEADER else p for p in paths
    ]
    main_flag = ARTICLE if any(path & ARTICLE for path in paths) else CONTENT
    return [bool(path & main_flag) for path in paths]


def _iter_feature_batches(blocks: list[Block]) -> Iterator[np.ndarray]:
    """Yield one feature matrix per batch: path flags, hashed word frequencies and block stats."""
    yield np.empty((0, PATH_FLAGS + _WORD_BUCKETS + _MEASURES), np.float32)
    for start in range(0, len(blocks), _BLOCK_BATCH_SIZE):
        texts, paths, link_densities = zip(*blocks[start : start + _BLOCK_BATCH_SIZE])
        packed = b"".join(path.to_bytes(PATH_FLAGS // 8) for path in paths)
        flags = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(len(texts), -1)
        words = Words.of(pa.array(texts))
        buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).view(np.int64)
        flat_indices = parent_indices(words.offsets) * _WORD_BUCKETS + buckets
        counts = np.bincount(
            flat_indices, minlength=len(texts) * _WORD_BUCKETS
        ).reshape(len(texts), -1)
        term_freqs = counts / (words.counts[:, None] + 10)
        ends_sentence = [text[-1] in ".!?" for text in texts]
        stats = (
            np.log1p(words.counts) / 2,
            link_densities,
            ends_sentence,
            np.ones(len(texts)),
        )
        yield np.hstack([flags, term_freqs, np.column_stack(stats)], dtype=np.float32)


def _fit(
    features: np.ndarray, labels: np.ndarray, page_lengths: np.ndarray, n_steps: int
) -> BiLstm:
    labeller = BiLstm.untrained(features.shape[1], _WIDTH, _STATE)
    optimizer = Adam(labeller.parameters)
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets(page_lengths)
    for step in range(n_steps):
        pages = rng.integers(len(page_lengths), size=_BATCH)
        seq_lengths = np.minimum(page_lengths[pages], _STRETCH)
        rows = concat_ranges(
            offsets[pages] + rng.integers(page_lengths[pages] - seq_lengths + 1),
            seq_lengths,
        )
        batch = (
            features[rows].astype(np.float32),
            lengths_to_offsets(seq_lengths),
            labels[rows],
        )
        optimizer.step(labeller.gradients(*batch), rate=0.02 * (1 - step / n_steps))
    return labeller
