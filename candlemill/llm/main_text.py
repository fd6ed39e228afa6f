"""Extract the main text of web pages with a recurrent block labeller (based on Leonhardt, Anand and Khosla, 2020).

Each page is represented as a sequence of leaf blocks. A bidirectional LSTM takes their tag paths and hashed words as
features and classifies each block as main text or boilerplate, using the whole page as context.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm import lstm
from candlemill.llm.arrays import sizes_to_offsets, concat_ranges
from candlemill.llm.html_blocks import (
    NUM_BLOCK_FEATURES,
    Block,
    BlockParser,
    encode_blocks,
)
from candlemill.llm.learning import Weights, minimize_with_adam
from candlemill.llm.page_layouts import SyntheticPageGenerator
from candlemill.llm.tasks import map_texts

Example = tuple[list[Block], list[bool]]

_BATCH_PAGES = 32
_PLACEHOLDER_TEXT = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore."


@dataclass(frozen=True)
class BlockLabeller:
    """Extracts a page's main text blocks in document order, separated by blank lines.

    Character references are decoded and whitespace within a block is collapsed to a single space. Null pages, empty
    pages and pages without an article produce an empty string. Page length is limited only by a task's memory.
    """

    weights: Weights

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 200,
        max_page_bytes: int = 200_000,
        composed: int = 1500,
    ) -> Self:
        """Train on an unlabelled crawl, sampling up to ``max_pages`` pages of at most ``max_page_bytes`` each.

        Labels are derived from the ``<article>`` element where present. The sampled paragraphs are also used to
        generate ``composed`` synthetic pages, most with fewer markup cues, so the model generalizes to such pages.
        """
        eligible_pages = pages.select("html").filter(
            f"octet_length(html) <= {max_page_bytes}"
        )
        sample = (
            eligible_pages.orderBy(F.xxhash64("html"))
            .limit(max_pages)
            .toArrow()["html"]
            .unique()
            .to_pylist()
        )
        parsed_pages = list(map(BlockParser().read, sample))
        labelled_examples = [
            (blocks, labels)
            for blocks in parsed_pages
            if any(labels := [block.in_article for block in blocks])
        ]
        paragraphs = [
            block.text
            for blocks in parsed_pages
            for block in blocks
            if block.element.tag == "p"
        ]
        generator = SyntheticPageGenerator(
            paragraphs
            + [" ".join([_PLACEHOLDER_TEXT] * repeats) for repeats in range(1, 6)]
        )
        return cls.from_examples(
            labelled_examples + [generator.example() for _ in range(composed)]
        )

    @classmethod
    def from_examples(cls, examples: Sequence[Example], steps: int = 400) -> Self:
        """Train on pages with labelled blocks. Pages are batched by similar length to reduce LSTM time steps."""
        examples = sorted(
            (example for example in examples if example[0]),
            key=lambda example: len(example[0]),
        )
        features = encode_blocks([blocks for blocks, _ in examples])
        targets = np.concatenate([labels for _, labels in examples]).astype(np.float32)
        lengths = np.array([len(blocks) for blocks, _ in examples])
        offsets = sizes_to_offsets(lengths)
        rng = np.random.default_rng(0)

        def compute_batch_gradients(weights: Weights) -> Weights:
            window_idx = rng.integers(8 * _BATCH_PAGES, size=_BATCH_PAGES)
            page_idx = (rng.integers(len(examples)) + window_idx) % len(examples)
            row_idx = concat_ranges(offsets[page_idx], lengths[page_idx])
            return lstm.compute_gradients(
                weights, features[row_idx], lengths[page_idx], targets[row_idx]
            )

        return cls(
            minimize_with_adam(
                lstm.init_weights(rng, NUM_BLOCK_FEATURES),
                compute_batch_gradients,
                steps,
                rate=0.02,
            )
        )

    def main_text(self, column: str = "html") -> Column:
        """Return a column with the main text of each page. Does not require a shuffle."""
        return map_texts(column, self.extract, "string")

    def extract(self, html: pa.Array) -> pa.Array:
        """Extract the main text from a batch of HTML pages."""
        pages = list(map(BlockParser().read, html.to_pylist()))
        main_blocks = (
            compress(blocks, labels)
            for blocks, labels in zip(pages, self.label(pages), strict=True)
        )
        return pa.array(
            ["\n\n".join(block.text for block in blocks) for blocks in main_blocks],
            pa.string(),
        )

    def label(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main text blocks for each page."""
        lengths = np.array([len(blocks) for blocks in pages])
        probabilities = lstm.forward(
            self.weights, encode_blocks(pages), lengths
        ).probabilities
        return np.split(probabilities >= 0.5, np.cumsum(lengths)[:-1])
