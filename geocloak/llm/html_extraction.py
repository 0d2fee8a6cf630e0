"""Main-text extraction from web pages, using a graphical model over each page's DOM tree.

Every element and text block is classified as main content or boilerplate. Node potentials use features of the node
itself: its tag, its name hints, its descendant text and its position among its siblings. No feature describes its
ancestors. Their evidence propagates only through parent-child potentials, so a one-word paragraph inside an article
is kept and a long notice outside it is dropped. A block is kept if its marginal probability is above 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import batched, chain, compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geocloak.llm.arrays import lengths_to_offsets
from geocloak.llm.page_layouts import BLOCK_SEPARATOR, composed_page
from geocloak.llm.page_trees import TAG_GROUPS, PageTree, parse_page
from geocloak.llm.tables import sample_n_rows, sanitize_text
from geocloak.llm.texts import iter_text_slices
from geocloak.llm.tree_model import TreeExamples, Forest, TreeModel, fit_tree_model

_PAGES_PER_STEP = 100
_TAG_GROUP_IDS = {
    tag: group_id for group_id, tags in enumerate(TAG_GROUPS.values()) for tag in tags
}


def extract_main_text(html: Column | str, model: TreeModel) -> Column:
    """Return a page's main-content blocks in document order, joined by BLOCK_SEPARATOR.

    The result depends only on the page: duplicate rows get identical text, empty input gives empty output, and other
    columns are ignored. Null, empty and all-boilerplate pages yield an empty string. A block with a marginal of exactly
    0.5 is dropped. Pages may have any size and depth, and malformed markup is parsed roughly as a browser would.
    """
    return _select_blocks(html, lambda page_batch: page_batch.content(model))


def extract_article_text(html: Column | str) -> Column:
    """Return the text of a page's `article` element, if there is exactly one and it has only plain text elements.

    Such pages provide their own training labels. All other pages yield an empty string.
    """
    return _select_blocks(html, PageBatch.declared_content)


def sample_training_pages(pages: DataFrame, max_pages: int = 200) -> DataFrame:
    """Return a deterministic sample of up to `max_pages` rows, regardless of page size."""
    return sample_n_rows(pages, max_pages, "pages")


def fit_extractor(labelled_pages: DataFrame, n_composed: int = 2000) -> TreeModel:
    """Train on pages (`html`) labelled with their main `text`, plus `n_composed` synthetic pages with random layouts.

    Both datasets are weighted equally. Pages without main text are skipped. For the rest, about 50 values per node
    are collected to the driver, so sample the input with `sample_training_pages` first.
    """

    def featurize(batches):
        for row in chain.from_iterable(batch.to_pylist() for batch in batches):
            forest, features, kinds, states = PageBatch(
                [parse_page(row["html"])]
            ).examples([row["text"]])
            nodes = {
                "parents": forest.parents,
                "depths": forest.depths,
                "kinds": kinds,
                "states": states.astype(int),
            }
            yield pa.RecordBatch.from_pylist(
                [{"order": row["order"], "features": features.ravel()} | nodes]
            )

    pages = labelled_pages.filter("text != ''").select(
        sanitize_text("html").alias("html"), "text"
    )
    array_fields = ", ".join(
        f"{name} array<bigint>" for name in ("parents", "depths", "kinds", "states")
    )
    schema = f"order long, features array<float>, {array_fields}"
    # Sort deterministically so the fitted weights do not depend on partitioning.
    examples = (
        pages.withColumn("order", F.xxhash64("html"))
        .mapInArrow(featurize, schema)
        .toArrow()
        .sort_by("order")
    )
    synthetic_batches = (
        zip(*map(composed_page, seeds))
        for seeds in batched(range(n_composed), _PAGES_PER_STEP)
    )
    return fit_tree_model(
        [
            PageBatch(list(map(parse_page, htmls))).examples(texts)
            for htmls, texts in synthetic_batches
        ],
        [
            _concat_examples(batch)
            for batch in examples.combine_chunks().to_batches(_PAGES_PER_STEP)
            if batch.num_rows
        ],
    )


def _concat_examples(pages: pa.RecordBatch) -> TreeExamples:
    features, parents, depths, kinds, states = (
        column.flatten().to_numpy() for column in pages.columns[1:]
    )
    forest = _forest(parents, depths, pages["parents"].value_lengths().to_numpy())
    return TreeExamples(forest, features.reshape(len(parents), -1), kinds, states)


def _forest(parents: np.ndarray, depths: np.ndarray, sizes: np.ndarray) -> Forest:
    return Forest(parents + np.repeat(lengths_to_offsets(sizes)[:-1], sizes), depths)


def _select_blocks(
    html: Column | str, is_content: Callable[[PageBatch], np.ndarray]
) -> Column:
    @F.arrow_udf("string")
    def main_text(htmls: pa.Array) -> pa.Array:
        texts = []
        for row_slice in iter_text_slices(htmls):
            page_batch = PageBatch(
                [parse_page(page) for page in htmls[row_slice].to_pylist()]
            )
            texts.append(pa.array(page_batch.join(is_content(page_batch)), pa.string()))
        return pa.concat_arrays(texts)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each reference to its result.
    return main_text.asNondeterministic()(sanitize_text(html))


class PageBatch:
    """The DOM trees of one or more pages, stored as a single forest."""

    def __init__(self, trees: Sequence[PageTree]):
        def concat_field(name):
            return list(chain.from_iterable(getattr(tree, name) for tree in trees))

        self._sizes = np.array([len(tree.parents) for tree in trees])
        self._offsets = lengths_to_offsets(self._sizes)
        self._forest = _forest(
            np.array(concat_field("parents")),
            np.array(concat_field("depths")),
            self._sizes,
        )
        self._texts = concat_field("texts")
        self._hints = np.array(concat_field("hints"))
        self._linked_chars = np.array(concat_field("linked_chars"))
        group_ids = np.array([_TAG_GROUP_IDS[tag] for tag in concat_field("tags")])
        self._is = {
            name: group_ids == group_id for group_id, name in enumerate(TAG_GROUPS)
        }
        # Edges have separate potentials by child type: text block (0), text element (1) or any other element (2).
        self._kinds = np.select(
            [self._is["text"], self._is_any("paragraph", "h1", "heading", "item")],
            [0, 1],
            2,
        )

    def content(self, model: TreeModel) -> np.ndarray:
        return model.marginals(self._forest, self._features(), self._kinds)[0] > 0.5

    def declared_content(self) -> np.ndarray:
        in_article = self._forest.sum_above(self._is["article"]) > 0
        is_plain = (
            (self._kinds < 2) | self._is_any("list", "table", "quote")
        ) & ~self._hints.any(axis=1)
        return in_article & (self._of_page(np.add, in_article & ~is_plain) == 1)

    def join(self, is_content: np.ndarray) -> list[str]:
        mask = (is_content & self._is["text"]).tolist()
        return [
            BLOCK_SEPARATOR.join(compress(self._texts[a:b], mask[a:b]))
            for a, b in pairwise(self._offsets)
        ]

    def examples(self, main_texts: Sequence[str]) -> TreeExamples:
        """Build labelled training examples from each page's main text.

        The positive nodes are the main blocks, their ancestors up to the lowest common ancestor, and any higher
        ancestor that contains only main blocks.
        """
        forest = self._forest
        is_main = np.zeros(len(self._texts), bool)
        for (start, stop), main_text in zip(pairwise(self._offsets), main_texts):
            unmatched_blocks = main_text.split(BLOCK_SEPARATOR)
            for node in reversed(range(start, stop)):
                if unmatched_blocks and self._texts[node] == unmatched_blocks[-1]:
                    is_main[node] = bool(unmatched_blocks.pop())
        n_main = forest.sum_below(is_main)
        is_common_ancestor = (n_main == forest.at_root(n_main)) & ~self._is["text"]
        is_eligible = (forest.sum_below(is_common_ancestor) <= 1) | (
            n_main == forest.sum_below(self._is["text"])
        )
        return TreeExamples(
            forest, self._features(), self._kinds, (n_main > 0) & is_eligible
        )

    def _features(self) -> np.ndarray:
        forest = self._forest
        own_chars = np.fromiter(map(len, self._texts), float)
        chars = forest.sum_below(own_chars)
        link_chars = forest.sum_below(self._linked_chars)
        paragraph_chars = (chars - link_chars) * self._is["paragraph"]
        prose_score = self._of_children(
            paragraph_chars + own_chars * (self._kinds[forest.parents] == 2) / 2
        )
        prose_ratio = prose_score / np.maximum(
            self._of_page(np.maximum, prose_score), 1
        )
        char_counts = [
            link_chars,
            self._of_children(own_chars),
            np.minimum(forest.sum_below(paragraph_chars), chars),
        ]
        size_features = [
            chars / (chars + 30),
            chars / (chars + 600),
            1 / np.maximum(forest.sum_below(self._is["text"]), 1),
        ]
        is_named_article = (self._hints[:, 0] > 0) & (char_counts[-1] > 0)
        landmarks = [
            self._is["article"],
            self._is["main"],
            self._is["h1"],
            is_named_article,
            prose_ratio == 1,
        ]
        columns = [
            *self._is.values(),
            *self._hints.T,
            *(self._hints.T > 0),
            *(count / np.maximum(chars, 1) for count in char_counts),
            *size_features,
            chars / np.maximum(forest.at_root(chars), 1),
            chars - link_chars == forest.at_root(chars - link_chars),
            prose_ratio,
            *chain.from_iterable(map(self._around, landmarks)),
        ]
        return np.array(columns, np.float32).T

    def _around(self, is_landmark: np.ndarray) -> list[np.ndarray]:
        """Return masks for a landmark among a node's descendants, in an earlier sibling, and in a later sibling."""
        counts = self._forest.sum_below(is_landmark)
        containers = np.flatnonzero((counts > 0) & (self._forest.depths > 0))
        node_ids = np.arange(len(counts))
        first = np.full_like(node_ids, len(node_ids))
        last = np.zeros_like(node_ids)
        np.minimum.at(first, self._forest.parents[containers], containers)
        np.maximum.at(last, self._forest.parents[containers], containers)
        return [
            counts > is_landmark,
            first[self._forest.parents] < node_ids,
            last[self._forest.parents] > node_ids,
        ]

    def _is_any(self, *groups: str) -> np.ndarray:
        return np.any([self._is[group] for group in groups], axis=0)

    def _of_children(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self._forest.parents, values, len(values))

    def _of_page(self, reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return np.repeat(
            reducer.reduceat(values.astype(float), self._offsets[:-1]), self._sizes
        )
