"""Main text extraction from web pages using a tree-structured CRF over the DOM.

Each node is scored from its own features, and parent-child potentials propagate those scores
through the tree. A short line among paragraphs is therefore kept, while a long one among menus is
dropped. All weights are initialized to zero and learned from labelled pages.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, xxhash64

from sshsift.llm.dom import HEADING_TAGS, Node, Page, parse_page
from sshsift.llm.fitting import (
    LOCAL_SAMPLE_BYTES,
    Objective,
    bounded_sample,
    minimize,
    with_l2_penalty,
    build_total_loss,
)
from sshsift.llm.frames import with_struct_fields
from sshsift.llm.page_composer import compose_page
from sshsift.llm.page_features import FEATURE_COUNT, Outline, is_landmark
from sshsift.llm.tree_crf import Forest, TreeCrf, crf_loss
from sshsift.llm.workers import ship_library, make_text_udf
from sshsift.sources.scratch import materialize

BLOCK_SEPARATOR = "\n\n"
# Each node is boilerplate, article content, or a frame (an element that wraps the article).
STATES = BOILERPLATE, CONTENT, FRAME = range(3)


def train_extractor(
    pages: DataFrame,
    label: str | None = None,
    max_sampled_pages: int = 500,
    composed_pages: int = 1500,
    l2: float = 0.3,
    iterations: int = 80,
    local_bytes: int = LOCAL_SAMPLE_BYTES,
) -> TreeCrf:
    """Train on up to `max_sampled_pages` distinct pages plus `composed_pages` synthetic pages.

    `label` names a column of ground-truth main text, with blocks separated by blank lines. If it
    is omitted, labels are inferred from semantic markup: text outside the article element is
    boilerplate, and the opening paragraphs inside it are content. That markup is stripped before
    training. Pages without labels are skipped. If the examples exceed `local_bytes`, they stay on
    the executors; the resulting model is the same.
    """
    spark = pages.sparkSession
    ground_truth = col(label) if label else lit(None).cast("string")
    rows = pages.select(
        make_valid_utf8("html").alias("html"), ground_truth.alias("truth")
    )
    rows = rows.dropna() if label else rows
    rows = rows.withColumn("lot", xxhash64("html", "truth"))
    sampled_hashes = broadcast(bounded_sample(rows.select("lot"), max_sampled_pages))
    sample = rows.join(sampled_hashes, "lot", "left_semi").distinct()
    ship_library(spark)
    synthetic = spark.range(composed_pages).mapInArrow(
        _generate_synthetic_examples, "example binary"
    )
    examples = sample.mapInArrow(_build_sampled_examples, synthetic.schema).union(
        synthetic
    )
    loss = build_total_loss(
        materialize(examples, "labelled-pages"), _build_objective, local_bytes
    )
    initial_weights = np.zeros((FEATURE_COUNT + len(STATES)) * len(STATES))
    return TreeCrf.at(
        minimize(with_l2_penalty(loss, l2), initial_weights, iterations), len(STATES)
    )


def extract_main_text(
    pages: DataFrame, model: TreeCrf, threshold: float = 0.5
) -> DataFrame:
    """Add a `text` column with all `html` blocks whose content probability is at least `threshold`.

    Blocks keep their order and are separated by a blank line. Within a block, character references
    are decoded and whitespace is collapsed. Null or empty HTML, or a page with no article, yields
    an empty string. Malformed markup is parsed on a best-effort basis. Duplicate rows and other
    columns are preserved, except that an existing `text` column is replaced. Empty input yields
    empty output. No shuffle is required.
    """
    extract = partial(main_texts, model, threshold)
    return with_struct_fields(
        pages, make_text_udf(pages.sparkSession, extract, "text string")("html")
    )


def main_texts(
    model: TreeCrf, threshold: float, htmls: list[str]
) -> dict[str, list[str]]:
    pages = list(map(parse_page, htmls))
    marginals = model.marginals(Forest.of([Outline(page).tree() for page in pages]))
    predictions = iter((marginals.nodes[:, CONTENT] >= threshold).tolist())
    texts = []
    for page in pages:
        is_content = [next(predictions) for _ in page.nodes]
        blocks = (
            _text_without_inline(
                page.nodes[run_id],
                [page.nodes[i] for i in inline_ids if not is_content[i]],
            )
            for run_id, inline_ids in _runs(page).items()
            if is_content[run_id]
        )
        texts.append(BLOCK_SEPARATOR.join(filter(None, blocks)))
    return {"text": texts}


def _runs(page: Page) -> dict[int, list[int]]:
    """Map each text run's node index to those of its named inline elements, in document order."""
    runs: dict[int, list[int]] = {}
    for node_id, node in enumerate(page.nodes):
        if node.text:
            runs[node_id] = []
        elif node.stretch:
            runs[node.parent].append(node_id)
    return runs


def _text_without_inline(run: Node, inline_nodes: Sequence[Node]) -> str:
    if not inline_nodes:
        return run.text
    segments, offset = [], 0
    for node in inline_nodes:
        segments.append(run.written[offset : node.stretch.start])
        offset = max(offset, node.stretch.stop)
    return " ".join(" ".join([*segments, run.written[offset:]]).split())


def _generate_synthetic_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for seed in (seed for batch in batches for seed in batch["id"].to_pylist()):
        html, blocks = compose_page(seed)
        page = parse_page(html)
        yield pa.record_batch(
            {
                "example": [
                    _serialize_example(page, _labels_from_text(page, set(blocks)))
                ]
            }
        )


def _build_sampled_examples(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        page = parse_page(row["html"] or "")
        if row["truth"] is None:
            labels = _labels_from_markup(page)
            page = _strip_semantic_markup(page)
        else:
            blocks = {
                " ".join(block.split()) for block in row["truth"].split(BLOCK_SEPARATOR)
            }
            labels = _labels_from_text(page, blocks)
        if labels:
            yield pa.record_batch({"example": [_serialize_example(page, labels)]})


def _labels_from_text(page: Page, blocks: Collection[str]) -> dict[int, bool]:
    """Label a run as content if it matches a block as is, or without one or all inline elements."""
    labels = {}
    for run_id, inline_ids in _runs(page).items():
        labels |= dict.fromkeys([run_id, *inline_ids], False)
        for excluded in ([], inline_ids, *([inline_id] for inline_id in inline_ids)):
            if (
                text := _text_without_inline(
                    page.nodes[run_id], [page.nodes[i] for i in excluded]
                )
            ) and text in blocks:
                labels |= {
                    node_id: node_id not in excluded
                    for node_id in (run_id, *inline_ids)
                }
                break
    return labels


def _labels_from_markup(page: Page) -> dict[int, bool]:
    """Label runs outside the headline's landmark as boilerplate and its opening runs as content."""
    nodes = page.nodes
    article_id = headline_id = Outline(page).headline
    while article_id > 0 and not is_landmark(nodes[article_id]):
        article_id = nodes[article_id].parent
    if article_id <= 0:
        return {}
    subtree_ids = {article_id}
    labels = {headline_id: True}
    is_opening = True
    for node_id, node in enumerate(nodes):
        if node.parent in subtree_ids:
            subtree_ids.add(node_id)
        if node.text and node_id not in subtree_ids:
            labels[node_id] = False
        elif node.text and node_id > headline_id:
            element = nodes[node.parent]
            is_opening &= node.tag not in HEADING_TAGS
            if is_opening and (element.parent, element.tag, element.names) == (
                article_id,
                "p",
                "",
            ):
                labels[node_id] = True
    return labels


def _strip_semantic_markup(page: Page) -> Page:
    def strip_landmark(node: Node) -> Node:
        return replace(node, tag="div", names="") if is_landmark(node) else node

    return Page(page.title, list(map(strip_landmark, page.nodes)))


def _serialize_example(page: Page, labels: dict[int, bool]) -> bytes:
    """Serialize the labelled nodes and their ancestors, with their states and features.

    An element that contains content is CONTENT, or FRAME if a single child element contains all of
    the page's content.
    """
    parents = [node.parent for node in page.nodes]
    is_labelled = [node_id in labels for node_id in range(len(parents))]
    content_counts = [
        int(labels.get(i, False) and bool(node.text))
        for i, node in enumerate(page.nodes)
    ]
    states = np.array(
        [CONTENT if labels.get(i) else BOILERPLATE for i in range(len(parents))]
    )
    total_content = sum(content_counts)
    for node_id in range(len(parents) - 1, 0, -1):
        parent_id = parents[node_id]
        is_labelled[parent_id] |= is_labelled[node_id]
        content_counts[parent_id] += content_counts[node_id]
        if content_counts[node_id]:
            has_all_content = (
                content_counts[node_id] == total_content
                and not page.nodes[node_id].text
            )
            states[parent_id] = FRAME if has_all_content else CONTENT
    tree = Outline(page).tree().pruned(np.array(is_labelled))
    columns = (
        tree.parents,
        tree.depths,
        tree.feature_counts,
        states[is_labelled],
        tree.features,
    )
    return np.concatenate([[len(tree.parents)], *columns], dtype=np.int32).tobytes()


def _build_objective(examples: list[bytes]) -> Objective:
    trees, states = [], []
    for values in (np.frombuffer(example, np.int32) for example in examples):
        *columns, tree_states, features = np.split(
            values[1:], values[0] * np.arange(1, 5)
        )
        trees.append(Forest(*columns, features))
        states.append(tree_states)
    return crf_loss(Forest.of(trees), np.concatenate(states), len(STATES))
