"""The main text of web pages: boosted trees judge every block, a tree-wide decision keeps the verdicts consistent."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quay.llm.boosting import Trees, fit_trees
from quay.llm.dom import Blocks, page_features
from quay.llm.page_layouts import MARK, training_pages

TRAINING_PAGES = 1_200
#: Pages judged at a time within a task.
PAGES_AT_ONCE = 200
BETWEEN_BLOCKS = "\n\n"


def holds_main_text(page: Blocks) -> np.ndarray:
    """For a training page: whether each node is marked text or contains some."""
    marked = np.array([t.startswith(MARK) for t in page.texts])
    for node in range(len(marked) - 1, 0, -1):
        marked[page.parent[node]] |= marked[node]
    return marked


@cache
def train_judge(n_pages: int = TRAINING_PAGES) -> Trees:
    """Trees that tell nodes with main text from others, fitted once per process on made-up layouts."""
    pages = [Blocks(html) for html in training_pages(n_pages)]
    return fit_trees(page_features(pages), np.concatenate([holds_main_text(p) for p in pages]).astype(float))


def chosen_texts(page: Blocks, log_odds: np.ndarray) -> list[str]:
    """Texts of the most likely consistent choice, in page order.

    A node that is left out takes all below it along; below a kept one each
    child is decided anew. The page itself is kept.
    """
    keep = -np.logaddexp(0, -log_odds)
    drop = -np.logaddexp(0, log_odds)
    keep, drop, parent = keep.tolist(), drop.tolist(), page.parent
    for node in range(len(parent) - 1, 0, -1):
        keep[parent[node]] += max(keep[node], drop[node])
        drop[parent[node]] += drop[node]
    kept, texts = [True] * len(parent), []
    for node in range(1, len(parent)):
        kept[node] = kept[parent[node]] and keep[node] > drop[node]
        if kept[node] and page.texts[node]:
            texts.append(page.texts[node])
    return texts


def main_texts(htmls: list[str | None], judge: Trees) -> list[str]:
    pages = [Blocks(html or "") for html in htmls]
    log_odds = judge.log_odds(page_features(pages))
    ends = np.cumsum([len(p.parent) for p in pages])
    return [BETWEEN_BLOCKS.join(chosen_texts(p, log_odds[end - len(p.parent):end])) for p, end in zip(pages, ends)]


def _extract_batches(batches: Iterator[pa.RecordBatch], judge: Trees) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            part = batch.slice(start, PAGES_AT_ONCE)
            yield pa.record_batch([part.column("row"), pa.array(main_texts(part.column("html").to_pylist(), judge), pa.string())], ["row", "text"])


def extract_main_text(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` and ``text``, the page's article without menus, notices, adverts, comments and markup.

    Blocks are joined by an empty line; white space within a block becomes one
    space. A null or empty page, or one without an article, gives an empty
    text. Each row gives one row, and other columns are ignored.
    """
    rows = pages.select(F.struct(*keep).alias("row"), F.col(html_col).alias("html"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string"
    return rows.mapInArrow(partial(_extract_batches, judge=train_judge()), schema).select("row.*", "text")
