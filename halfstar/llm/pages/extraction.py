"""Extract article text from crawled pages in a map-only transformation."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from halfstar.llm.blocks import map_text
from halfstar.llm.pages.density import extract_main_blocks
from halfstar.llm.pages.dom import parse_blocks


def extract_main_text(html: Column | str) -> Column:
    """The article without menus, headers, footers, sidebars, notices, adverts, forms, scripts and comments.

    Character references are decoded, white space within a block becomes one space, and the blocks are joined in page
    order by an empty line. All of a page is read, however long or deeply nested. A page that is null, empty or
    nothing but furniture gives an empty text.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                "\n\n".join(extract_main_blocks(parse_blocks(page)))
                for page in pages.to_pylist()
            ],
            pa.string(),
        )

    return map_text(html, extract_batch, "string")


def extract_articles(pages: DataFrame) -> DataFrame:
    """Map every (page_id, url, html) row to (page_id, url, text), regardless of its ID or URL, without a shuffle."""
    return pages.select("page_id", "url", extract_main_text("html").alias("text"))
