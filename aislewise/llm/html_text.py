"""Extract the visible text of web pages, laid out as a text browser would render it."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from aislewise.llm.frames import with_kernel_columns
from aislewise.llm.kernels.html_layout import render
from aislewise.llm.kernels.html_tree import parse


def render_pages(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of ``html``, including navigation and footers. Does not shuffle.

    Omitted tags are inferred, as in a browser. The output excludes scripts, styles, comments, the title, templates,
    collapsed ``details`` and anything hidden by the ``hidden`` attribute, an inline style or a simple rule in an
    earlier ``style`` element. Paragraphs are separated by a blank line, list items get bullets or numbers and are
    indented by depth, preformatted text keeps its whitespace, buttons and form fields render as their labels, and
    table cells are padded into columns.

    All rows are preserved, including duplicates; empty input gives empty output. An existing ``text`` column is
    replaced. Null or empty ``html`` gives an empty string, and pages are never truncated. Malformed markup never raises
    an error, and elements nested more than 128 levels deep become siblings.
    """

    def render_batch(html: pa.Array) -> dict[str, list[str]]:
        return {"text": [render(parse(page or "")) for page in html.to_pylist()]}

    return with_kernel_columns(pages, "text string", render_batch, "html")
