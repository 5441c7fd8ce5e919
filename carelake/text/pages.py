"""Getting the running text out of stored web pages, which are rarely well-formed."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.columns import ColumnOrName
from carelake.runtime import register_pickle_by_value
from carelake.text.markup import (
    ATTRIBUTES,
    COMMENT,
    DECLARATION,
    NAME_END,
    TAG_NAME,
    decode_references,
    raw_text_element,
    tag,
)

# Every pass consumes whole tags, so that nothing inside a quoted attribute is taken for markup.
_TAG = f"{tag(f'/?{TAG_NAME}')}|{DECLARATION}"
_HIDDEN_OR_TAG = (
    f"{COMMENT}|{raw_text_element('script')}|{raw_text_element('style')}|({_TAG})"
)
_PARAGRAPH_END = f"<(?i:/?p|/article|/div|/section|/body|/html){NAME_END}"
_PARAGRAPH_OR_TAG = f"{tag('p')}((?:[^<]++|(?!{_PARAGRAPH_END})(?:{_TAG}|<))*+)|{_TAG}"
# A tag that is never closed is taken for text, all of it at once.
_TAG_OR_UNCLOSED_TAIL = (
    f"</?{TAG_NAME}{ATTRIBUTES}>|<[!?/][^>]*+>|(<[!?/a-zA-Z](?s:.*+))"
)

# The commonest character references. The ampersand comes last, so that nothing is decoded twice.
_COMMON_REFERENCES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&#39;": "'",
    "&#x27;": "'",
    "&nbsp;": "\xa0",
    "&amp;": "&",
}
_RARE_REFERENCE = f"(?=&[#a-zA-Z])(?!{'|'.join(_COMMON_REFERENCES)})"


def _unescape(texts: pa.Array) -> pa.Array:
    return pa.array(
        [text and decode_references(text) for text in texts.to_pylist()], pa.string()
    )


def _decoded(text: Column) -> Column:
    """Only a text with a rare reference leaves the JVM, for a decoder that knows all of HTML's."""
    fully_decoded = F.arrow_udf(_unescape, "string")(
        F.when(text.contains("&") & text.rlike(_RARE_REFERENCE), text)
    )
    for reference, character in _COMMON_REFERENCES.items():
        text = F.replace(text, F.lit(reference), F.lit(character))
    return F.coalesce(fully_decoded, text)


def extract_paragraph_texts(pages: DataFrame) -> DataFrame:
    """Per page, the `text` of its paragraphs, joined by spaces.

    Comments, scripts and styles go first. A paragraph that is never closed ends at the next paragraph or at the end
    of its block. Other tags vanish, and character entities are decoded once. Time is linear in the page's length.
    """
    visible = F.regexp_replace(
        F.coalesce("html", F.lit("")), f"(?=<)(?:{_HIDDEN_OR_TAG})", "$1"
    )
    paragraphs = F.array_remove(
        F.regexp_extract_all(visible, F.lit(_PARAGRAPH_OR_TAG), 1), ""
    )
    untagged = F.transform(
        paragraphs,
        lambda paragraph: F.regexp_replace(
            paragraph, f"(?=<)(?:{_TAG_OR_UNCLOSED_TAIL})", "$1"
        ),
    )
    escaped = pages.select("page_id", F.array_join(untagged, " ").alias("text"))
    return escaped.withColumn("text", _decoded(F.col("text")))


def take_first_words(text: ColumnOrName, limit: int | None) -> Column:
    """The text's runs between Unicode white space: the first `limit`, or all."""
    runs = F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)
    return runs if limit is None else F.slice(runs, 1, limit)


def extract_page_excerpts(pages: DataFrame, word_limit: int | None) -> DataFrame:
    """Per page, the first `word_limit` words of its paragraphs, single-spaced, and their number."""
    opening = extract_paragraph_texts(pages).withColumn(
        "words", take_first_words("text", word_limit)
    )
    excerpt = F.array_join("words", " ").alias("paragraph_text")
    return opening.select("page_id", excerpt, F.size("words").alias("n_words"))


register_pickle_by_value(__name__)
