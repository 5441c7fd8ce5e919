"""Data augmentation that replaces names in annotated texts, so that a tagger learns from context.

An annotated corpus has regularities that other text lacks. If all its organisations end in a word like "Bank" and its
places are single words, a tagger learns that any two unknown words are a person. The augmented copies replace annotated
names with synthetic ones generated from their label's templates, and keep the labels and the rest of the text (mention
replacement; Dai and Adel, 2020).
"""

import random
import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.runtime import register_pickle_by_value

NameTemplates = Mapping[str, Sequence[str]]

# Name templates per label. Each placeholder is a synthetic name, an acronym, or a capitalised ordinary word.
NAME_TEMPLATES: NameTemplates = {
    "ORG": ("name", "name name", "word word", "name word", "acronym"),
    "GPE": ("name", "name name", "word name"),
}

_VOWELS = "aeiou"
_CONSONANTS = "bcdfghjklmnprstvwz"
_LOWERCASE_WORD_PATTERN = re.compile(r"\b[a-z]{4,}\b")


def _generate_word(kind: str, vocabulary: Sequence[str], rng: random.Random) -> str:
    if kind == "acronym":
        return "".join(rng.choices(_VOWELS + _CONSONANTS, k=rng.randint(3, 6))).upper()
    if kind == "word" and vocabulary:
        return rng.choice(vocabulary).title()
    start = rng.randrange(2)
    length = rng.randint(4, 8)
    return "".join(
        rng.choice(_VOWELS if i % 2 else _CONSONANTS)
        for i in range(start, start + length)
    ).title()


def _swap_names(
    text: str, annotations: Sequence[dict], shapes: NameTemplates, seed: int
) -> dict:
    """Return a copy of one text with each name replaced consistently. On overlap the earliest, then longest, wins."""
    rng = random.Random(f"{seed} {text}")
    vocabulary = _LOWERCASE_WORD_PATTERN.findall(text)
    replacements = {}
    parts = []
    new_annotations = []
    cursor = 0
    shift = 0
    for annotation in sorted(
        annotations, key=lambda span: (span["start"], -span["length"], span["label"])
    ):
        start, label = annotation["start"] - 1, annotation["label"]
        if start < cursor:
            continue
        name = text[start : start + annotation["length"]]
        if label in shapes:
            words = [
                _generate_word(kind, vocabulary, rng)
                for kind in rng.choice(shapes[label]).split()
            ]
            name = replacements.setdefault((name, label), " ".join(words))
        parts += [text[cursor:start], name]
        new_annotations.append(
            {"start": annotation["start"] + shift, "length": len(name), "label": label}
        )
        cursor = start + annotation["length"]
        shift = shift + len(name) - annotation["length"]
    return {"text": "".join([*parts, text[cursor:]]), "marks": new_annotations}


def _augment_batches(
    shapes: NameTemplates, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [
            _swap_names(row["text"], row["marks"], shapes, seed)
            for row in batch.to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(rows, batch.schema)


def swapped_copies(
    marked: DataFrame, shapes: NameTemplates = NAME_TEMPLATES, seed: int = 0
) -> DataFrame:
    """Return augmented `text` and `marks` for each `clean_annotations` row with a mention whose label is in `shapes`.

    Each copy depends only on its text, its annotations and the seed, so duplicates stay identical. Needs no shuffle.
    """
    eligible = marked.where(
        F.exists("marks", lambda annotation: annotation["label"].isin(list(shapes)))
    )
    valid_texts = eligible.select(F.make_valid_utf8("text").alias("text"), "marks")
    return valid_texts.mapInArrow(
        partial(_augment_batches, shapes, seed), valid_texts.schema
    )


register_pickle_by_value(__name__)
