import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from carelake.llm import queries
from carelake.llm.components import connected_components
from carelake.llm.jaccard_join import (
    JaccardJoin,
    posterior_above_threshold,
    build_pruning_schedule,
)
from carelake.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    LONG_TEXT,
    brute_force_components,
    documents,
    generate_text,
)
from tests.support import assert_rows, data_folder


def expected_components(rows: list[tuple]) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        words = (text or "").lower().encode().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words}

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 5 * overlap >= 4 * (len(left) + len(right) - overlap)

    return brute_force_components(
        [(doc_id, get_shingles(text)) for doc_id, text in rows], is_similar
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("block_texts", [16, 1024])
def test_links_and_components_match_brute_force(spark, block_texts):
    rng = random.Random(0)
    original, passage, chained_text = (generate_text(rng, 150) for _ in range(3))
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(120)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 120))}" for _ in range(60)]
    texts += [
        chained_text := apply_random_edits(rng, chained_text, 2) for _ in range(25)
    ]
    # The first two share four of five shingles, which is exactly the Jaccard threshold.
    texts += [
        "a b c d e f g h",
        "a b c d e f g h i",
        "Too Short",
        "too\tshort",
        "short too",
        f"{LONG_TEXT} more",
        "",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    components_df = JaccardJoin(block_texts=block_texts).classify(
        documents(spark, rows)
    )
    assert_rows(
        components_df,
        "*",
        *((*row, row[0] == row[2]) for row in expected_components(rows)),
    )


def test_texts_sharing_only_a_passage_are_not_tiled_together(spark, monkeypatch):
    tile_row_counts = []
    original_link = JaccardJoin._link
    monkeypatch.setattr(
        JaccardJoin,
        "_link",
        lambda *args: tile_row_counts.append(args[-1].count()) or original_link(*args),
    )
    rng = random.Random(4)
    passage = generate_text(rng, 100)
    texts = [f"{passage} {generate_text(rng, 50)}" for _ in range(900)]
    rows = list(
        enumerate([*texts, *(apply_random_edits(rng, text, 2) for text in texts[:100])])
    )
    components_df = JaccardJoin(block_texts=4).classify(documents(spark, rows))
    assert_rows(
        components_df, "doc_id n_links component_id", *expected_components(rows)
    )
    # A single candidate group containing all texts would replicate each text to 250 tiles.
    assert sum(tile_row_counts) < 2 * len(rows)


def test_keeps_exactly_one_row_per_component(spark):
    text = generate_text(random.Random(1), 100)
    rows = [
        (7, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (None, text),
        (5, "alone"),
        (6, None),
        (6, None),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = JaccardJoin().keep_one_per_class(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df,
        "doc_id text",
        (3, f"{text} more"),
        (5, "alone"),
        (6, None),
        (6, None),
    )


def test_keeps_first_row_when_components_span_many_blocks(spark):
    rng = random.Random(3)
    originals = [generate_text(rng, 150), generate_text(rng, 90)]
    rows = list(
        enumerate(
            apply_random_edits(rng, original, rng.randint(0, 5))
            for original in originals * 70
        )
    )
    deduplicated_df = JaccardJoin(block_texts=8).keep_one_per_class(
        documents(spark, rows)
    )
    assert_rows(
        deduplicated_df,
        "doc_id",
        *{(component_id,) for _, _, component_id in expected_components(rows)},
    )


def test_posterior_matches_normalized_likelihood_tail():
    similarity = np.linspace(0, 1, 200_001)
    likelihood = similarity**21 * (1 - similarity) ** 11
    assert posterior_above_threshold(0.8, 21, 32) == pytest.approx(
        likelihood[160_000:].sum() / likelihood.sum(), rel=1e-3
    )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    join = JaccardJoin()
    schedule = build_pruning_schedule(
        join.threshold,
        join.tolerance,
        join.bands * join.band_values,
        join.values_per_round,
    )

    def survival_probability(similarity: float) -> float:
        match_count_probs = np.ones(1)
        for _, min_matches in schedule:
            for _ in range(join.values_per_round):
                match_count_probs = np.convolve(
                    match_count_probs, [1 - similarity, similarity]
                )
            match_count_probs[:min_matches] = 0
        return match_count_probs.sum()

    assert survival_probability(0.8) > 1 - 1e-4 and survival_probability(0.5) < 1e-3


def test_connected_components_on_long_chain_and_large_star(spark):
    chain = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
    ]
    components_df = connected_components(
        create_small_dataframe(spark, edges, "a long, b long"), "a", "b"
    )
    assert_rows(
        components_df,
        "*",
        *((node, 0) for node in chain),
        *((node, 100) for node in (*range(100, 400), 999)),
    )


def test_query_matches_brute_force_on_sample_data(spark):
    table = pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")
    expected = expected_components(
        list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    assert any(n_links for _, n_links, _ in expected)
    result_df = queries.near_duplicate_documents(spark, data_folder("sf0.001"))
    assert_rows(result_df, "doc_id n_links component_id", *expected)
