import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from carelake.llm import queries
from carelake.llm.hidden_markov import END, HiddenChain, fit_hidden_markov
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import data_folder


def tokens_of(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().lower().split()] + [END]


def base_score(text: str | None, counts: Counter) -> float:
    total = counts.total() + 0.5 * (len(counts) + 1)
    return sum(math.log10((counts[token] + 0.5) / total) for token in tokens_of(text))


def test_emissions_are_normalized_and_scores_match_log_space_forward_algorithm(spark):
    rng = random.Random(1)
    train_rows = [
        (doc_id, generate_text(rng, 40)) for doc_id in range(40)
    ] + EDGE_CASE_ROWS[4:]
    model = fit_hidden_markov(
        documents(spark, train_rows),
        states=3,
        iterations=2,
        own_symbols=6,
        shipped_tokens=30,
    )
    counts = Counter(token for _, text in train_rows for token in tokens_of(text))

    def get_emission_probs(tokens: list[str]) -> np.ndarray:
        symbols, _ = model.common.find(pa.array(tokens))
        token_probs = (
            np.array([counts[token] + 0.5 for token in tokens])
            / model.symbol_weights[symbols]
        )
        return model.chain.emissions[symbols] * token_probs[:, None]

    class_symbols = slice(-model.common.own_symbols)
    unseen_probs = (0.5 / model.symbol_weights[class_symbols]) @ model.chain.emissions[
        class_symbols
    ]
    np.testing.assert_allclose(
        get_emission_probs(list(counts)).sum(0) + unseen_probs, 1
    )

    rows = [*train_rows[:5], (50, generate_text(rng, 60).upper()), *EDGE_CASE_ROWS]
    scored_rows = model.score(documents(spark, rows), keep=("doc_id", "text")).collect()
    assert Counter((row.doc_id, row.text) for row in scored_rows) == Counter(rows)
    for row in scored_rows:
        tokens = tokens_of(row.text)
        first, *rest = np.log(get_emission_probs(tokens))
        forward = np.log(model.chain.start) + first
        for log_emission in rest:
            forward = (
                np.logaddexp.reduce(forward[:, None] + np.log(model.chain.transitions))
                + log_emission
            )
        assert row.score == pytest.approx(
            np.logaddexp.reduce(forward) / math.log(10), rel=1e-9
        )
        assert row.base_score == pytest.approx(base_score(row.text, counts), rel=1e-9)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )


def test_baum_welch_counts_every_symbol_and_increases_likelihood():
    rng = np.random.default_rng(0)
    sequences = [
        (4 * (i % 2) + rng.integers(4, size=1 + i)).astype("<u2") for i in range(60)
    ]
    batch = pa.record_batch([[symbols.tobytes() for symbols in sequences]], ["symbols"])
    chain = HiddenChain.initial(np.ones(8), 2, seed=0)
    likelihoods = []
    for _ in range(6):
        likelihoods.append(chain.log10_likelihoods(batch[0]).sum())
        counts = sum(chain.expected_counts(iter([batch])))
        np.testing.assert_allclose(
            counts[3:].sum(1), np.bincount(np.concatenate(sequences)), rtol=1e-4
        )
        chain = HiddenChain.from_counts(counts)
    assert (np.diff(likelihoods) > -1e-3).all()
    assert likelihoods[-1] / sum(map(len, sequences)) > math.log10(1 / 4.2)


def test_empty_input_produces_uniform_model_and_no_scores(spark):
    model = fit_hidden_markov(documents(spark, []), iterations=1)
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -math.inf < row.score < 0
    assert model.score(documents(spark, [])).collect() == []


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark):
    texts = (
        pq.read_table(f"{data_folder('sf0.01')}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")["text"]
    )
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts.index]
    )
    counts = Counter(token for text in texts[~held_out] for token in tokens_of(text))
    scores = (
        queries.language_model_scores(spark, data_folder("sf0.01"))
        .toPandas()
        .set_index("doc_id")
        .loc[texts.index]
    )
    assert (scores["held_out"] == held_out).all() and (
        scores["train_tokens"] == counts.total()
    ).all()
    np.testing.assert_allclose(
        scores["base_score"], [base_score(text, counts) for text in texts], rtol=1e-10
    )
    totals = scores[held_out].sum()
    assert (totals["score"] - totals["base_score"]) / totals["n_tokens"] > 0.3


def test_supports_large_vocabulary_and_long_tokens_regardless_of_shipped_token_limit(
    spark,
):
    texts = [" ".join(f"w{i}" for i in range(start, 70_000, 50)) for start in range(50)]
    texts.append(" ".join(["é" * 500 + "a", "é" * 500 + "a", "a" + "é" * 500]))
    docs_df = documents(spark, list(enumerate(texts)))
    counts = Counter(sum(map(tokens_of, texts), []))
    model = fit_hidden_markov(
        docs_df,
        states=2,
        iterations=1,
        own_symbols=None,
        shipped_tokens=5,
        min_symbol_count=1,
    )
    assert model.common.own_symbols == len(counts)
    for row in model.score(docs_df).collect():
        assert (
            row.base_score == pytest.approx(base_score(texts[row.doc_id], counts))
            and row.n_known == row.n_tokens
        )
        assert row.score == pytest.approx(row.base_score, rel=0.2)
