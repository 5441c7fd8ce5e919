import random
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from carelake.llm import queries
from carelake.llm.packing import pack_best_fit, pack_by_tokens, pack_documents
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_ranked_bytes import LIBRARY, VOCABULARY
from tests.support import assert_rows, data_folder, rows_of

SCHEMA = "doc_id long, n_tokens long, source string, cluster long"
TEXT_SCHEMA = "doc_id long, text string, source string"
BITS = st.sampled_from([0, 1, 2, 4, 8])


def assert_valid_bins(pieces, capacity: int) -> None:
    for _, bin_pieces in pieces.sort_values("bin_offset").groupby("bin_id"):
        end_offsets = bin_pieces["n_tokens"].cumsum()
        assert (
            bin_pieces["bin_offset"] == end_offsets - bin_pieces["n_tokens"]
        ).all() and end_offsets.max() <= capacity
        assert (
            bin_pieces["source"].dropna().is_unique
            and bin_pieces["cluster"].dropna().is_unique
        )


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), max_size=40))
def test_assigns_each_item_to_tightest_compatible_bin(items):
    bins: list[list[tuple]] = []
    for (size, source, cluster), placement in zip(
        items, pack_best_fit(items, 10), strict=True
    ):
        candidates = [
            (10 - sum(item[0] for item in bin_items), bin_id)
            for bin_id, bin_items in enumerate([*bins, []])
            if not any(item[1] & source or item[2] & cluster for item in bin_items)
        ]
        free_space, bin_id = min(
            candidate for candidate in candidates if candidate[0] >= size
        )
        assert placement == (bin_id, 10 - free_space)
        bins += [[]] * (bin_id == len(bins))
        bins[bin_id].append((size, source, cluster))


def test_splits_long_documents_and_leaves_empty_ones_unassigned(spark):
    rows = [
        (1, 25, "a", 1),
        (2, 10, "a", 2),
        (3, 0, "a", 3),
        (None, None, None, None),
        (4, -1, "a", 4),
    ]
    packed_df = pack_documents(documents(spark, rows, SCHEMA), 10).selectExpr(
        "*", "bin_id IS NOT NULL AS placed"
    )
    pieces = [
        (1, 0, 0, 10, True),
        (1, 1, 10, 10, True),
        (1, 2, 20, 5, True),
        (2, 0, 0, 10, True),
    ]
    empty_pieces = [(doc_id, 0, 0, 0, False) for doc_id in (3, None, 4)]
    assert_rows(
        packed_df, "doc_id piece_no piece_start n_tokens placed", *pieces, *empty_pieces
    )


def test_null_sources_and_clusters_do_not_conflict(spark):
    assert (
        len(
            rows_of(
                pack_documents(documents(spark, [(1, 2, None, None)] * 5, SCHEMA), 10),
                "bin_id",
            )
        )
        == 1
    )


def test_packs_skewed_groups_efficiently_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sources = rng.choices(["hot", *"abcdefgh"], [4, *[1] * 8], k=1500)
    rows = [
        (doc_id, rng.randint(1, 100), source, doc_id)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(7, 30, "copies", -1)] * 500
    docs_df = documents(spark, rows, SCHEMA)
    packed_df = pack_documents(docs_df, 100, shard_pieces=400)
    pieces = packed_df.toPandas()
    assert_valid_bins(pieces, 100)
    assert Counter(zip(pieces["doc_id"], pieces["n_tokens"])) == Counter(
        row[:2] for row in rows
    )
    assert pieces["n_tokens"].sum() >= 0.85 * 100 * pieces["bin_id"].nunique()
    assert rows_of(packed_df) == rows_of(
        pack_documents(docs_df.repartition(3), 100, shard_pieces=400)
    )


def test_multi_cluster_documents_conflict_on_any_shared_cluster(spark):
    rows = [
        (1, 3, None, [1, 2]),
        (2, 2, None, [2, 3]),
        (3, 1, None, [3, None]),
        (4, 1, None, None),
        (5, 1, None, []),
    ]
    packed_df = pack_documents(
        documents(spark, rows, SCHEMA.replace("cluster long", "cluster array<long>")),
        10,
    )
    bin_by_doc = dict(packed_df.select("doc_id", "bin_id").collect())
    assert (
        bin_by_doc[1]
        == bin_by_doc[3]
        == bin_by_doc[4]
        == bin_by_doc[5]
        != bin_by_doc[2]
    )


def test_pack_by_tokens_uses_tokenizer_counts_and_separates_duplicates(spark):
    rows = [
        (*row, None)
        for row in [
            *EDGE_CASE_ROWS,
            (1, "same words"),
            (2, " same\nwords"),
            (3, "words same"),
        ]
    ]
    pieces = pack_by_tokens(
        documents(spark, rows, TEXT_SCHEMA), VOCABULARY, 4000
    ).toPandas()
    assert_valid_bins(pieces, 4000)
    assert pieces["n_tokens"].sum() == sum(
        len(LIBRARY.encode_ordinary(text or "")) for _, text, _ in rows
    )
    clusters = pieces.set_index("doc_id")["cluster"]
    assert clusters.loc[1] == clusters.loc[2] != clusters.loc[3]
    assert pack_by_tokens(documents(spark, [], TEXT_SCHEMA), VOCABULARY).collect() == []


def test_near_duplicates_never_share_a_bin(spark):
    rng, rows = random.Random(1), []
    for doc_id, words in enumerate(generate_text(rng, 100).split() for _ in range(8)):
        rows += [
            (doc_id, " ".join([*words[:i], "edit", *words[i + 1 :]]), None)
            for i in range(0, 100, 10)
        ]
    pieces_df = pack_by_tokens(documents(spark, rows, TEXT_SCHEMA), VOCABULARY, 10_000)
    assert (
        len(rows_of(pieces_df, "doc_id bin_id")) == len(rows)
        and len(rows_of(pieces_df, "bin_id")) == 10
    )


def test_query_achieves_high_bin_utilization(spark):
    pieces = queries.packed_sequences(spark, data_folder("sf0.01")).toPandas()
    assert_valid_bins(pieces, 2048)
    assert pieces["n_tokens"].sum() >= 0.97 * 2048 * pieces["bin_id"].nunique()
