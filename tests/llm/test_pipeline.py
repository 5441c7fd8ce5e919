import random

import pyarrow.parquet as pq

import corpus_pipeline
from carelake.llm.frames import stored
from carelake.runtime import get_shared_folder
from carelake.sources.filesystem import Folder
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.llm.test_ranked_bytes import LIBRARY
from tests.support import data_folder, rows_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_results(spark, docs_df, data_dir) -> list:
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        results.append(stored(stage(spark, results[-1], str(data_dir)), name))
    return results


def test_each_stage_filters_expected_rows_without_modifying_others(spark, tmp_path):
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 200) for doc_id in range(40)}
    # Add documents to filter out: no letters, all caps, a duplicate differing only in whitespace, and a near-duplicate.
    texts |= {
        50: "12 34 !!",
        **{
            doc_id: generate_text(rng, 200).upper().replace(" ", "!! ")
            for doc_id in (51, 52, 53)
        },
    }
    texts |= {54: texts[1].replace(" ", "\t"), 55: f"{texts[2]} kalo"}
    rows = [
        (doc_id, text, "aa", f"s{doc_id % 7}", len(text))
        for doc_id, text in texts.items()
    ]
    docs_df = documents(
        spark,
        [*rows, rows[3], *((*row, None, None, None) for row in EDGE_CASE_ROWS)],
        SCHEMA,
    )
    labels = [
        (doc_id, int(doc_id not in (51, 52))) for doc_id in (*range(20), 903, 51, 52)
    ]
    documents(spark, labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    *stage_dfs, pieces_df = collect_stage_results(spark, docs_df, tmp_path)
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    stage_rows = list(map(rows_of, stage_dfs))
    assert all(after <= before for before, after in zip(stage_rows, stage_rows[1:]))
    removed_ids = [
        {row[0] for row in before - after} & set(texts)
        for before, after in zip(stage_rows, stage_rows[1:])
    ]
    assert removed_ids == [{50}, {51, 52, 53}, {3, 54}, {55}]
    assert set(rows_of(pieces_df, "doc_id")) == set(rows_of(stage_dfs[-1], "doc_id"))


def test_every_stage_handles_empty_input(spark):
    results = collect_stage_results(
        spark, documents(spark, [], SCHEMA), data_folder("sf0.001")
    )
    assert [df.count() for df in results] == [0] * 6


def test_run_packs_all_tokens_of_retained_documents_and_cleans_up_intermediates(spark):
    shared_folder = Folder(spark, get_shared_folder(spark))
    names_before = set(shared_folder.names())
    docs = (
        pq.read_table(f"{data_folder('sf0.001')}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
    )
    token_counts = (
        corpus_pipeline.run(spark, data_folder("sf0.001"))
        .toPandas()
        .groupby("doc_id")["n_tokens"]
        .sum()
    )
    texts = docs.loc[token_counts.index, "text"]
    assert texts.is_unique and len(docs) / 2 < len(texts) < len(docs)
    assert token_counts.tolist() == [
        len(LIBRARY.encode_ordinary(text)) for text in texts
    ]
    assert [
        name.split("-")[0] for name in set(shared_folder.names()) - names_before
    ] == ["best_fit_packing"]
