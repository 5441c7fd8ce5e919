"""CLI commands for risk models, text processing and predefined queries."""

import importlib
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from carelake.defaults import SEED
from carelake.ml.ensembles import train_voting_ensemble
from carelake.ml.explained_forests import explain_saved_trees, train_explainable_forest
from carelake.ml.explanations import zip_feature_contributions, explain_shapley
from carelake.ml.follow_up import plan_follow_up
from carelake.ml.model import RiskModel
from carelake.ml.quartile_surrogates import explain_by_bins
from carelake.ml.risk_factors import bands_from_table
from carelake.ml.scoring import score_table, summarize_risk
from carelake.ml.screenings import CLINICAL_BANDS, DIABETES_FEATURES
from carelake.ml.table_classifiers import train_classifiers
from carelake.ml.tuning import run_grid_search
from carelake.sources.csv_files import export_csv
from carelake.sources.tables import read_source, write_table
from carelake.sources.text_files import read_whole_texts
from carelake.text.entities import EntityTagger, apply_gazetteer_labels
from carelake.text.entity_accuracy import doubtful_marks, evaluate_on_holdout
from carelake.text.entity_index import build_entity_index, resolve_full_names
from carelake.text.lemmas import build_corpus_lexicon, run_lemmatization
from carelake.text.listed_names import annotate_with_gazetteer
from carelake.text.pages import extract_paragraph_texts
from carelake.text.sentences import SentenceSplitter
from carelake.text.stemming import run_stemming
from carelake.text.term_vectors import TermModel
from carelake.text.tokens import STOP_WORDS


def train_ensemble(
    spark: SparkSession, screenings: str, models: str, seed: int = SEED
) -> None:
    """Train three diabetes models and a soft-voting ensemble, and save the best as best_model in a new directory."""
    result = train_voting_ensemble(
        read_source(spark, screenings), DIABETES_FEATURES, seed, models
    )
    result.comparison.show()
    print(
        f"Dropped {result.incomplete_rows} incomplete rows. Best models: {result.winners}"
    )


def tune_models(
    spark: SparkSession, screenings: str, models: str, seed: int = SEED
) -> None:
    """Grid-search decision tree, random forest and SVM models, and save the best of each in a new directory."""
    export_csv(
        run_grid_search(
            read_source(spark, screenings), DIABETES_FEATURES, seed, models
        ),
        models,
        "candidates",
    ).show(100)


def train_on_table(
    spark: SparkSession,
    table: str,
    id_column: str,
    label: str,
    predictors: Sequence[str],
    output: str,
    seed: int = SEED,
) -> None:
    """Train and compare five classifiers on a table with a 0/1 label, and write each row's predicted probabilities."""
    result = train_classifiers(
        read_source(spark, table), id_column, label, predictors, seed
    )
    write_table(result.scores, output, "scores")
    export_csv(result.report, output, "model_comparison").show()
    print(f"Dropped {result.incomplete_rows} incomplete rows")


def follow_up(spark: SparkSession, screenings: str, model: str, output: str) -> None:
    """Assign a follow-up action to each new screening using a saved model, and report the workload per action."""
    export_csv(
        plan_follow_up(read_source(spark, screenings), model, output),
        output,
        "workload",
    ).show(truncate=False)


def score(
    spark: SparkSession, screenings: str, model: str, records: str, seed: int = SEED
) -> None:
    """Score screenings with a saved model, and append the predictions to a directory of JSON records."""
    score_table(read_source(spark, screenings), model, records, seed, CLINICAL_BANDS)


def explain(
    spark: SparkSession, screenings: str, model: str, output: str, seed: int = SEED
) -> None:
    """Compute and write Shapley values for each valid screening using a saved model of any type."""
    risk_model = RiskModel.load(spark, model)
    shapley_df = explain_shapley(
        risk_model, risk_model.features.usable(read_source(spark, screenings)), seed
    )
    contributions_df = shapley_df.select(
        "id",
        F.inline(zip_feature_contributions(risk_model.features.names)),
        "base_value",
        "probability",
    )
    write_table(
        contributions_df.withColumnRenamed("id", risk_model.features.id_column),
        output,
        "shapley_contributions",
    )


def train_forest(
    spark: SparkSession, screenings: str, model: str, seed: int = SEED
) -> None:
    """Train a shallow forest on all labelled screenings, and save it with explainer artifacts in a new directory."""
    train_explainable_forest(
        read_source(spark, screenings), DIABETES_FEATURES, seed, model
    )


def explain_trees(
    spark: SparkSession,
    screenings: str,
    model: str,
    explanations: str,
    background: str | None = None,
) -> None:
    """Append exact Shapley values for each valid screening to a Parquet table, using a saved tree or forest."""
    background_df = read_source(spark, background) if background else None
    result = explain_saved_trees(
        read_source(spark, screenings), model, explanations, background_df
    )
    result.importance.orderBy(F.desc("mean_abs")).show(100, truncate=False)


def explain_by_quartile(
    spark: SparkSession, screenings: str, model: str, output: str, seed: int = SEED
) -> None:
    """Write the effect of each new screening's quartile bins and categories on a saved model's predicted risk."""
    risk_model = RiskModel.load(spark, model)
    screenings_df = read_source(spark, screenings)
    weights_df = explain_by_bins(
        risk_model,
        risk_model.features.unlabelled(screenings_df),
        risk_model.features.labelled(screenings_df),
        seed,
    )
    write_table(
        weights_df.withColumnRenamed("id", risk_model.features.id_column),
        output,
        "quartile_surrogates",
    )


def summarize_risks(
    spark: SparkSession,
    screenings: str,
    model: str,
    summaries: str,
    rules: str | None = None,
    seed: int = SEED,
) -> None:
    """Append each valid screening's risk factors, protective factors and actions to a directory of JSON records.

    The rules are a Parquet table with columns feature, lower, band and, optionally, advice and lower_included.
    """
    risk_model = RiskModel.load(spark, model)
    bands = bands_from_table(spark.read.parquet(rules)) if rules else CLINICAL_BANDS
    summarize_risk(
        risk_model,
        risk_model.features.usable(read_source(spark, screenings)),
        bands,
        summaries,
        seed,
    )


def stem_pages(
    spark: SparkSession,
    pages: str,
    output: str,
    word_limit: int | None = None,
    stop_words: Sequence[str] = (),
) -> None:
    """Extract and stem the paragraph text from a table of web pages."""
    run_stemming(
        extract_paragraph_texts(spark.read.parquet(pages)),
        "page_id",
        output,
        word_limit,
        stop_words or STOP_WORDS,
    )


def stem_files(
    spark: SparkSession,
    folder: str,
    output: str,
    word_limit: int | None = None,
    stop_words: Sequence[str] = (),
) -> None:
    """Stem every text file in a directory and its subdirectories."""
    run_stemming(
        read_whole_texts(spark, folder),
        "path",
        output,
        word_limit,
        stop_words or STOP_WORDS,
    )


def lemmatize(
    spark: SparkSession, documents: str, output: str, lexicon: str | None = None
) -> None:
    """Lemmatise documents using a lexicon table with a word column, defaulting to the corpus vocabulary."""
    corpus_df = spark.read.parquet(documents)
    run_lemmatization(
        corpus_df,
        spark.read.parquet(lexicon) if lexicon else build_corpus_lexicon(corpus_df),
        output,
    )


def train_tagger(
    spark: SparkSession, texts: str, tagger: str, seed: int = SEED
) -> None:
    """Train an entity tagger on annotated texts, save it in a new directory, and report holdout accuracy."""
    annotated_df = read_source(spark, texts)
    EntityTagger.train(annotated_df).save(spark, tagger)
    export_csv(evaluate_on_holdout(annotated_df, seed), tagger, "accuracy").orderBy(
        "label", "names"
    ).show(100)


def teach_tagger(
    spark: SparkSession, marked: str, texts: str, gazetteer: str, tagger: str
) -> None:
    """Train an entity tagger on annotated texts plus texts weakly labelled with a (name, label) gazetteer."""
    weak_labels_df = annotate_with_gazetteer(
        read_source(spark, texts), read_source(spark, gazetteer)
    )
    EntityTagger.train(read_source(spark, marked), hints=weak_labels_df).save(
        spark, tagger
    )


def tag_entities(
    spark: SparkSession,
    texts: str,
    id_column: str,
    tagger: str,
    output: str,
    gazetteer: str | None = None,
) -> None:
    """Tag a table's text with a saved tagger, and write the entity mentions and an entity index.

    An optional gazetteer table with name and label columns overrides the tagger's labels.
    """
    corpus_df = read_source(spark, texts)
    mentions_df = (
        EntityTagger.load(spark, tagger).adapted_to(corpus_df).tag(corpus_df, id_column)
    )
    if gazetteer:
        mentions_df = apply_gazetteer_labels(mentions_df, read_source(spark, gazetteer))
    mentions_df = write_table(
        resolve_full_names(mentions_df, id_column), output, "mentions"
    )
    write_table(build_entity_index(mentions_df, id_column), output, "entities")


def audit_marks(
    spark: SparkSession,
    texts: str,
    id_column: str,
    output: str,
    folds: int = 3,
    seed: int = SEED,
) -> None:
    """Write the spans where a table's annotations disagree with a tagger's out-of-fold predictions."""
    write_table(
        doubtful_marks(read_source(spark, texts), id_column, seed, folds),
        output,
        "doubtful_marks",
    )


def fit_terms(
    spark: SparkSession,
    texts: str,
    model: str,
    min_documents: int = 1,
    max_share: float = 1.0,
) -> None:
    """Fit a vocabulary on a table's text, and save it with its document frequencies in a new directory."""
    TermModel.fit(
        read_source(spark, texts), min_documents=min_documents, max_share=max_share
    ).save(model)


def vectorize(
    spark: SparkSession, texts: str, id_column: str, model: str, output: str
) -> None:
    """Write a table's text as sparse TF-IDF vectors using a saved vocabulary."""
    write_table(
        TermModel.load(spark, model).vectors(read_source(spark, texts), id_column),
        output,
        "term_vectors",
    )


def learn_abbreviations(spark: SparkSession, texts: str, splitter: str) -> None:
    """Learn abbreviations and sentence starters from a table's text, and save them to a directory."""
    SentenceSplitter.learn(read_source(spark, texts)).save(splitter)


def split_sentences(
    spark: SparkSession, texts: str, id_column: str, splitter: str, output: str
) -> None:
    """Split a table's text into sentences using a saved splitter, and write the result."""
    sentences_df = SentenceSplitter.load(spark, splitter).split(
        read_source(spark, texts), id_column
    )
    write_table(sentences_df, output, "sentences")


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a predefined query by name, such as monitoring.facility_activity, and show or write the result."""
    package, _, function_name = name.partition(".")
    result_df = getattr(
        importlib.import_module(f"carelake.{package}.queries"), function_name
    )(spark, data)
    if output:
        write_table(result_df, output, function_name)
    else:
        result_df.show(truncate=40)


COMMANDS = (
    train_ensemble,
    tune_models,
    train_on_table,
    follow_up,
    score,
    explain,
    train_forest,
    explain_trees,
    explain_by_quartile,
    summarize_risks,
    stem_pages,
    stem_files,
    lemmatize,
    train_tagger,
    teach_tagger,
    tag_entities,
    audit_marks,
    fit_terms,
    vectorize,
    learn_abbreviations,
    split_sentences,
    query,
)
