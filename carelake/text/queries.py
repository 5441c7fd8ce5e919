"""Predefined text-processing queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.defaults import SEED
from carelake.runtime import new_scratch_path
from carelake.sources.tables import read_table, write_table
from carelake.text import lemmas, stemming, term_weights, tokens
from carelake.text.entities import EntityTagger
from carelake.text.entity_accuracy import doubtful_marks, evaluate_on_holdout
from carelake.text.entity_index import build_entity_index, resolve_full_names
from carelake.text.gazetteer import find_mentions, build_registry_gazetteer
from carelake.text.listed_names import (
    annotate_with_gazetteer,
    evaluate_unlisted_name_recall,
)
from carelake.text.pages import extract_page_excerpts, extract_paragraph_texts
from carelake.text.sentences import SentenceSplitter
from carelake.text.term_vectors import TermModel

EXCERPT_WORDS = 2000
STEMMED_EXCERPT_WORDS = 2500


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread_by="doc_id")


def _read_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "articles", spread_by="article_id")


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pages", spread_by="page_id")


def _read_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "lab_orders", spread_by="row_id")
        .select("row_id", "note")
        .dropna(subset="note")
    )


def _load_registry_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_registry_gazetteer(read_table(spark, data_dir, "facilities"))


def _train_article_tagger(spark: SparkSession, data_dir: str) -> EntityTagger:
    return EntityTagger.train(_read_articles(spark, data_dir))


def extract_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first 2,000 words of paragraph text from each web page."""
    return extract_page_excerpts(_read_pages(spark, data_dir), EXCERPT_WORDS)


def pages_to_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stem a 2,500-word excerpt of each web page, excluding stop words, and return the persisted result."""
    texts = extract_paragraph_texts(_read_pages(spark, data_dir))
    return stemming.run_stemming(
        texts, "page_id", new_scratch_path(spark, "stems"), STEMMED_EXCERPT_WORDS
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document into numbered sentences."""
    return tokens.sentences(_read_documents(spark, data_dir))


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into lower-case words and remove stop words."""
    return tokens.extract_content_words(_read_documents(spark, data_dir))


def stem_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the word-to-stem table for the corpus, with counts."""
    return stemming.build_stem_vocabulary(_read_documents(spark, data_dir))


def lemmatize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lemmatize each document using the corpus's English words as the lexicon, and return the persisted result."""
    documents = _read_documents(spark, data_dir)
    return lemmas.run_lemmatization(
        documents,
        lemmas.build_corpus_lexicon(documents),
        new_scratch_path(spark, "lemmas"),
    )


def term_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted corpus vocabulary, with each term's index and occurrence count."""
    return term_weights.vocabulary(_read_documents(spark, data_dir))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's terms against the corpus vocabulary, which is written to a separate table."""
    vocabulary = write_table(
        term_vocabulary(spark, data_dir),
        new_scratch_path(spark, "bag-of-words"),
        "vocabulary",
    )
    return term_weights.count_indexed_terms(
        _read_documents(spark, data_dir), vocabulary
    )


def tf_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed TF-IDF term weights, normalised per document."""
    return term_weights.compute_tf_idf_weights(_read_documents(spark, data_dir))


def tf_idf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a vocabulary, then encode each document as a sparse TF-IDF vector over integer term ids."""
    documents = _read_documents(spark, data_dir)
    model_dir = new_scratch_path(spark, "term-model")
    TermModel.fit(documents).save(model_dir)
    return TermModel.load(spark, model_dir).vectors(documents, "doc_id")


def place_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mentions of the registry's facilities, districts and provinces in order notes."""
    gazetteer = build_registry_gazetteer(read_table(spark, data_dir, "facilities"))
    return find_mentions(
        read_table(spark, data_dir, "lab_orders", spread_by="row_id"),
        "row_id",
        "note",
        gazetteer,
    )


def named_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag people, organisations, places and dates in each document, using a tagger trained on annotated articles."""
    documents = _read_documents(spark, data_dir)
    return (
        _train_article_tagger(spark, data_dir)
        .adapted_to(documents)
        .tag(documents, "doc_id")
    )


def article_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag people, organisations, places and dates in each news article, using a tagger trained on the annotated ones."""
    return _train_article_tagger(spark, data_dir).tag(
        _read_articles(spark, data_dir), "article_id"
    )


def article_entity_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an index of the named entities in the news articles, resolving surnames and acronyms to full names."""
    return build_entity_index(
        resolve_full_names(article_entities(spark, data_dir), "article_id"),
        "article_id",
    )


def article_mark_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spans in the annotated articles where the annotator and a tagger trained on other articles disagree."""
    return doubtful_marks(_read_articles(spark, data_dir), "article_id", SEED)


def entity_tagger_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tagger's precision and recall per label on held-out articles, for all names and for unseen names."""
    return evaluate_on_holdout(_read_articles(spark, data_dir), SEED)


def note_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag entities in order notes, whether or not they are in the registry, using its matches as weak supervision."""
    notes = _read_notes(spark, data_dir)
    weak_labels = annotate_with_gazetteer(
        notes, _load_registry_gazetteer(spark, data_dir), "note"
    )
    return EntityTagger.train(_read_articles(spark, data_dir), hints=weak_labels).tag(
        notes, "row_id", "note"
    )


def note_tagger_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate recall of out-of-gazetteer facilities and places in order notes, with and without weak supervision."""
    notes = _read_notes(spark, data_dir)
    gazetteer = _load_registry_gazetteer(spark, data_dir)
    return evaluate_unlisted_name_recall(
        _read_articles(spark, data_dir), notes, gazetteer, SEED, "note"
    )


def article_abbreviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the abbreviations learned from the news articles, with the supporting statistics for each."""
    return SentenceSplitter.learn(_read_articles(spark, data_dir)).abbreviations


def article_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a sentence splitter on all news articles, then split each article into numbered sentences."""
    articles = _read_articles(spark, data_dir)
    model_dir = new_scratch_path(spark, "sentence-splitter")
    SentenceSplitter.learn(articles).save(model_dir)
    return SentenceSplitter.load(spark, model_dir).split(articles, "article_id")


def word_stem_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each article's words in order, with sentence and stem. Includes compounds and contractions, not plain numbers."""
    return stemming.explode_words_with_stems(
        _read_articles(spark, data_dir), "article_id"
    )
