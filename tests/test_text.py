"""Text processing tests. All pages, sentences and names in this file are synthetic."""

import re
import time
from collections import Counter
from html import unescape
from html.parser import HTMLParser
from itertools import product

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.sources.tables import create_small_dataframe
from carelake.text import queries
from carelake.text.gazetteer import find_mentions
from carelake.text.lemmas import lemmatize, run_lemmatization
from carelake.text.pages import extract_page_excerpts, extract_paragraph_texts
from carelake.text.porter import stem
from carelake.text.stemming import explode_words_with_stems
from carelake.text.term_weights import compute_tf_idf_weights
from carelake.text.tokens import STOP_WORDS, extract_content_words, sentences
from tests.support import assert_rows, data_folder, read_part_files

# Example words from Porter's paper, each paired with its stem after all steps of the algorithm.
PORTER_EXAMPLES = """
    caresses:caress ponies:poni ties:ti caress:caress cats:cat feed:feed agreed:agre plastered:plaster bled:bled
    motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop tanned:tan falling:fall
    hissing:hiss fizzed:fizz failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit
    rational:ration valenci:valenc hesitanci:hesit digitizer:digit conformabli:conform radicalli:radic
    differentli:differ vileli:vile analogousli:analog vietnamization:vietnam predication:predic operator:oper
    feudalism:feudal decisiveness:decis hopefulness:hope callousness:callous formaliti:formal sensitiviti:sensit
    sensibiliti:sensibl triplicate:triplic formative:form formalize:formal electriciti:electr electrical:electr
    hopeful:hope goodness:good revival:reviv allowance:allow inference:infer airliner:airlin gyroscopic:gyroscop
    adjustable:adjust defensible:defens irritant:irrit replacement:replac adjustment:adjust dependent:depend
    adoption:adopt homologou:homolog communism:commun activate:activ angulariti:angular homologous:homolog
    effective:effect bowdlerize:bowdler probate:probat rate:rate cease:ceas controll:control roll:roll
    generalizations:gener oscillators:oscil
"""


@pytest.fixture
def documents(spark):
    return lambda *texts: create_small_dataframe(
        spark, enumerate(texts), "doc_id bigint, text string"
    )


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\W\d_]+", (text or "").lower())


class _ParagraphWordParser(HTMLParser):
    """Reference implementation that extracts paragraph words with the standard library's HTML parser."""

    def __init__(self, html: str | None):
        super().__init__()
        self._text, self._inside = "", False
        self.feed(html or "")
        self.close()
        self.words = self._text.split()

    def handle_starttag(self, tag, attrs):
        if tag == "p":
            self._text, self._inside = self._text + " ", True

    def handle_endtag(self, tag):
        self._inside &= tag not in ("p", "article", "div", "section", "body", "html")

    def handle_data(self, data):
        if self._inside and not self.cdata_elem:
            self._text += data


def test_stems_match_porter_paper_examples():
    expected = dict(pair.split(":") for pair in PORTER_EXAMPLES.split()) | {
        "is": "is",
        "cafés": "cafés",
        "": "",
    }
    assert {word: stem(word) for word in expected} == expected


@settings(database=None)
@given(st.text("aeiysdgnlt", max_size=12))
def test_stem_is_never_longer_than_word(word):
    assert len(stem(word)) <= len(word)


def test_extracts_paragraphs_from_malformed_html(spark):
    cases = {
        "<P class='a>b'>one<b>two</b><p>three</DIV>outside<pre>no</pre>": "onetwo three",
        '<script>"<p>no</p>"</script><!-- <p>no --><style>p{}</style><p>a<!-- </p> -->b</p>c': "ab",
        "<p>&amp;lt; &lt;i&gt; &#233;&eacute;&nbsp;x": "&lt; <i> éé x",
        "<p>1 < 2 so</p >no": "1 < 2 so",
        "<p>1 2 3 4 5 6</p>": "1 2 3 4",
        "<p>" + "<i>" * 20_000 + "deep": "deep",
        "<div>none</div>": "",
        None: "",
    }
    excerpts_df = extract_page_excerpts(
        create_small_dataframe(spark, enumerate(cases), "page_id bigint, html string"),
        4,
    )
    assert_rows(
        excerpts_df,
        "*",
        *(
            (page_id, text, len(text.split()))
            for page_id, text in enumerate(cases.values())
        ),
    )


def test_page_excerpts_and_stems_match_reference_parser(spark, rough_dir):
    pages = pq.read_table(f"{rough_dir}/pages.parquet").to_pylist()
    words_by_page = {
        page["page_id"]: _ParagraphWordParser(page["html"]).words for page in pages
    }
    expected_excerpts = [
        (page_id, " ".join(words[:2000]), len(words[:2000]))
        for page_id, words in words_by_page.items()
    ]
    assert_rows(queries.extract_paragraphs(spark, rough_dir), "*", *expected_excerpts)
    tokens_by_page = {
        page_id: _words(" ".join(words[:2500]))
        for page_id, words in words_by_page.items()
    }
    stems_by_page = {
        page_id: [stem(word) for word in words if word not in STOP_WORDS]
        for page_id, words in tokens_by_page.items()
    }
    expected_stems = [
        (page_id, len(stems), " ".join(stems))
        for page_id, stems in stems_by_page.items()
    ]
    assert_rows(queries.pages_to_stems(spark, rough_dir), "*", *expected_stems)


def test_stem_vocabulary_matches_reference_counts(spark, rough_dir):
    texts = pq.read_table(f"{rough_dir}/documents.parquet")["text"].to_pylist()
    word_counts = Counter(word for text in texts for word in _words(text))
    stem_counts = Counter()
    for word, count in word_counts.items():
        stem_counts[stem(word)] += count
    expected = [
        (word, stem(word), count, stem_counts[stem(word)])
        for word, count in word_counts.items()
    ]
    assert_rows(queries.stem_vocabulary(spark, rough_dir), "*", *expected)


def test_sentences_split_only_on_terminal_punctuation_before_whitespace(documents):
    sentences_df = sentences(
        documents("\v Dr. Ana\nleft?!\t\n3.5 is it. Yes. . last ", " \n", None)
    )
    expected = ["Dr.", "Ana\nleft?!", "3.5 is it. Yes.", ".", "last"]
    assert_rows(sentences_df, "sentence_no sentence", *enumerate(expected, 1))


def test_content_words_use_custom_stop_words(documents):
    documents_df = documents("The CAFÉ's_2nd the", None)
    assert_rows(
        extract_content_words(documents_df, ["S", "nd"]),
        "*",
        (0, 5, 3, "the café the"),
        (1, 0, 0, ""),
    )
    assert_rows(extract_content_words(documents_df, []), "n_kept", (5,), (0,))


def test_lemmatization_selects_shortest_form_in_custom_lexicon(
    spark, documents, tmp_path
):
    lexicon_words = ["wolf", "woman", "box", "boxe", "city", "glass", "news", "box"]
    lexicon_df = create_small_dataframe(
        spark, ([word] for word in lexicon_words), "word string"
    )
    documents_df = documents(
        "Wolves, women & boxes in CITIES; news of glass s", "wolves", None
    )
    expected_lemmas = "wolf woman box in city news of glass s"
    assert_rows(
        run_lemmatization(documents_df, lexicon_df, str(tmp_path)),
        "*",
        (0, expected_lemmas, 4),
        (1, "wolf", 1),
        (2, "", 0),
    )
    assert sorted(read_part_files(tmp_path / "lemmatized_texts.txt").splitlines()) == [
        f"0\t{expected_lemmas}",
        "1\twolf",
        "2\t",
    ]


@pytest.mark.parametrize("limit_bytes", [-1, 60, 2**20])
def test_lemmas_match_whether_lexicon_is_broadcast_or_joined(
    spark, documents, limit_bytes
):
    lexicon_words = ["axe", "ax", "leaf", "leave", "amen", "oman", "omen", "gas", None]
    lexicon_df = create_small_dataframe(
        spark, ([word] for word in lexicon_words), "word string"
    )
    documents_df = documents("Axes leaves: amen, omen; gases gas été", "", "12 !", None)
    empty_rows = [(doc_id, "", 0) for doc_id in (1, 2, 3)]
    assert_rows(
        lemmatize(documents_df, lexicon_df, limit_bytes),
        "*",
        (0, "ax leaf amen oman gas gas été", 4),
        *empty_rows,
    )
    unchanged_row = (0, "axes leaves amen omen gases gas été", 0)
    assert_rows(
        lemmatize(documents_df, lexicon_df.limit(0), limit_bytes),
        "*",
        unchanged_row,
        *empty_rows,
    )


def test_common_and_rare_html_entities_are_unescaped_exactly_once(spark):
    fragments = [
        "&amp;",
        "&lt;",
        "&gt;",
        "&quot;",
        "&apos;",
        "&#39;",
        "&#x27;",
        "&nbsp;",
        "&eacute;",
        "&",
        "lt;",
        "#39;",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    pages_df = create_small_dataframe(
        spark,
        enumerate(f"<p>{text}</p>" for text in texts),
        "page_id bigint, html string",
    )
    assert_rows(
        extract_paragraph_texts(pages_df), "*", *enumerate(map(unescape, texts))
    )


def test_tf_idf_weights_for_single_document(documents):
    weights = dict(
        compute_tf_idf_weights(documents("aa AA bb c"))
        .select("term", "weight")
        .collect()
    )
    assert weights == pytest.approx({"aa": 0.8944, "bb": 0.4472}, abs=1e-4)


def test_finds_nested_and_overlapping_mentions(spark, documents):
    entries = [
        ("Vel", "GPE"),
        ("VEL", "GPE"),
        ("Vel Vel", "ORG"),
        ("Vel Clinic 2", "ORG"),
        ("--", "ORG"),
        (None, "GPE"),
    ]
    gazetteer_df = create_small_dataframe(spark, entries, "name string, label string")
    documents_df = documents("vel-Vel\nCLINIC 2, Velo, vel", "", None)
    expected = [(1, "vel"), (1, "vel vel"), (2, "vel"), (2, "vel clinic 2"), (6, "vel")]
    assert_rows(
        find_mentions(documents_df, "doc_id", "text", gazetteer_df),
        "token_no entity",
        *expected,
    )
    assert (
        find_mentions(documents_df, "doc_id", "text", gazetteer_df.limit(0)).count()
        == 0
    )


def test_ignores_markup_inside_attribute_values(spark):
    cases = {
        '<p>a <a title="</div>">b</a> c</p>': "a b c",
        '<img alt="<p>ghost"><p>real</p>': "real",
        '<p>a <a title="<!--">b</a> c</p><p>d</p>': "a b c d",
        "<p>a <a title='<script>'>b</a> 1 < 2": "a b 1 < 2",
    }
    pages_df = create_small_dataframe(
        spark, enumerate(cases), "page_id bigint, html string"
    )
    assert_rows(
        extract_page_excerpts(pages_df, None),
        "page_id paragraph_text",
        *enumerate(cases.values()),
    )


def test_large_pages_with_unclosed_markup_parse_in_linear_time(spark):
    word_counts_by_fragment = {
        "x<y ": 250_000,
        "<p ": 0,
        "<!--": 0,
        "<a b='": 166_667,
        "<b>x ": 200_000,
    }
    html_pages = (
        "<p>" + fragment * (1_000_000 // len(fragment))
        for fragment in word_counts_by_fragment
    )
    start_time = time.perf_counter()
    excerpts_df = extract_page_excerpts(
        create_small_dataframe(
            spark, enumerate(html_pages), "page_id bigint, html string"
        ),
        None,
    )
    assert_rows(
        excerpts_df, "page_id n_words", *enumerate(word_counts_by_fragment.values())
    )
    assert time.perf_counter() - start_time < 60


def test_tokenization_keeps_compounds_and_splits_contractions(documents):
    documents_df = documents(
        "We can’t re-test 12 CD4 kits (3.5%). 7! It's 1,200 at 7:30,a--b n't he'd've",
        None,
        "?",
    )
    words_by_sentence = (
        "we ca n't re-test cd4 kits 3.5".split(),
        [],
        "it 's 1,200 at 7:30 a b n't he'd 've".split(),
    )
    sentence_word_pairs = [
        (sentence_no, word)
        for sentence_no, words in enumerate(words_by_sentence, 1)
        for word in words
    ]
    expected = [
        (0, position, sentence_no, word, word.replace("kits", "kit"))
        for position, (sentence_no, word) in enumerate(sentence_word_pairs, 1)
    ]
    assert_rows(explode_words_with_stems(documents_df, "doc_id"), "*", *expected)


def test_word_stem_listing_matches_reference_implementation(spark):
    def tokenize_and_stem(text: str) -> list[tuple]:
        token_pattern = r"[^\W_]+(?:(?:[-'./]|(?<=\d)[,:](?=\d))[^\W_]+)*"
        return [
            (sentence_no, word, stem(word))
            for sentence_no, sentence in enumerate(
                re.split(r"(?a)(?<=[.!?])\s+", text.lower().replace("’", "'")), 1
            )
            for token in re.findall(token_pattern, sentence)
            for word in re.fullmatch(
                r"(.+?)(n't|'s|'re|'ve|'ll|'d|'m)?", token
            ).groups()
            if word and not word.isdecimal()
        ]

    articles = pq.read_table(f"{data_folder('sf0.001')}/articles.parquet").to_pylist()
    expected = [
        (article["article_id"], position, *word_fields)
        for article in articles
        for position, word_fields in enumerate(
            tokenize_and_stem(article["text"] or ""), 1
        )
    ]
    assert_rows(
        queries.word_stem_listing(spark, data_folder("sf0.001")), "*", *expected
    )
