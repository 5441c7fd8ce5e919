import pytest

from carelake.cli.main import COMMANDS, build_parser
from carelake.sources.tables import read_table, table_path
from tests.support import assert_rows, data_folder, read_part_files


@pytest.fixture
def call(spark):
    def run_command(command: str, **options) -> None:
        argv = [command]
        for name, value in options.items():
            argv += [
                f"--{name.replace('_', '-')}",
                *map(str, value if isinstance(value, list) else [value]),
            ]
        parsed_args = vars(build_parser().parse_args(argv))
        parsed_args.pop("command")(spark, **parsed_args)

    return run_command


def _source(name: str) -> str:
    return table_path(data_folder("sf0.001"), name)


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([command.__name__.replace("_", "-"), "--help"])
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_facility_activity_requires_day_option(call, capsys):
    with pytest.raises(SystemExit):
        call(
            "facility-activity", orders="o", roster="r", since="2025-01-01", output="x"
        )
    assert "required: --day" in capsys.readouterr().err


def test_mart_load_uses_cli_options(call, tmp_path, capsys):
    options = {
        "source": _source("lab_orders"),
        "target": tmp_path,
        "facility": "HF010101",
    }
    call("load-facility-orders", start="2030-01-01", **options)
    assert "the mart has 0 rows" in capsys.readouterr().out
    call("load-facility-orders", **options)
    assert "inserted=0" not in capsys.readouterr().out


def test_commands_accept_csv_inputs(call, tmp_path, capsys):
    (tmp_path / "log.csv").write_text(
        "site_id,submission_date\nA,2024-07-30\nB,2024-08-30\n"
    )
    (tmp_path / "registry.csv").write_text(
        "Facility ID,Facility,District,Province\nA ,First,D,P\nA,Second,D,P\n"
    )
    call(
        "submission-compliance",
        log=tmp_path / "log.csv",
        registry=tmp_path / "registry.csv",
        output=tmp_path,
    )
    assert "B,0,1,0" in read_part_files(tmp_path / "month_end_flags.csv")
    assert read_part_files(tmp_path / "submission_compliance.csv").splitlines()[1:] == [
        "A,1,0,0,First,D,P"
    ]

    header = (
        "Person Investigation ID,Site ID, Laboratory Request Number,Date Sample Taken "
    )
    (tmp_path / "requests.csv").write_text(f"{header}\ni1,A,R1,2025-09-16\ni2,A,R2,\n")
    (tmp_path / "orders.csv").write_text(
        "task_status,long_request_number\nrequested,R1\ncompleted,R1\n"
    )
    call(
        "reconcile",
        requests=tmp_path / "requests.csv",
        orders=tmp_path / "orders.csv",
        output=tmp_path,
    )
    assert "{'Match': 2, 'No Match': 1}" in capsys.readouterr().out


def test_run_sql_chains_files_in_order(spark, call, tmp_path):
    (tmp_path / "chosen.sql").write_text(
        "SELECT * FROM facilities WHERE line_no <= :lines"
    )
    (tmp_path / "counted.sql").write_text("SELECT count(*) AS n FROM chosen")
    sql_files = [tmp_path / "chosen.sql", tmp_path / "counted.sql"]
    data_dir = data_folder("sf0.001")
    call(
        "run-sql",
        data=data_dir,
        tables="facilities",
        files=sql_files,
        parameters="lines=3",
        output=tmp_path,
    )
    assert_rows(read_table(spark, str(tmp_path), "counted"), "n", (3,))


def test_stem_files_processes_whole_text_files(spark, call, tmp_path):
    (tmp_path / "texts").mkdir()
    (tmp_path / "texts" / "one.txt").write_text("The ponies\nwere hopping about")
    call(
        "stem-files",
        folder=tmp_path / "texts",
        output=tmp_path,
        word_limit=4,
        stop_words=["were"],
    )
    assert read_part_files(tmp_path / "stemmed_texts.txt").endswith(
        "one.txt\tthe poni hop\n"
    )
    assert_rows(
        read_table(spark, str(tmp_path), "extracted_texts"),
        "text",
        ("The ponies were hopping",),
    )


def test_predefined_query_runs_by_name(spark, call, tmp_path):
    call(
        "query",
        name="marts.pending_load_stats",
        data=data_folder("sf0.001"),
        output=tmp_path,
    )
    assert read_table(spark, str(tmp_path), "pending_load_stats").count() == 1


def test_models_trained_on_articles_apply_to_documents(spark, call, tmp_path):
    inference_options = {
        "texts": _source("documents"),
        "id_column": "doc_id",
        "output": tmp_path,
    }
    call("train-tagger", texts=_source("articles"), tagger=tmp_path / "tagger")
    call("tag-entities", tagger=tmp_path / "tagger", **inference_options)
    call(
        "learn-abbreviations", texts=_source("articles"), splitter=tmp_path / "splitter"
    )
    call("split-sentences", splitter=tmp_path / "splitter", **inference_options)
    assert "PERSON,unseen" in read_part_files(tmp_path / "tagger/accuracy.csv")
    assert read_table(spark, tmp_path, "mentions").columns[:4] == [
        "doc_id",
        "mention_no",
        "entity",
        "label",
    ]
    assert read_table(spark, tmp_path, "entities").columns[:3] == [
        "name",
        "label",
        "mentions",
    ]
    assert read_table(spark, tmp_path, "sentences").count() > 1000


def test_vectorizes_documents_with_vocabulary_fitted_on_articles(spark, call, tmp_path):
    call(
        "fit-terms",
        texts=_source("articles"),
        model=tmp_path / "terms",
        min_documents=2,
        max_share=0.9,
    )
    call(
        "vectorize",
        texts=_source("documents"),
        id_column="doc_id",
        model=tmp_path / "terms",
        output=tmp_path,
    )
    assert (
        read_table(spark, tmp_path, "term_vectors").count()
        == spark.read.parquet(_source("documents")).count()
    )


def test_annotation_audit_writes_findings(spark, call, tmp_path):
    call(
        "audit-marks",
        texts=_source("articles"),
        id_column="article_id",
        folds=2,
        output=tmp_path,
    )
    assert read_table(spark, tmp_path, "doubtful_marks").columns[::6] == [
        "article_id",
        "finding",
    ]


def test_tagger_learns_new_label_from_gazetteer(spark, call, tmp_path):
    # The note and the drug name are synthetic.
    spark.sql("SELECT 'We gave Tolimax twice.' AS text").write.parquet(
        str(tmp_path / "notes")
    )
    spark.sql("SELECT 'tolimax' AS name, 'DRUG' AS label").write.parquet(
        str(tmp_path / "drugs")
    )
    input_paths = {"texts": tmp_path / "notes", "gazetteer": tmp_path / "drugs"}
    call(
        "teach-tagger",
        marked=_source("articles"),
        tagger=tmp_path / "tagger",
        **input_paths,
    )
    assert '"DRUG"' in (tmp_path / "tagger/tagger.json").read_text()


def test_both_explain_commands_run_on_saved_forest(spark, call, tmp_path, capsys):
    options = {
        "screenings": _source("diabetes_screenings"),
        "model": tmp_path / "forest",
    }
    call("train-forest", **options)
    call("explain-trees", explanations=tmp_path / "explanations", **options)
    call("explain-by-quartile", output=tmp_path, **options)
    assert "hba1c_level" in capsys.readouterr().out
    assert read_table(spark, tmp_path, "quartile_surrogates").count() > 0
