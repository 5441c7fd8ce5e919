"""Tests for restoring SQL dumps. All dumps are synthetic, and some are intentionally corrupt."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from carelake.sources.dumps import RestoredDumps
from tests.support import assert_rows, rows_of

PERSON = """USE `client`;
-- INSERT INTO `person` VALUES (0,'a comment');
DROP TABLE IF EXISTS `person`;
CREATE TABLE `person` (
  `id` int(11) NOT NULL COMMENT 'no column, `ghost` int',
  `name` varchar(40) DEFAULT NULL,
  PRIMARY KEY (`id` DESC,`name`)
) ENGINE=InnoDB;
"""


@pytest.fixture
def restore(spark, tmp_path):
    def write_and_restore(dumps: dict[str, str | bytes], **options) -> RestoredDumps:
        (tmp_path / "sent").mkdir(exist_ok=True)
        for name, content in dumps.items():
            (path := tmp_path / "sent" / name).parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return RestoredDumps(spark, str(tmp_path / "out")).restore(
            str(tmp_path / "sent"), **options
        )

    return write_and_restore


def test_restore_preserves_values_and_types_and_merges_site_schemas(restore):
    names_by_literal = {
        "NULL": None,
        "''": "",
        "'NULL'": "NULL",
        r"' it\'s, ''é''😀 '": " it's, 'é'😀 ",
        r"'a\\nb\n\r\t\0\Z\\\\\"'": 'a\\nb\n\r\t\0\x1a\\\\"',
        r"'\'),(1,\'x\');\nUSE `mrs`;'": "'),(1,'x');\nUSE `mrs`;",
        "'" + "\\\\x" * 50_000 + "'": "\\x" * 50_000,
    }
    values_sql = ",".join(
        f"({row_id},{literal})" for row_id, literal in enumerate(names_by_literal)
    )
    visits_sql = (
        "USE `../care`;\r\n"
        "CREATE TABLE `person` (`at` datetime(6), `on` date, `kg` double, `fee` decimal(6,2), `site_id` text);\r\n"
        "INSERT INTO `person` VALUES ('2025-01-02 03:04:05.000006', '2025-01-02', -1.5E-3, 9.50, 'own'),"
        " (NULL, '0000-00-00', NULL, NULL, NULL);\r\n"
    )
    site_b_ddl = "USE `client`;\nCREATE TABLE `person` (`town` text, `ID` bigint, `unset` int);\n"
    restored = restore(
        {
            "A/2025/dump.sql": f"\ufeff{PERSON}INSERT INTO `person` VALUES {values_sql};\n{visits_sql}",
            "B.sql": f"{site_b_ddl}INSERT INTO `person` (`ID`, `town`) VALUES (9000000000,'T');\nUSE `mrs`;\nINSERT INTO (",
            "A/modified_dump.sql": f"{PERSON}INSERT INTO `person` VALUES (77,'skipped');\n",
            "A/notes.txt": "no dump",
        }
    )
    expected = [
        ("A", row_id, name, None)
        for row_id, name in enumerate(names_by_literal.values())
    ]
    assert sorted(restored.table_names()) == ["../care.person", "client.person"]
    assert_rows(
        restored.table("client.person"),
        "site_id id name town",
        *expected,
        ("B", 9_000_000_000, None, "T"),
    )
    expected_visit = (
        "A",
        datetime(2025, 1, 2, 3, 4, 5, 6),
        date(2025, 1, 2),
        -0.0015,
        Decimal("9.50"),
        "own",
    )
    assert_rows(
        restored.table("../care.person"), "*", expected_visit, ("A", *[None] * 5)
    )
    assert_rows(
        restored.ledger(),
        "site_id status n_tables n_rows",
        ("A", "restored", 2, 9),
        ("B", "restored", 1, 1),
    )


def test_corrupt_dumps_are_logged_and_load_no_rows(restore):
    valid_dump = f"{PERSON}INSERT INTO `person` VALUES (1,'kept');\n"
    corrupt_dumps = {
        "has a broken INSERT": f"{valid_dump}INSERT INTO `person` VALUES (2,'cut",
        "has a row with too few or too many values": f"{valid_dump}INSERT INTO `person` VALUES (2);",
        "has a value that does not fit its column": f"{valid_dump}INSERT INTO `person` VALUES ('two','x');",
        "has rows of an undeclared table": f"{valid_dump}USE `other`;\nINSERT INTO `person` VALUES (2,'x');",
        "has a statement that is cut off": f"{valid_dump}CREATE TABLE `more` (\n  `id` int,",
        "is not in utf-8": valid_dump.encode()
        + b"INSERT INTO `person` VALUES (2,'\xe9');",
        "declares no table": "",
    }
    dumps = {
        f"{site_id}/dump.sql": content
        for site_id, content in enumerate(corrupt_dumps.values())
    }
    restored = restore(
        dumps
        | {"good/2.sql": valid_dump, "good/1.sql": valid_dump.replace("kept", "old")}
    )
    expected_ledger = [
        (str(site_id), "corrupt", error) for site_id, error in enumerate(corrupt_dumps)
    ]
    expected_ledger += [("good", "restored", None), ("good", "superseded", None)]
    assert_rows(restored.ledger(), "site_id status problem", *expected_ledger)
    assert_rows(restored.table("client.person"), "*", ("good", 1, "kept"))


def test_cp1252_dump_split_across_tasks_restores_idempotently(restore, configure):
    configure({"spark.sql.files.maxPartitionBytes": "1500"})
    inserts = "".join(
        f"INSERT INTO `person` VALUES ({row_id},'é€');\n" for row_id in range(100)
    )
    dump = "".join(
        PERSON.replace("client", database) + inserts
        for database in ("client", "archive", "mrs")
    )
    restore({"A.sql": dump.encode("cp1252")}, encoding="cp1252")
    restored = restore({}, encoding="cp1252")
    assert restored.table_names() == ["archive.person", "client.person"]
    assert_rows(
        restored.table("client.person"),
        "*",
        *(("A", row_id, "é€") for row_id in range(100)),
    )
    assert rows_of(restored.table("archive.person")) == rows_of(
        restored.table("client.person")
    )


def test_empty_directory_yields_no_tables_and_utf16_is_rejected(restore):
    assert restore({}).table_names() == []
    with pytest.raises(ValueError, match="one byte per character"):
        restore({}, encoding="utf-16")
