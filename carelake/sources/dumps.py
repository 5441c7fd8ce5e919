"""Restore per-site SQL dumps into typed tables without a database server.

Dumps are read line by line in a single pass, so large files are split across tasks. INSERT rows are staged as string
arrays and are never grouped. Only the few DDL lines are sorted per dump. Each row is then matched, by its position in
the file, to the CREATE TABLE statement that defines its column names and types.
"""

import codecs
import json
import logging
from collections import defaultdict
from collections.abc import Callable, Collection
from functools import partial
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.joins import broadcast_if_small, lookup_join
from carelake.operators.reshape import union_by_name
from carelake.operators.validation import collect_at_most
from carelake.runtime import materialize, run_concurrently, working_folder
from carelake.sources import dump_statements as statements
from carelake.sources.filesystem import Folder
from carelake.sources.listing import list_files, normalize_path

log = logging.getLogger(__name__)

RESTORED = "restored"
SUPERSEDED = "superseded"
CORRUPT = "corrupt"

_MAX_COLUMNS = 100_000
_TYPE_WIDENING_ORDER = ["int", "bigint", "decimal(20,0)"]
_DDL_PARTITION = "structure"


def top_folder(relative_path: Column) -> Column:
    """Extract a dump's site ID: its top-level folder without any 'site_id=', or else its file name without '.sql'."""
    return F.regexp_extract(relative_path, r"^(?:site_id=)?([^/]*?)(?:/|\.sql$)", 1)


def _make_decoder(encoding: str) -> Callable[[Column], Column]:
    """Return a function that decodes a line's bytes to a string, or to null if they are invalid in `encoding`."""
    if codecs.lookup(encoding).name == "utf-8":
        return F.try_validate_utf8
    characters = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    if not all(characters) or characters[:128] != list(map(chr, range(128))):
        raise ValueError(
            f"{encoding} is neither UTF-8 nor an extension of ASCII with one byte per character"
        )
    latin1_chars = "".join(map(chr, range(128, 256)))
    target_chars = "".join(characters[128:])
    return lambda line: F.translate(
        F.decode(line.cast("binary"), "ISO-8859-1"), latin1_chars, target_chars
    )


def _stage_dumps(
    spark: SparkSession, folder: str, encoding: str, staging_path: str
) -> DataFrame:
    """Stage each INSERT row and DDL line with its `file_path` and position (`place`), partitioned by table (`part`).

    A line that cannot be decoded or parsed becomes a row with an error message in `problem`.
    """
    lines_df = spark.read.text(
        folder, lineSep="\n", pathGlobFilter="*.sql", recursiveFileLookup=True
    )
    # Within a file block, monotonically increasing IDs follow line order.
    position = F.struct(
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
    )
    lines_df = lines_df.where(
        ~F.col("_metadata.file_name").startswith("modified")
    ).select(
        normalize_path(F.col("_metadata.file_path")).alias("file_path"),
        position.alias("place"),
        F.ltrim(_make_decoder(encoding)(F.col("value")), F.lit("\ufeff")).alias("line"),
    )
    line = F.col("line")
    is_insert = statements.is_insert(F.col("line"))
    parsed_df = lines_df.where(
        line.isNull() | is_insert | statements.is_ddl(line)
    ).select(
        "file_path",
        "place",
        F.when(~is_insert, line).alias("statement"),
        F.when(is_insert, statements.first_name(line)).alias("table"),
        F.when(is_insert, statements.parse_insert_columns(line)).alias("listed"),
        F.when(is_insert, statements.parse_insert_rows(line)).alias("rows"),
        F.when(line.isNull(), f"is not in {encoding}")
        .when(is_insert, "has a broken INSERT")
        .alias("problem"),
    )
    rows_df = parsed_df.withColumn("row", F.explode_outer("rows")).withColumns(
        {
            "values": statements.parse_row_values(F.col("row")),
            "problem": F.when(F.isnull("row"), F.col("problem")),
            "part": F.when(
                F.isnull("statement"), _table_partition_key(F.col("table"))
            ).otherwise(_DDL_PARTITION),
        }
    )
    staged_df = rows_df.drop("rows", "row")
    staged_df.write.parquet(staging_path, partitionBy="part")
    return spark.read.schema(staged_df.schema).parquet(staging_path)


def _table_partition_key(table: Column) -> Column:
    return F.hex(F.xxhash64(table))


def _parse_ddl_statements(ddl_lines_df: DataFrame) -> DataFrame:
    """Return each USE and CREATE TABLE with its active `database` and its scope, from position `since` to `until`."""
    file_window = Window.partitionBy("file_path").orderBy("place")
    line = F.col("statement")
    database = F.last(
        F.when(line.startswith("USE "), statements.first_name(line)), True
    ).over(file_window)
    statement_start = F.last(
        F.when(line.rlike("^(?:USE|CREATE) "), F.col("place")), True
    ).over(file_window)
    tagged_df = ddl_lines_df.withColumns(
        {"database": database, "since": statement_start}
    ).dropna(subset="since")
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "statement")))["statement"], "\n"
    )
    statement_text = F.regexp_extract(text, r"(?ms)\A.*?;\s*$", 0).alias("text")
    statements_df = tagged_df.groupBy("file_path", "since", "database").agg(
        statement_text
    )
    is_create = F.col("text").startswith("CREATE")
    ddl_df = statements_df.withColumns(
        {
            "table": F.when(is_create, statements.first_name(F.col("text"))),
            "columns": F.when(
                is_create, statements.parse_column_definitions(F.col("text"))
            ),
            "problem": F.when(F.col("text") == "", "has a statement that is cut off"),
        }
    )
    lookahead_window = (
        Window.partitionBy("file_path")
        .orderBy(F.desc("since"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    next_use = F.min(F.when(F.col("text").startswith("USE"), F.col("since"))).over(
        lookahead_window
    )
    next_definition = F.lead("since").over(
        Window.partitionBy("file_path", "table").orderBy("since")
    )
    qualified_name = F.when(is_create, F.concat_ws(".", "database", "table"))
    return ddl_df.withColumns(
        {"until": F.least(next_use, next_definition), "name": qualified_name}
    ).drop("text")


def _join_table_schema(rows_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Add the table's qualified `name` and its `columns`, ordered like the row's values; null for undeclared tables."""

    def is_in_scope(definition: Column) -> Column:
        position = F.col("place")
        until = definition["until"]
        return (definition["since"] < position) & (until.isNull() | (position < until))

    def lookup_column(name: Column) -> Column:
        return F.get(
            "declared.columns",
            F.array_position("declared.columns.name", name).cast("int") - 1,
        )

    joined_df = lookup_join(rows_df, definitions_df, ["file_path", "table"])
    joined_df = joined_df.withColumn("declared", F.get(F.filter("all", is_in_scope), 0))
    columns = F.when(
        F.size("listed") > 0, F.transform("listed", lookup_column)
    ).otherwise(F.col("declared.columns"))
    return joined_df.withColumns(
        {"name": F.col("declared.name"), "columns": columns}
    ).drop("all", "declared")


def _row_error() -> Column:
    cast_checks = F.zip_with(
        "values",
        "columns.type",
        lambda value, data_type: data_type.isNotNull()
        & statements.is_castable(value, data_type),
    )
    schema_error = (
        F.when(F.isnull("name"), "has rows of an undeclared table")
        .when(
            F.size("values") != F.size("columns"),
            "has a row with too few or too many values",
        )
        .when(
            F.array_contains(cast_checks, False),
            "has a value that does not fit its column",
        )
    )
    return F.coalesce("problem", schema_error).alias("problem")


def _ledger(dumps_df: DataFrame, ddl_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    validation_df = union_by_name(
        [
            ddl_df.select(
                "file_path", F.col("since").alias("place"), "problem", "name"
            ),
            rows_df.select(
                "file_path", "place", _row_error(), F.lit(True).alias("is_row")
            ),
        ]
    )
    first_error = F.min(
        F.when(F.col("problem").isNotNull(), F.struct("place", "problem"))
    )["problem"]
    file_stats_df = validation_df.groupBy("file_path").agg(
        F.count("name").alias("n_tables"),
        F.count("is_row").alias("n_rows"),
        first_error.alias("problem"),
    )
    ledger_df = dumps_df.join(file_stats_df, "file_path", "left").fillna(
        0, ["n_tables", "n_rows"]
    )
    ledger_df = ledger_df.withColumn(
        "problem",
        F.coalesce("problem", F.when(F.col("n_tables") == 0, "declares no table")),
    )
    last_valid_path = F.max(F.when(F.isnull("problem"), F.col("file_path"))).over(
        Window.partitionBy("site_id")
    )
    status = F.when(F.col("problem").isNotNull(), CORRUPT).when(
        F.col("file_path") == last_valid_path, RESTORED
    )
    return ledger_df.withColumn("status", status.otherwise(SUPERSEDED))


def _common_type(data_types: Collection[str]) -> str:
    """Return a lossless common type for a column whose declared type may differ between sites."""
    if len(data_types) == 1:
        return next(iter(data_types))
    return (
        max(data_types, key=_TYPE_WIDENING_ORDER.index)
        if set(data_types) <= set(_TYPE_WIDENING_ORDER)
        else "string"
    )


def _schemas(ddl_df: DataFrame) -> dict[tuple[str, str], dict[str, str]]:
    """Merge schemas across sites, keyed by (qualified name, table name). Column names match case-insensitively."""
    columns_df = ddl_df.select("name", "table", F.posexplode("columns"))
    merged = columns_df.groupBy("name", "table", F.lower("col.name").alias("key"))
    merged = merged.agg(
        F.min("pos"), F.max("col.name"), F.collect_set("col.type")
    ).drop("key")
    schemas = defaultdict(dict)
    for name, table, _, column, data_types in sorted(
        collect_at_most(merged, _MAX_COLUMNS, "columns in all tables")
    ):
        schemas[name, table][column] = _common_type(data_types)
    return schemas


def _cast_to_schema(rows_df: DataFrame, schema: dict[str, str]) -> DataFrame:
    def cast_column(name: str, data_type: str) -> Column:
        value = F.get(
            "values", F.array_position("keys", name.lower()).cast("int") - 1
        ).try_cast(data_type)
        return value.alias("site_id_in_dump" if name.lower() == "site_id" else name)

    keyed_df = rows_df.withColumn(
        "keys", F.transform("columns.name", lambda name: F.lower(name))
    )
    return keyed_df.select(
        "site_id", *(cast_column(*field) for field in schema.items())
    )


class RestoredDumps:
    """Tables restored into `output`. Each restore writes a full snapshot to a new folder, visible once committed."""

    def __init__(self, spark: SparkSession, output: str):
        self._spark = spark
        self._output = Folder(spark, output)
        self._runs = Folder(spark, f"{output}/runs")

    def restore(
        self,
        folder: str,
        encoding: str = "utf-8",
        stop_at_database: str | None = "mrs",
        extract_site_id: Callable[[Column], Column] = top_folder,
    ) -> "RestoredDumps":
        """Recursively restore every '.sql' file under `folder` whose name doesn't start with 'modified'.

        Everything from the USE statement for `stop_at_database` onward is ignored. `extract_site_id` derives a dump's
        site ID from its path relative to `folder`. A dump with any error is skipped entirely and logged, without
        affecting the others. If a site has several valid dumps, the last by path is used. Each INSERT must be on a
        single line.
        """
        files_df = list_files(self._spark, folder).where(
            F.col("file_path").rlike(r"/(?!modified)[^/]*\.sql\z")
        )
        depth = Folder(self._spark, folder).address().count("/")
        dumps_df = files_df.withColumn(
            "site_id",
            extract_site_id(
                F.regexp_replace("file_path", f"^(?:[^/]*/){{1,{depth + 1}}}", "")
            ),
        )
        with working_folder(
            self._spark, "dump-rows"
        ) as staging_path, self._output.draft_folder("tables") as run_folder:
            staged_df = _stage_dumps(self._spark, folder, encoding, staging_path)
            ddl_df = materialize(
                _parse_ddl_statements(staged_df.where(F.col("part") == _DDL_PARTITION))
            )
            cutoffs = ddl_df.where(F.col("database") == stop_at_database).groupBy(
                "file_path"
            )
            cutoffs = broadcast_if_small(cutoffs.agg(F.min("since").alias("stop")))

            def filter_before_cutoff(df: DataFrame, position_col: str) -> DataFrame:
                return lookup_join(df, cutoffs, ["file_path"]).where(
                    F.isnull("stop") | (F.col(position_col) < F.col("stop"))
                )

            ddl_df = filter_before_cutoff(ddl_df, "since")
            definitions = F.collect_list(
                F.struct("since", "until", "name", "columns")
            ).alias("all")
            definitions_df = broadcast_if_small(
                ddl_df.groupBy("file_path", "table").agg(definitions)
            )
            rows_df = _join_table_schema(
                filter_before_cutoff(
                    staged_df.where(F.col("part") != _DDL_PARTITION), "place"
                ),
                definitions_df,
            )
            ledger_df = materialize(_ledger(dumps_df, ddl_df, rows_df))
            manifest = {
                "folder": run_folder.name,
                "tables": self._write(run_folder.path, ledger_df, ddl_df, rows_df),
            }
            run_folder.keep = True
            self._runs.create_file(
                f"{len(self._finished()):06d}.json", json.dumps(manifest)
            )
        for error, count in (
            ledger_df.dropna(subset="problem").groupBy("problem").count().collect()
        ):
            log.warning(
                "%d dumps were not restored because each %s; the ledger names them",
                count,
                error,
            )
        return self

    def table_names(self) -> list[str]:
        """The restored tables, named like 'client.person'."""
        return self._latest()["tables"]

    def table(self, name: str) -> DataFrame:
        """Return a table's rows from all sites, with `site_id`. Columns missing from a site's dump are null."""
        return self._spark.read.parquet(
            f"{self._output.path}/{self._latest()['folder']}/{_safe_folder_name(name)}"
        )

    def ledger(self) -> DataFrame:
        """Return one row per dump, with its `site_id`, `status`, first error (`problem`), and table and row counts."""
        return self._spark.read.parquet(
            f"{self._output.path}/{self._latest()['folder']}/ledger"
        )

    def _write(
        self, folder: str, ledger_df: DataFrame, ddl_df: DataFrame, rows_df: DataFrame
    ) -> list[str]:
        sites_df = broadcast_if_small(
            ledger_df.where(F.col("status") == RESTORED).select("file_path", "site_id")
        )
        schemas, rows_df = _schemas(ddl_df.join(sites_df, "file_path")), lookup_join(
            rows_df, sites_df, ["file_path"], "inner"
        )

        def write_table(name: str, table: str) -> None:
            table_df = rows_df.where(
                (F.col("part") == _table_partition_key(F.lit(table)))
                & (F.col("name") == name)
            )
            _cast_to_schema(table_df, schemas[name, table]).write.parquet(
                f"{folder}/{_safe_folder_name(name)}"
            )

        ledger_df.write.parquet(f"{folder}/ledger")
        return list(
            run_concurrently(
                self._spark,
                {name: partial(write_table, name, table) for name, table in schemas},
            )
        )

    def _finished(self) -> list[str]:
        return [name for name in self._runs.names() if name.endswith(".json")]

    def _latest(self) -> dict:
        if not (manifest_files := self._finished()):
            raise FileNotFoundError(
                f"No dumps have been restored into {self._output.path}"
            )
        return json.loads(self._runs.read_file(manifest_files[-1]))


def _safe_folder_name(table: str) -> str:
    """Build a folder name from a URL-encoded table name. Names come from the dumps, so this prevents path traversal."""
    return f"table-{quote(table, safe='')}"
