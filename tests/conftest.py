from collections.abc import Callable, Iterator

import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from carelake.session import build_session
from carelake.sources.tables import ClinicTables
from tests.by_hand import ScreeningData
from tests.rough_data import write_dirty_copy
from tests.support import make_arrow_table, data_folder, get_initial_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "2g",
        "spark.buffer.pageSize": "1m",
        # Much of the code under test runs only once, so using only the C1 JIT compiler is fastest.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Xmn256m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("carelake tests", "local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    dirty_dir = tmp_path_factory.mktemp("rough")
    write_dirty_copy(data_folder("sf0.01"), dirty_dir)
    return str(dirty_dir)


@pytest.fixture
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds the named source table from row dictionaries."""

    def build(name: str, *rows: dict) -> DataFrame:
        arrow_table = make_arrow_table(name, *rows)
        return spark.createDataFrame(
            arrow_table,
            from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True),
        )

    return build


@pytest.fixture
def clinic(table) -> Callable[..., ClinicTables]:
    """Return a factory that builds clinic tables from row lists. Omitted tables are empty; `site_id` defaults to 'A'."""

    def build(**tables: list[dict]) -> ClinicTables:
        return ClinicTables(
            lambda name: table(
                name, *({"site_id": "A", **row} for row in tables.get(name, []))
            )
        )

    return build


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark config for one test. The original values are restored on teardown."""
    original_conf = {}

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure) -> None:
    """Disable AQE partition coalescing so that small test data spans several shuffle partitions, as large data would."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is written or checkpointed during the test."""
    df_class, plans = type(spark.range(0)), []
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "write",
        property(lambda df: plans.append(get_initial_plan(df)) or write(df)),
    )
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_initial_plan(df)) or checkpoint(df),
    )
    return plans


@pytest.fixture(scope="session")
def screenings() -> ScreeningData:
    return ScreeningData(data_folder("sf0.01"))


@pytest.fixture
def run(spark, screenings) -> Callable[..., pd.DataFrame]:
    """Return a function that runs a query on the screenings and collects it to pandas, sorted by a unique key."""

    def run_query(query, *key_columns: str) -> pd.DataFrame:
        result = query(spark, screenings.folder).toPandas()
        return result.set_index(
            list(key_columns or ["screening_id"]), verify_integrity=True
        ).sort_index()

    return run_query
