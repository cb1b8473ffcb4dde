"""Input tables for the named queries and the base DataFrames derived from them."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegauge.frames import read_parquet_or_empty
from tidegauge.operators.events import FEED_ORDER, score_events
from tidegauge.operators.index import build_index
from tidegauge.operators.ledger import daily_volume, deduplicate_entries, monthly_volume
from tidegauge.runtime import create_temp_dir
from tidegauge.schemas import INPUT_TABLES
from tidegauge.settings import DEFAULT_SETTINGS, Settings
from tidegauge.sources.folders import Folder
from tidegauge.sources.state import STORE_ORDER, StateFolder


@dataclass(frozen=True)
class Inputs:
    """Input configuration that a named query accepts in place of a plain folder of `tables`.

    If `state` is set, history is read from the update jobs' store, ledger and published index.
    `settings` control scoring and indexing, and `frames` override input tables by name.
    Job output is persisted under `results` if set, and otherwise deleted when the application ends.
    """

    tables: str | None = None
    state: str | None = None
    settings: Settings = DEFAULT_SETTINGS
    frames: Mapping[str, DataFrame] = field(default_factory=dict)
    results: str | None = None


DataDir = str | Inputs


class MissingTable(LookupError):
    """Raised when a query needs an input table but no tables folder is configured."""


def _inputs(data_dir: DataDir) -> Inputs:
    return data_dir if isinstance(data_dir, Inputs) else Inputs(data_dir)


def table_path(data_dir: DataDir, name: str) -> str:
    """Return the path of an input table, which may be one Parquet file or a folder of them."""
    folder = _inputs(data_dir).tables
    if folder is None:
        raise MissingTable(f"This query needs a data folder with the table {name}.")
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: DataDir, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if name in _inputs(data_dir).frames:
        return data_dir.frames[name]
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


class History:
    """Reader for previous runs' data, from a state folder or from `event_store` and `day_ledger`.

    Before the first run a data folder has neither table, and both read as empty.
    """

    def __init__(self, spark: SparkSession, data_dir: DataDir) -> None:
        self._spark = spark
        self._inputs = _inputs(data_dir)
        self.settings = self._inputs.settings
        self.state = (
            StateFolder(spark, self._inputs.state) if self._inputs.state else None
        )
        folder = Folder(spark, self._inputs.state or self._inputs.tables)
        if not folder.exists():
            raise FileNotFoundError(folder.path)

    def _read(self, name: str) -> DataFrame:
        return read_parquet_or_empty(
            self._spark, table_path(self._inputs, name), INPUT_TABLES[name]
        )

    def stored(self) -> DataFrame:
        """Return the stored reports, including all their ordering columns."""
        return self.state.store() if self.state else self._read("event_store")

    def reports(self) -> DataFrame:
        return self.stored().select(
            *StructType.fromDDL(INPUT_TABLES["event_store"]).names
        )

    def entries(self) -> DataFrame:
        """Return the raw ledger entries, in which a day may appear more than once."""
        if not self.state:
            return self._read("day_ledger")
        entries = self.state.ledger().withColumnRenamed("save", "entry_seq")
        return entries.to(StructType.fromDDL(INPUT_TABLES["day_ledger"]))

    def ledger(self) -> DataFrame:
        return deduplicate_entries(self.entries())

    def events(self) -> DataFrame:
        settings = self.settings
        order = STORE_ORDER if self.state else FEED_ORDER
        focal = settings.filters.focal
        return score_events(self.stored(), settings.index, focal=focal, order=order)

    def daily_volume(self) -> DataFrame:
        return daily_volume(self.ledger())

    def monthly_volume(self) -> DataFrame:
        return monthly_volume(self.ledger())

    def index(self) -> DataFrame:
        if self.state:
            return self.state.index.read()
        return build_index(self.events(), self.monthly_volume(), self.settings.index)


def create_job_folder(spark: SparkSession, data_dir: DataDir, purpose: str) -> str:
    """Return the path of a new output folder for a named query's job."""
    results_dir = _inputs(data_dir).results
    if results_dir is None:
        return create_temp_dir(spark, purpose)
    folder = Folder(spark, results_dir) / purpose
    if folder.exists():
        raise FileExistsError(folder.path)
    return folder.path


def create_empty_state(spark: SparkSession, data_dir: DataDir) -> StateFolder:
    """Create an empty state for a named query's job."""
    return StateFolder(spark, create_job_folder(spark, data_dir, "state"))


def create_state_from_history(spark: SparkSession, data_dir: DataDir) -> StateFolder:
    """Create a new state initialised from the given history, without modifying that history."""
    state = create_empty_state(spark, data_dir)
    history = History(spark, data_dir)
    if history.state:
        state.replace(history.state.store().drop("save"), history.ledger())
    else:
        state.adopt(table_path(data_dir, "event_store"), history.ledger())
    return state
