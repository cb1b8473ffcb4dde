import pandas as pd
import pytest

from tests.builders import collect_column, day, make_df, make_report, stored
from tidegauge.plans.migration import (
    ForeignFile,
    reconcile_external_index,
    reconcile,
    import_external_state,
)
from tidegauge.plans.updates import run_update
from tidegauge.settings import RunWindow
from tidegauge.sources.feeds import ReportFeed


@pytest.fixture
def foreign(tmp_path):
    store_path = tmp_path / "their.parquet"
    ledger_path = tmp_path / "their.csv"
    rows = [
        stored(date_str, file_date=date_str)
        for date_str in ("2019-03-02", "2019-03-03")
    ]
    pd.DataFrame(rows).rename(columns={"action_geo": "place"}).to_parquet(store_path)
    ledger_path.write_text("status,date,total_events\nok,2019-03-02,50\n")
    return (
        ForeignFile(str(store_path), {"place": "action_geo"}),
        ForeignFile(str(ledger_path), {"date": "file_date"}),
    )


def test_update_resumes_from_import_without_modifying_source_files(
    spark, state, foreign, tmp_path
):
    original_contents = {file: file.read_bytes() for file in tmp_path.glob("their.*")}
    import_external_state(state, *foreign)
    assert collect_column(state.index.read(), "total_mentions") == [8]
    feed = ReportFeed(
        make_df(spark, "feed_reports", [make_report("2019-03-03", num_mentions="1")])
    )
    run_update(feed, state, RunWindow(day("2019-03-04"), day("2019-03-02")))
    (row,) = state.index.read().collect()
    assert (row.conflict_events, row.total_mentions, row.feed_total) == (2, 5, 51)
    assert {file: file.read_bytes() for file in original_contents} == original_contents


def test_external_index_reconciles_without_code_columns(state, foreign, tmp_path):
    import_external_state(state, *foreign)
    external_pdf = pd.read_csv(state.index.file).filter(regex="^(?!code_)")
    external_pdf.rename(columns={"month": "date"}).to_csv(
        tmp_path / "index.csv", index=False
    )
    reconciled_df = reconcile_external_index(
        state, ForeignFile(f"{tmp_path}/index.csv", {"date": "month"})
    )
    assert collect_column(reconciled_df, "agrees") == [True]


def test_invalid_column_mapping_raises_without_saving_state(state, foreign):
    store, ledger = foreign
    with pytest.raises(ValueError, match="file_date"):
        import_external_state(
            state, store, ForeignFile(ledger.path, {"day": "file_date"})
        )
    assert state.saves() == []


def test_reconcile_requires_month_on_both_sides_with_matching_values(spark):
    schema = "month INT, conflict_events INT, total_mentions INT, index_value DOUBLE, category STRING"
    published = {1: 100 + 1e-8, 2: 100.001, 3: None, 4: None, 5: 1e-10, 6: None}
    rebuilt = {1: 100.0, 2: 100.0, 3: None, 4: 0.0, 5: 0.0, 7: None}
    index_dfs = (
        make_df(
            spark,
            schema,
            [{"month": month, "index_value": value} for month, value in index.items()],
        )
        for index in (published, rebuilt)
    )
    assert collect_column(reconcile(*index_dfs), "agrees") == [
        True,
        False,
        True,
        False,
        True,
        False,
        False,
    ]
