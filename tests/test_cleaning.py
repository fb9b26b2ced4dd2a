"""Tests for rule-based cleaning, strict mode and the audit table, using synthetic dirty rows."""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from scorelake import datasets
from scorelake.errors import RuleViolationError
from scorelake.operators.rules import CleaningRules
from scorelake.plans import clean, clean_sql
from scorelake.sources import csv
from scorelake.sources.lake import Lake
from tests.compare import assert_matches_sql, assert_same_rows, collect_sorted_rows

TEAM_ROWS = [
    (5, "7", "Second"),
    (2, "7.0", "First"),
    (1, "7", "N/A"),
    (3, "TBD", "Invalid id"),
    (4, " 8 ", " "),
]


@pytest.fixture
def raw_teams(spark):
    return spark.createDataFrame(TEAM_ROWS, ["line_no", " Team  ID ", "team_name"])


def test_drops_invalid_rows_before_deduplicating_and_audits_both(lake, raw_teams):
    clean_layer = clean.write_clean_layer(
        lake, raw_teams, datasets.TEAMS, raw_path="in"
    )
    assert collect_sorted_rows(clean_layer.rows) == [(2, 7, "First"), (4, 8, " ")]
    audit_record = clean.audit_table(lake).first().asDict()
    assert audit_record.pop("run_timestamp").endswith("Z")
    assert audit_record == {
        "dataset": "teams",
        "raw_rows": 5,
        "raw_columns": [" Team  ID ", "team_name"],
        "dropped_rows_missing_required_values": 2,
        "dropped_duplicate_rows": 1,
        "clean_rows": 2,
        "missing_on_input": {"team_id": 0, "team_name": 1},
        "raw_path": "in",
        "rules_path": "scorelake/rules/teams.json",
        "clean_path": clean_layer.path,
        "notes": ["Renamed columns: ' Team  ID ' -> 'team_id'"],
    }


def test_strict_mode_raises_on_missing_but_not_invalid_values(lake, raw_teams):
    with pytest.raises(
        RuleViolationError,
        match=r"after_standardize: column 'team_name'.*\(1 violation",
    ):
        clean.write_clean_layer(lake, raw_teams, datasets.TEAMS, strict=True)
    assert not Path(lake.path("clean/teams")).exists()
    complete_df = raw_teams.filter("line_no <> 1")
    clean_layer = clean.write_clean_layer(
        lake, complete_df, datasets.TEAMS, strict=True
    )
    assert clean_layer.row_count == 2


def test_missing_or_duplicate_columns_raise_without_strict_mode(lake, raw_teams):
    with pytest.raises(RuleViolationError, match="absent: team_id, team_name"):
        clean.write_clean_layer(lake, raw_teams.select("line_no"), datasets.TEAMS)
    duplicate_columns_df = raw_teams.toDF("line_no", "Team ID", "team_id")
    with pytest.raises(RuleViolationError, match="standard name: team_id"):
        clean.write_clean_layer(lake, duplicate_columns_df, datasets.TEAMS)


@pytest.mark.parametrize(
    ("rules", "kept"),
    [
        (CleaningRules("x"), 5),
        (
            CleaningRules(
                "x", non_nullable=("team_name", "absent"), dedupe_subset=("absent",)
            ),
            4,
        ),
        (
            CleaningRules(
                "x", integer_columns=("team_id",), dedupe_subset=("team_id", "absent")
            ),
            3,
        ),
    ],
)
def test_ignores_rules_for_missing_columns(lake, raw_teams, rules, kept):
    assert clean.write_clean_layer(lake, raw_teams, rules).row_count == kept


def test_reads_raw_layer_from_csv(spark, tmp_path):
    (tmp_path / "teams_raw.csv").write_text(
        'Team ID,Team Name\n7,"Owls, Old"\n7.0,Later\n'
    )
    assert collect_sorted_rows(clean.clean_teams(spark, str(tmp_path))) == [
        (1, 7, "Owls, Old")
    ]
    (tmp_path / "teams_raw.csv").write_text(
        "Line No,team_id,team_name\n10,7,Later\n2,7,First\n"
    )
    assert collect_sorted_rows(clean.clean_teams(spark, str(tmp_path))) == [
        (2, 7, "First")
    ]


@pytest.mark.parametrize("rules", datasets.ALL, ids=lambda rules: rules.dataset)
def test_reordered_csv_and_source_table_clean_identically(
    spark, odd_dir, lake, tmp_path, rules
):
    reordered_df = datasets.read_raw(spark, odd_dir, rules).orderBy(F.hash("line_no"))
    csv.write_csv(reordered_df, str(tmp_path / f"{rules.dataset}_raw.csv"))
    from_csv = clean.clean_table(Lake.at(spark, None), str(tmp_path), rules)
    assert_same_rows(from_csv.rows, clean.clean_table(lake, odd_dir, rules).rows)


def test_rule_file_overrides_packaged_rules(spark, tmp_path):
    (tmp_path / "teams_raw.csv").write_text("team_id,team_name\n7,Owls\n8,Owls\n")
    (tmp_path / "rules.json").write_text('{"dedupe_subset": ["team_name"]}')
    run = clean.CleaningRun(rule_file=str(tmp_path / "rules.json"), splittable=True)
    assert collect_sorted_rows(clean.clean_teams(spark, str(tmp_path), run=run)) == [
        (1, "7", "Owls")
    ]


def test_cleans_csv_in_line_order_with_rule_file(spark, lake, tmp_path):
    (tmp_path / "in.csv").write_text(
        "Id,Lat.,Zip\n2,1.5,00460\n1,north,NA\n2.0,9,later\n"
    )
    config = {
        "numeric_columns": ["id", "lat."],
        "dedupe_subset": ["id"],
        "date_columns": None,
    }
    rule_file = tmp_path / "rules.json"
    rule_file.write_text(json.dumps({**config, "output_filename": "places.csv"}))
    clean_df = clean.clean_with_rule_file(
        spark, str(tmp_path), "in.csv", str(rule_file), lake.root
    )
    assert clean_df.columns == ["id", "lat.", "zip"]
    assert collect_sorted_rows(clean_df) == [(1, None, None), (2, 1.5, "00460")]
    assert Path(lake.path("clean/places")).exists()


@pytest.mark.parametrize("rules", datasets.ALL, ids=lambda rules: rules.dataset)
def test_cleaning_is_idempotent(spark, odd_dir, lake, tmp_path, rules):
    first_pass = clean.clean_table(lake, odd_dir, rules)
    other_lake = Lake(spark, str(tmp_path / "again"))
    second_pass = clean.clean_csv(other_lake, first_pass.path, rules, strict=True)
    assert_same_rows(second_pass.rows, first_pass.rows)


def test_audit_table_retains_every_run(spark, odd_dir, small_dir, lake):
    for data_dir in (odd_dir, small_dir):
        metrics_df = clean.cleaning_metrics(spark, data_dir, lake.root).drop(
            "run_timestamp"
        )
        assert_matches_sql(metrics_df, clean_sql.CLEANING_COUNTS, data_dir)
    assert clean.audit_table(lake).count() == 6
