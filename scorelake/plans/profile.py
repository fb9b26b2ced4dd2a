"""Profile the raw tables for validation failures, data lost in cleaning and unmatched join keys."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorelake import datasets
from scorelake.datasets import RAW_ORDER, read_raw
from scorelake.functions.binding import with_computed_columns
from scorelake.functions.parsing import is_missing, to_integer
from scorelake.operators import checks, cleaning
from scorelake.operators.batches import union_by_name
from scorelake.operators.joins import find_hot_keys, lookup_join
from scorelake.operators.rules import CleaningRules
from scorelake.sources.lake import Lake
from scorelake.sources.scratch import stage


def count_rows_per_season(raw_df: DataFrame) -> DataFrame:
    """Count rows per season, ignoring seasons that cannot be parsed as integers."""
    raw_counts = raw_df.groupBy(F.col("season").cast("string").alias("season")).count()
    return (
        with_computed_columns(raw_counts, {"season": to_integer(F.col("season"))})
        .filter(F.isnotnull("season"))
        .groupBy("season")
        .agg(F.sum("count").alias("row_count"))
    )


def season_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw scoreboard rows per season, largest first, as a sanity check after a load."""
    raw_df = read_raw(spark, data_dir, datasets.SCOREBOARD)
    return count_rows_per_season(raw_df).orderBy(F.desc("row_count"), "season")


def check_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per non-nullable raw column and flag where strict cleaning would fail."""

    def check_dataset(rules: CleaningRules) -> DataFrame:
        raw_df = read_raw(spark, data_dir, rules)
        report = checks.report(
            raw_df, [checks.not_missing(raw_df, name) for name in rules.non_nullable]
        )
        dataset = F.lit(rules.dataset).alias("dataset")
        return report.select(
            dataset, "column_name", "violations", "passed", "stops_run"
        )

    return union_by_name([check_dataset(rules) for rules in datasets.ALL])


def profile_coercion_failures(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Count missing, invalid and valid values in each numeric or timestamp column.

    ``top_invalid`` is the most frequent invalid value, with ties broken by ascending code point.
    """
    columns = [
        name
        for name in raw_df.columns
        if rules.type_of(name) not in ("string", "boolean")
    ]
    typed_df = cleaning.coerce_types_with_raw(raw_df.select(*columns), rules)
    stack_args = [
        expr
        for name in columns
        for expr in (
            F.lit(name),
            F.isnotnull(name),
            F.when(F.isnull(name), F.col("raw")[name]),
        )
    ]
    value_counts = (
        typed_df.select(
            F.stack(F.lit(len(columns)), *stack_args).alias(
                "column_name", "parsed", "text"
            )
        )
        .groupBy("column_name", "parsed", "text")
        .count()
    )
    is_parsed, count = F.col("parsed"), F.col("count")
    is_invalid = ~is_missing(F.col("text"))
    top_invalid = F.min(F.when(is_invalid, F.struct((-count).alias("rarity"), "text")))

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    # Zero-count placeholder rows ensure every column gets a result even if the table is empty.
    placeholders = raw_df.sparkSession.range(1).select(
        F.explode(F.lit(columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        union_by_name([value_counts, placeholders])
        .groupBy(F.lit(rules.dataset).alias("dataset"), "column_name")
        .agg(
            sum_counts_if(~is_parsed & ~is_invalid).alias("missing_values"),
            sum_counts_if(is_invalid).alias("invalid_values"),
            sum_counts_if(is_parsed).alias("valid_values"),
            top_invalid["text"].alias("top_invalid"),
            F.coalesce(-top_invalid["rarity"], F.lit(0)).alias("top_invalid_count"),
        )
    )


def coercion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lenient parsing failures per typed raw column, with the most frequent invalid value."""
    return union_by_name(
        [
            profile_coercion_failures(read_raw(spark, data_dir, rules), rules)
            for rules in datasets.ALL
        ]
    )


def find_rejected_rows(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    """Return the full raw rows that cleaning drops, each with a rejection ``reason``.

    A row is 'missing' or 'invalid' based on its first failing column (column_name and raw_value),
    or a 'duplicate' of kept_line_no, with ``contradicts`` set if any typed value differs.
    """
    typed_df = cleaning.coerce_types_with_raw(raw_df, rules)
    is_valid = cleaning.is_valid(typed_df, rules)
    keys = list(rules.dedupe_subset)
    first_violation = F.coalesce(
        *[
            F.when(
                F.isnull(c),
                F.struct(F.lit(c).alias("name"), F.col("raw")[c].alias("text")),
            )
            for c in rules.non_nullable
        ]
    )
    checked_df = typed_df.select(
        "line_no",
        "raw",
        first_violation.alias("unusable"),
        F.struct(*[name for name in raw_df.columns if name not in RAW_ORDER]).alias(
            "values"
        ),
        *[F.when(is_valid, F.col(key)).alias(key) for key in keys],
    )
    # Deduplication only affects duplicate keys, which are rare. Invalid rows all have a null key,
    # which never matches in the join but is counted here so that it is salted if it causes skew.
    first_per_key = checked_df.groupBy(*keys).agg(
        F.min(F.struct("line_no", "values")).alias("kept"), F.count("*").alias("copies")
    )
    duplicate_keys = stage(first_per_key.filter(F.col("copies") > 1), "repeated_keys")
    hot_keys = find_hot_keys(
        duplicate_keys, keys, weight="copies", lookups=[duplicate_keys]
    )
    reason = (
        F.when(F.isnull("unusable"), "duplicate")
        .when(is_missing(F.col("unusable.text")), "missing")
        .otherwise("invalid")
    )
    return (
        lookup_join(
            checked_df, duplicate_keys, keys, spread_by=["line_no"], hot=hot_keys
        )
        .filter(F.isnotnull("unusable") | (F.col("line_no") > F.col("kept.line_no")))
        .select(
            "raw.*",
            reason.alias("reason"),
            F.col("unusable.name").alias("column_name"),
            F.col("unusable.text").alias("raw_value"),
            F.col("kept.line_no").alias("kept_line_no"),
            (F.col("values") != F.col("kept.values")).alias("contradicts"),
        )
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the raw scoreboard rows that cleaning drops, and return why each was dropped."""
    rejected_df = find_rejected_rows(
        read_raw(spark, data_dir, datasets.SCOREBOARD), datasets.SCOREBOARD
    )
    result = Lake.at(spark, out_dir).write_table(
        "quarantine/scoreboard_rows", rejected_df
    )
    return result.rows.select(
        "line_no", "reason", "column_name", "raw_value", "kept_line_no", "contradicts"
    )


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team, opponent and venue IDs in clean games with no match in the clean dimensions.

    These produce nulls in the wide table, which the output quality gate does not detect.
    ``was_dropped`` is true if cleaning dropped the ID's row and false if it never existed.
    """

    def read_dimension_ids(rules: CleaningRules) -> DataFrame:
        (key,) = rules.dedupe_subset
        raw_df = read_raw(spark, data_dir, rules).select(*rules.non_nullable)
        typed_df = cleaning.coerce_types(raw_df, rules)
        is_venue = F.lit(rules is datasets.VENUES).alias("is_venue")
        is_valid = cleaning.is_valid(typed_df, rules).alias("valid")
        return typed_df.select(is_venue, F.col(key).alias("missing_id"), is_valid)

    raw_df = read_raw(spark, data_dir, datasets.SCOREBOARD)
    games = raw_df.select(*RAW_ORDER, *datasets.REQUIRED_GAME_COLUMNS, "venue_id")
    id_cols = [
        F.col(f"{role}_id").alias(role) for role in ("team", "opponent", "venue")
    ]
    referenced_ids = (
        cleaning.clean(games, datasets.SCOREBOARD, RAW_ORDER)
        .unpivot("date", id_cols, "role", "missing_id")
        .filter(F.isnotnull("missing_id"))
        .groupBy("role", "missing_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    dimension_ids = (
        union_by_name(
            [read_dimension_ids(datasets.TEAMS), read_dimension_ids(datasets.VENUES)]
        )
        .groupBy("is_venue", "missing_id")
        .agg(F.bool_or("valid").alias("known"))
    )
    return (
        referenced_ids.withColumn("is_venue", F.col("role") == "venue")
        .join(dimension_ids, ["is_venue", "missing_id"], "left")
        .filter(~F.col("known").eqNullSafe(True))
        .select(*referenced_ids.columns, F.isnotnull("known").alias("was_dropped"))
    )
