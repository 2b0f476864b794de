"""Weekly reports for instructors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    regexp_extract,
    weekday,
    when,
    zeroifnull,
)

from roadbook.functions.times import utc_date, week_start
from roadbook.functions.values import valid_speed_or_null, trim_or_unknown, all_not_null
from roadbook.jobs import job
from roadbook.operators.dedupe import deduplicate_records
from roadbook.operators.ranking import with_rank
from roadbook.sources.tables import read_table

# Captures the reason from a description such as "3 suspensions: Failure to stop".
_REASON_PATTERN = r"(?s)\A[0-9]+ suspensions: (.*)"


def rank_suspension_reasons(failures: DataFrame) -> DataFrame:
    """Count suspensions, faults and devices per week and reason, and rank reasons by faults. Ties share a rank."""
    suspensions = deduplicate_records(
        failures.where(all_not_null("event_time") & (col("num_failures") > 0)),
        week_start("event_time").alias("week_start"),
        trim_or_unknown(regexp_extract("description", _REASON_PATTERN, 1)).alias(
            "reason"
        ),
        "device_id",
        "num_failures",
    )
    reason_counts = suspensions.groupBy("week_start", "reason").agg(
        count("*").alias("n_suspensions"),
        F.sum("num_failures").alias("n_faults"),
        count_distinct("device_id").alias("n_devices"),
    )
    ranked = with_rank(
        reason_counts, ["week_start"], "n_faults", identity="reason", name="reason_rank"
    )
    return ranked.withColumn("reason_rank", col("reason_rank").cast("int"))


def score_riders(
    fixes: DataFrame, failures: DataFrame, reports: DataFrame
) -> DataFrame:
    """Compute riding, test drive and accident metrics per device and week in one aggregation over all three tables."""

    def to_facts(
        records: DataFrame, source: str, dedup_key: Column, **extra_columns: Column
    ) -> DataFrame:
        columns = {
            "source": lit(source),
            "identity": dedup_key,
            "week_start": week_start("event_time"),
            **extra_columns,
        }
        valid_records = records.where(all_not_null("id", "device_id", "event_time"))
        return valid_records.withColumns(columns).select("device_id", *columns)

    faults = when(col("num_failures") > 0, col("num_failures"))
    accident_id = when(col("incident_type") == "Accident", col("incident_id"))
    # Deduplicate fixes and test ticks by record id, but accidents by incident id.
    distinct_facts = (
        to_facts(
            fixes,
            "fix",
            col("id"),
            speed=valid_speed_or_null(),
            weekday=weekday(utc_date("event_time")),
        )
        .unionByName(
            to_facts(failures, "test", col("id"), faults=faults),
            allowMissingColumns=True,
        )
        .unionByName(to_facts(reports, "report", accident_id), allowMissingColumns=True)
        .distinct()
    )
    scorecards = distinct_facts.groupBy("device_id", "week_start").agg(
        count_if(col("source") == "fix").alias("n_fixes"),
        zeroifnull(bit_count(bit_or(expr("shiftleft(1, weekday)")))).alias("n_days"),
        avg("speed").alias("mean_speed"),
        count_if(col("source") == "test").alias("n_test_ticks"),
        count("faults").alias("n_suspensions"),
        zeroifnull(F.sum("faults")).alias("n_faults"),
        count_if((col("source") == "report") & all_not_null("identity")).alias(
            "n_accidents"
        ),
    )
    return with_rank(
        scorecards, ["week_start"], "n_faults", identity="device_id", name="fault_rank"
    )


@job
def suspension_reason_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the reasons for test drive suspensions within each week."""
    return rank_suspension_reasons(read_table(spark, data_dir, "failures_data"))


@job
def rider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly riding activity, suspensions and accidents per device, ranked by fault count."""
    return score_riders(
        read_table(spark, data_dir, "gps_data"),
        read_table(spark, data_dir, "failures_data"),
        read_table(spark, data_dir, "emergency_data"),
    )
