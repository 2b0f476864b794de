"""Incident lifecycles and timelines, aggregated from emergency reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from roadbook.functions.times import seconds_between
from roadbook.functions.values import all_not_null
from roadbook.jobs import job
from roadbook.operators.scans import aggregate_over_key, running_sum
from roadbook.operators.series import Series
from roadbook.operators.sizing import ready_to_sample
from roadbook.sources.tables import read_table

ACTIVE = "Active"
RESOLVED = "Resolved"


def has_incident_type() -> Column:
    """Return true unless the type is null or the string ``None``, which senders use to mean "no incident"."""
    return col("incident_type") != "None"


def is_incident_report() -> Column:
    """Return true for reports with an id, incident id, event time and incident type."""
    return all_not_null("id", "incident_id", "event_time") & has_incident_type()


def get_first_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """Return ``event_time``, ``id`` and the given columns from each incident's earliest report."""
    first_report = F.min(struct("event_time", "id", *columns))
    return (
        reports.groupBy("incident_id")
        .agg(first_report.alias("first"))
        .select("first.*")
    )


def aggregate_incidents(reports: DataFrame) -> DataFrame:
    """Aggregate reports into one row per incident.

    An incident opens at its first active report and is resolved by the first resolved report at or after that time.
    """
    columns = ("id", "incident_id", "event_time", "incident_type", "incident_status")
    valid_reports = reports.where(is_incident_report()).select(*columns)
    event_time = col("event_time")
    status = col("incident_status")
    active_at = when(status == ACTIVE, event_time)
    with_opened_at = Series.of(
        valid_reports, ["incident_id"], ["id"], has_copies=True
    ).scan(opened_at=aggregate_over_key(F.min, active_at))
    incidents = with_opened_at.rows.groupBy("incident_id", "opened_at").agg(
        count("*").alias("n_reports"),
        F.max(struct("event_time", "id", "incident_type", "incident_status")).alias(
            "last"
        ),
        F.min(
            when((status == RESOLVED) & (event_time >= col("opened_at")), event_time)
        ).alias("resolved_at"),
        F.max(active_at).alias("last_active_at"),
    )
    return incidents.select(
        "incident_id",
        "n_reports",
        col("last.incident_type").alias("last_type"),
        col("last.incident_status").alias("last_status"),
        "opened_at",
        "resolved_at",
        seconds_between("opened_at", "resolved_at").alias("resolve_s"),
        (col("last_active_at") > col("resolved_at")).eqNullSafe(True).alias("reopened"),
    )


def count_open_incidents(reports: DataFrame) -> DataFrame:
    """Return the running count of open incidents after each timestamp at which one opens or closes."""
    open_event = struct(col("opened_at").alias("changed_at"), lit(True).alias("opens"))
    close_event = struct(
        col("resolved_at").alias("changed_at"), lit(False).alias("opens")
    )
    changes = ready_to_sample(
        aggregate_incidents(reports)
        .select(inline(array(open_event, close_event)))
        .where(all_not_null("changed_at"))
        .groupBy("changed_at")
        .agg(
            count_if("opens").alias("n_opened"),
            count_if(~col("opens")).alias("n_closed"),
        )
    )
    # Use a constant partition key for the whole fleet. Series splits it into slices if it is too large for one task.
    timeline = Series.of(changes.withColumn("fleet", lit(0)), ["fleet"], ["changed_at"])
    return timeline.scan(
        n_open=running_sum(col("n_opened") - col("n_closed"))
    ).rows.drop("fleet")


@job
def incident_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each incident's latest state, its time to resolution, and whether it was reopened."""
    return aggregate_incidents(read_table(spark, data_dir, "emergency_data"))


@job
def open_incidents_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open incidents across the fleet over time, for emergency response capacity planning."""
    return count_open_incidents(read_table(spark, data_dir, "emergency_data"))
