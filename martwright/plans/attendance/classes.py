"""Class attendance: a factless fact table of attendance, and absences derived from enrolments."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    when,
)

from martwright.catalog import job
from martwright.functions.dates import (
    OPEN_END_DATE,
    date_key,
    month_of_date_key,
    parse_date_key,
)
from martwright.functions.money import safe_divide
from martwright.operators.coverage import with_occurrence_flag
from martwright.operators.joins import lookup
from martwright.operators.merge import merge_changes, overwrite_clause, source, target
from martwright.operators.quality import (
    QualityRule,
    get_accepted_rows,
    get_rejected_rows,
)
from martwright.operators.temporal import merge_periods
from martwright.runtime import materialize, run_concurrently
from martwright.sizing import repartition_by_balanced_key
from martwright.sources.feeds import ATTENDANCE_SCANS, CLASS_ENROLMENTS, source_version
from martwright.warehouse import StoredTable, TableSpec, Warehouse, quarantine_spec

REPORT_DAY = datetime.date(2026, 6, 17)
ENROLMENT = ("student_key", "class_key")
PERSON_RULES = (
    QualityRule("missing_student", "student_key IS NULL"),
    QualityRule("missing_teacher", "teacher_key IS NULL"),
)
SCAN_RULES = (*PERSON_RULES, QualityRule("not_a_date", "day IS NULL"))

FACT_STUDENT_ATTENDANCE = TableSpec(
    name="fact_student_attendance",
    grain="one student attending one class on one day",
    columns="""date_key int NOT NULL, student_key bigint NOT NULL, class_key bigint NOT NULL,
        teacher_key bigint NOT NULL, month_key int NOT NULL""",
    key=("date_key", *ENROLMENT),
    verify_key=True,
    partition_by="month_key",
)
ATTENDANCE_QUARANTINE = quarantine_spec(
    "fact_student_attendance_quarantine",
    ATTENDANCE_SCANS,
    ["date_key", *ENROLMENT, "teacher_key"],
)


@job
def attendance_fact_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load badge scans into the factless fact table ``fact_student_attendance`` and return its rows."""
    load_id = source_version(spark, source_dir, ATTENDANCE_SCANS)
    fact_table = load_attendance(
        Warehouse(spark, warehouse_dir),
        ATTENDANCE_SCANS.read(spark, source_dir),
        load_id,
    )
    return fact_table.read().drop("month_key")


def load_attendance(
    warehouse: Warehouse, scans_df: DataFrame, load_id: str
) -> StoredTable:
    """Append new attendance records, quarantine invalid scans, and return the fact table.

    Scans are deduplicated by date, student and class, keeping the lowest teacher key across all loads.
    """
    parsed_df = scans_df.withColumn("day", parse_date_key("date_key"))
    attendance_df = (
        repartition_by_balanced_key(
            get_accepted_rows(parsed_df, SCAN_RULES), FACT_STUDENT_ATTENDANCE.key
        )
        .groupBy(*FACT_STUDENT_ATTENDANCE.key)
        .agg(F.min("teacher_key").alias("teacher_key"))
        .withColumn("month_key", month_of_date_key("date_key"))
    )
    fact_table = warehouse.table(FACT_STUDENT_ATTENDANCE)

    def write_attendance() -> None:
        if fact_table.version() and not fact_table.find_load(load_id):
            min_teacher_clause = overwrite_clause(
                ["teacher_key"], source("teacher_key") < target("teacher_key")
            )
            updates_df = materialize(
                merge_changes(
                    fact_table.read_near(attendance_df),
                    attendance_df,
                    fact_table.spec.key,
                    [min_teacher_clause],
                )
            )
            if not updates_df.isEmpty():
                fact_table.upsert(updates_df)
        fact_table.append_new(attendance_df, load_id)

    run_concurrently(
        warehouse.spark,
        write_attendance,
        lambda: warehouse.table(ATTENDANCE_QUARANTINE).append_new(
            get_rejected_rows(parsed_df, SCAN_RULES).distinct(), load_id
        ),
    )
    return fact_table


@job
def class_attendance_count(
    spark: SparkSession, source_dir: str, day: datetime.date = REPORT_DAY
) -> DataFrame:
    """Count the distinct students who attended each class on ``day``, using only scans the fact load would accept."""
    scans_df = ATTENDANCE_SCANS.read(spark, source_dir).filter(
        col("date_key") == date_key(lit(day))
    )
    student_count = count_distinct("student_key").alias("students_attended")
    return (
        get_accepted_rows(scans_df, PERSON_RULES)
        .groupBy("class_key")
        .agg(student_count)
    )


@job
def student_absences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per enrolled student and missed class meeting."""
    absences_df = _expected_attendance(spark, source_dir).filter(~col("occurred"))
    return absences_df.select(
        date_key("day").alias("date_key"), "class_key", "student_key"
    )


@job
def attendance_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the attendance rate and longest absence streak for each student and class."""
    window = Window.partitionBy(*ENROLMENT).orderBy("day")
    last_attended = F.max(when(col("occurred"), col("meeting_no")).otherwise(0)).over(
        window
    )
    attendance_stats_df = (
        _expected_attendance(spark, source_dir)
        .withColumn("meeting_no", row_number().over(window))
        .withColumn("missed_in_a_row", col("meeting_no") - last_attended)
        .groupBy(*ENROLMENT)
        .agg(
            count("*").cast("int").alias("expected_days"),
            count_if("occurred").cast("int").alias("attended_days"),
            safe_divide(count_if("occurred"), count("*")).alias("attendance_rate"),
            F.max("missed_in_a_row").alias("longest_absence"),
        )
    )
    enrolments_df = (
        CLASS_ENROLMENTS.read(spark, source_dir).select(*ENROLMENT).distinct()
    )
    count_cols = ["expected_days", "attended_days", "longest_absence"]
    return enrolments_df.join(attendance_stats_df, list(ENROLMENT), "left").fillna(
        0, count_cols
    )


def _expected_attendance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per student, class and expected ``day``, with ``occurred`` indicating attendance.

    A class is considered to have met on any day with at least one badge scan for it.
    """
    scans_df = ATTENDANCE_SCANS.read(spark, source_dir).withColumn(
        "day", parse_date_key("date_key")
    )
    # Each class's set has at most one entry per calendar day, regardless of class size.
    meeting_dates_df = scans_df.groupBy("class_key").agg(
        collect_set("day").alias("meetings")
    )
    enrolments_df = CLASS_ENROLMENTS.read(spark, source_dir)
    bounded_df = enrolments_df.withColumn(
        "enrolled_to", coalesce("enrolled_to", lit(OPEN_END_DATE))
    )
    periods_df = merge_periods(
        bounded_df.filter("enrolled_from <= enrolled_to"),
        ENROLMENT,
        "enrolled_from",
        "enrolled_to",
    )
    expected_df = (
        lookup(periods_df, meeting_dates_df, ["class_key"], "inner")
        .withColumn("day", explode("meetings"))
        .filter("day BETWEEN enrolled_from AND enrolled_to")
        .select(*ENROLMENT, "day")
    )
    return with_occurrence_flag(expected_df, scans_df, [*ENROLMENT, "day"])
