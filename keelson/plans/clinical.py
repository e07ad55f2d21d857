"""Maternal-health study: cohort statistics, status reports, JSON handling and copies.

Every job takes the SparkSession and the folder holding the tables, reads the
tables it needs with their declared schemas and returns a DataFrame. Tables
are joined on ``participant_id``; ``participants`` holds one row per
participant while lab and birth rows may repeat.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import (
    blank_to_label,
    days_between,
    in_year,
    is_valid_json,
    is_weekend,
    json_object,
    mean_as_double,
    object_fields,
    percent_half_up,
    position_ci,
    relative_fall_above,
    row_json,
    text_of,
    weekday_name_padded,
)
from keelson.operators import crosstab_counts, key_violations, orphans, with_batches
from keelson.operators.joins import join_lookup
from keelson.operators.regression import logistic_fit
from keelson.sources import job_folder, materialize, read_table
from keelson.sources.definitions import values
from keelson.sources.published import publish, published_parts, read_parts, read_published, replace_table, write_part
from keelson.sources.schemas import PARTICIPANTS
from keelson.sources.sinks import read_routed, write_routed

# What the two groups of participants are compared by.
COMPARED = (
    "family_history", "previous_gdm", "ghp", "pre_eclampsia", "still_birth", "ogtt_high_10", "hba1c_v3",
    "hb_change_percent", "ohd_v1", "ohd_v3", "birth_weight", "apgar_1_min", "apgar_5_min", "birth_injury_fracture",
)
BATCH_MANIFEST = "batch_id long, row_count long, highest_key long"


def medication_label_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct cleaned medication labels and the 1-based position of 'n' (case-insensitive).

    Null and empty labels read as 'Unknown'; everything else is kept as stored.
    """
    lab = read_table(spark, base_dir, "lab_results")
    labels = lab.select(blank_to_label("insulin_metformnin").alias("medication_cleaned")).distinct()
    return labels.select("medication_cleaned", position_ci("medication_cleaned", "n").alias("n_position"))


def hb_change_by_ethnicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each joined participant/lab row with the mean haemoglobin change of its ethnicity.

    Ethnicity has few values, so a window partitioned by it would put each
    group in one task. The group means are aggregated first (partial
    aggregates) and joined back null-safely from a size-checked broadcast.
    """
    people = read_table(spark, base_dir, "participants").select("participant_id", "ethnicity")
    lab = read_table(spark, base_dir, "lab_results").select("participant_id", "hb_change_percent")
    joined = people.join(lab, "participant_id")
    means = joined.groupBy(F.col("ethnicity").alias("_eth")).agg(
        mean_as_double("hb_change_percent").alias("avg_hb_change_by_ethnicity")
    )
    out = join_lookup(joined, means, joined["ethnicity"].eqNullSafe(means["_eth"]), "inner")
    return out.select("participant_id", "ethnicity", "hb_change_percent", "avg_hb_change_by_ethnicity")


def weekend_due_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants whose due date by last period is a Saturday or Sunday, with the day name."""
    p = read_table(spark, base_dir, "participants")
    return p.where(is_weekend("edd_v1")).select(
        "participant_id", "edd_v1", weekday_name_padded("edd_v1").alias("weekday")
    )


def insulin_only_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentage of GDM-diagnosed lab rows treated with insulin only."""
    lab = read_table(spark, base_dir, "lab_results").where(F.col("diagnosed_gdm") == 1)
    return lab.agg(
        percent_half_up(F.count_if(F.col("insulin_metformnin") == "Insulin"), F.count(F.lit(1))).alias(
            "insulin_percentage"
        )
    )


def due_date_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days between the due date by last period and by ultrasound, per participant."""
    p = read_table(spark, base_dir, "participants")
    return p.select(
        "participant_id",
        "edd_v1",
        "us_edd",
        "edd_consistent_with_lmp",
        days_between("edd_v1", "us_edd").cast("int").alias("date_difference"),
    )


def gdm_history_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of GDM-diagnosed lab rows, those with an own or family history, and their share."""
    lab = read_table(spark, base_dir, "lab_results").where(F.col("diagnosed_gdm") == 1).select("participant_id")
    people = read_table(spark, base_dir, "participants").select("participant_id", "previous_gdm", "family_history")
    j = lab.join(people, "participant_id", "left")
    history = (F.coalesce(F.col("previous_gdm"), F.lit(0)) == 1) | (F.coalesce(F.col("family_history"), F.lit(0)) == 1)
    agg = j.agg(F.count(F.lit(1)).alias("total_diagnosed"), F.count_if(history).alias("with_previous_history"))
    return agg.select(
        "total_diagnosed",
        "with_previous_history",
        percent_half_up("with_previous_history", "total_diagnosed").alias("percentage_with_history"),
    )


def medication_mix_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Medication mix of GDM-diagnosed rows: count and share per stored value, with a group label.

    The share divides by a total taken over the aggregated rows (one per
    distinct value, evaluated once as a scalar subquery), never over the raw
    rows.
    """
    lab = read_table(spark, base_dir, "lab_results").where(F.col("diagnosed_gdm") == 1)
    counts = lab.groupBy("insulin_metformnin").agg(F.count(F.lit(1)).alias("no_of_people"))
    total = counts.agg(F.sum("no_of_people")).scalar()
    m = F.col("insulin_metformnin")
    group = (
        F.when(m == "Insulin", "insulin")
        .when(m == "MetforminInsulin", "insulin & metformin")
        .when(m == "No", "no-medication")
        .otherwise("other")
    )
    return counts.select(
        "insulin_metformnin",
        group.alias("medication_group"),
        "no_of_people",
        percent_half_up("no_of_people", total).alias("percentage"),
    )


def white_2015_cohort(spark: SparkSession, base_dir: str, year: int = 2015) -> DataFrame:
    """Participants of ethnicity exactly 'White' whose due date by last period is in ``year``."""
    p = read_table(spark, base_dir, "participants")
    return p.where((F.col("ethnicity") == "White") & in_year("edd_v1", year)).select(
        "participant_id", "edd_v1", "ethnicity"
    )


def preeclampsia_by_hypertension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants counted by gestational hypertension (rows) and pre-eclampsia 1, 0, null (columns)."""
    p = read_table(spark, base_dir, "participants")
    ct = crosstab_counts(p, F.col("ghp").cast("string"), F.col("pre_eclampsia"), ["1", "0", "null"])
    return ct.select(
        F.col("_row").alias("gestational_hypertension"),
        F.col("1").cast("int").alias("preeclampsia_1"),
        F.col("0").cast("int").alias("preeclampsia_0"),
        F.col("null").cast("int").alias("preeclampsia_null"),
    )


def vitamin_d_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab rows whose vitamin D fell by more than half from visit 1 to visit 3."""
    lab = read_table(spark, base_dir, "lab_results")
    return lab.where(relative_fall_above("ohd_v1", "ohd_v3", "0.5")).select(
        "participant_id", F.col("ohd_v1").alias("vitamin_d_v1"), F.col("ohd_v3").alias("vitamin_d_v3")
    )


def hba1c_high_ogtt_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest, lowest and mean HbA1c at visit 3 among rows with an elevated glucose test."""
    lab = read_table(spark, base_dir, "lab_results").where(
        (F.col("ogtt_high_10") == 1) & F.col("hba1c_v3").isNotNull()
    )
    return lab.agg(
        F.max("hba1c_v3").alias("highest_hba1c_v3"),
        F.min("hba1c_v3").alias("lowest_hba1c_v3"),
        mean_as_double("hba1c_v3").alias("average_hba1c_v3"),
    )


def _diagnosed_join(spark: SparkSession, base_dir: str) -> DataFrame:
    people = read_table(spark, base_dir, "participants").select("participant_id", "still_birth", "previous_gdm")
    lab = read_table(spark, base_dir, "lab_results").where(F.col("diagnosed_gdm") == 1).select(
        "participant_id", "diagnosed_gdm"
    )
    return people.join(lab, "participant_id")


def gdm_status_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """A status line per GDM-diagnosed lab row of a known participant."""
    j = _diagnosed_join(spark, base_dir)

    def shown(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("<NULL>"))

    line = F.concat(
        F.lit("Participant: "), shown("participant_id"),
        F.lit(", Still-birth: "), shown("still_birth"),
        F.lit(", GDM: "), shown("diagnosed_gdm"),
        F.lit(", Previous GDM: "), shown("previous_gdm"),
    )
    return j.select("participant_id", "still_birth", "diagnosed_gdm", "previous_gdm", line.alias("report_line"))


def gdm_status_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every participant: still-birth, diagnosis and previous GDM if diagnosed, else nulls."""
    people = read_table(spark, base_dir, "participants").select("participant_id", "still_birth", "previous_gdm")
    diagnosed = (
        read_table(spark, base_dir, "lab_results")
        .where(F.col("diagnosed_gdm") == 1)
        .select("participant_id")
        .distinct()
        .withColumn("_dx", F.lit(True))
    )
    j = people.join(diagnosed, "participant_id", "left")
    dx = F.col("_dx").isNotNull()
    return j.select(
        "participant_id",
        F.when(dx, F.col("still_birth")).alias("still_birth"),
        F.when(dx, F.lit(1)).cast("int").alias("diagnosed_gdm"),
        F.when(dx, F.col("previous_gdm")).alias("previous_gdm"),
    )


def gdm_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab rows with and without a GDM diagnosis."""
    lab = read_table(spark, base_dir, "lab_results").where(F.col("diagnosed_gdm").isNotNull())
    label = F.when(F.col("diagnosed_gdm") == 1, "with_GDM").when(F.col("diagnosed_gdm") == 0, "Non_GDM")
    return lab.groupBy(label.alias("gdm_status")).agg(F.count(F.lit(1)).alias("patient_count"))


def infant_outcome_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each birth outcome as a JSON object of weight, Apgar scores and fracture flag.

    ``apgar_3_min`` repeats ``apgar_1_min``, as the study's export does. The
    weight (kilograms with two decimals) is written as a plain JSON number.
    """
    b = read_table(spark, base_dir, "birth_outcomes")
    io = json_object(
        [
            ("weight", "birth_weight"),
            ("apgar_1_min", "apgar_1_min"),
            ("apgar_3_min", "apgar_1_min"),
            ("fracture", "birth_injury_fracture"),
        ],
        plain_numbers=["weight"],
    )
    return b.select("participant_id", io.alias("io_json"))


def infant_row_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each birth outcome row rendered whole as one JSON object."""
    b = read_table(spark, base_dir, "birth_outcomes")
    return b.select("participant_id", row_json(b.columns, plain_numbers=["birth_weight"]).alias("io_json"))


def infant_name_filter(spark: SparkSession, base_dir: str, weight: str = "3.52") -> DataFrame:
    """Names in the JSON sample data of births weighing exactly ``weight`` kg."""
    b = read_table(spark, base_dir, "birth_outcomes").where(F.col("birth_weight") == F.lit(weight).cast("decimal(4,2)"))
    named = b.select(text_of(object_fields("sample_data", ["name"])["name"]).alias("name"), "birth_weight")
    return named.where(F.col("name").isNotNull())


def infant_json_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load birth outcomes whose sample data is null or valid JSON; quarantine the rest.

    One write routes each row to ``birth_outcomes/outcome=accepted`` or
    ``birth_outcomes/outcome=rejected`` (with the reason) under ``out_dir``;
    the accepted table is returned as written.
    """
    out_dir = out_dir or job_folder(spark, "infant_json_ingest")
    b = read_table(spark, base_dir, "birth_outcomes")
    ok = F.col("sample_data").isNull() | is_valid_json("sample_data")
    routed = b.select(
        *b.columns,
        F.when(~ok, F.lit("sample_data is not valid JSON")).alias("reason"),
        F.when(ok, F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
    )
    write_routed(routed, f"{out_dir}/birth_outcomes")
    return read_routed(spark, f"{out_dir}/birth_outcomes", "accepted", b.schema)


def participant_batched_copy(
    spark: SparkSession,
    base_dir: str,
    after_key: int = 0,
    batch_size: int = 100,
    out_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Copy participants above ``after_key`` in key order, in numbered batches of ``batch_size``.

    The copy and its ``manifest`` (row count and highest key of each batch, counted from
    the rows as written) are published together in ``out_dir``, by default a fresh
    folder, and take the place of any earlier copy there. With ``resume``, the copy goes
    on after the highest key in the manifest and fills up a part-filled batch.
    Rows of a run that stopped before it published do not count, so a restart ends
    with the same table as an uninterrupted run.
    """
    out_dir = out_dir or job_folder(spark, "participant_batched_copy")
    schema = T.StructType([*PARTICIPANTS.fields, T.StructField("batch_id", T.LongType())])
    parts, copied = [], 0
    if resume:
        parts = published_parts(spark, out_dir).get("target", [])
        done = read_published(spark, out_dir, "manifest", BATCH_MANIFEST).agg(F.sum("row_count"), F.max("highest_key")).first()
        copied, after_key = done[0] or 0, max(after_key, done[1] if done[0] else after_key)
    source = read_table(spark, base_dir, "participants").where(F.col("participant_id") > F.lit(after_key))
    parts = [*parts, write_part(with_batches(source, "participant_id", batch_size, copied), out_dir, "target")]
    target = read_parts(spark, out_dir, "target", parts, schema)
    manifest = target.groupBy("batch_id").agg(F.count(F.lit(1)).alias("row_count"), F.max("participant_id").alias("highest_key"))
    publish(spark, out_dir, {"target": parts, "manifest": [write_part(manifest, out_dir, "manifest")]})
    return target


def study_table_rebuild(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The study's combined analysis table: one row per participant with lab results and birth outcome.

    Participants without a lab or birth row have nulls there; repeated rows of one
    participant are copies and count once. The table is published in ``out_dir`` (by
    default a fresh folder) in place of the earlier copy, which stays readable
    until the new one is complete.
    """
    out_dir = out_dir or job_folder(spark, "study_table_rebuild")
    people, lab, births = (read_table(spark, base_dir, t) for t in ("participants", "lab_results", "birth_outcomes"))
    for copies in (lab, births):
        people = people.join(copies.dropDuplicates(["participant_id"]), "participant_id", "left")
    return replace_table(people, out_dir, "study")


def lab_session_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """A copy of the lab results that later changes to its files cannot affect.

    The rows are checkpointed into the shared checkpoint folder before the
    DataFrame is returned, so the snapshot survives executor loss as well.
    """
    return materialize(read_table(spark, base_dir, "lab_results"))


def clinical_reference_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lab and birth rows whose participant does not exist, counted per missing id."""
    people = read_table(spark, base_dir, "participants")
    parts = []
    for child in ("lab_results", "birth_outcomes"):
        t = read_table(spark, base_dir, child)
        o = orphans(t, "participant_id", people, "participant_id", f"{child}.participant_id")
        parts.append(o.select("reference_name", F.col("child_value").alias("participant_id"), "row_count"))
    return parts[0].unionByName(parts[1])


def clinical_key_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants stored more than once (or with a null id) in the per-participant tables."""
    out = None
    for name in ("participants", "lab_results", "birth_outcomes"):
        t = read_table(spark, base_dir, name)
        v = key_violations(t, ["participant_id"]).select(F.lit(name).alias("table_name"), "participant_id", "row_count")
        out = v if out is None else out.unionByName(v)
    return out


def gdm_group_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Participants with and without GDM compared by history, lab values and birth outcomes.

    One row per measure and group, also for a group without participants. All measures are
    summed in one pass over the joined rows and only then turned into rows.
    """
    people = read_table(spark, base_dir, "participants").withColumn(
        "still_birth", F.when(F.col("still_birth") == "1", 1).when(F.col("still_birth") == "0", 0)
    )
    lab = read_table(spark, base_dir, "lab_results").where("diagnosed_gdm in (0, 1)").dropDuplicates(["participant_id"])
    births = read_table(spark, base_dir, "birth_outcomes").dropDuplicates(["participant_id"])
    summed = (
        people.join(lab, "participant_id")
        .join(births, "participant_id", "left")
        .groupBy("diagnosed_gdm")
        .agg(
            F.count(F.lit(1)).alias("participants"),
            *[
                F.struct(F.count(c).alias("with_value"), mean_as_double(c).alias("mean_value"), F.stddev_samp(c).alias("std_dev")).alias(c)
                for c in COMPARED
            ],
        )
    )
    groups = values(spark, [(1, "with_GDM"), (0, "Non_GDM")], "diagnosed_gdm int, gdm_status string")
    measures = F.explode(F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("of")) for c in COMPARED]))
    rows = groups.join(summed, "diagnosed_gdm", "left").select("gdm_status", "participants", measures.alias("m"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return rows.select(
        "m.measure", "gdm_status", count("participants").alias("participants"), count("m.of.with_value").alias("with_value"),
        "m.of.mean_value", "m.of.std_dev",
    )


def gdm_risk_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Odds ratios of a GDM diagnosis for family history, an earlier GDM and early vitamin D (per 10 units).

    Each is adjusted for the others by one logistic regression, with a 95 % interval. Participants
    with a missing value take no part. Where the data fix no finite ratio, all three are null.
    """
    people = read_table(spark, base_dir, "participants").select("participant_id", "family_history", "previous_gdm")
    lab = read_table(spark, base_dir, "lab_results").select("participant_id", "diagnosed_gdm", "ohd_v1")
    known = people.dropna().join(lab.dropna().where("diagnosed_gdm in (0, 1)").dropDuplicates(["participant_id"]), "participant_id")
    factors = ["family_history", "previous_gdm", "ohd_v1"]
    fit = logistic_fit(known.withColumn("ohd_v1", F.col("ohd_v1") / 10), "diagnosed_gdm", factors[:2], "ohd_v1")
    rows = [(f, fit.rows, None, None, None) for f in factors]
    if fit.coefficients:
        found = zip(factors, fit.coefficients[1:], fit.errors[1:], strict=True)
        rows = [(f, fit.rows, *(float(np.exp(b + z * e)) for z in (0, -1.96, 1.96))) for f, b, e in found]
    return values(spark, rows, "factor string, participants long, odds_ratio double, ci_low double, ci_high double")
