"""API test campaign: validate the records sent and reconcile stored responses with expectations.

Each ``api_exchanges`` row is one test case of the dietician/patient API: the
input record as sent, the hand-written expectation and the stored response.
The checks run as column expressions over the whole table, so a campaign of
any size is one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import is_blank, object_fields, object_keys, string_of, text_of
from keelson.operators import blank_fields
from keelson.sources import job_folder, read_table
from keelson.sources.records import parse_records
from keelson.sources.schemas import RECORDS
from keelson.sources.sinks import write_routed, write_table

# Required input fields per entity, in the order they are reported.
DIETICIAN_FIELDS = [
    "first_name", "last_name", "contact_number", "date_of_birth", "email",
    "hospital_name", "hospital_street", "hospital_city", "hospital_pincode", "education",
]
PATIENT_FIELDS = ["first_name", "last_name", "contact_number", "email", "allergy", "cuisine_category", "date_of_birth"]

# Keys a created-record response must carry, per entity.
DIETICIAN_RESPONSE_KEYS = ["id"]
PATIENT_RESPONSE_KEYS = [
    "patientId", "FirstName", "LastName", "ContactNumber", "Email", "Allergy",
    "FoodPreference", "CuisineCategory", "DateOfBirth", "DieticianId", "FileMorbidity", "FileMorbidityCondition",
]

# Request body keys and the record field each takes its value from.
DIETICIAN_PAYLOAD = [
    ("Firstname", "first_name"), ("Lastname", "last_name"), ("ContactNumber", "contact_number"),
    ("DateOfBirth", "date_of_birth"), ("Email", "email"), ("HospitalName", "hospital_name"),
    ("HospitalStreet", "hospital_street"), ("HospitalCity", "hospital_city"),
    ("HospitalPincode", "hospital_pincode"), ("Education", "education"),
]
PATIENT_PAYLOAD = [
    ("FirstName", "first_name"), ("LastName", "last_name"), ("ContactNumber", "contact_number"),
    ("Email", "email"), ("Allergy", "allergy"), ("FoodPreference", "food_preference"),
    ("CuisineCategory", "cuisine_category"), ("DateOfBirth", "date_of_birth"),
]

# Fields an error response may carry its message in, in order of preference.
ERROR_FIELDS = ["message", "error", "errorMessage"]


def is_dietician() -> Column:
    """True for dietician records; every other record is checked as a patient."""
    return F.col("entity") == "dietician"


def _exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "api_exchanges")


def missing_required() -> Column:
    """Blank required fields of the record's entity, in the listed order."""
    return F.when(is_dietician(), blank_fields(DIETICIAN_FIELDS)).otherwise(blank_fields(PATIENT_FIELDS))


def email_valid() -> Column:
    """Email is not blank and holds both '@' and '.' somewhere."""
    e = F.col("email")
    return ~is_blank(e) & e.contains("@") & e.contains(".")


def required_fields_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test record, the required input fields that are missing or blank."""
    x = _exchanges(spark, base_dir).withColumn("missing_fields", missing_required())
    return x.select("record_id", "entity", "missing_fields", (F.size("missing_fields") == 0).alias("is_complete"))


def email_status_classify(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per test record: is the email valid, and should the API answer 201 or 400."""
    x = _exchanges(spark, base_dir)
    ok = email_valid()
    status = F.when((F.size(missing_required()) == 0) & ok, F.lit(201)).otherwise(F.lit(400))
    return x.select("record_id", ok.alias("email_valid"), status.cast("int").alias("derived_status"))


def response_json_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Created-record responses: required keys missing from the body, in the listed order."""
    x = _exchanges(spark, base_dir).where(F.col("response_status") == 201)
    required = F.when(is_dietician(), F.lit(DIETICIAN_RESPONSE_KEYS)).otherwise(F.lit(PATIENT_RESPONSE_KEYS))
    missing = F.array_except(required, object_keys("response_body"))
    return x.select("record_id", missing.alias("missing_keys")).withColumn(
        "keys_ok", F.size("missing_keys") == 0
    )


def error_message(body: Column) -> Column:
    """First non-empty string among the message fields of a body read by ``object_fields``; empty text if none."""
    picks = [F.nullif(string_of(body[f]), F.lit("")) for f in ERROR_FIELDS]
    return F.coalesce(*picks, F.lit(""))


def error_message_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected requests: does the response carry a meaningful error message?"""
    x = _exchanges(spark, base_dir).where(F.col("response_status") != 201)
    x = x.withColumn("_body", object_fields("response_body", ERROR_FIELDS)).withColumn("error_message", error_message(F.col("_body")))
    msg = F.col("error_message")
    ok = F.when(is_dietician(), ~is_blank(msg)).otherwise(
        F.lower(msg).contains(F.lower(F.col("expected_message")))
    )
    return x.select("record_id", "error_message", ok.alias("message_ok"))


def api_outcome_reconcile(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compare each stored response with its expectation; write pass/fail counts per test type and entity."""
    out = out_dir or job_folder(spark, "api_outcome_reconcile")
    x = _exchanges(spark, base_dir).withColumn("_body", object_fields("response_body", ["id", "patientId"]))
    id_value = F.when(is_dietician(), text_of(F.col("_body.id"))).otherwise(text_of(F.col("_body.patientId")))
    id_ok = F.when(F.col("response_status") == 201, id_value.isNotNull()).otherwise(F.lit(True))
    checks = x.select(
        "record_id",
        "test_type",
        "entity",
        (F.col("response_status") == F.col("expected_status")).alias("status_ok"),
        F.lower(F.col("response_content_type")).contains("application/json").alias("content_type_ok"),
        F.coalesce(id_ok, F.lit(False)).alias("id_ok"),
    ).withColumn("passed", F.col("status_ok") & F.col("content_type_ok") & F.col("id_ok"))
    summary = checks.groupBy("test_type", "entity").agg(
        F.count_if("passed").alias("passed"), F.count_if(~F.col("passed")).alias("failed")
    )
    write_table(summary, f"{out}/summary")
    return checks.select("record_id", "test_type", "status_ok", "content_type_ok", "id_ok", "passed")


def _payload(pairs: list[tuple[str, str]]) -> Column:
    return F.to_json(F.struct(*[F.coalesce(F.col(f), F.lit("")).alias(k) for k, f in pairs]))


def record_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each flat test record as the JSON request body its entity expects (nulls sent as empty text)."""
    x = _exchanges(spark, base_dir)
    payload = F.when(is_dietician(), _payload(DIETICIAN_PAYLOAD)).otherwise(_payload(PATIENT_PAYLOAD))
    return x.select("record_id", payload.alias("payload"))


def birth_date_retype(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Change the records' date of birth from text to a date and report every value that does not fit.

    A value fits if it is exactly YYYY-MM-DD or DD/MM/YYYY and names a real day from
    year 1 on. The records table with the new column type is written to
    ``api_exchanges`` under ``out_dir``, with the text of unfit values beside it, so
    that none is lost; the report has each record's date or unfit value.
    """
    out_dir = out_dir or job_folder(spark, "birth_date_retype")
    records = read_table(spark, base_dir, "api_exchanges")
    text = F.col("date_of_birth")
    iso = F.when(text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text).when(
        text.rlike(r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"),
        F.concat_ws("-", F.substring(text, 7, 4), F.substring(text, 4, 2), F.substring(text, 1, 2)),
    )
    day = F.when(~iso.startswith("0000"), iso).try_cast("date")
    typed = records.withColumns({"date_of_birth": day, "unfit_value": F.when(day.isNull(), text)})
    write_table(typed, f"{out_dir}/api_exchanges")
    return spark.read.schema(typed.schema).parquet(f"{out_dir}/api_exchanges").select("record_id", "date_of_birth", "unfit_value")


def api_records_from_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the campaign's test records from the lines of its CSV and JSON files, and report those that cannot be read.

    Readable records go to ``records/outcome=read`` under ``out_dir`` and unreadable lines, whole and with
    their file name, to ``records/outcome=unreadable``. Header and blank lines are left out.
    """
    out_dir = out_dir or job_folder(spark, "api_records_from_files")
    lines = read_table(spark, base_dir, "record_lines")
    is_csv = F.col("file_name").endswith(".csv")
    records = parse_records(lines.where(~is_csv | (F.col("line_number") != 1)).select("file_name", "line"), RECORDS, is_csv)
    outcome = F.when(F.col("unreadable_line").isNull(), "read").otherwise("unreadable")
    write_routed(records.withColumn("outcome", outcome), f"{out_dir}/records")
    return spark.read.schema(records.schema).parquet(f"{out_dir}/records").select(*records.columns)
