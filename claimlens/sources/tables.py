"""Declared input schemas and the table loader.

Each raw table is read with the columns the library needs, cast to declared
types.  Extra columns are allowed and ignored; a missing required column is an
error.  Reading is lazy: downstream projections prune the Parquet scan to the
columns a query touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Required columns of every raw table, as Spark DDL.  The first column is the
# row key of the table.
TABLE_SCHEMAS: dict[str, str] = {
    "claim_versions": (
        "claim_key bigint, claim_id bigint, transaction_seq bigint, claim_number string, "
        "external_reference string, current_flag string, eff_start timestamp_ntz, "
        "eff_end timestamp_ntz, transaction_date timestamp_ntz, performed_by bigint, "
        "status_code string, position_code string, notification_method string, "
        "notification_date timestamp_ntz, incident_date timestamp_ntz, "
        "incident_cause_description string, event_circumstances string, "
        "liability_decision string, tp_insurer string, subrogated boolean, "
        "subro_reject_reason string, policy_number string, affinity_code string, "
        "closed_date timestamp_ntz, reopened_date timestamp_ntz"
    ),
    "claim_parties": (
        "link_key bigint, claim_id bigint, party_id bigint, parent_party_id bigint, "
        "nature string, audit_key bigint, partytype_code string, tp_role_description string, "
        "handler_type string, title string, forename string, surname string, "
        "organisation_name string, companyname string, dob timestamp_ntz, email string, "
        "mobile string, daytime_phone string, evening_phone string, postal_address string, "
        "postcode string, liability_percentage decimal(5,2), vehicle_id bigint, "
        "registration string, vehicle_make string, vehicle_model string, repairable string, "
        "total_loss string, claimant_ind boolean, passenger_ind boolean, "
        "eff_start timestamp_ntz, eff_end timestamp_ntz, current_flag string"
    ),
    "job_components": (
        "component_txn_key bigint, job_component_id bigint, job_id bigint, claim_id bigint, "
        "job_type string, job_party_type string, component_type_code string, "
        "component_type_description string, serviceprovider_key bigint, "
        "status_description string, transaction_seq bigint, performed_by bigint, "
        "transaction_date timestamp_ntz, deployed_date timestamp_ntz, "
        "accepted_date timestamp_ntz, work_started_date timestamp_ntz, "
        "completed_date timestamp_ntz, refused_date timestamp_ntz, tracking_only string, "
        "contact_role string, vehicle_id bigint, hire_vehicle_reg string, "
        "hire_category string, current_flag string"
    ),
    "providers": (
        "serviceprovider_key bigint, serviceprovider_party_id bigint, company_name string, "
        "service_type string, network_approved string, postcode string, daytime_phone string, "
        "email string, current_flag string, eff_start timestamp_ntz, eff_end timestamp_ntz"
    ),
    "staff": (
        "user_key bigint, user_party_id bigint, username string, full_username string, "
        "team_description string, current_flag string, eff_start timestamp_ntz, "
        "eff_end timestamp_ntz"
    ),
    "reserves": (
        "reserve_line_key bigint, reserve_id bigint, claim_id bigint, job_id bigint, "
        "hod_id bigint, hod_description string, reserve_amount decimal(18,2), "
        "reserve_recovery_amount decimal(18,2), transaction_date timestamp_ntz, "
        "current_flag string"
    ),
    "payments": (
        "payment_line_key bigint, payment_id bigint, claim_id bigint, job_id bigint, "
        "invoice_id bigint, hod_id bigint, hod_description string, status_description string, "
        "payee_party_id bigint, requested_by bigint, approved_by bigint, "
        "payment_total decimal(18,2), allocation_amount decimal(18,2), "
        "requested_amount decimal(18,2), approved_amount decimal(18,2), "
        "requested_date timestamp_ntz, approved_date timestamp_ntz, issued_date timestamp_ntz, "
        "cancelled_yyyymm int, stopped_yyyymm int, rejected_yyyymm int, "
        "payment_method string, payee_reference string, current_flag string"
    ),
    "recoveries": (
        "recovery_line_key bigint, recovery_id bigint, claim_id bigint, job_id bigint, "
        "hod_id bigint, hod_description string, allocation_amt decimal(18,2), "
        "banked_date timestamp_ntz, financial_status_key bigint, include_in_total boolean, "
        "current_flag string"
    ),
    "invoice_lines": (
        "invoice_line_key bigint, invoice_line_id bigint, invoice_id bigint, "
        "invoice_number string, claim_id bigint, job_id bigint, job_component_id bigint, "
        "ledger_type string, invoice_status string, invoice_type string, "
        "credit_note_reason string, invoice_category string, charge_type string, "
        "invoice_to_party_id bigint, serviceprovider_party_id bigint, performed_by bigint, "
        "invoice_date timestamp_ntz, transaction_date timestamp_ntz, nett_amt decimal(18,2), "
        "vat_amt decimal(18,2), gross_amt decimal(18,2), invoice_total_due_amt decimal(18,2), "
        "line_effective boolean, current_flag string"
    ),
    "negotiations": (
        "negotiation_txn_key bigint, negotiation_id bigint, claim_id bigint, job_id bigint, "
        "handler_id bigint, negotiation_type_code string, status string, "
        "demand_amt decimal(18,2), transaction_date timestamp_ntz, current_flag string"
    ),
    "complaints": (
        "complaint_key bigint, complaint_id bigint, claim_id bigint, from_party_id bigint, "
        "created_by_id bigint, resolved_by_id bigint, handler_id bigint, status string, "
        "justified string, origin string, complaint_reason string, type_description string, "
        "created_date timestamp_ntz, received_date timestamp_ntz, "
        "resolution_date timestamp_ntz, concluded_date timestamp_ntz, "
        "compensation decimal(18,2), description string, current_flag string"
    ),
    "tasks": (
        "task_txn_key bigint, task_id bigint, claim_id bigint, task_name string, "
        "workgroup string, user_party_id bigint, transaction_type string, "
        "transaction_date timestamp_ntz, due_date timestamp_ntz, deferred_date timestamp_ntz, "
        "date_completed timestamp_ntz, completed_date_key int, activate_time timestamp_ntz, "
        "performed_by bigint, current_flag string"
    ),
}

#: Tables that are landed, validated and compacted.
RAW_TABLES: tuple[str, ...] = tuple(TABLE_SCHEMAS)

# Further tables that single rules read where they are.
TABLE_SCHEMAS |= {
    "handling_sessions": (
        "session_key bigint, session_id bigint, claim_id bigint, user_party_id bigint, "
        "start_time timestamp_ntz, end_time timestamp_ntz, intake_complete boolean, current_flag string"
    ),
    "repairer_teams": (
        "entry_key bigint, team string, company_name string, current_flag string, "
        "eff_start timestamp_ntz, eff_end timestamp_ntz"
    ),
}


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_SCHEMAS[name])


class MissingColumnError(ValueError):
    """A raw table lacks a column the library requires."""


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` from ``df``, cast to their types.

    Column names are matched case-insensitively; extra columns are dropped.
    """
    schema = declared_schema(name)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing required columns {missing}")
    cols = []
    for f in schema.fields:
        src = df.schema[present[f.name.lower()]]
        c = F.col(f"`{src.name}`")
        cols.append((c if src.dataType == f.dataType else c.cast(f.dataType)).alias(f.name))
    return df.select(*cols)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table below ``root`` and conform it to its declared schema."""
    return conform(spark.read.format(fmt).load(table_path(root, name, fmt)), name)


class Tables:
    """Lazy, memoised access to the raw tables below one folder.

    ``Tables(spark, root).claim_versions`` is the conformed DataFrame of that
    table.  ``Tables(spark, database=db)`` reads catalog tables instead (for
    example the claim-bucketed copies written by the catalog landing).  A dict
    of DataFrames may be given instead, which is how tests feed in-memory
    inputs.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, fmt: str = "parquet",
                 frames: dict[str, DataFrame] | None = None, database: str | None = None):
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.database = database
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[tuple, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        if name not in self._frames:
            if self.database is not None:
                self._frames[name] = conform(self.spark.table(f"{self.database}.{name}"), name)
            elif self.root is None:
                raise KeyError(f"no source for table {name}")
            else:
                self._frames[name] = read_table(self.spark, self.root, name, self.fmt)
        return self._frames[name]

    def derived(self, key: tuple, build) -> DataFrame:
        """A frame derived from these tables, built once per key.

        A job that writes a derived frame (to cut its lineage and share it
        between reports) registers the read-back copy with :meth:`provide`.
        """
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]

    def shared(self, key: tuple, build) -> DataFrame:
        """The written copy that a job gave to :meth:`provide`, else a frame built anew for each report."""
        return self._derived[key] if key in self._derived else build()

    def forget(self) -> None:
        """Drop what earlier reports built, so that the next read the tables anew."""
        self._derived.clear()

    def provide(self, key: tuple, df: DataFrame) -> None:
        self._derived[key] = df

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = conform(df, name)
        return Tables(self.spark, self.root, self.fmt, frames, self.database)
