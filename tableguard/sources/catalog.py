"""Declared schemas, keys, references and value rules of the two databases.

Readers always apply these schemas instead of inferring them, so a landed
file with a drifted type fails loudly instead of silently changing a column.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

L, S, SH = T.LongType(), T.StringType(), T.ShortType()
TS, NTZ, D, B = T.TimestampType(), T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "departments": _schema(("id", L), ("name", S), ("floor", SH), ("capacity", SH)),
    "doctors": _schema(
        ("id", L), ("national_id", S), ("first_name", S), ("last_name", S), ("specialty", S),
        ("department_id", L), ("phone", S), ("email", S), ("created_at", TS),
    ),
    "patients": _schema(
        ("id", L), ("national_id", S), ("first_name", S), ("last_name", S), ("birth_date", D),
        ("sex", S), ("blood_type", S), ("phone", S), ("address", S), ("created_at", TS),
    ),
    "beds": _schema(("id", L), ("department_id", L), ("number", S), ("status", S)),
    "appointments": _schema(
        ("id", L), ("patient_id", L), ("doctor_id", L), ("scheduled_at", TS), ("status", S),
        ("notes", S), ("created_at", TS),
    ),
    "stays": _schema(
        ("id", L), ("patient_id", L), ("doctor_id", L), ("bed_id", L), ("admitted_at", TS),
        ("discharged_at", TS), ("notes", S),
    ),
    "treatments": _schema(
        ("id", L), ("patient_id", L), ("doctor_id", L), ("diagnosis", S), ("treated_at", TS),
        ("notes", S),
    ),
    "prescriptions": _schema(
        ("id", L), ("treatment_id", L), ("drug", S), ("dose", S), ("days", SH), ("notes", S),
    ),
    "employees": _schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S), ("department", S),
        ("job_title", S), ("salary", S), ("hire_date", D),
    ),
    "user_accounts": _schema(
        ("account_id", L), ("username", S), ("email", S), ("password_hash", S), ("role", S),
    ),
    "login_attempts": _schema(
        ("attempt_id", L), ("username", S), ("ip_address", S), ("success", B),
        ("attempted_at", NTZ),
    ),
    "audit_log": _schema(
        ("log_id", L), ("table_name", S), ("operation", S), ("old_data", S), ("new_data", S),
        ("changed_by", S), ("changed_at", NTZ),
    ),
}

# The catalogue of backup runs; it describes databases and isn't part of one.
SCHEMAS["backup_runs"] = _schema(
    ("run_id", L), ("database_name", S), ("kind", S), ("base_run_id", L), ("taken_at", TS), ("status", S), ("bytes", L),
)

HOSPITAL_TABLES = [
    "departments", "doctors", "patients", "beds", "appointments", "stays", "treatments",
    "prescriptions",
]
COMPANY_TABLES = ["employees", "user_accounts", "login_attempts", "audit_log"]
ALL_TABLES = HOSPITAL_TABLES + COMPANY_TABLES

# Key field of each table whose changes the audit log records.
LOGGED_TABLE_KEYS = {
    "appointments": "id", "patients": "id", "treatments": "id", "prescriptions": "id",
    "stays": "id", "doctors": "id", "employees": "employee_id", "user_accounts": "account_id",
}

# Tables that change often and make up a partial snapshot by default.
FREQUENTLY_CHANGING = ["appointments", "stays", "treatments", "prescriptions"]


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` refers to ``parent.parent_column``."""

    child: str
    column: str
    parent: str
    parent_column: str = "id"
    on_delete: str = "restrict"  # or "cascade"


# Foreign keys of the hospital database, parents before children.
HOSPITAL_FKS = [
    ForeignKey("doctors", "department_id", "departments"),
    ForeignKey("beds", "department_id", "departments"),
    ForeignKey("appointments", "patient_id", "patients"),
    ForeignKey("appointments", "doctor_id", "doctors"),
    ForeignKey("stays", "patient_id", "patients"),
    ForeignKey("stays", "doctor_id", "doctors"),
    ForeignKey("stays", "bed_id", "beds"),
    ForeignKey("treatments", "patient_id", "patients"),
    ForeignKey("treatments", "doctor_id", "doctors"),
    ForeignKey("prescriptions", "treatment_id", "treatments", on_delete="cascade"),
]


@dataclass(frozen=True)
class Rule:
    """A named value rule.  ``predicate`` must be true for a valid row; as SQL text it can be stored.

    ``null_fails`` marks NOT NULL style rules; every other rule passes when its
    predicate is NULL, as SQL CHECK constraints do.
    """

    name: str
    predicate: Column | str
    null_fails: bool = False


def _in(c: str, values: list[str]) -> str:
    return f"{c} IN ({', '.join(map(repr, values))})"


# Value domains of the hospital tables (exact spellings).
SEX_CODES = ["E", "K"]
BLOOD_TYPES = ["0+", "0-", "A+", "A-", "B+", "B-", "AB+", "AB-"]
BED_STATUSES = ["free", "occupied", "maintenance"]
APPOINTMENT_STATUSES = ["pending", "done", "cancelled", "no_show"]


# Hospital tables that carry value rules.
RULE_TABLES = ["departments", "patients", "beds", "appointments", "stays", "prescriptions"]


def hospital_rules() -> dict[str, list[Rule]]:
    """Declared value rules of the hospital tables."""
    return {
        "departments": [
            Rule("floor_range", "floor BETWEEN -2 AND 20"),
            Rule("capacity_positive", "capacity > 0"),
        ],
        "patients": [
            Rule("sex_domain", _in("sex", SEX_CODES)),
            Rule("blood_type_domain", _in("blood_type", BLOOD_TYPES)),
        ],
        "beds": [Rule("status_domain", _in("status", BED_STATUSES))],
        "appointments": [
            Rule("status_domain", _in("status", APPOINTMENT_STATUSES)),
            Rule("status_not_null", "status IS NOT NULL", null_fails=True),
        ],
        "stays": [
            Rule("discharge_after_admission", "discharged_at > admitted_at"),
        ],
        "prescriptions": [
            Rule("days_positive", "days > 0"),
            Rule("days_not_null", "days IS NOT NULL", null_fails=True),
        ],
    }


# Primary and unique keys that must not repeat (NULL parts never collide).
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("departments", ("id",)),
    ("departments", ("name",)),
    ("doctors", ("id",)),
    ("doctors", ("national_id",)),
    ("doctors", ("email",)),
    ("patients", ("id",)),
    ("patients", ("national_id",)),
    ("beds", ("id",)),
    ("beds", ("department_id", "number")),
    ("user_accounts", ("account_id",)),
    ("user_accounts", ("username",)),
    ("user_accounts", ("email",)),
]


def stored_rules(table: str) -> dict:
    """The value rules, keys and references of a table in a form that a snapshot can keep."""
    return {
        "checks": [asdict(r) for r in hospital_rules().get(table, [])],
        "keys": [list(columns) for t, columns in UNIQUE_KEYS if t == table],
        "references": [asdict(fk) for fk in HOSPITAL_FKS if fk.child == table],
    }


@dataclass
class TableSpec:
    """Everything the write rules need to know about one table."""

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    decimals: dict[str, tuple[int, int]] = field(default_factory=dict)
    sensitive: tuple[str, ...] = ()


# Declared, typed form of employees as it is loaded from text.
EMPLOYEE_SPEC = TableSpec(
    name="employees",
    schema=_schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("department", S), ("job_title", S), ("salary", T.DecimalType(10, 2)), ("hire_date", D),
    ),
    key=("employee_id",),
    max_lengths={"first_name": 50, "last_name": 50, "email": 100, "department": 50,
                 "job_title": 100},
    decimals={"salary": (10, 2)},
    sensitive=("salary",),
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several tables of ``root`` into a name -> DataFrame dict."""
    return {n: read_table(spark, root, n) for n in (names or ALL_TABLES)}
