"""Schema registry of the marketplace tables.

Every table is declared once here: its typed columns in file order, the columns that
may never be null, the text limits (in characters), the unique keys, the references to
parent tables and what a delete of a parent does to the child. Readers, loaders and the
integrity jobs all work from this one registry, so a rule is never written twice.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import types as T


# Marks a default that takes the load time (a column defaulting to the current timestamp).
NOW = "now"

_SIMPLE_TYPES = {
    "bigint": T.LongType(), "int": T.IntegerType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "date": T.DateType(), "timestamp_ntz": T.TimestampNTZType(),
}


def _columns(ddl: str) -> list[tuple[str, T.DataType]]:
    """Parse the registry's column lists: 'name type, ...' with flat types only."""
    out = []
    for name, type_name in re.findall(r"(\w+)\s+(decimal\(\d+,\d+\)|\w+)", ddl):
        dec = re.fullmatch(r"decimal\((\d+),(\d+)\)", type_name)
        out.append((name, T.DecimalType(int(dec[1]), int(dec[2])) if dec
                    else _SIMPLE_TYPES[type_name]))
    return out


@dataclass(frozen=True)
class Reference:
    """A column pointing at `parent`.id, with the action applied when the parent row goes."""

    column: str
    parent: str
    on_delete: str = "no_action"  # one of: cascade, set_null, restrict, no_action

    @property
    def rule(self) -> str:
        return f"{self.column}->{self.parent}.id"


@dataclass(frozen=True)
class Table:
    name: str
    ddl: str
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    unique_keys: tuple[tuple[str, ...], ...] = ()
    conflict_key: tuple[str, ...] | None = None
    references: tuple[Reference, ...] = ()
    # True when the id column may repeat, and rows sharing an id are exact copies.
    repeats_ids: bool = False
    # The time or date column by whose days stored rows are kept apart. Rows that could
    # conflict (copies of an id, equal conflict keys) always share it.
    day_column: str | None = None
    # Column defaults applied when a loaded batch omits the column; NOW is the load time.
    defaults: dict[str, object] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        required = {"id", *self.not_null}
        return T.StructType(
            [T.StructField(n, t, n not in required) for n, t in _columns(self.ddl)]
        )

    @property
    def columns(self) -> list[str]:
        return [n for n, _ in _columns(self.ddl)]

    def type_of(self, column: str) -> T.DataType:
        return dict(_columns(self.ddl))[column]


MEMBERS = Table(
    "members",
    "id bigint, active boolean, name string, registry_code string, email string, "
    "phone string, password string, occupation string, sector string, weight decimal(5,2), "
    "height decimal(5,2), diabetic boolean, hypertensive boolean, birth_date date, "
    "gender string, zip_code string, user_type string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    not_null=("active", "name", "email", "password"),
    max_length={"name": 255, "email": 255, "password": 255, "registry_code": 50,
                "phone": 50, "occupation": 100, "sector": 100, "zip_code": 20,
                "user_type": 50, "gender": 1},
    unique_keys=(("id",), ("email",), ("registry_code",)),
    conflict_key=("email",),
    defaults={"active": True, "diabetic": False, "hypertensive": False, "created_at": NOW,
              "updated_at": NOW},
)

PARTNERS = Table(
    "partners",
    "id bigint, active boolean, name string, registry_code string, email string, "
    "phone string, type string, about string, service_value decimal(10,2), "
    "transfer_rate decimal(5,2), verified boolean, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    not_null=("active", "name", "email", "verified", "created_at"),
    max_length={"name": 255, "email": 255, "registry_code": 20, "phone": 20, "type": 1},
    unique_keys=(("id",), ("email",), ("registry_code",)),
    conflict_key=("email",),
    defaults={"active": True, "service_value": "0.00", "verified": False, "created_at": NOW},
)

PARTNER_SLOTS = Table(
    "partner_slots",
    "id bigint, active boolean, weekday int, hour int, minute int, duration int, "
    "slot_limit int, description string, start_date date, recurrent boolean, "
    "value decimal(10,2), canceled_at timestamp_ntz, partner_id bigint, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    not_null=("active", "recurrent", "partner_id", "created_at"),
    unique_keys=(("id",),),
    references=(Reference("partner_id", "partners", "cascade"),),
    defaults={"active": True, "recurrent": False, "created_at": NOW},
)

BOOKINGS = Table(
    "bookings",
    "id bigint, active boolean, user_id bigint, card_id bigint, partner_schedule_id bigint, "
    "scheduled_at date, hour string, minute string, full_time string, status string, "
    "canceled_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz",
    not_null=("active", "scheduled_at"),
    max_length={"hour": 5, "minute": 5, "full_time": 10, "status": 20},
    unique_keys=(("id",), ("user_id", "scheduled_at", "hour", "minute")),
    conflict_key=("user_id", "scheduled_at", "hour", "minute"),
    references=(Reference("user_id", "members", "cascade"),),
    repeats_ids=True,
    day_column="scheduled_at",
    defaults={"active": True, "created_at": NOW, "updated_at": NOW},
)

VISITS = Table(
    "visits",
    "id bigint, active boolean, user_id bigint, card_id bigint, partner_id bigint, "
    "type string, status string, canceled_at timestamp_ntz, finished_at timestamp_ntz, "
    "partner_schedule_id bigint, created_at timestamp_ntz, updated_at timestamp_ntz",
    not_null=("active",),
    max_length={"type": 20, "status": 20},
    unique_keys=(("id",),),
    references=(Reference("user_id", "members", "cascade"),
                Reference("partner_id", "partners", "restrict")),
    repeats_ids=True,
    day_column="created_at",
    defaults={"active": True, "created_at": NOW, "updated_at": NOW},
)

PAYMENTS = Table(
    "payments",
    "id bigint, active boolean, status string, message string, card_mask string, "
    "amount_due decimal(10,2), amount_hour decimal(10,2), hours decimal(5,2), "
    "card_id bigint, partner_id bigint, user_time_id bigint, user_scheduling_id bigint, "
    "external_id string, billing_type string, user_name string, "
    "transferred_value decimal(10,2), value_obtained decimal(10,2), payment_type string, "
    "reference string, created_at timestamp_ntz, updated_at timestamp_ntz",
    not_null=("active", "status", "amount_due"),
    max_length={"status": 20, "card_mask": 50, "external_id": 100, "billing_type": 50,
                "payment_type": 50, "user_name": 255, "reference": 255},
    unique_keys=(("id",),),
    # payments.partner_id points at a member (the payer), not at a partner.
    references=(Reference("partner_id", "members", "restrict"),
                Reference("user_time_id", "visits", "set_null"),
                Reference("user_scheduling_id", "bookings", "set_null")),
    repeats_ids=True,
    day_column="created_at",
    defaults={"active": True, "transferred_value": "0.00", "value_obtained": "0.00",
              "created_at": NOW, "updated_at": NOW},
)

FEEDBACK = Table(
    "feedback",
    "id bigint, user_id bigint, rating int, comments string, feedback_type string, "
    "related_entity_id bigint, submitted_at timestamp_ntz, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    not_null=("submitted_at",),
    max_length={"feedback_type": 50},
    unique_keys=(("id",),),
    references=(Reference("user_id", "members", "cascade"),),
    day_column="submitted_at",
    defaults={"submitted_at": NOW, "created_at": NOW, "updated_at": NOW},
)

RISK_SCORES = Table(
    "risk_scores",
    "id bigint, user_id bigint, score int, risk_level string, calculated_at date, "
    "created_at timestamp_ntz",
    not_null=("score", "calculated_at"),
    max_length={"risk_level": 50},
    unique_keys=(("id",), ("user_id", "calculated_at")),
    conflict_key=("user_id", "calculated_at"),
    references=(Reference("user_id", "members", "cascade"),),
    day_column="calculated_at",
    defaults={"created_at": NOW},
)

COMPANIES = Table(
    "companies",
    "id bigint, plan_id bigint, name string, cnpj string, active boolean, "
    "created_at timestamp_ntz, updated_at timestamp_ntz",
    not_null=("name", "active"),
    max_length={"name": 255, "cnpj": 18},
    unique_keys=(("id",), ("cnpj",)),
    conflict_key=("cnpj",),
    defaults={"active": True, "created_at": NOW, "updated_at": NOW},
)

COMPANY_STAFF = Table(
    "company_staff",
    "id bigint, client_id bigint, user_id bigint, role string, created_at timestamp_ntz, "
    "updated_at timestamp_ntz",
    max_length={"role": 50},
    unique_keys=(("id",), ("client_id", "user_id")),
    conflict_key=("client_id", "user_id"),
    references=(Reference("client_id", "companies", "cascade"),
                Reference("user_id", "members", "cascade")),
    defaults={"created_at": NOW, "updated_at": NOW},
)

SITE_EVENTS = Table(
    "site_events",
    "id bigint, session_id string, event_name string, user_id bigint, "
    "created_at timestamp_ntz",
    not_null=("session_id", "event_name"),
    max_length={"session_id": 255, "event_name": 100},
    unique_keys=(("id",),),
    references=(Reference("user_id", "members", "set_null"),),
    repeats_ids=True,
    day_column="created_at",
    defaults={"created_at": NOW},
)

AD_SPEND = Table(
    "ad_spend",
    "id bigint, source string, cost decimal(10,2), clicks int, date date, "
    "created_at timestamp_ntz",
    not_null=("source", "cost", "date"),
    max_length={"source": 100},
    unique_keys=(("id",), ("date",)),
    # The spend date alone is the key: one report per date, later reports of a date conflict.
    conflict_key=("date",),
    repeats_ids=True,
    day_column="date",
    defaults={"created_at": NOW},
)

HEALTH_READINGS = Table(
    "health_readings",
    "id bigint, user_id bigint, health_point string, unit string, value decimal(10,2), "
    "recorded_at timestamp_ntz, created_at timestamp_ntz",
    references=(Reference("user_id", "members", "cascade"),),
    repeats_ids=True,
)

CHALLENGES = Table(
    "challenges",
    "id bigint, kind string, client_id bigint, name string, description string, "
    "points_reward int, start_date date, end_date date, active boolean, created_at timestamp_ntz",
    references=(Reference("client_id", "companies", "cascade"),),
)

ACHIEVEMENTS = Table(
    "achievements",
    "id bigint, user_id bigint, stamp_id bigint, challenge_id bigint, level string, "
    "level_points int, achieved_at timestamp_ntz",
    references=(Reference("user_id", "members", "cascade"),
                Reference("challenge_id", "challenges", "cascade")),
    repeats_ids=True,
)

# Tables that the member app maintains itself: reports read them, no job loads them.
APP_TABLES: dict[str, Table] = {t.name: t for t in (HEALTH_READINGS, CHALLENGES, ACHIEVEMENTS)}

# Tables in load order: every parent comes before the tables that refer to it.
TABLES: dict[str, Table] = {
    t.name: t
    for t in (MEMBERS, PARTNERS, COMPANIES, PARTNER_SLOTS, BOOKINGS, VISITS, PAYMENTS,
              FEEDBACK, RISK_SCORES, COMPANY_STAFF, SITE_EVENTS, AD_SPEND)
}

# The order in which tables are listed in reports.
REPORT_ORDER = ("members", "partners", "partner_slots", "bookings", "payments", "visits",
                "feedback", "risk_scores", "companies", "company_staff", "site_events",
                "ad_spend")


def table(name: str) -> Table:
    try:
        return TABLES[name] if name in TABLES else APP_TABLES[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {sorted([*TABLES, *APP_TABLES])}") from None


def load_order() -> list[str]:
    """Tables sorted so that each parent precedes its children (foreign-key order)."""
    done: list[str] = []
    pending = list(TABLES)
    while pending:
        progressed = False
        for name in list(pending):
            parents = {r.parent for r in TABLES[name].references} - {name}
            if parents <= set(done):
                done.append(name)
                pending.remove(name)
                progressed = True
        if not progressed:
            raise ValueError(f"reference cycle among {pending}")
    return done
