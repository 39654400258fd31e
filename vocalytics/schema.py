"""Declared schema of the ten tables and the two change logs.

A ``TableSpec`` holds everything the constraint checks and loaders need:
column order and types, which columns may not be null, text limits in
characters, the primary key and the foreign keys with their delete action.
Operators take specs as arguments, so they work on any acyclic schema.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    """``child.column`` references ``parent.parent_column``."""

    column: str
    parent: str
    parent_column: str
    on_delete: str = "cascade"  # or "set_null"


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    primary_key: tuple[str, ...]
    not_null: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, c not in self.not_null) for c, t in self.columns]
        )

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DATE = T.DateType()
TS = T.TimestampNTZType()
DOUBLE = T.DoubleType()

USERS = TableSpec(
    "users",
    (
        ("user_id", LONG),
        ("name", STR),
        ("email", STR),
        ("registration_date", DATE),
        ("device_type", STR),
        ("location", STR),
    ),
    primary_key=("user_id",),
    not_null=("user_id",),
    lengths={"name": 100, "email": 100, "device_type": 50, "location": 100},
    unique=("email",),
)

SKILLS = TableSpec(
    "skills",
    (
        ("skill_id", LONG),
        ("skill_name", STR),
        ("skill_category", STR),
        ("launch_count", INT),
        ("user_rating", DOUBLE),
        ("developer", STR),
    ),
    primary_key=("skill_id",),
    not_null=("skill_id",),
    lengths={"skill_name": 100, "skill_category": 50, "developer": 100},
)

DEVICES = TableSpec(
    "devices",
    (
        ("device_id", LONG),
        ("device_name", STR),
        ("device_model", STR),
        ("user_id", LONG),
        ("last_used", TS),
        ("purchase_date", DATE),
    ),
    primary_key=("device_id",),
    not_null=("device_id", "user_id"),
    lengths={"device_name": 100, "device_model": 50},
    foreign_keys=(ForeignKey("user_id", "users", "user_id"),),
)

VOICE_COMMANDS = TableSpec(
    "voice_commands",
    (
        ("command_id", LONG),
        ("command_text", STR),
        ("command_ts", TS),
        ("response_time", INT),
        ("success_status", STR),
        ("voice_profile", STR),
        ("user_id", LONG),
    ),
    primary_key=("command_id",),
    not_null=("command_id", "user_id"),
    lengths={"command_text": 255, "success_status": 50, "voice_profile": 50},
    foreign_keys=(ForeignKey("user_id", "users", "user_id"),),
)

INTERACTIONS = TableSpec(
    "interactions",
    (
        ("interaction_id", LONG),
        ("user_id", LONG),
        ("command_id", LONG),
        ("skill_id", LONG),
        ("duration", INT),
        ("interaction_date", DATE),
    ),
    primary_key=("interaction_id",),
    not_null=("interaction_id", "user_id", "command_id"),
    foreign_keys=(
        ForeignKey("user_id", "users", "user_id"),
        ForeignKey("command_id", "voice_commands", "command_id"),
        ForeignKey("skill_id", "skills", "skill_id", on_delete="set_null"),
    ),
)

USER_SKILLS = TableSpec(
    "user_skills",
    (("user_id", LONG), ("skill_id", LONG), ("date_enabled", DATE)),
    primary_key=("user_id", "skill_id"),
    not_null=("user_id", "skill_id"),
    foreign_keys=(
        ForeignKey("user_id", "users", "user_id"),
        ForeignKey("skill_id", "skills", "skill_id"),
    ),
)

DEVICE_COMMANDS = TableSpec(
    "device_commands",
    (("device_id", LONG), ("command_id", LONG), ("usage_count", INT)),
    primary_key=("device_id", "command_id"),
    not_null=("device_id", "command_id"),
    foreign_keys=(
        ForeignKey("device_id", "devices", "device_id"),
        ForeignKey("command_id", "voice_commands", "command_id"),
    ),
)

SKILL_USAGE = TableSpec(
    "skill_usage",
    (("skill_id", LONG), ("interaction_id", LONG), ("usage_frequency", INT)),
    primary_key=("skill_id", "interaction_id"),
    not_null=("skill_id", "interaction_id"),
    foreign_keys=(
        ForeignKey("skill_id", "skills", "skill_id"),
        ForeignKey("interaction_id", "interactions", "interaction_id"),
    ),
)

USER_AUDIT_LOG = TableSpec(
    "user_audit_log",
    (
        ("audit_id", LONG),
        ("user_id", LONG),
        ("old_name", STR),
        ("new_name", STR),
        ("update_timestamp", TS),
    ),
    primary_key=("audit_id",),
    not_null=("audit_id", "user_id"),
    lengths={"old_name": 100, "new_name": 100},
)

DEVICE_USAGE_AUDIT = TableSpec(
    "device_usage_audit",
    (
        ("audit_id", LONG),
        ("device_id", LONG),
        ("user_id", LONG),
        ("old_last_used", TS),
        ("new_last_used", TS),
        ("change_timestamp", TS),
    ),
    primary_key=("audit_id",),
    not_null=("audit_id", "device_id"),
)

USER_CHANGES = TableSpec(
    "user_changes",
    (
        ("change_id", LONG),
        ("user_id", LONG),
        ("changed_at", TS),
        ("assigned", T.ArrayType(STR)),
        ("name", STR),
        ("email", STR),
        ("device_type", STR),
        ("location", STR),
        ("registration_date", DATE),
    ),
    primary_key=("change_id",),
    not_null=("change_id", "user_id", "changed_at", "assigned"),
)

DEVICE_CHANGES = TableSpec(
    "device_changes",
    (
        ("change_id", LONG),
        ("device_id", LONG),
        ("changed_at", TS),
        ("assigned", T.ArrayType(STR)),
        ("last_used", TS),
        ("device_name", STR),
        ("device_model", STR),
        ("user_id", LONG),
        ("purchase_date", DATE),
    ),
    primary_key=("change_id",),
    not_null=("change_id", "device_id", "changed_at", "assigned"),
)

SKILL_EVENTS = TableSpec(
    "skill_events",
    (("event_id", LONG), ("user_id", LONG), ("skill_id", LONG), ("action", STR), ("event_at", TS)),
    primary_key=("event_id",),
    not_null=("event_id", "user_id", "skill_id", "action", "event_at"),
)

# The eight data tables in parents-first load order.
LOAD_ORDER = (
    USERS,
    SKILLS,
    DEVICES,
    VOICE_COMMANDS,
    USER_SKILLS,
    INTERACTIONS,
    DEVICE_COMMANDS,
    SKILL_USAGE,
)

AUDIT_TABLES = (USER_AUDIT_LOG, DEVICE_USAGE_AUDIT)

SPECS: dict[str, TableSpec] = {
    s.name: s for s in LOAD_ORDER + AUDIT_TABLES + (USER_CHANGES, DEVICE_CHANGES)
}

# First values of the four named key sequences; each steps by one.
SEQUENCE_START = {"users": 100, "voice_commands": 200, "devices": 300, "skills": 400}


def spec(name: str) -> TableSpec:
    return SPECS[name]

