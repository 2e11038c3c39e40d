"""Schemas, silver defaults and foreign keys for the six business entities."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema definition for a business entity.

    ``types`` maps columns to SQL types in schema order; the first column is the primary key.
    ``defaults`` holds the fill values for missing data in silver.
    ``references`` lists the entities referenced by foreign keys.
    """

    name: str
    types: Mapping[str, str]
    defaults: Mapping[str, str | int]
    references: tuple[Entity, ...] = field(default=(), repr=False)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )

    @property
    def raw_name(self) -> str:
        return f"{self.name}_raw"

    @property
    def file_name(self) -> str:
        return f"{self.raw_name}.csv"


def describe_schema_drift(**columns: Sequence[str]) -> str | None:
    """Describe how header columns differ from the schema, or return ``None`` if they match."""
    messages = [
        f"{kind} columns: {', '.join(names)}"
        for kind, names in columns.items()
        if names
    ]
    return "; ".join(messages) or None


# The schema of each extract and the defaults for its missing values.
STUDENTS = Entity(
    "students",
    types={
        "student_id": "bigint",
        "name": "string",
        "age": "int",
        "gender": "string",
        "country": "string",
        "subscription_type": "string",
    },
    defaults={
        "name": "Unknown",
        "age": 0,
        "gender": "Unknown",
        "country": "Unknown",
        "subscription_type": "free",
    },
)

INSTRUCTORS = Entity(
    "instructors",
    types={
        "instructor_id": "bigint",
        "name": "string",
        "expertise_area": "string",
        "rating": "double",
    },
    defaults={"name": "Unknown", "expertise_area": "General", "rating": 0},
)

COURSES = Entity(
    "courses",
    types={
        "course_id": "bigint",
        "course_title": "string",
        "instructor_id": "bigint",
        "category": "string",
        "difficulty_level": "string",
        "duration_hours": "double",
        "price": "decimal(18,2)",
    },
    defaults={
        "category": "General",
        "difficulty_level": "Beginner",
        "duration_hours": 0,
        "price": 0,
    },
    references=(INSTRUCTORS,),
)

ENROLLMENTS = Entity(
    "enrollments",
    types={
        "enrollment_id": "bigint",
        "student_id": "bigint",
        "course_id": "bigint",
        "enrollment_date": "date",
        "status": "string",
        "progress_percent": "int",
    },
    defaults={"status": "active", "progress_percent": 0},
    references=(STUDENTS, COURSES),
)

ACTIVITY = Entity(
    "activity",
    types={
        "activity_id": "bigint",
        "student_id": "bigint",
        "course_id": "bigint",
        "video_watched_min": "int",
        "quiz_score": "int",
        "assignment_score": "int",
    },
    defaults={"video_watched_min": 0, "quiz_score": 0, "assignment_score": 0},
    references=(STUDENTS, COURSES),
)

PAYMENTS = Entity(
    "payments",
    types={
        "payment_id": "bigint",
        "student_id": "bigint",
        "course_id": "bigint",
        "amount": "decimal(18,2)",
        "currency": "string",
        "status": "string",
    },
    defaults={"amount": 0, "currency": "USD"},
    references=(STUDENTS, COURSES),
)

ENTITIES = (STUDENTS, INSTRUCTORS, COURSES, ENROLLMENTS, ACTIVITY, PAYMENTS)
