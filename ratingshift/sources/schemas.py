"""Schema definitions and schema validation for the input tables."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ratingshift.design import BASELINE, PUSH, Design
from ratingshift.studies import EXP1, EXP2, PET_ATTITUDE, ROBOT_STUDY_COLUMNS


class SchemaError(ValueError):
    """Raised when an input is missing a required column or has a column of the wrong type."""


@dataclass(frozen=True)
class Table:
    """An input table definition.

    Attributes:
        name: The file or directory name.
        schema: The declared schema.
        optional: Columns that do not affect scoring. They are read as null when missing from a file.
        open_ended: Whether a file's undeclared columns are read as well.
    """

    name: str
    schema: StructType
    optional: frozenset[str] = frozenset()
    open_ended: bool = False

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return self.schema.fieldNames()

    def needing(self, column: str) -> "Table":
        """Return a copy of this definition with the given optional column marked as required."""
        return replace(self, optional=self.optional - {column})

    def checked_schema(self, file_schema: StructType) -> StructType:
        """Validate a file's schema and return the schema to read it with.

        Raises:
            SchemaError: Listing all missing required columns or, if there are none, all type mismatches.
        """
        declared_types = {field.name: field.dataType for field in self.schema}
        present_or_optional = self.optional.union(file_schema.fieldNames())
        missing_columns = [
            column for column in declared_types if column not in present_or_optional
        ]
        if missing_columns:
            raise SchemaError(
                f"{self.name} lacks needed columns: {', '.join(missing_columns)}"
            )
        type_mismatches = [
            f"{field.name} is {field.dataType.simpleString()}, not {declared_types[field.name].simpleString()}"
            for field in file_schema
            if field.name in declared_types
            and not _is_compatible_type(field.dataType, declared_types[field.name])
        ]
        if type_mismatches:
            raise SchemaError(
                f"{self.name} has columns of the wrong type: {'; '.join(type_mismatches)}"
            )
        return StructType(
            [
                *self.schema,
                *(
                    field
                    for field in file_schema
                    if self.open_ended and field.name not in declared_types
                ),
            ]
        )


def _is_compatible_type(actual: DataType, declared: DataType) -> bool:
    return actual == declared or (actual, declared) == (
        TimestampType(),
        TimestampNTZType(),
    )


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, StringType()) for name in names]


def _double_fields(*names: str) -> list[StructField]:
    return [StructField(name, DoubleType()) for name in names]


def _define_export_table(
    name: str, design: Design, needed: Iterable[str], optional: tuple[str, ...]
) -> Table:
    fields = [
        *_string_fields("response_id", "participant_id"),
        StructField("site_id", LongType()),
        StructField("recorded_at", TimestampNTZType()),
        *_string_fields(*design.rating_columns),
        *_string_fields(
            *design.attention_columns(BASELINE), *design.attention_columns(PUSH)
        ),
        *_string_fields("push_direction", *needed, *design.order_columns, *optional),
    ]
    return Table(
        name,
        StructType(fields),
        frozenset({"site_id", "recorded_at", *optional}),
        open_ended=True,
    )


def _define_codebook_table(name: str) -> Table:
    return Table(
        name,
        StructType(
            [StructField("line_no", LongType()), *_string_fields("flow_id", "flow_key")]
        ),
    )


def _define_analysis_table(
    name: str, design: Design, participant_fields: list[StructField]
) -> Table:
    fields = [
        *_string_fields("participant_id"),
        StructField("site_id", LongType()),
        *_string_fields("scenario"),
        StructField("scenario_num", IntegerType()),
        *_double_fields(*(subscale.score for subscale in design.subscales)),
        *_double_fields(*(subscale.push_score for subscale in design.subscales)),
        *_string_fields("push_direction", "delta_name"),
        *_double_fields("delta"),
        *_string_fields("measured_dimension", "pushed_dimension"),
        *_double_fields("change_magnitude"),
        *_string_fields("scenario_order"),
        *participant_fields,
    ]
    return Table(name, StructType(fields), frozenset({"site_id"}))


EXP1_EXPORT = _define_export_table(
    "exp1_export",
    EXP1,
    needed=(
        "start_date",
        "finished",
        *PET_ATTITUDE.columns,
        "knowledgeable",
        "experience_rate",
    ),
    optional=(
        *("b_scenario", "r_scenario", "e_scenario", "c_scenario"),
        *("fl_2000_do", "fl_2710_do", "fl_2720_do", "fl_2730_do", "fl_2740_do"),
        "feedback",
    ),
)

_EXP2_REQUIRED_COLUMNS = ("exclude_flag", "agent", "experience", "knowledge")
_EXP2_OPTIONAL_COLUMNS = ("start_date", "b", "r", "e", "t", "c", "feedback")
EXP2_EXPORT = _define_export_table(
    "exp2_export",
    EXP2,
    (*_EXP2_REQUIRED_COLUMNS, "t_scenario"),
    (*_EXP2_OPTIONAL_COLUMNS, "reviewer_note"),
)
EXP2_REPLACEMENT = _define_export_table(
    "exp2_replacement",
    EXP2,
    _EXP2_REQUIRED_COLUMNS,
    ("t_scenario", *_EXP2_OPTIONAL_COLUMNS, "device"),
)

EXP1_CODEBOOK = _define_codebook_table("exp1_codebook")
EXP2_CODEBOOK = _define_codebook_table("exp2_codebook")

EXP1_ARCHIVE = _define_analysis_table(
    "exp1_archive",
    EXP1,
    [
        *_double_fields("pas_sum", "knowledgeable", "experience_rate"),
        *_string_fields("original_sample"),
    ],
)
EXP2_ARCHIVE = _define_analysis_table(
    "exp2_archive",
    EXP2,
    [*_string_fields("agent"), *_double_fields("experience", "knowledge")],
)

ROBOT_STUDY = Table(
    "robot_study",
    StructType(
        [*_string_fields("response_id"), *_double_fields(*ROBOT_STUDY_COLUMNS.values())]
    ),
)
