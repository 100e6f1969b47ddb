"""Study specifications: the outcome column and the categorical and numeric covariates."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import NumericType, StructType

from wardcast.schema import AGE, FLAGS, HOSPITALISED, OUTCOME, SEX

# Column names used alongside the covariates in aggregated counts and their scores.
RESERVED_NAMES = frozenset({"n", "events", "side", "label", "model", "score"})


def formula_columns(formula: str) -> list[str]:
    """Parse ``outcome ~ a + b + c`` into the outcome followed by the terms."""
    outcome, tilde, rhs = formula.partition("~")
    if not tilde:
        raise ValueError(f"a formula reads 'outcome ~ a + b', not {formula!r}")
    return [name.strip() for name in (outcome, *rhs.split("+"))]


@dataclass(frozen=True)
class StudySpec:
    """The outcome column, event value (positive class) and covariates of a model.

    The event is set explicitly rather than inferred as the minority class, so labels and class weights
    keep their meaning regardless of class balance.
    """

    outcome: str
    event: str
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(set(self.columns)) != len(self.columns):
            raise ValueError(f"a column can play only one role: {self.columns}")
        if conflicts := RESERVED_NAMES.intersection(self.covariates):
            raise ValueError(
                f"rename these covariates, whose names are reserved: {sorted(conflicts)}"
            )

    @property
    def covariates(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numeric)

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.outcome, *self.covariates)

    def label(self) -> Column:
        """Return the binary label: 1 if the outcome equals the event, otherwise 0."""
        return col(self.outcome).eqNullSafe(self.event).cast("int").alias("label")

    def with_categorical(self, *columns: str) -> StudySpec:
        return replace(self, categorical=(*self.categorical, *columns))

    def without(self, *columns: str) -> StudySpec:
        if unknown := set(columns) - set(self.covariates):
            raise ValueError(f"not among the covariates: {sorted(unknown)}")
        return replace(
            self,
            categorical=tuple(name for name in self.categorical if name not in columns),
            numeric=tuple(name for name in self.numeric if name not in columns),
        )

    @classmethod
    def union(cls, specs: Collection[StudySpec]) -> StudySpec:
        """Merge the covariates of specs that share the same outcome and event."""
        targets = {(spec.outcome, spec.event) for spec in specs}
        if len(targets) != 1:
            raise ValueError(
                f"expected studies of one outcome, found {sorted(targets)}"
            )
        return cls(
            *targets.pop(),
            categorical=tuple(
                dict.fromkeys(name for spec in specs for name in spec.categorical)
            ),
            numeric=tuple(
                dict.fromkeys(name for spec in specs for name in spec.numeric)
            ),
        )

    @classmethod
    def from_formula(cls, formula: str, schema: StructType, event: str) -> StudySpec:
        """Build a spec from ``outcome ~ a + b + c``, using the schema to identify numeric terms."""
        outcome, *terms = formula_columns(formula)
        if unknown := [name for name in (outcome, *terms) if name not in schema.names]:
            raise ValueError(
                f"the formula names columns that the table lacks: {unknown}"
            )
        numeric = tuple(
            name for name in terms if isinstance(schema[name].dataType, NumericType)
        )
        return cls(
            outcome,
            event,
            tuple(name for name in terms if name not in numeric),
            numeric,
        )


HOSPITALISATION = StudySpec(
    OUTCOME, HOSPITALISED, categorical=(SEX, *FLAGS), numeric=(AGE,)
)
HOSPITALISATION_FORMULA = f"{OUTCOME} ~ {' + '.join((SEX, AGE, *FLAGS))}"
