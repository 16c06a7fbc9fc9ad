"""Feature definitions that map table columns to model inputs."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    FractionalType,
    IntegralType,
    NumericType,
    StructType,
)

ROLES = ("sparse", "dense", "multi", "history", "negative")
COMBINERS = ("sum", "mean", "max")


@dataclass(frozen=True)
class Field:
    """A model input feature, read from ``column``, which defaults to ``name``.

    Attributes:
        role: ``sparse`` is a categorical value and ``dense`` a numeric one. ``multi`` is a list of integer ids pooled
            into one vector; null and 0 are padding. ``history`` is an unpadded list of earlier values of a sparse
            field, or a list of such lists (sessions). ``negative`` holds one unclicked sample per history entry.
        buckets: If set, hash values into this many buckets instead of learning parameters per distinct value.
        shape: The maximum list dimensions to read: ``(length,)`` or ``(sessions, length)``.
        combiner: The pooling method for a ``multi`` field.
        of: The sparse field whose embeddings a ``history`` or ``negative`` field shares.
        scaled: Whether a trained model applies min-max scaling to a ``dense`` field.
        vocabulary: The vocabulary size (number of distinct values), or ``None`` if not yet computed.
        width: The embedding dimension, for models that set one per field. By default it is derived from ``vocabulary``.
    """

    name: str
    role: str = "sparse"
    buckets: int | None = None
    shape: tuple[int, ...] = ()
    combiner: str = "mean"
    of: str | None = None
    scaled: bool = True
    vocabulary: int | None = None
    width: int | None = None
    column: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "column", self.column or self.name)
        object.__setattr__(self, "shape", tuple(self.shape))
        if self.role not in ROLES:
            raise ValueError(
                f"field {self.name!r} has the unknown role {self.role!r}; choose from {ROLES}"
            )
        if self.combiner not in COMBINERS:
            raise ValueError(
                f"field {self.name!r} has the unknown combiner {self.combiner!r}; choose from {COMBINERS}"
            )
        allowed_depths = {"multi": (1,), "history": (1, 2), "negative": (1,)}.get(
            self.role, (0,)
        )
        if len(self.shape) not in allowed_depths or min(self.shape, default=1) < 1:
            raise ValueError(
                f"the shape {self.shape} does not suit the {self.role} field {self.name!r}"
            )
        if self.buckets is not None and (
            self.buckets < 1 or self.role not in ("sparse", "multi")
        ):
            raise ValueError(
                f"the {self.role} field {self.name!r} cannot be hashed into {self.buckets} buckets"
            )
        if (self.of is None) == (self.role in ("history", "negative")):
            raise ValueError(
                f"field {self.name!r}: history and negative fields, and only they, need 'of'"
            )

    @property
    def slots(self) -> int:
        """The number of values per row, including padding."""
        return math.prod(self.shape)

    @property
    def own_width(self) -> int:
        return self.width or default_embedding_dim(max(1, self.vocabulary))

    def pieces(self, max_width: int) -> list[Field]:
        """Split the embedding into chunks of at most ``max_width`` dimensions, each a field on the same column."""
        offsets = enumerate(range(0, self.own_width, max_width))
        return [
            replace(
                self,
                name=f"{self.name}#{i}",
                width=min(max_width, self.own_width - start),
            )
            for i, start in offsets
        ]


@dataclass(frozen=True)
class FeatureSpec:
    """The ordered input features of a model."""

    fields: tuple[Field, ...]

    def __post_init__(self):
        object.__setattr__(self, "fields", tuple(self.fields))
        if not self.fields:
            raise ValueError("a model needs at least one field")
        duplicates = [
            name for name, count in Counter(self.names()).items() if count > 1
        ]
        if duplicates:
            raise ValueError(f"fields are listed twice: {duplicates}")
        for field in self.having("history", "negative"):
            if field.of not in self.names("sparse"):
                raise ValueError(
                    f"field {field.name!r} follows {field.of!r}, which is no sparse field"
                )

    @classmethod
    def of(
        cls,
        sparse: Iterable[str] = (),
        dense: Iterable[str] = (),
        buckets: int | None = None,
    ) -> FeatureSpec:
        return cls(
            (
                *(Field(name, buckets=buckets) for name in sparse),
                *(Field(name, "dense") for name in dense),
            )
        )

    @classmethod
    def infer(cls, schema: StructType, exclude: Iterable[str]) -> FeatureSpec:
        """Infer a spec from the schema, skipping excluded ids and labels. Fractional columns are dense, the rest sparse."""
        exclude = set(exclude)
        if missing_columns := exclude - set(schema.names):
            raise ValueError(f"the table has no columns {sorted(missing_columns)}")
        columns = [column for column in schema if column.name not in exclude]
        return cls(
            [
                Field(
                    c.name,
                    "dense" if isinstance(c.dataType, FractionalType) else "sparse",
                )
                for c in columns
            ]
        )

    @classmethod
    def from_dicts(cls, fields: Iterable[dict]) -> FeatureSpec:
        return cls([Field(**field) for field in fields])

    def to_dicts(self) -> list[dict]:
        return [asdict(field) for field in self]

    def __iter__(self) -> Iterator[Field]:
        return iter(self.fields)

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self}[name]

    def plus(self, *fields: Field) -> FeatureSpec:
        return FeatureSpec((*self.fields, *fields))

    def having(self, *roles: str) -> list[Field]:
        """Return the fields with the given roles, grouped by role, or all fields in order if no role is given."""
        return (
            [field for role in roles for field in self if field.role == role]
            if roles
            else list(self)
        )

    def names(self, *roles: str) -> list[str]:
        return [field.name for field in self.having(*roles)]

    def validate(self, schema: StructType) -> None:
        """Raise ``ValueError`` if any field's column is missing from the schema or has an incompatible type."""
        if missing_columns := [
            field.column for field in self if field.column not in schema.names
        ]:
            raise ValueError(f"the table has no columns {missing_columns}")
        for field in self:
            data_type = schema[field.column].dataType
            depth = 0
            while isinstance(data_type, ArrayType):
                data_type = data_type.elementType
                depth = depth + 1
            expected_type = {"dense": NumericType, "multi": IntegralType}.get(
                field.role, AtomicType
            )
            if depth != len(field.shape) or not isinstance(data_type, expected_type):
                actual_type = schema[field.column].dataType.simpleString()
                raise ValueError(
                    f"column {field.name!r} of type {actual_type} cannot be a {field.role} field"
                )


def default_embedding_dim(vocabulary_size: int) -> int:
    """Return an embedding dimension that scales with the fourth root of the vocabulary size."""
    return 6 * math.isqrt(math.isqrt(vocabulary_size))
