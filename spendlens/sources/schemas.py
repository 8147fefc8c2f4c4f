"""Input table schemas and schema validation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Columns required to build card profiles.
PAYMENT_FACTS = _build_schema(
    card_number=LongType(),
    merchant_id=LongType(),
    transaction_timestamp=TimestampNTZType(),
    transaction_date=DateType(),
    transaction_amount_kzt=LongType(),
    channel=StringType(),
    country=StringType(),
    mcc=StringType(),
    tokenized=BooleanType(),
    is_recurring=BooleanType(),
)
# Required only by specific jobs. Tier and bank leak the label, so they are never used as model features.
PAYMENT_CONTEXT = _build_schema(
    card_tier=StringType(), bank_name=StringType(), received_at=TimestampNTZType()
)
PAYMENTS = StructType([*PAYMENT_FACTS, *PAYMENT_CONTEXT])

MERCHANTS = _build_schema(
    merchant_id=LongType(),
    merchant_country=StringType(),
    recurring_capable=BooleanType(),
)
PREDICTIONS = _build_schema(
    card_number=LongType(), model=StringType(), label=IntegerType(), score=DoubleType()
)
SCORES = _build_schema(card_number=LongType(), run_date=DateType(), score=DoubleType())
OUTCOMES = _build_schema(
    contact_id=LongType(),
    card_number=LongType(),
    contacted_at=TimestampNTZType(),
    route=StringType(),
    converted=BooleanType(),
)

# Alternative column types that issuers deliver and the batch operators also support.
_COMPATIBLE_TYPES = {
    "card_number": (IntegralType, StringType),
    "merchant_id": (IntegralType, StringType),
    "transaction_timestamp": (TimestampType,),
    "transaction_amount_kzt": (NumericType,),
    "tokenized": (IntegralType,),
    "is_recurring": (IntegralType,),
    "recurring_capable": (IntegralType,),
    "received_at": (TimestampType,),
    "contacted_at": (TimestampType,),
    "label": (IntegralType,),
}


def require_columns(df: DataFrame, columns: Iterable[str], table_name: str) -> None:
    """Raise a ``SchemaError`` listing all required columns that are missing from ``df``."""
    present = set(df.columns)
    missing = [column for column in columns if column not in present]
    if missing:
        raise SchemaError(
            f"{table_name} is missing required columns: {', '.join(missing)}"
        )


def require_schema(
    df: DataFrame, schema: StructType, table_name: str, strict: bool = False
) -> None:
    """Raise a ``SchemaError`` on missing columns or type mismatches. ``strict`` requires the exact declared types."""
    require_columns(df, schema.names, table_name)
    mismatches = []
    for field in schema:
        actual_type = df.schema[field.name].dataType
        compatible_types = () if strict else _COMPATIBLE_TYPES.get(field.name, ())
        if actual_type != field.dataType and not isinstance(
            actual_type, compatible_types
        ):
            mismatches.append(
                f"{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    if mismatches:
        raise SchemaError(
            f"{table_name} has wrongly typed columns: {'; '.join(mismatches)}"
        )
