"""Column lists and schemas of the tables that the library reads and writes."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
STRING_ARRAY = ArrayType(STRING)


def build_schema(*bases: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def has_column(df: DataFrame, name: str) -> bool:
    """Return whether ``df`` has the column, matching case-insensitively as Spark does."""
    return name.lower() in {column.lower() for column in df.columns}


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ``ValueError`` listing any columns in ``names`` that are missing from ``df``."""
    missing = [name for name in names if not has_column(df, name)]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


FIRM_MONTH_KEY = ("inn", "year", "month")
FIRM_YEAR_KEY = ("inn", "year")

# Size categories: micro, small, medium.
SIZE_CATEGORIES = ("1", "2", "3")

# The register's codes for yes and no.
YES, NO = "1", "2"

# A firm-month as parsed from register XML. ``inn`` is the taxpayer number; leading zeros matter.
FIRM_MONTH = build_schema(
    inn=STRING,
    year=INT,
    month=INT,
    inclusion_date=DATE,
    category=STRING,
    sign_new=STRING,
    sign_social=STRING,
    headcount=DOUBLE,
    license=STRING,
)
INGESTED_FIRM_MONTH = build_schema(FIRM_MONTH, source_tag=STRING)
CURRENT_FIRM_MONTH = build_schema(FIRM_MONTH, loaded_at=TIMESTAMP)

# Schema of a conformed year partition; the year comes from the partition path.
CORE_FIRM_MONTH = StructType([field for field in FIRM_MONTH if field.name != "year"])

# A firm-month that also has its region and industry (OKVED) codes.
WIDE_FIRM_MONTH = build_schema(
    inn=STRING,
    year=INT,
    month=INT,
    inclusion_date=DATE,
    region=STRING,
    category=STRING,
    sign_new=STRING,
    sign_social=STRING,
    headcount=DOUBLE,
    main_okved=STRING,
    other_okved=STRING_ARRAY,
    license=STRING,
)
LOADED_FIRM_MONTH = build_schema(
    WIDE_FIRM_MONTH, source_tag=STRING, loaded_at=TIMESTAMP
)

PARSED_ATTRIBUTES = tuple(
    name for name in FIRM_MONTH.names if name not in FIRM_MONTH_KEY
)
WIDE_ATTRIBUTES = tuple(
    name for name in WIDE_FIRM_MONTH.names if name not in FIRM_MONTH_KEY
)

FIRM_YEAR = build_schema(
    inn=STRING,
    year=INT,
    first_month=INT,
    last_month=INT,
    previous_start_date=DATE,
    region=STRING,
    prefer_category=STRING,
    category_trend=INT,
    sign_new=STRING,
    sign_social=STRING,
    headcount_1h=DOUBLE,
    headcount_2h=DOUBLE,
    main_okved=STRING,
    has_license=BOOLEAN,
)

GRANT = build_schema(
    grant_id=LONG,
    inn=STRING,
    support_form=STRING,
    amount=DecimalType(18, 2),
    decided_on=DATE,
    recorded_at=TIMESTAMP,
)

# The statement columns that the study keeps: 17 descriptors of the firm and its filing, then 43
# lines of the balance sheet (1100 to 1700) and the income statement (2100 to 2400).
_DESCRIPTORS = build_schema(
    year=INT,
    inn=STRING,
    region=STRING,
    creation_date=DATE,
    dissolution_date=DATE,
    age=INT,
    **dict.fromkeys("okved_section okved okopf okfc oktmo".split(), STRING),
    **dict.fromkeys(
        "filed imputed simplified articulated totals_adjustment outlier".split(), INT
    ),
)
STATEMENT_DESCRIPTORS = tuple(_DESCRIPTORS.names)
ACCOUNT_LINES = tuple("""
    line_1100 line_1110 line_1120 line_1130 line_1140 line_1150 line_1160 line_1170 line_1180
    line_1190
    line_1200 line_1210 line_1220 line_1230 line_1240 line_1250 line_1260
    line_1300 line_1370
    line_1400 line_1410 line_1420 line_1430 line_1450
    line_1500 line_1510 line_1520 line_1530 line_1540 line_1550
    line_1600 line_1700
    line_2100 line_2110 line_2120
    line_2200 line_2210 line_2220
    line_2300 line_2330 line_2340 line_2350
    line_2400
    """.split())
STATEMENT_COLUMNS = STATEMENT_DESCRIPTORS + ACCOUNT_LINES
COHORT_STATEMENT = build_schema(_DESCRIPTORS, **dict.fromkeys(ACCOUNT_LINES, DOUBLE))
