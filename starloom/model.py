"""The data model: the columns of the flat feed, the eleven tables and their constraints.

Parquet does not enforce constraints, so they are declared here and drive the loads and audits.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from starloom.functions import cells
from starloom.functions.amounts import GROSS_AMOUNT_SQL, NET_AMOUNT_SQL
from starloom.functions.cells import FRACTION_TYPE, MONEY_TYPE


@dataclass(frozen=True)
class FeedColumn:
    """A column of the source feed. Ids arrive as numbers and need no ``reader`` to parse them."""

    name: str
    reader: Callable[[str], str] | None = None
    required: bool = False
    minimum: int | None = None

    @property
    def raw_type(self) -> str:
        return "string" if self.reader else "bigint"


FEED_COLUMNS = (
    FeedColumn("item_id"),
    FeedColumn("sale_id"),
    FeedColumn("sale_date", cells.as_date),
    FeedColumn("total_amount", cells.as_money, required=True, minimum=0),
    FeedColumn("quantity", cells.as_count, required=True, minimum=1),
    FeedColumn("discount_percent", cells.as_percent, required=True),
    FeedColumn("customer_id"),
    FeedColumn("first_name", cells.as_text),
    FeedColumn("last_name", cells.as_text),
    FeedColumn("email", cells.as_text),
    FeedColumn("gender", cells.as_text),
    FeedColumn("age_range", cells.as_text),
    FeedColumn("signup_date", cells.as_date),
    FeedColumn("country", cells.as_name),
    FeedColumn("product_id"),
    FeedColumn("product_name", cells.as_text, required=True),
    FeedColumn("category", cells.as_name, required=True),
    FeedColumn("brand", cells.as_name, required=True),
    FeedColumn("color", cells.as_name, required=True),
    FeedColumn("size", cells.as_name, required=True),
    FeedColumn("cost_price", cells.as_price, required=True, minimum=0),
    FeedColumn("original_price", cells.as_price, required=True, minimum=0),
    FeedColumn("channel", cells.as_name, required=True),
    FeedColumn("channel_campaigns", cells.as_name, required=True),
)
FEED_COLUMNS_BY_NAME = {column.name: column for column in FEED_COLUMNS}
FEED_COLUMN_NAMES = tuple(FEED_COLUMNS_BY_NAME)
ID_COLUMN_NAMES = tuple(column.name for column in FEED_COLUMNS if not column.reader)
REQUIRED_FEED_COLUMNS = tuple(column for column in FEED_COLUMNS if column.required)
NUMERIC_COLUMN_NAMES = (
    "total_amount",
    "quantity",
    "discount_percent",
    "cost_price",
    "original_price",
)

FEED_SCHEMA = ", ".join(
    [
        "line_no bigint",
        "received_at timestamp_ntz",
        *(f"{c.name} {c.raw_type}" for c in FEED_COLUMNS),
    ]
)
# Lines read from CSV also record their source location and any ids that failed to parse as numbers.
PROVENANCE_COLUMNS = {
    "source_file": "string",
    "source_row": "bigint",
    "unreadable_ids": "array<struct<column_name: string, raw_value: string, reason: string>>",
}
SOURCE_SCHEMA = ", ".join([FEED_SCHEMA, *map(" ".join, PROVENANCE_COLUMNS.items())])


@dataclass(frozen=True)
class Field:
    """A table column and its row-level constraints."""

    name: str
    type: str = "bigint"
    required: bool = True
    minimum: int | None = None
    maximum: int | None = None

    @property
    def in_range(self) -> str | None:
        """SQL predicate that checks the field's bounds, or None if it has none."""
        bounds = ((">=", self.minimum), ("<=", self.maximum))
        predicates = [
            f"{self.name} {op} {bound}" for op, bound in bounds if bound is not None
        ]
        return f"({' AND '.join(predicates)})" if predicates else None


@dataclass(frozen=True)
class Table:
    """A warehouse table. The first field is the primary key; ``unique`` is an optional unique key."""

    name: str
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True)
class Lookup:
    """A lookup table that maps each name in one feed column to a surrogate key."""

    cell: str
    table: Table

    @property
    def id(self) -> str:
        return self.table.key

    @property
    def label(self) -> str:
        return self.table.columns[-1]


def _build_name_lookup(feed_column: str, label_column: str) -> Lookup:
    fields = (Field(f"{feed_column}_id"), Field(label_column, "string"))
    return Lookup(
        feed_column, Table(f"dim_{feed_column}", fields, unique=(label_column,))
    )


CHANNEL = _build_name_lookup("channel", "channel_name")
CATEGORY = _build_name_lookup("category", "category_name")
BRAND = _build_name_lookup("brand", "brand_name")
COLOR = _build_name_lookup("color", "color_name")
SIZE = _build_name_lookup("size", "size_label")
COUNTRY = _build_name_lookup("country", "country_name")
CAMPAIGN = Lookup(
    "channel_campaigns",
    Table(
        "dim_campaign",
        (Field("campaign_id"), Field("channel_id"), Field("campaign_name", "string")),
        unique=("channel_id", "campaign_name"),
    ),
)
# These six use the name alone as their natural key. A campaign also needs its channel, so it is last.
NAME_LOOKUPS = (CHANNEL, CATEGORY, BRAND, COLOR, SIZE, COUNTRY)
LOOKUPS = (*NAME_LOOKUPS, CAMPAIGN)


@dataclass(frozen=True)
class Entity:
    """A fact or dimension that has its own source id and is denormalized across feed lines.

    Deduplication within a day keeps the first line for a fact and the last for a dimension. That
    line is skipped if any of the ids in ``needs`` is null.
    """

    name: str
    table: Table
    cells: tuple[str, ...]
    is_fact: bool = False
    needs: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        return self.table.key

    @property
    def lookups(self) -> tuple[Lookup, ...]:
        return tuple(lookup for lookup in LOOKUPS if lookup.cell in self.cells)


CUSTOMER = Entity(
    "customer",
    Table(
        "dim_customer",
        (
            Field("customer_id"),
            Field("first_name", "string", required=False),
            Field("last_name", "string", required=False),
            Field("email", "string", required=False),
            Field("gender", "string", required=False),
            Field("age_range", "string", required=False),
            Field("signup_date", "date", required=False),
            Field("country_id", required=False),
        ),
        unique=("email",),
    ),
    (
        "first_name",
        "last_name",
        "email",
        "gender",
        "age_range",
        "signup_date",
        "country",
    ),
)
PRODUCT = Entity(
    "product",
    Table(
        "dim_product",
        (
            Field("product_id"),
            Field("product_name", "string"),
            Field("category_id"),
            Field("brand_id"),
            Field("color_id"),
            Field("size_id"),
            Field("cost_price", MONEY_TYPE, required=False, minimum=0),
            Field("original_price", MONEY_TYPE, required=False, minimum=0),
        ),
    ),
    (
        "product_name",
        "category",
        "brand",
        "color",
        "size",
        "cost_price",
        "original_price",
    ),
)
SALE = Entity(
    "sale",
    Table(
        "fact_sale",
        (
            Field("sale_id"),
            Field("sale_date", "date"),
            Field("total_amount", MONEY_TYPE, minimum=0),
            Field("customer_id"),
            Field("campaign_id"),
        ),
    ),
    ("sale_date", "total_amount", "customer_id", "channel", "channel_campaigns"),
    is_fact=True,
    needs=("customer_id",),
)
ITEM = Entity(
    "item",
    Table(
        "fact_sale_item",
        (
            Field("item_id"),
            Field("sale_id"),
            Field("product_id"),
            Field("quantity", "int", minimum=1),
            Field("discount_percent", FRACTION_TYPE, minimum=0, maximum=1),
        ),
    ),
    ("sale_id", "product_id", "quantity", "discount_percent"),
    is_fact=True,
    needs=("sale_id", "product_id"),
)
ENTITIES = (CUSTOMER, PRODUCT, SALE, ITEM)

TABLES = tuple(definition.table for definition in (*LOOKUPS, *ENTITIES))

STAR_VIEW = "vw_sales_star"
# Tables joined to an item in the star view, in join order: each follows the table that references it.
STAR_PARENT_TABLES = tuple(
    parent.table
    for parent in (
        SALE,
        CUSTOMER,
        COUNTRY,
        CAMPAIGN,
        CHANNEL,
        PRODUCT,
        *PRODUCT.lookups,
    )
)
STAR_COLUMNS = (
    *(
        "sale_id",
        "item_id",
        "sale_date",
        "quantity",
        "discount_percent",
        "total_amount",
    ),
    *("discounted", "discount_applied", "unit_price", "gross_amount", "item_total"),
    *(
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "gender",
        "age_range",
        "signup_date",
    ),
    *(
        "country_name",
        "product_id",
        "product_name",
        "category_name",
        "brand_name",
        "color_name",
    ),
    *("size_label", "cost_price", "original_price", "channel_name", "campaign_name"),
)
_MEASURE_EXPRESSIONS = {
    "discounted": "if(discount_percent > 0, 1, 0)",
    "discount_applied": "CAST(discount_percent * original_price AS decimal(18,6))",
    "unit_price": "CAST((1 - discount_percent) * original_price AS decimal(18,6))",
    "gross_amount": GROSS_AMOUNT_SQL,
    "item_total": NET_AMOUNT_SQL,
}
STAR_EXPRESSIONS = tuple(
    f"{_MEASURE_EXPRESSIONS.get(name, name)} AS {name}" for name in STAR_COLUMNS
)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: a column of ``child`` with the same name as the primary key of ``parent``."""

    child: Table
    parent: Table

    @property
    def column(self) -> str:
        return self.parent.key


REFERENCES = tuple(
    ForeignKey(child, parent)
    for child in TABLES
    for parent in TABLES
    if parent.key in child.columns[1:]
)
PARENT_OF = {foreign_key.column: foreign_key.parent for foreign_key in REFERENCES}


@dataclass(frozen=True)
class Constraint:
    """A table constraint. ``broken_if`` is a SQL predicate that matches row-level violations."""

    table: Table
    kind: str
    columns: tuple[str, ...]
    declaration: str
    broken_if: str | None = None


def _get_table_constraints(table: Table) -> Iterator[Constraint]:
    key = table.key
    yield Constraint(
        table, "primary_key", (key,), f"PRIMARY KEY ({key})", f"{key} IS NULL"
    )
    if table.unique:
        yield Constraint(
            table, "unique", table.unique, f"UNIQUE ({', '.join(table.unique)})"
        )
    for field in table.fields[1:]:
        name = field.name
        if field.required:
            yield Constraint(
                table, "not_null", (name,), f"{name} NOT NULL", f"{name} IS NULL"
            )
        if name in PARENT_OF:
            yield Constraint(
                table,
                "foreign_key",
                (name,),
                f"{name} REFERENCES {PARENT_OF[name].name}",
            )
        if field.in_range:
            yield Constraint(
                table,
                "range",
                (name,),
                f"CHECK {field.in_range}",
                f"NOT {field.in_range}",
            )


CONSTRAINTS = tuple(rule for table in TABLES for rule in _get_table_constraints(table))
