"""Feature column names and input table schemas."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CATEGORIES = ("prepared", "dairy", "gluten", "snack", "meat", "fish", "beverage", "veg")
SHARE_COLUMNS = ("reordered", "organic", "popular", *CATEGORIES)
# Popularity depends on the full sales history, so incrementally updated results exclude it.
STREAMING_SHARE_COLUMNS = tuple(share for share in SHARE_COLUMNS if share != "popular")
BASKET_FEATURES = (*SHARE_COLUMNS, "order_size")
SCALED_BASKET_FEATURES = tuple(f"scaled_{name}" for name in BASKET_FEATURES)

ORDER_GAP_COLUMN = "days_since_prior_order"
SIZE_CLASSES = ("small", "medium", "large", "xl")
ORDER_ATTRIBUTE_COLUMNS = (
    "user_id",
    "eval_set",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    ORDER_GAP_COLUMN,
)
BASKET_COLUMNS = (
    "order_id",
    *SHARE_COLUMNS,
    *ORDER_ATTRIBUTE_COLUMNS,
    "order_size",
    "size_cat",
)

WEEKDAY_COUNT_COLUMNS = tuple(f"n_dow_{day}" for day in range(7))
HOUR_COUNT_COLUMNS = tuple(f"n_hod_{hour}" for hour in range(24))
SIZE_STAT_COLUMNS = (
    "order_size_mean",
    "order_size_std",
    "order_size_amax",
    "order_size_amin",
)
AFFINITY_COLUMNS = (ORDER_GAP_COLUMN, *SHARE_COLUMNS)
SHOPPER_FEATURES = (
    *WEEKDAY_COUNT_COLUMNS,
    *HOUR_COUNT_COLUMNS,
    *SIZE_STAT_COLUMNS,
    *SIZE_CLASSES,
    *AFFINITY_COLUMNS,
)

FACTORS = ("habit", "frequency", "health", "time_of_day")
DIET_COLUMNS = ("diet_veg", "diet_gf", "diet_xlac", "diet_meat")
ORDER_TYPE_LABELS = (1, 2, 3, 4, 5, 6)

_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_TEXT = StringType()
_DOUBLE_FEATURES = ("order_size_mean", "order_size_std", *AFFINITY_COLUMNS)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


ORDER_LINES_SCHEMA = _build_schema(
    order_id=_LONG, product_id=_LONG, add_to_cart_order=_INT, reordered=_INT
)

TABLE_SCHEMAS = {
    "order_products_prior": ORDER_LINES_SCHEMA,
    "order_products_train": ORDER_LINES_SCHEMA,
    "grocery_orders": _build_schema(
        order_id=_LONG,
        user_id=_LONG,
        eval_set=_TEXT,
        order_number=_INT,
        order_dow=_INT,
        order_hour_of_day=_INT,
        days_since_prior_order=_DOUBLE,
    ),
    "products": _build_schema(
        product_id=_LONG, product_name=_TEXT, aisle_id=_LONG, department_id=_LONG
    ),
    "aisles": _build_schema(aisle_id=_LONG, aisle=_TEXT),
    "departments": _build_schema(department_id=_LONG, department=_TEXT),
    "aisle_categories": _build_schema(category=_TEXT, aisle_names=ArrayType(_TEXT)),
    "panel_shoppers": _build_schema(
        user_id=_LONG,
        **{
            name: _DOUBLE if name in _DOUBLE_FEATURES else _LONG
            for name in SHOPPER_FEATURES
        },
        label=_INT,
    ),
    "profile_uploads": _build_schema(
        upload_id=_LONG, file_name=_TEXT, uploaded_at=TimestampNTZType(), csv_text=_TEXT
    ),
    "scenario_requests": _build_schema(
        scenario_id=_LONG,
        requested_at=TimestampNTZType(),
        **dict.fromkeys(FACTORS, _INT),
        **dict.fromkeys(DIET_COLUMNS, BooleanType()),
    ),
    "model_weights": _build_schema(
        kind=_TEXT, revision=_INT, component=_INT, feature=_TEXT, weight=_DOUBLE
    ),
    "description_edits": _build_schema(
        edit_id=_LONG, file_id=_LONG, label=_INT, description=_TEXT
    ),
}
