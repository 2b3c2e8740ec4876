"""Parse, validate and score profile files uploaded by stores, and build forecasts from them.

Each upload arrives as a table row and can contain many thousands of shoppers. After parsing, all work is
keyed by (upload, part), where a part is a fixed number of lines, so that a large upload doesn't cause
task skew. Files on disk can be of any size: their lines stay in their input partitions, and only each
file's header and scaling statistics are exchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlens.functions.numeric import STANDARD_RANGE, array_to_columns
from basketlens.operators.joins import join_dimension
from basketlens.operators.scaling import moments_by_group
from basketlens.operators.scoring import Predictor
from basketlens.schema import CATEGORIES, ORDER_TYPE_LABELS, SHOPPER_FEATURES

ACCEPTED = "accepted"
LINES_PER_PART = 1_000
_OPTIONAL_UPLOAD_COLUMNS = ["user_id", "label"]
_NULLABLE_FEATURE_INDEX = SHOPPER_FEATURES.index("order_size_std")
_FILE_METADATA_COLUMNS = (
    "upload_id",
    "file_name",
    "uploaded_at",
    "n_rows",
    "missing_columns",
)


def parse_uploads(uploads: DataFrame) -> DataFrame:
    """Return one row per data line, with its 51 ``values`` in feature order and any error code in ``fault``.

    A file rejected for a bad extension, no rows or an invalid header yields a single row with that error.
    Validation and scoring both read the result, so materialize it first.
    """
    files = (
        uploads.withColumn(
            "lines",
            F.array_remove(F.split(F.coalesce("csv_text", F.lit("")), r"\r?\n"), ""),
        )
        .withColumn("n_rows", F.greatest(F.size("lines") - 1, F.lit(0)).cast("long"))
        .transform(_validate_headers, F.get("lines", 0))
    )
    data_lines = F.when(
        F.col("fault").isNull(), F.slice("lines", 2, F.col("n_rows").cast("int"))
    )
    lines = (
        files.select(
            *_FILE_METADATA_COLUMNS,
            "fault",
            "layout",
            F.posexplode_outer(data_lines).alias("place", "line"),
        )
        .withColumn("part", F.expr(f"place DIV {LINES_PER_PART}"))
        .repartition("upload_id", "part")
    )
    return _parse_line_values(
        lines.withColumn("row_no", F.expr("place + 1L")),
        [*_FILE_METADATA_COLUMNS, "part", "row_no"],
    )


def validate_part_headers(file_names: DataFrame, lines: DataFrame) -> DataFrame:
    """Return one row per part of each file on disk, with its header line (``heading``), row count and validation result.

    An empty file yields one row. The extension and no-rows checks apply to the file as a whole.
    """
    parts = lines.groupBy("file_name", "part").agg(
        F.min_by("line", "place").alias("heading"), (F.count("*") - 1).alias("own_rows")
    )
    n_rows = F.zeroifnull(F.sum("own_rows").over(Window.partitionBy("file_name")))
    return _validate_headers(
        file_names.join(parts, "file_name", "left").withColumn("n_rows", n_rows),
        F.col("heading"),
    )


def parse_parts(lines: DataFrame, parts: DataFrame) -> DataFrame:
    """Parse the data lines of parts with a valid header into file_name, ``values`` and ``fault``, without repartitioning."""
    valid_parts = parts.filter("fault IS NULL").select(
        "part", "heading", "fault", "layout"
    )
    return _parse_line_values(
        join_dimension(lines.drop("place"), valid_parts, ["part"], "inner").filter(
            "line != heading"
        ),
        ["file_name"],
    )


def summarize_file_validation(parts: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Return each on-disk file's ``status``, n_rows, missing_columns and whether it needs standardizing (``rescaled``)."""
    header_results = parts.groupBy("file_name").agg(
        F.max("fault").alias("fault"),
        F.max("n_rows").alias("n_rows"),
        F.array_distinct(F.flatten(F.collect_set("missing_columns"))).alias(
            "missing_columns"
        ),
    )
    line_stats = parsed_lines.filter("fault IS NULL").groupBy("file_name")
    line_stats = line_stats.agg(
        F.count("*").alias("n_sound"), _max_abs_value().alias("largest")
    )
    # A repeated header line doesn't count as valid either, so it also results in 'bad_values'.
    status = F.coalesce(
        "fault",
        F.when(F.col("n_sound") == F.col("n_rows"), ACCEPTED).otherwise("bad_values"),
    )
    needs_scaling = (status == ACCEPTED) & (F.col("largest") > STANDARD_RANGE)
    return header_results.join(line_stats, "file_name", "left").select(
        "file_name",
        status.alias("status"),
        "n_rows",
        "missing_columns",
        needs_scaling.alias("rescaled"),
    )


def compute_file_scaling_stats(
    parsed_lines: DataFrame, validation_results: DataFrame
) -> DataFrame:
    """Return the accepted files on disk, with per-file means and standard deviations for the unscaled ones."""
    unscaled_lines = join_dimension(
        parsed_lines,
        validation_results.filter("rescaled").select("file_name"),
        ["file_name"],
        "left_semi",
    )
    accepted_files = validation_results.filter(F.col("status") == ACCEPTED).select(
        "file_name", "rescaled"
    )
    return accepted_files.join(
        moments_by_group(unscaled_lines, ["file_name"]), "file_name", "left"
    )


def _max_abs_value() -> Column:
    return F.max(F.greatest(F.array_max("values"), -F.array_min("values")))


def _validate_headers(files: DataFrame, heading: Column) -> DataFrame:
    """Validate each file's name, row count and header, adding its ``fault`` or its column positions (``layout``)."""
    features = F.lit(list(SHOPPER_FEATURES))
    header = F.col("header")
    unexpected_columns = F.array_except(
        header, F.concat(features, F.lit(_OPTIONAL_UPLOAD_COLUMNS))
    )
    has_duplicates = F.size(F.array_distinct(header)) < F.size(header)
    error_code = (
        F.when(
            ~F.coalesce(F.col("file_name").endswith(".csv"), F.lit(False)),
            "bad_extension",
        )
        .when(F.col("n_rows") == 0, "no_rows")
        .when(
            has_duplicates
            | (F.size("missing_columns") > 0)
            | (F.size(unexpected_columns) > 0),
            "bad_columns",
        )
    )
    layout = F.struct(
        F.size(header).alias("width"),
        (F.array_position(header, "user_id") - 1).cast("int").alias("user"),
        F.transform(
            features, lambda name: (F.array_position(header, name) - 1).cast("int")
        ).alias("features"),
    )
    return (
        files.withColumn("header", F.split(heading, ","))
        .withColumn(
            "missing_columns", F.coalesce(F.array_except(features, header), features)
        )
        .withColumn("fault", error_code)
        .withColumn("layout", F.when(F.col("fault").isNull(), layout))
    )


def _parse_line_values(
    lines: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Parse each line into doubles using its file's layout, setting ``fault`` to 'bad_values' if it is malformed."""
    feature_strings = F.expr(f"""
        transform(layout.features, (column, feature) ->
                  IF(feature = {_NULLABLE_FEATURE_INDEX} AND get(cells, column) = '', '0', get(cells, column)))
        """)
    # The cast alone would accept whitespace padding, 'NaN', hexadecimal and suffixes such as '1f'.
    is_valid = F.expr("""
        size(cells) = layout.width
        AND NOT array_join(texts, '') RLIKE '[^0-9eE.+-]'
        AND forall(values, value -> abs(value) < double('inf'))
        """)
    return (
        lines.withColumn("cells", F.split("line", ","))
        .withColumn("texts", feature_strings)
        .withColumn("values", F.col("texts").try_cast("array<double>"))
        .select(
            *passthrough_columns,
            F.coalesce("fault", F.when(is_valid, None).otherwise("bad_values")).alias(
                "fault"
            ),
            F.get("cells", F.col("layout.user")).alias("user_ref"),
            "values",
        )
    )


def summarize_upload_validation(parsed_lines: DataFrame) -> DataFrame:
    """Return one row per upload with its ``status``: 'accepted' or the rejection reason."""
    return parsed_lines.groupBy(*_FILE_METADATA_COLUMNS).agg(
        F.coalesce(F.max("fault"), F.lit(ACCEPTED)).alias("status")
    )


def filter_rejected_uploads(validation_results: DataFrame) -> DataFrame:
    """Return the validation results of rejected uploads."""
    return validation_results.filter(F.col("status") != ACCEPTED)


def predict(
    parsed_lines: DataFrame,
    predictor: Predictor,
    materialize_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Predict a label for every line of the accepted uploads.

    A file with a value outside the standard range is treated as unscaled: it is flagged ``rescaled`` and
    standardized with its own means and standard deviations, which are computed only for such files.
    ``materialize_fn`` materializes an intermediate DataFrame that is read twice.
    """
    valid_lines = parsed_lines.filter(F.col("fault").isNull())
    files = parsed_lines.groupBy("upload_id", "n_rows").agg(
        F.max("fault").alias("fault"),
        (_max_abs_value() > STANDARD_RANGE).alias("rescaled"),
    )
    explode_parts_expr = (
        f"explode(sequence(0, (n_rows - 1) DIV {LINES_PER_PART})) AS part"
    )
    parts = materialize_fn(
        files.filter("fault IS NULL").selectExpr(
            "upload_id", explode_parts_expr, "rescaled"
        )
    )
    unscaled_lines = valid_lines.join(
        parts.filter("rescaled"), ["upload_id", "part"], "left_semi"
    )
    scaling_stats = parts.join(
        moments_by_group(unscaled_lines, ["upload_id"]), "upload_id", "left"
    )
    passthrough_columns = ["upload_id", "uploaded_at", "row_no", "user_ref", "rescaled"]
    return predict_line_labels(
        valid_lines.join(scaling_stats, ["upload_id", "part"]),
        passthrough_columns,
        predictor,
    )


def predict_line_labels(
    lines: DataFrame, passthrough_columns: Sequence[str], predictor: Predictor
) -> DataFrame:
    """Predict each line's ``label``, first standardizing its values by its means and deviations if ``rescaled`` is set."""
    z_score_expr = "transform(values, (value, i) -> zeroifnull(try_divide(value - means[i], deviations[i])))"
    scaled_lines = lines.withColumn(
        "values", F.expr(f"IF(rescaled, {z_score_expr}, values)")
    )
    profiles = scaled_lines.select(
        *passthrough_columns, *array_to_columns("values", SHOPPER_FEATURES)
    )
    return predictor(profiles).withColumnRenamed("prediction", "label")


def count_labels(
    predictions: DataFrame, group_column: str, labels: Sequence[int] = ORDER_TYPE_LABELS
) -> DataFrame:
    """Count ``n_shoppers`` per group and label, including zero counts, with the group's ``total`` and ``n_uploads``."""
    label_counts = [
        F.struct(
            F.lit(label).alias("label"),
            F.count_if(F.col("label") == label).alias("n_shoppers"),
        )
        for label in labels
    ]
    group_counts = predictions.groupBy(group_column).agg(
        F.array(*label_counts).alias("entries"),
        F.count_if(F.col("label").isin(*labels)).alias("total"),
        F.count_if(F.col("row_no") == 1).alias("n_uploads"),
    )
    return group_counts.select(group_column, F.inline("entries"), "total", "n_uploads")


def estimate_category_demand(
    predictions: DataFrame, mean_category_lines: DataFrame
) -> DataFrame:
    """Estimate the number of order lines per food category for each upload's shoppers."""
    counts = join_dimension(
        predictions.groupBy("upload_id", "label").count(),
        mean_category_lines,
        ["label"],
    )
    demand = counts.groupBy("upload_id").agg(
        F.sum("count").alias("n_shoppers"),
        *(
            F.expr(f"sum(count * zeroifnull({category})) AS {category}")
            for category in CATEGORIES
        ),
    )
    category_demand = demand.unpivot(
        ["upload_id", "n_shoppers"], list(CATEGORIES), "category", "expected_lines"
    )
    return category_demand.select(
        "upload_id", "category", "n_shoppers", "expected_lines"
    )
