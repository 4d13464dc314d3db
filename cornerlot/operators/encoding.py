"""Encode site tables as feature vectors using an ordered plan with one action per column."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cornerlot.functions.values import (
    double_literal,
    let,
    null_if_nan,
    quote_identifier,
    text,
)
from cornerlot.operators.cleaning import InputError, nan_to_null, require_columns
from cornerlot.operators.ordering import number_rows
from cornerlot.operators.partitioning import is_broadcastable, lookup_join
from cornerlot.session import run_concurrently
from cornerlot.storage import read_json, write_json

# DROP excludes a column, ONE_HOT uses one vector slot per category, and STANDARD one slot for the z-score.
# CURVE encodes a skewed feature in two slots, the z-score of its log transform and a quadratic term, so that
# a linear model can capture diminishing returns or an optimum.
DROP = "drop"
ONE_HOT = "one-hot"
STANDARD = "standard"
CURVE = "curve"

FeaturePlan = Mapping[str, str]

# Column order and encodings of the model matrix.
SITE_PLAN: FeaturePlan = {
    "store_name": DROP,
    "city": ONE_HOT,
    "latitude": STANDARD,
    "longitude": STANDARD,
    "median_income": STANDARD,
    "pop_density_sqkm": STANDARD,
    "competitor_count_500m": STANDARD,
    "nearest_transit_distance_m": STANDARD,
    "pct_age_20_39": STANDARD,
    "neighbourhood_name": ONE_HOT,
}

# Clip CURVE z-scores at this many standard deviations to keep the quadratic term bounded.
_CURVE_LIMIT = 4

# Approximate broadcast size, in rows, of MLlib's metadata for one slot.
_MIN_ROWS_PER_SLOT = 20


def slot_column(column: str) -> str:
    """Return the name of the output column that holds a one-hot feature's slot index."""
    return "neighbourhood_slot" if column == "neighbourhood_name" else f"{column}_slot"


def scale_aggregates(value_expr: str) -> dict[str, str]:
    """Return SQL aggregates for ``present_count``, ``mu`` (mean) and ``sigma`` (population standard deviation).

    ``sigma`` is 1 for a constant column. Constants are detected by comparing min and max, because
    floating-point error can make the computed standard deviation slightly non-zero.
    """
    is_constant = f"min({value_expr}) = max({value_expr})"
    return {
        "present_count": f"count({value_expr})",
        "mu": f"if({is_constant}, min({value_expr}), avg({value_expr}))",
        "sigma": f"if({is_constant}, 1D, stddev_pop({value_expr}))",
    }


def fit_standard(sites: DataFrame, plan: FeaturePlan) -> DataFrame:
    """Compute scaling statistics for all numeric columns in one pass.

    Returns one row per column with ``feature``, ``present_count``, ``missing_count``, ``mu`` and ``sigma``.
    """
    struct_exprs = []
    for column in _columns(plan, STANDARD, CURVE):
        aggs = scale_aggregates(_measure(column, plan[column]))
        struct_exprs.append(
            f"struct({text(column)} AS feature, {aggs['present_count']} AS present_count,"
            f" count(*) - {aggs['present_count']} AS missing_count, {aggs['mu']} AS mu, {aggs['sigma']} AS sigma)"
        )
    return sites.selectExpr(f"array({', '.join(struct_exprs)}) AS fitted").selectExpr(
        "inline(fitted)"
    )


@dataclass(frozen=True)
class Vocabulary:
    """Lookup table of ``category``, ``slot`` and ``site_count``, kept distributed because it grows with the data."""

    frame: DataFrame
    size: int


def fit_vocabulary(sites: DataFrame, column: str) -> Vocabulary:
    """Index the distinct non-missing values from 0, sorting numbers numerically and strings by code point."""
    categories = nan_to_null(
        sites.selectExpr(f"{quote_identifier(column)} AS category")
    ).filter("category IS NOT NULL")
    indexed = number_rows(
        categories.groupBy("category").agg(F.expr("count(*) AS site_count")),
        ["category"],
        "slot",
    )
    return Vocabulary(
        indexed.frame.selectExpr("category", "int(slot) AS slot", "site_count"),
        indexed.rows,
    )


@dataclass(frozen=True)
class FeatureBlock:
    """The range of vector slots for one encoded column, beginning at index ``start``.

    A numeric block has one SQL expression per slot in ``values``. A one-hot block leaves ``values``
    empty; its ``hot_slot`` expression evaluates to the index of the active slot, or NULL.
    """

    column: str
    start: int
    width: int
    values: Sequence[str] = ()
    hot_slot: str | None = None

    @property
    def entries(self) -> list[tuple[str, str]]:
        """The ``(slot, value)`` SQL expressions for this block's sparse vector entries."""
        if self.hot_slot:
            return [(self.hot_slot, "1D")]
        return [
            (str(slot), value) for slot, value in enumerate(self.values, self.start)
        ]


class Encoder:
    """A feature plan and its fitted parameters. Encoding never modifies the parameters."""

    def __init__(
        self,
        plan: FeaturePlan,
        scales: Mapping[str, Sequence[float | None]],
        vocabularies: Mapping[str, Vocabulary],
    ):
        self.plan = dict(plan)
        self.scales = dict(scales)
        self.vocabularies = dict(vocabularies)
        self.blocks: list[FeatureBlock] = []
        self.width = 0
        for column in _columns(plan, ONE_HOT, STANDARD, CURVE):
            self.blocks.append(self._block(column, self.width))
            self.width += self.blocks[-1].width

    @classmethod
    def fit(cls, sites: DataFrame, plan: FeaturePlan = SITE_PLAN) -> "Encoder":
        """Fit ``plan`` on ``sites``. Unknown actions raise ``InputError`` so a typo cannot silently drop a feature."""
        if unknown_actions := sorted(
            set(plan.values()) - {DROP, ONE_HOT, STANDARD, CURVE}
        ):
            raise InputError(
                f"the feature plan has the unknown action {', '.join(unknown_actions)}"
            )
        numeric_cols = _columns(plan, STANDARD, CURVE)
        categorical_cols = _columns(plan, ONE_HOT)
        if not numeric_cols and not categorical_cols:
            raise InputError("the feature plan encodes no column")
        require_columns(sites, [*numeric_cols, *categorical_cols], "site")
        scales, *vocabularies = run_concurrently(
            sites.sparkSession,
            lambda: fit_standard(sites, plan).collect() if numeric_cols else [],
            *[partial(fit_vocabulary, sites, column) for column in categorical_cols],
        )
        return cls(
            plan,
            {row.feature: (row.mu, row.sigma) for row in scales},
            dict(zip(categorical_cols, vocabularies)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the plan and fitted parameters to a new directory."""
        vocab_metadata = {}
        for index, (column, vocabulary) in enumerate(self.vocabularies.items()):
            table_name = f"vocabulary-{index}"
            df = vocabulary.frame
            df.write.parquet(f"{path}/{table_name}")
            vocab_metadata[column] = {
                "table": table_name,
                "size": vocabulary.size,
                "schema": df.schema.toDDL(),
            }
        write_json(
            spark,
            f"{path}/encoder.json",
            {"plan": self.plan, "scales": self.scales, "vocabularies": vocab_metadata},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder from a directory written by ``save``."""
        metadata = read_json(spark, f"{path}/encoder.json")
        if metadata is None:
            raise FileNotFoundError(f"no encoder is saved in {path}")
        vocabularies = {
            column: Vocabulary(
                spark.read.schema(entry["schema"]).parquet(f"{path}/{entry['table']}"),
                entry["size"],
            )
            for column, entry in metadata["vocabularies"].items()
        }
        return cls(metadata["plan"], metadata["scales"], vocabularies)

    def without(self, columns: Sequence[str]) -> "Encoder":
        """Return a copy of this encoder that excludes ``columns``, without refitting."""
        mappings = (self.plan, self.scales, self.vocabularies)
        return Encoder(
            *[
                {
                    column: value
                    for column, value in mapping.items()
                    if column not in columns
                }
                for mapping in mappings
            ]
        )

    def encode(self, sites: DataFrame) -> DataFrame:
        """Add ``z_<column>`` or ``<column>_slot`` for each encoded column, with NULL for missing or unseen values.

        A slot is an index into the full feature vector. ``with_vector`` and ``entries`` depend on these columns.
        """
        require_columns(sites, [block.column for block in self.blocks], "site")
        input_cols = list(map(quote_identifier, sites.columns))
        encoded_exprs = []
        for block in self.blocks:
            if block.hot_slot:
                vocabulary = self.vocabularies[block.column]
                slot_lookup = vocabulary.frame.selectExpr(
                    f"category AS {quote_identifier(block.column)}",
                    f"slot + {block.start} AS {block.hot_slot}",
                )
                sites = lookup_join(
                    sites, slot_lookup, [block.column], lookup_rows=vocabulary.size
                )
                encoded_exprs.append(block.hot_slot)
            else:
                mu, sigma = map(double_literal, self.scales[block.column])
                value_expr = _measure(block.column, self.plan[block.column])
                encoded_exprs.append(
                    f"({value_expr} - {mu}) / {sigma} AS {quote_identifier('z_' + block.column)}"
                )
        return sites.selectExpr(*input_cols, *encoded_exprs)

    def entries(self) -> str:
        """Return SQL for an encoded row's array of ``(slot, feature, slot_value)`` structs. Omitted slots are 0."""
        entry_exprs = [
            f"struct({slot} AS slot, {text(block.column)} AS feature, {value} AS slot_value)"
            for block in self.blocks
            for slot, value in block.entries
        ]
        return (
            f"filter(array({', '.join(entry_exprs)}), entry -> entry.slot IS NOT NULL)"
        )

    def with_vector(
        self, encoded_df: DataFrame, fill_value: float = float("nan")
    ) -> DataFrame:
        """Add the MLlib vector column ``features``, replacing missing numeric values with ``fill_value``."""
        if is_broadcastable(encoded_df, self.width * _MIN_ROWS_PER_SLOT):
            df = self._assembled(encoded_df, fill_value)
        else:
            df = encoded_df.withColumn("_vector", self._parsed_vector(fill_value))
        features_col = F.col("_vector").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.width}}
        )
        return df.select(*map(quote_identifier, encoded_df.columns), features_col)

    def _assembled(self, encoded_df: DataFrame, fill_value: float) -> DataFrame:
        """Assemble vectors with MLlib transformers, which are fast but send per-slot metadata to every task."""
        df, input_cols = encoded_df, []
        for block in self.blocks:
            if block.values:
                slot_cols = [f"_slot_{slot}" for slot, _ in block.entries]
                fill_exprs = [
                    f"coalesce({value}, {double_literal(fill_value)}) AS {name}"
                    for value, name in zip(block.values, slot_cols)
                ]
                df = df.selectExpr("*", *fill_exprs)
                input_cols += slot_cols
            elif block.width:
                # Map missing and unseen categories to an extra last index, which OneHotEncoder drops.
                index_col, name = f"_index_{block.start}", f"_slot_{block.start}"
                category_index = F.expr(
                    f"coalesce({block.hot_slot} - {block.start}, {block.width})"
                )
                metadata = {"ml_attr": {"type": "nominal", "num_vals": block.width + 1}}
                df = df.select("*", category_index.alias(index_col, metadata=metadata))
                df = (
                    OneHotEncoder(inputCol=index_col, outputCol=name)
                    .fit(df)
                    .transform(df)
                )
                input_cols.append(name)
        return VectorAssembler(
            inputCols=input_cols, outputCol="_vector", handleInvalid="keep"
        ).transform(df)

    def _parsed_vector(self, fill_value: float) -> Column:
        """Build the same vectors as ``_assembled`` in SQL, at any width.

        Spark SQL has no vector constructor, but ``from_json`` can parse the serialised form. As in MLlib,
        sparse vectors omit zeros, and the dense representation is used when it is smaller.
        """
        entries_sql = ", ".join(
            f"struct({slot} AS slot, coalesce({value}, {double_literal(fill_value)}) AS value)"
            for block in self.blocks
            for slot, value in block.entries
        )
        all_slots_expr = f"slice(sequence(0, {self.width}), 1, {self.width})"
        slot_value_expr = (
            "coalesce(get(used.value, int(array_position(used.slot, slot)) - 1), 0D)"
        )
        dense_values_expr = f"transform({all_slots_expr}, slot -> {slot_value_expr})"
        sparse_expr = f"struct(0Y AS type, {self.width} AS size, used.slot AS indices, used.value AS values)"
        dense_expr = f"struct(1Y AS type, NULL AS size, NULL AS indices, {dense_values_expr} AS values)"
        vector_expr = let(
            "used",
            f"filter(array({entries_sql}), entry -> entry.slot IS NOT NULL AND entry.value != 0)",
            f"if(1.5 * (size(used) + 1) < {self.width}, {sparse_expr}, {dense_expr})",
        )
        schema = StructType([StructField("vector", VectorUDT())])
        return F.from_json(F.expr(f"to_json(struct({vector_expr} AS vector))"), schema)[
            "vector"
        ]

    def _block(self, column: str, start: int) -> FeatureBlock:
        if self.plan[column] == ONE_HOT:
            return FeatureBlock(
                column,
                start,
                self.vocabularies[column].size,
                hot_slot=quote_identifier(slot_column(column)),
            )
        z = quote_identifier(f"z_{column}")
        if self.plan[column] == STANDARD:
            return FeatureBlock(column, start, 1, [z])
        clipped_z = f"if(abs({z}) > {_CURVE_LIMIT}, sign({z}) * {_CURVE_LIMIT}, {z})"
        return FeatureBlock(
            column, start, 2, [clipped_z, f"(pow({clipped_z}, 2) - 1) / 2"]
        )


def _columns(plan: FeaturePlan, *actions: str) -> list[str]:
    return [column for column, action in plan.items() if action in actions]


def _measure(column: str, action: str) -> str:
    value_expr = null_if_nan(quote_identifier(column))
    return (
        f"sign({value_expr}) * log1p(abs({value_expr}))"
        if action == CURVE
        else value_expr
    )
