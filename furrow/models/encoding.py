"""Feature encoding: one-hot encoding for counties and z-scores for numeric columns."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from furrow.functions.sql import array, number, quote_identifier, text, string_array_sql
from furrow.operators.moments import Moments, compute_moments_by
from furrow.operators.ordered import number_rows
from furrow.operators.panel import numeric_columns
from furrow.sources import files
from furrow.sources.tables import write_table


@dataclass(frozen=True)
class Design:
    """The label, numeric and categorical columns of a model."""

    label: str
    numeric: tuple[str, ...]
    category: str | None

    @classmethod
    def of(
        cls, df: DataFrame, label: str = "yield_value", category: str = "county"
    ) -> "Design":
        """Use ``category`` if present, and all other numeric columns except label and segment."""
        numeric = tuple(
            c for c in numeric_columns(df) if c not in (label, category, "segment")
        )
        return cls(label, numeric, category if category in df.columns else None)


@dataclass(frozen=True)
class Feature:
    """A one-hot indicator for a column's ``level``, or the column's z-score if no level is set."""

    column: str
    level: str | None = None
    offset: float = 0.0
    scale: float = 1.0

    @property
    def name(self) -> str:
        if self.level is None:
            return f"std__{self.column}"
        return f"onehot__{self.column}_{self.level}"

    @property
    def sql(self) -> str:
        if self.level is None:
            return f"(({quote_identifier(self.column)} - {number(self.offset)}) / {number(self.scale)})"
        return (
            f"IF(string({quote_identifier(self.column)}) = {text(self.level)}, 1D, 0D)"
        )


def standard_scores(columns: Sequence[str], moments: Moments) -> list[Feature]:
    """Build z-scores for the leading columns of ``moments``. Constant columns are only centered."""
    return [
        Feature(column, offset=float(mean), scale=float(stddev) or 1.0)
        for column, mean, stddev in zip(columns, moments.mean, moments.deviation)
    ]


def encoded(features: Sequence[Feature]) -> str:
    """Return a SQL expression for the array of a row's feature values."""
    return array(feature.sql for feature in features)


def with_feature_vector(df: DataFrame, array_expr: str = "encoded") -> DataFrame:
    """Add MLlib's ``features`` vector column from a SQL array expression."""
    return df.withColumn("features", array_to_vector(expr(array_expr)))


@dataclass(frozen=True)
class Encoding:
    """All features of a design, indexed by ``slot``: one-hot features first, then z-scores.

    County cardinality is unbounded, so their slots are kept in the ``levels`` DataFrame.
    """

    scores: list[Feature]
    category: str | None = None
    levels: DataFrame | None = None
    n_levels: int = 0

    @classmethod
    def fit(cls, train_df: DataFrame, design: Design) -> "Encoding":
        """Compute the levels, means and population standard deviations of the training data."""
        moments = compute_moments_by(
            train_df, [quote_identifier(column) for column in design.numeric]
        )
        if not moments:
            raise ValueError("There are no training rows to learn an encoding from")
        scores = standard_scores(design.numeric, moments[0])
        if design.category is None:
            return cls(scores)
        levels = train_df.select(quote_identifier(design.category)).dropna().distinct()
        return cls(
            scores,
            design.category,
            *number_rows(levels, [design.category], "level_slot"),
        )

    def transform(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Encode to long format: one row per z-score, plus a one-hot row if the level is known."""
        names = string_array_sql(feature.name for feature in self.scores)
        exploded = df.selectExpr(
            *passthrough_cols,
            f"posexplode({encoded(self.scores)}) AS (i, feature_value)",
        )
        scores = exploded.selectExpr(
            *passthrough_cols,
            f"{names}[i] AS feature",
            f"{self.n_levels} + i AS slot",
            "feature_value",
        )
        if self.category is None:
            return scores
        name = f"concat({text(Feature(self.category, '').name)}, {quote_identifier(self.category)})"
        one_hot = df.join(self.levels, self.category).selectExpr(
            *passthrough_cols,
            f"{name} AS feature",
            "int(level_slot) AS slot",
            "1D AS feature_value",
        )
        return scores.unionByName(one_hot)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the encoding to a directory."""
        if self.category:
            write_table(self.levels, files.join(path, "levels"))
        scores = [asdict(feature) for feature in self.scores]
        metadata = {
            "scores": scores,
            "category": self.category,
            "n_levels": self.n_levels,
        }
        files.write_json(spark, files.join(path, "encoding.json"), metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        metadata = files.read_json(spark, files.join(path, "encoding.json"))
        levels = (
            spark.read.parquet(files.join(path, "levels"))
            if metadata["category"]
            else None
        )
        scores = [Feature(**fields) for fields in metadata["scores"]]
        return cls(scores, metadata["category"], levels, metadata["n_levels"])
