"""Model-input preprocessing fitted on a table and applied unchanged elsewhere.

Numeric inputs: nulls take the column median (interpolated, so the median of
1, 2, 3, 10 is 2.5), then ``(x - mean) / population deviation`` over the filled
column; a column that is constant at fit time is only centred. Categorical
inputs: nulls take the commonest value (smallest on ties, numerically for integer
columns), then one indicator per value of the sorted vocabulary; a value unseen at
fit time gets all zeros.

Fitting gathers only statistics and vocabularies on the driver. The fitted
state is expressed as built-in Spark ML stages, so it saves, reloads and scores
with ``PipelineModel`` alone. Categories go through an index and a sparse
indicator vector: the work per row does not grow with the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators.quantiles import quantile_columns
from txnrisk.schemas import CATEGORICAL_FEATURES, INTEGER_CATEGORICALS, NUMERIC_FEATURES


def _double(x) -> str:
    if x is None or not math.isfinite(x):
        return "CAST(NULL AS DOUBLE)"
    return f"{float(x)!r}D"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text_literal(value: str) -> str:
    return "X'" + value.encode("utf-8").hex() + "'"


@dataclass
class NumericStats:
    column: str
    median: float | None
    mean: float | None
    std: float | None
    constant: bool


@dataclass
class CategoricalStats:
    column: str
    integer: bool
    mode: object
    vocabulary: list = field(default_factory=list)


@dataclass
class Preprocessing:
    """Fitted preprocessing: statistics, vocabularies and the equivalent Spark ML stages."""

    numeric: list[NumericStats]
    categorical: list[CategoricalStats]
    output_col: str = "features"

    # ----- layout -----------------------------------------------------------
    @property
    def feature_names(self) -> list[str]:
        names = [f"num__{s.column}" for s in self.numeric]
        for s in self.categorical:
            names += [f"cat__{s.column}_{v}" for v in s.vocabulary]
        return names

    def vocabulary_rows(self) -> list[tuple[str, str, int, int]]:
        """(feature, value as text, slot within the feature, position in the whole vector)."""
        rows, position = [], len(self.numeric)
        for s in self.categorical:
            for slot, v in enumerate(s.vocabulary):
                rows.append((s.column, str(v), slot, position))
                position += 1
        return rows

    # ----- expressions ------------------------------------------------------
    def _numeric_exprs(self) -> list[str]:
        out = []
        for s in self.numeric:
            x = f"coalesce(CAST({_quote(s.column)} AS DOUBLE), {_double(s.median)})"
            centred = f"({x} - {_double(s.mean)})"
            out.append(centred if s.constant else f"{centred} / {_double(s.std)}")
        return out

    def _filled_exprs(self) -> list[str]:
        """Each category as text, nulls replaced by the commonest value."""
        return [
            f"coalesce(CAST({_quote(s.column)} AS STRING), CAST({_text_literal(str(s.mode))} AS STRING))"
            for s in self._encoded()
        ]

    def _encoded(self) -> list[CategoricalStats]:
        """Categorical columns that had any value at fit time."""
        return [s for s in self.categorical if s.vocabulary]

    def _select(self, exprs: dict[str, str]) -> SQLTransformer:
        return SQLTransformer(statement=", ".join(["SELECT *", *[f"{e} AS {n}" for n, e in exprs.items()]]) + " FROM __THIS__")

    def stages(self) -> list:
        """Built-in stages that add the feature vector, numeric inputs first."""
        # A column without any value at fit time has no statistics and adds nothing.
        numeric = {f"_n{i}": f"coalesce({e}, 0.0D)" for i, e in enumerate(self._numeric_exprs())}
        # Labels carry a prefix, as an indicator may not be named by empty text.
        filled = {f"_t{i}": f"concat('=', {e})" for i, e in enumerate(self._filled_exprs())}
        stages = [self._select(numeric | filled)]
        vectors = [f"_v{i}" for i in range(len(filled))]
        if filled:
            indices = [f"_i{i}" for i in range(len(filled))]
            indexers = [
                StringIndexerModel.from_labels([f"={v}" for v in s.vocabulary], text, index, handleInvalid="keep")
                for s, text, index in zip(self._encoded(), filled, indices)
            ]
            # The index after the vocabulary stands for unseen values; dropping it leaves them all zeros.
            no_rows = SparkSession.active().createDataFrame([], ", ".join(f"{c} string" for c in filled))
            layout = PipelineModel(indexers).transform(no_rows)
            stages += [*indexers, OneHotEncoder(inputCols=indices, outputCols=vectors, dropLast=True).fit(layout)]
        return stages + [VectorAssembler(inputCols=[*numeric, *vectors], outputCol=self.output_col, handleInvalid="keep")]

    def pipeline(self) -> PipelineModel:
        return PipelineModel(self.stages())

    # ----- application ------------------------------------------------------
    def transform(self, df: DataFrame) -> DataFrame:
        """Add the feature vector column."""
        return self.pipeline().transform(df)

    def wide(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Dense table: ``keep`` columns, then one column per feature named as in the layout."""
        exprs = self._numeric_exprs()
        for s, filled in zip(self._encoded(), self._filled_exprs()):
            exprs += [
                f"CASE WHEN CAST({filled} AS BINARY) = {_text_literal(str(v))} THEN 1.0D ELSE 0.0D END" for v in s.vocabulary
            ]
        return df.select(*keep, *[F.expr(e).alias(n) for e, n in zip(exprs, self.feature_names)])

    def sparse_entries(self, df: DataFrame, key: str) -> DataFrame:
        """One row per (key, feature) with a non-zero value; a row expands to one cell per input column."""
        cells = [
            F.struct(F.lit(f"num__{s.column}").alias("feature"), F.expr(e).alias("value"))
            for s, e in zip(self.numeric, self._numeric_exprs())
        ]
        for s, e in zip(self._encoded(), self._filled_exprs()):
            seen = F.expr(e).isin([str(v) for v in s.vocabulary])
            cells.append(F.struct(F.concat(F.lit(f"cat__{s.column}_"), F.expr(e)).alias("feature"),
                                  F.when(seen, 1.0).alias("value")))
        return (
            df.select(key, F.explode(F.array(*cells)).alias("_c"))
            .select(key, "_c.feature", "_c.value")
            .where(F.col("value").isNotNull() & (F.col("value") != 0.0))
        )

    # ----- persistence --------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Save the stages (reloadable with ``PipelineModel.load``) and the statistics beside them."""
        self.pipeline().write().overwrite().save(f"{path}/pipeline")
        stats = [
            ("numeric", s.column, None, s.median, s.mean, s.std, s.constant, None, None) for s in self.numeric
        ] + [
            ("categorical", s.column, str(s.mode) if s.mode is not None else None, None, None, None, None,
             str(v), i)
            for s in self.categorical
            for i, v in enumerate(s.vocabulary or [None])
        ]
        schema = (
            "kind string, column string, mode string, median double, mean double, std double, constant boolean, "
            "value string, slot int"
        )
        spark.createDataFrame(stats, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/stats")

    @classmethod
    def load(cls, spark: SparkSession, path: str, output_col: str = "features") -> "Preprocessing":
        rows = spark.read.parquet(f"{path}/stats").collect()
        numeric = [NumericStats(r.column, r.median, r.mean, r.std, bool(r.constant)) for r in rows if r.kind == "numeric"]
        order = [r.column for r in rows if r.kind == "numeric"]
        numeric.sort(key=lambda s: order.index(s.column))
        cats: dict[str, CategoricalStats] = {}
        cat_order: list[str] = []
        for r in sorted((r for r in rows if r.kind == "categorical"), key=lambda r: (r.column, r.slot)):
            integer = r.column in INTEGER_CATEGORICALS
            if r.column not in cats:
                cat_order.append(r.column)
                mode = None if r.mode is None else (int(r.mode) if integer else r.mode)
                cats[r.column] = CategoricalStats(r.column, integer, mode, [])
            if r.value is not None:
                cats[r.column].vocabulary.append(int(r.value) if integer else r.value)
        ordered = [cats[c] for c in CATEGORICAL_FEATURES if c in cats] + [
            cats[c] for c in cat_order if c not in CATEGORICAL_FEATURES
        ]
        return cls(numeric, ordered, output_col)


def fit_numeric(df: DataFrame, columns: Sequence[str]) -> list[NumericStats]:
    """Medians, then mean, population deviation and constancy of each median-filled column."""
    medians = {r.column: r.median for r in quantile_columns(df, columns, [0.5], ["median"]).collect()}
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c)).cast("double")) for c in columns}
    aggs = []
    for i, c in enumerate(columns):
        aggs += [
            F.avg(filled[c]).alias(f"m{i}"),
            F.stddev_pop(filled[c]).alias(f"s{i}"),
            F.min(filled[c]).alias(f"lo{i}"),
            F.max(filled[c]).alias(f"hi{i}"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = []
    for i, c in enumerate(columns):
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        constant = lo is None or lo == hi
        # The mean of equal numbers can be off by a rounding error, the number itself is not.
        out.append(NumericStats(c, medians.get(c), lo if constant else row[f"m{i}"], row[f"s{i}"], constant))
    return out


def fit_categorical(
    df: DataFrame, columns: Sequence[str], integer_columns=INTEGER_CATEGORICALS, vocabularies: bool = True
) -> list[CategoricalStats]:
    """Mode (smallest on ties, in the column's own type) and sorted vocabulary of each column.

    A vocabulary becomes part of the fitted encoding, so the driver holds it; without ``vocabularies`` only the
    modes leave the cluster.
    """
    cells = F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("value")) for c in columns])
    )
    counts = (
        df.select(cells.alias("_c"))
        .select("_c.feature", "_c.value")
        .where(F.col("value").isNotNull())
        .groupBy("feature", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    number = F.when(F.col("feature").isin(list(integer_columns)), F.col("value").try_cast("bigint"))
    order = F.struct(number.alias("number"), "value")
    found = [F.min_by("value", F.struct(-F.col("n"), order.alias("order"))).alias("mode")]
    if vocabularies:
        found.append(F.sort_array(F.collect_list(order))["value"].alias("vocabulary"))
    by_feature = {r.feature: r for r in counts.groupBy("feature").agg(*found).collect()}
    out = []
    for c in columns:
        typed = int if c in integer_columns else str
        row = by_feature.get(c)
        values = [typed(v) for v in row.vocabulary] if row and vocabularies else []
        out.append(CategoricalStats(c, c in integer_columns, typed(row.mode) if row else None, values))
    return out


def fit(
    df: DataFrame,
    numeric: Sequence[str] = NUMERIC_FEATURES,
    categorical: Sequence[str] = CATEGORICAL_FEATURES,
    output_col: str = "features",
) -> Preprocessing:
    return Preprocessing(fit_numeric(df, numeric), fit_categorical(df, categorical), output_col)
