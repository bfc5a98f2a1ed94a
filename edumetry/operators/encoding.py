"""Feature preparation fitted on training rows: exact medians, population scaling, pooled one-hot and ordinal codes.

Statistics are exact Spark aggregates (MLlib's Imputer picks a middle value
rather than averaging the two, and its scaler uses the sample deviation), and
are applied through ``SQLTransformer`` stages so a fitted recipe is an
ordinary, persistable ``PipelineModel``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edumetry.functions.quantiles import exact_quantiles
from edumetry.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES

INFREQUENT = "infrequent"
UNSEEN = "__unseen__"
RECIPES = ("onehot", "ordinal", "numeric", "scaled")


def _long_levels(df: DataFrame, features) -> DataFrame:
    """(feature, level) rows: one per row and categorical feature, via ``stack``."""
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in features)
    return df.selectExpr(f"stack({len(features)}, {pairs}) AS (feature, level)")


def median_table(train: DataFrame, features=NUMERIC_FEATURES) -> DataFrame:
    """(feature, median): the exact median of each feature's non-null training values (mean of the middle two)."""
    found = exact_quantiles(train, {c: F.col(c) for c in features}, [0.5])
    return found.select("feature", F.col("quantiles")[0].alias("median"))


def scaling_table(train: DataFrame, medians: dict[str, float], features=NUMERIC_FEATURES) -> DataFrame:
    """(feature, mean, std) of median-filled training values; std is the population deviation."""
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(medians[c])) for c in features]
    aggs = []
    for c, v in zip(features, filled):
        aggs += [F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__std")]
    row = train.agg(*aggs)
    stacked = ", ".join(f"'{c}', `{c}__mean`, `{c}__std`" for c in features)
    return row.selectExpr(f"stack({len(features)}, {stacked}) AS (feature, mean, std)")


def one_hot_levels(train: DataFrame, features=CATEGORICAL_FEATURES, min_frequency: int = 20) -> DataFrame:
    """(feature, level, train_count, encoded_level): levels under ``min_frequency`` rows share 'infrequent'."""
    counts = _long_levels(train, features).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("train_count"))
    return counts.withColumn(
        "encoded_level", F.when(F.col("train_count") >= F.lit(min_frequency), F.col("level")).otherwise(F.lit(INFREQUENT))
    )


def ordinal_codes(train: DataFrame, test: DataFrame | None = None, features=CATEGORICAL_FEATURES) -> DataFrame:
    """(feature, level, code): position among the feature's training levels in text order; -1 if only seen in test."""
    seen = _long_levels(train, features).distinct()
    coded = seen.withColumn("code", (F.row_number().over(Window.partitionBy("feature").orderBy("level")) - 1).cast("int"))
    if test is None:
        return coded
    extra = _long_levels(test, features).distinct().join(seen, ["feature", "level"], "left_anti").withColumn("code", F.lit(-1))
    return coded.unionByName(extra)


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass
class FittedRecipe:
    """A fitted feature recipe: the stages that turn modeling rows into a ``features`` vector."""

    name: str
    stages: list
    feature_names: list[str]
    statistics: dict = field(default_factory=dict)

    def model(self) -> PipelineModel:
        return PipelineModel(stages=list(self.stages))


def fit_recipe(spark: SparkSession, train: DataFrame, recipe: str, min_frequency: int = 20,
               numeric=NUMERIC_FEATURES, categorical=CATEGORICAL_FEATURES) -> FittedRecipe:
    """Fit one of the four recipes on training rows.

    onehot: medians, scaling and pooled one-hot levels; ordinal: medians and
    text-order codes (unseen -1) used as plain numbers; numeric: medians;
    scaled: medians and scaling. Only the fitted statistics reach the driver.
    """
    if recipe not in RECIPES:
        raise ValueError(f"unknown recipe {recipe}")
    medians = {r["feature"]: r["median"] for r in median_table(train, numeric).collect()}
    medians = {k: (0.0 if v is None else float(v)) for k, v in medians.items()}
    stats = {"medians": medians}
    exprs = [f"coalesce(CAST(`{c}` AS DOUBLE), {medians[c]!r}) AS `{c}__num`" for c in numeric]
    names = [f"{c}__num" for c in numeric]
    labels = list(numeric)
    if recipe in ("onehot", "scaled"):
        scale = {r["feature"]: (r["mean"], r["std"]) for r in scaling_table(train, medians, numeric).collect()}
        stats["scaling"] = scale
        exprs = []
        for c in numeric:
            mean, std = scale[c]
            filled = f"coalesce(CAST(`{c}` AS DOUBLE), {medians[c]!r})"
            exprs.append(f"({filled} - {mean!r}) / {std!r} AS `{c}__num`" if std else f"0.0 AS `{c}__num`")
    stages = []
    if recipe == "onehot":
        levels = one_hot_levels(train, categorical, min_frequency).collect()
        stats["levels"] = [(r["feature"], r["level"], r["train_count"], r["encoded_level"]) for r in levels]
        for c in categorical:
            frequent = sorted({r["level"] for r in levels if r["feature"] == c and r["encoded_level"] != INFREQUENT and r["level"] is not None})
            rare = sorted({r["level"] for r in levels if r["feature"] == c and r["encoded_level"] == INFREQUENT and r["level"] is not None})
            parts = []
            if frequent:
                parts.append(f"WHEN CAST(`{c}` AS STRING) IN ({', '.join(_sql_text(v) for v in frequent)}) THEN CAST(`{c}` AS STRING)")
            if rare:
                parts.append(f"WHEN CAST(`{c}` AS STRING) IN ({', '.join(_sql_text(v) for v in rare)}) THEN '{INFREQUENT}'")
            exprs.append(f"CASE {' '.join(parts)} ELSE '{UNSEEN}' END AS `{c}__pooled`" if parts else f"'{UNSEEN}' AS `{c}__pooled`")
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"))
        pooled = stages[0].transform(train)
        indexer = StringIndexer(inputCols=[f"{c}__pooled" for c in categorical], outputCols=[f"{c}__idx" for c in categorical],
                                handleInvalid="keep", stringOrderType="alphabetAsc").fit(pooled.filter(
                                    " AND ".join(f"`{c}__pooled` <> '{UNSEEN}'" for c in categorical) or "true"))
        encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in categorical], outputCols=[f"{c}__vec" for c in categorical],
                                dropLast=True).fit(indexer.transform(pooled))  # drops the indexer's slot for unseen levels
        stages += [indexer, encoder]
        names += [f"{c}__vec" for c in categorical]
        for c, lv in zip(categorical, indexer.labelsArray):
            labels += [f"{c}={v}" for v in lv]
    elif recipe == "ordinal":
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"))
        cats = [f"CAST(`{c}` AS STRING) AS `{c}__txt`" for c in categorical]
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(cats)} FROM __THIS__"))
        texted = stages[1].transform(stages[0].transform(train))
        indexer = StringIndexer(inputCols=[f"{c}__txt" for c in categorical], outputCols=[f"{c}__idx" for c in categorical],
                                handleInvalid="keep", stringOrderType="alphabetAsc").fit(texted)
        stages.append(indexer)
        remap = [f"CASE WHEN `{c}__idx` >= {len(lv)} THEN -1.0 ELSE `{c}__idx` + 0.0 END AS `{c}__ord`"
                 for c, lv in zip(categorical, indexer.labelsArray)]
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(remap)} FROM __THIS__"))
        names += [f"{c}__ord" for c in categorical]
        labels += list(categorical)
    else:
        stages.append(SQLTransformer(statement=f"SELECT *, {', '.join(exprs)} FROM __THIS__"))
    stages.append(VectorAssembler(inputCols=names, outputCol="features", handleInvalid="keep"))
    return FittedRecipe(recipe, stages, labels, stats)
