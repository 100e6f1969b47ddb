"""Export encodings and risk models as standard ``pyspark.ml`` models.

The pipelines use only built-in stages, so ``PipelineModel.load`` can read them in Python, Scala or
Java on a cluster that does not have this library installed.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Matrices, Vectors
from pyspark.sql import SparkSession
from pyspark.sql.functions import array_repeat, col

from wardcast.functions import sql
from wardcast.models.encoding import Encoding
from wardcast.models.risk import INTERCEPT, SCORED, RiskModel

OUTPUT_COLUMNS = (
    "features",
    "p1",
    "status",
    "rawPrediction",
    "probability",
    "prediction",
)

_NUMERIC_PREFIX = "_value_"


def classifier(spark: SparkSession, model: RiskModel) -> PipelineModel:
    """Build a pipeline of the encoding stages followed by a ``LogisticRegressionModel``.

    It adds the ``OUTPUT_COLUMNS``, replacing any input columns with those names. Besides the columns that Spark ML
    evaluators expect, ``p1`` and ``status`` are as in ``RiskModel.score``. Unscorable rows get null predictions.
    """
    null_columns = ", ".join(f"NULL AS {name}" for name in OUTPUT_COLUMNS)
    # The join ensures each output column exists exactly once, whether or not the input has it, so EXCEPT can drop it.
    drop_existing_outputs = SQLTransformer(
        statement=f"SELECT * EXCEPT ({', '.join(OUTPUT_COLUMNS)}) FROM __THIS__ NATURAL LEFT JOIN (SELECT {null_columns} LIMIT 0)"
    )
    temp_columns = {name: f"_{name}" for name in OUTPUT_COLUMNS[-3:]}
    regression = _logistic_regression(spark, model)
    regression.setRawPredictionCol("_rawPrediction").setProbabilityCol(
        "_probability"
    ).setPredictionCol("_prediction")
    mask_unscored = _build_select_transformer(
        f"* EXCEPT ({', '.join(temp_columns.values())})",
        *model.score_sql()[:2],
        *(
            f"if(status = '{SCORED}', {temp_column}, NULL) AS {name}"
            for name, temp_column in temp_columns.items()
        ),
    )
    return PipelineModel(
        [
            drop_existing_outputs,
            *vectoriser(model.encoding).stages,
            regression,
            mask_unscored,
        ]
    )


def get_coefficients(pipeline: PipelineModel) -> list[tuple[str, float]]:
    """Return each term's name and coefficient, using only the stages of a :func:`classifier` pipeline."""

    def get_stages(stage_type: type[Transformer]) -> list:
        return [stage for stage in pipeline.stages if isinstance(stage, stage_type)]

    [assembler], [regression] = get_stages(VectorAssembler), get_stages(
        LogisticRegressionModel
    )
    names = [
        name for stage in get_stages(CountVectorizerModel) for name in stage.vocabulary
    ]
    numeric_columns = (
        column
        for column in assembler.getInputCols()
        if column.startswith(_NUMERIC_PREFIX)
    )
    names += [column.removeprefix(_NUMERIC_PREFIX) for column in numeric_columns]
    return [
        (INTERCEPT, regression.intercept),
        *zip(names, regression.coefficients.toArray().tolist()),
    ]


def vectoriser(encoding: Encoding) -> PipelineModel:
    """Build a pipeline that adds a ``features`` vector, sparse when smaller, for any ``pyspark.ml`` estimator.

    Null and unseen values set no indicator, and numeric nulls become NaN. A row's ``column=value`` tokens
    are looked up in the indicator vocabulary, so the cost scales with the number of columns rather than levels.
    If the encoding has no features, the vector is a single zero.
    """
    numeric_features = (feature for feature in encoding.features if feature.is_numeric)
    temp_columns = {
        _NUMERIC_PREFIX + feature.column: encoding.value_sql(feature)
        for feature in numeric_features
    }
    if not encoding.features:
        temp_columns["_nothing"] = "0D"
    input_columns = list(temp_columns)
    indicator_stages = []
    if vocabulary := [feature.name for feature in encoding.indicators]:
        token_exprs = (
            f"{sql.text(column + '=')} || {sql.as_text(column)}"
            for column in encoding.levels
        )
        temp_columns["_names"] = f"array_compact({sql.array(token_exprs, 'string')})"
        indicator_stages.append(
            CountVectorizerModel.from_vocabulary(
                vocabulary, "_names", "_indicators", binary=True
            )
        )
        input_columns.insert(0, "_indicators")
    assembler = VectorAssembler(
        inputCols=input_columns, outputCol="features", handleInvalid="keep"
    )
    add_temp_columns = _build_select_transformer(
        "*", *(f"{expr} AS {sql.name(column)}" for column, expr in temp_columns.items())
    )
    drop_temp_columns = _build_select_transformer(
        f"* EXCEPT ({', '.join(map(sql.name, sorted({*temp_columns, *input_columns})))})"
    )
    return PipelineModel(
        [add_temp_columns, *indicator_stages, assembler, drop_temp_columns]
    )


def _logistic_regression(
    spark: SparkSession, model: RiskModel
) -> LogisticRegressionModel:
    """Build a ``LogisticRegressionModel`` with the given model's coefficients.

    Spark ML has no constructor for a fitted model, so this fits dummy data with equal lower and upper bounds.
    """
    slopes = model.coefficients or (0.0,)
    coefficients = Matrices.dense(1, len(slopes), slopes)
    intercept = Vectors.dense([model.intercept])
    label = col("id").cast("double")
    dummy_df = spark.range(2, numPartitions=1).select(
        label.alias("label"),
        array_to_vector(array_repeat(label, len(slopes))).alias("features"),
    )
    return LogisticRegression(
        maxIter=0,
        lowerBoundsOnCoefficients=coefficients,
        upperBoundsOnCoefficients=coefficients,
        lowerBoundsOnIntercepts=intercept,
        upperBoundsOnIntercepts=intercept,
    ).fit(dummy_df)


def _build_select_transformer(*columns: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT {', '.join(columns)} FROM __THIS__")
