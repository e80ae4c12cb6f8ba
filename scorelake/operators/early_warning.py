"""Early warning: predict failing students before final marks exist.

A logistic regression over quizzes, midterm, attendance and previous GPA
(Spark ML, trained and scored on the executors).  Missing or NaN inputs are
imputed with the training mean.  Rows are assigned to a fixed holdout fold
by a hash of (course, student), so every row is scored, the holdout rows
never train the model, and reruns are reproducible.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorelake.policy import FAIL_LABEL

FEATURES = ["quiz1_marks", "quiz2_marks", "quiz3_marks", "midterm_marks",
            "lectures_attended", "labs_attended", "previous_gpa"]


def early_warning(labelled: DataFrame, model_dir: str, pending: DataFrame | None = None,
                  holdout_folds: int = 5, threshold: float = 0.5, seed: int = 7) -> DataFrame:
    """Fail probability for every labelled row and every pending row.

    ``labelled`` needs the feature columns, ``course_id``, ``student_id``
    and ``pass_fail``; ``pending`` (rows still without a usable final mark)
    needs the feature columns and keys.  The model trains on labelled rows
    outside the holdout fold, is saved to ``model_dir``, and the saved model
    scores both.  Output: course_id, student_id, fail_probability,
    predicted_fail, actual_fail (NULL for pending rows), holdout, pending.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "course_id", "student_id"), F.lit(holdout_folds))
    feats = [F.col(c).cast("double").alias(c) for c in FEATURES]
    data = (labelled.select("course_id", "student_id", *feats,
                            (F.col("pass_fail") == FAIL_LABEL).cast("double").alias("label"))
            .withColumn("holdout", fold == 0).withColumn("pending", F.lit(False)))
    imputed = [f"{c}_in" for c in FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=imputed, strategy="mean"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    pipeline.fit(data.filter(~F.col("holdout"))).write().overwrite().save(model_dir)
    if pending is not None:
        data = data.unionByName(pending.select(
            "course_id", "student_id", *feats, F.lit(None).cast("double").alias("label"),
            F.lit(False).alias("holdout"), F.lit(True).alias("pending")))
    scored = PipelineModel.load(model_dir).transform(data)
    p_fail = vector_to_array("probability")[1]
    return scored.select("course_id", "student_id", p_fail.alias("fail_probability"),
                         (p_fail >= threshold).alias("predicted_fail"),
                         (F.col("label") == 1.0).alias("actual_fail"), "holdout", "pending")
