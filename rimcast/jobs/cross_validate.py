"""Resumable cross-validation that produces an out-of-fold probability for every game."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rimcast.models.encoding import FeatureEncoding
from rimcast.models.training import Learner, TrainingSet
from rimcast.operators.sampling import FOLDS, fold_number
from rimcast.parallel import side_by_side
from rimcast.sources.folders import is_write_complete
from rimcast.sources.frames import write_table


def out_of_fold_predictions(
    df: DataFrame, learner: Learner, output_dir: str, folds: int = FOLDS
) -> DataFrame:
    """Score each game with a model and feature encoding fitted on the other folds.

    Each fold is written as soon as it completes, and a rerun fits only the missing folds. The
    output path includes a hash of the games and the learner, so changed input starts a new run.
    """
    spark = df.sparkSession
    fold_expr = fold_number(df, folds)
    folds_df = df.withColumn("fold", fold_expr)
    fingerprint = folds_df.agg(
        F.hex(F.bit_xor(F.xxhash64(F.lit(repr(learner)), "*")))
    ).first()[0]
    paths = {
        fold: f"{output_dir}/{fingerprint}/fold-{fold}" for fold in range(1, folds + 1)
    }

    def predict_fold(
        training_set: TrainingSet,
        fold_encodings: list[tuple[FeatureEncoding, int]],
        fold: int,
    ) -> None:
        encoding, train_size = fold_encodings[fold - 1]
        model = learner.fit(
            training_set.where(fold_expr != fold, train_size).restricted_to(
                encoding.features
            )
        )
        scored = model.predict(folds_df.where(fold_expr == fold))
        score_cols = scored.drop(*folds_df.columns, "prediction").columns
        write_table(
            scored.select("game_id", "label", "fold", "prediction", *score_cols),
            paths[fold],
        )

    if pending_folds := [
        fold for fold, path in paths.items() if not is_write_complete(spark, path)
    ]:
        training_set = TrainingSet.of(df)
        fold_encodings = FeatureEncoding.fit_to_parts(
            folds_df, [F.col("fold") != fold for fold in paths]
        )
        predict = partial(predict_fold, training_set, fold_encodings)
        side_by_side(spark, predict, pending_folds, training_set.fits_at_once())
    return spark.read.parquet(*paths.values())
